"""A copy of the posts to hand to others, without the people behind them.

Ids are replaced by keyed hashes.  Equal ids keep equal keys, so counts per account
and joins still work, but only who knows the secret can tell whose key it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def id_key(number: Column, secret: str) -> Column:
    """SHA-256 of the secret and an id; null for a null id."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), number.cast("string")), 256)


def without_people(posts: DataFrame, secret: str) -> DataFrame:
    """Every post with keys for ids, ``@user`` for handles, and no profile or place."""
    original = F.col("retweeted_status")
    return posts.select(
        id_key(F.col("id"), secret).alias("post_key"), id_key(F.col("user.id"), secret).alias("author_key"),
        id_key(original["id"], secret).alias("original_key"), id_key(original["user"]["id"], secret).alias("original_author_key"),
        F.transform("entities.user_mentions", lambda m: id_key(m["id"], secret)).alias("mention_keys"),
        "created_at", "lang", F.regexp_replace("text", "@[A-Za-z0-9_]+", "@user").alias("text"))


def write_shareable_posts(spark: SparkSession, posts: DataFrame, path: str, secret: str = "change me") -> DataFrame:
    """Writes the copy as Parquet files and returns it read back."""
    copy = without_people(posts, secret)
    copy.write.parquet(path)
    return spark.read.schema(copy.schema).parquet(path)

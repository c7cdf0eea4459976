"""Author profile table, kept up to date from feed batches.

Each batch adds one row per author it holds: the snapshot from the highest post
id, then the highest follower count.  Readers make the same choice over all
batches.  It is associative and idempotent, so any split of the feed, and any
batch merged twice, gives the table that a single pass over all posts would
give; and a batch writes only its own authors.  ``compact`` writes the current
rows as a new table once reading many batches becomes slow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.common import first_per_key
from feedscope.sources.raw import good_posts

PROFILE_TABLE_COLUMNS = ["user_id", "name", "screen_name", "followers_count", "snapshot_post_id"]


def batch_snapshots(posts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Candidate author rows of one batch of parsed posts (plus any ``extra`` columns)."""
    return posts.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), F.col("user.name").alias("name"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.followers_count").alias("followers_count"), F.col("id").alias("snapshot_post_id"),
        *(extra or []))


def latest_first() -> list[Column]:
    return [F.desc("snapshot_post_id"), F.desc_nulls_last("followers_count")]


def choose_latest(rows: DataFrame) -> DataFrame:
    """One row per author: highest snapshot post id, then highest follower count."""
    return first_per_key(rows.select(*PROFILE_TABLE_COLUMNS), ["user_id"], latest_first())


def merge_batch(batch_posts: DataFrame, table: str) -> None:
    """Merges one batch of parsed posts into the table at ``table``."""
    choose_latest(batch_snapshots(batch_posts)).write.mode("append").parquet(table)


def current_profiles(spark: SparkSession, table: str) -> DataFrame:
    """The latest snapshot of every author merged into ``table``."""
    return choose_latest(spark.read.parquet(table))


def compact(spark: SparkSession, table: str, new_table: str) -> None:
    """Writes the current rows of ``table`` as a new table; later batches can be merged into that."""
    current_profiles(spark, table).write.parquet(new_table)


def upsert_feed_by_day(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merges raw feed lines into the author table as one batch per arrival day; returns the current rows.

    All days are reduced and written by one job, each to its own partition.
    """
    posts = good_posts(lines).withColumn("arrival_day", F.to_date("received_at"))
    latest = first_per_key(batch_snapshots(posts, extra=["arrival_day"]), ["arrival_day", "user_id"], latest_first())
    latest.hint("rebalance", "arrival_day").write.mode("append").partitionBy("arrival_day").parquet(table)
    return choose_latest(spark.read.schema(latest.schema).parquet(table))

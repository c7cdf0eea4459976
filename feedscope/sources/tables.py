"""Readers for the Parquet tables of a capture folder.

A capture folder holds one Parquet file (or folder) per table:
``posts``, ``raw_posts``, ``token_lines``, ``lexicon`` and ``modifiers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed post records (nested ``user``, ``entities``, ``retweeted_status``...)."""
    return read_table(spark, base_dir, "posts")


def read_raw_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw payload lines: ``value`` exactly as delivered, ``received_at``."""
    return read_table(spark, base_dir, "raw_posts")


def read_token_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "token_lines")


def read_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon")


def read_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "modifiers")


def register_views(posts: DataFrame) -> dict[str, DataFrame]:
    """Names the post tables so Spark SQL can query them.

    ``posts`` (every row), ``authors`` (latest profile per account),
    ``entities`` (one row per post with its entity arrays) and ``reposted``
    (the embedded original of every post, NULL for non-reposts).  The view is
    called ``authors`` rather than ``user``, which Spark SQL reads as the
    session user when no such column exists.
    """
    from pyspark.sql import functions as F

    from feedscope.operators.accounts import latest_profiles
    from feedscope.operators.reposts import reposted_records
    views = {
        "posts": posts,
        "authors": latest_profiles(posts),
        "entities": posts.select(F.col("id").alias("post_id"), "entities.*"),
        "reposted": reposted_records(posts),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views

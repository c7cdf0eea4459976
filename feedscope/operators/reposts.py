"""Reposts: the embedded originals, influence totals and how originals spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.common import top_k
from feedscope.functions.time import event_time

RS = "retweeted_status"


def reposted_records(posts: DataFrame) -> DataFrame:
    """The embedded original of every row, flattened; all NULL but ``post_id`` for non-reposts."""
    return posts.select(
        F.col("id").alias("post_id"), F.col(f"{RS}.id").alias("original_id"),
        F.col(f"{RS}.retweet_count").alias("retweet_count"), F.col(f"{RS}.user.id").alias("user_id"),
        F.col(f"{RS}.user.screen_name").alias("screen_name"), F.col(f"{RS}.user.name").alias("name"),
        F.col(f"{RS}.user.geo_enabled").alias("geo_enabled"),
        F.col(f"{RS}.user.profile_use_background_image").alias("profile_use_background_image"))


def top_influencers(posts: DataFrame, k: int = 20) -> DataFrame:
    """Original authors by the summed running repost total of every captured repost.

    An original reposted many times is added once per captured repost (the
    report's established definition); see ``top_influencers_by_original`` for the count
    that takes each original once.
    """
    sn = F.col(f"{RS}.user.screen_name")
    totals = (posts.where(sn.isNotNull()).groupBy(sn.alias("screen_name"))
              .agg(F.sum(f"{RS}.retweet_count").cast("bigint").alias("repost_total")))
    return top_k(totals, k, [F.desc_nulls_last("repost_total"), F.asc("screen_name")])


def top_influencers_by_original(posts: DataFrame, k: int = 20) -> DataFrame:
    """Original authors by the sum over their originals of each one's highest running total."""
    sn = F.col(f"{RS}.user.screen_name")
    per_original = (posts.where(F.col(f"{RS}.id").isNotNull() & sn.isNotNull())
                    .groupBy(F.col(f"{RS}.id").alias("oid"), sn.alias("screen_name"))
                    .agg(F.max(f"{RS}.retweet_count").alias("m")))
    totals = per_original.groupBy("screen_name").agg(F.sum("m").cast("bigint").alias("repost_total"))
    return top_k(totals, k, [F.desc_nulls_last("repost_total"), F.asc("screen_name")])


def top_reposted_texts(posts: DataFrame, lang: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` most repeated repost texts in one language, compared byte for byte."""
    rows = posts.where(F.col("text").isNotNull() & F.col(f"{RS}.id").isNotNull()
                       & (F.col("lang") == F.lit(lang)))
    counts = rows.groupBy("text").agg(F.count("*").alias("n"))
    return top_k(counts, k, [F.desc("n"), F.asc("text")])


def original_spread(posts: DataFrame) -> DataFrame:
    """Per reposted original: author, reposts, distinct reposters, first/last time, peak total."""
    rows = posts.where(F.col(f"{RS}.id").isNotNull()).select(
        F.col(f"{RS}.id").alias("original_id"), F.col(f"{RS}.user.id").alias("author"),
        F.col("user.id").alias("reposter"), event_time("created_at").alias("ts"),
        F.col(f"{RS}.retweet_count").alias("rc"))
    return rows.groupBy("original_id").agg(
        F.max("author").alias("author_id"), F.count("*").alias("reposts"),
        F.count_distinct("reposter").alias("reposters"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.max("rc").alias("max_retweet_count"))


def verified_repost_reach(posts: DataFrame) -> DataFrame:
    """Reposts, distinct originals and distinct reposters by the original author's verified flag."""
    v = F.col(f"{RS}.user.verified")
    rows = posts.where(v.isNotNull()).select(v.alias("verified"), F.col(f"{RS}.id").alias("oid"),
                                             F.col("user.id").alias("reposter"))
    return rows.groupBy("verified").agg(F.count("*").alias("reposts"),
                                        F.count_distinct("oid").alias("originals"),
                                        F.count_distinct("reposter").alias("reposters"))


def reposts_per_original_hour(posts: DataFrame) -> DataFrame:
    """Reposts of each original per UTC hour of post time: how fast originals spread.

    One row per (original, hour) with reposts: ``original_id``, ``hour_start``
    (the hour's start), ``reposts`` (rows) and ``reposters`` (distinct non-null
    reposting accounts).  Undated reposts are left out.
    """
    ts = event_time("created_at")
    rows = (posts.where(F.col(f"{RS}.id").isNotNull())
            .select(F.col(f"{RS}.id").alias("original_id"),
                    F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600).alias("hour_start"),
                    F.col("user.id").alias("reposter"))
            .where(F.col("hour_start").isNotNull()))
    return rows.groupBy("original_id", "hour_start").agg(
        F.count("*").alias("reposts"), F.count_distinct("reposter").alias("reposters"))

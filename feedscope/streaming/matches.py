"""Reposts in the live feed, matched to their originals when both were captured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.streaming.aggregates import DELAY
from feedscope.streaming.feed import dated_posts

#: All that matching needs of a post.
FIELDS = "id bigint, created_at string, retweeted_status struct<id: bigint>"


def repost_matches(lines: DataFrame, originals: DataFrame, days: int = 7, delay: str = DELAY) -> DataFrame:
    """Joins a stream of lines with itself: each repost with its original, posted up to ``days`` before.

    ``lines`` and ``originals`` are two readings of the same feed.  Either post may
    arrive first.  The watermark lets Spark forget deliveries after a day, reposts as soon as
    no original can arrive any more, and originals once they are too old to match.
    """
    once = lambda feed: (dated_posts(feed, delay, FIELDS).select("id", "created_ts", F.col("retweeted_status.id").alias("copied_id"))
                         .dropDuplicatesWithinWatermark(["id"]))
    posted = once(originals).select(F.col("id").alias("original_id"), F.col("created_ts").alias("original_ts"))
    reposts = once(lines).where("copied_id IS NOT NULL").select(
        F.col("id").alias("repost_id"), "copied_id", F.col("created_ts").alias("repost_ts"))
    in_time = F.expr(f"repost_ts BETWEEN original_ts AND original_ts + INTERVAL {days} DAYS")
    return reposts.join(posted, (F.col("copied_id") == F.col("original_id")) & in_time).select(
        "repost_id", "original_id", "original_ts", "repost_ts",
        (F.unix_seconds("repost_ts") - F.unix_seconds("original_ts")).alias("delay_seconds"))

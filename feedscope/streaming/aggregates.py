"""Stateful aggregations over the live feed.

Windows and sessions run in append mode: each is emitted once, when the
watermark (24 hours behind the latest event time) has passed it, and its state
is dropped.  What is still open can be read from the stream's state at any
time; the ``open_`` functions give it the columns of the emitted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.sources.raw import classify
from feedscope.streaming.feed import dated_posts, good_posts

DELAY = "24 hours"


def windowed(df: DataFrame, *columns: str) -> DataFrame:
    """The window ``w`` of each row as ``window_start`` and ``window_end``, then ``columns``."""
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *columns)


def open_windows(state: DataFrame, *columns: str) -> DataFrame:
    """Windows not yet emitted, from the state of a stream counting ``columns`` per window."""
    return windowed(state.select("key.*", "value.*").toDF("w", *columns), *columns)


def hashtag_windows(lines: DataFrame, size: str = "1 hour", delay: str = DELAY) -> DataFrame:
    """Occurrences of each lower-cased hashtag per aligned window of event time."""
    tags = (dated_posts(lines, delay)
            .select("created_ts", F.explode("entities.hashtags").alias("h"))
            .select("created_ts", F.lower(F.col("h.text")).alias("hashtag"))
            .where(F.col("hashtag").isNotNull()))
    counts = tags.groupBy(F.window("created_ts", size).alias("w"), "hashtag").agg(F.count("*").alias("n"))
    return windowed(counts, "hashtag", "n")


def mention_windows(lines: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                    delay: str = DELAY) -> DataFrame:
    """Mentions per exact display name in sliding windows of event time."""
    names = (dated_posts(lines, delay)
             .select("created_ts", F.explode("entities.user_mentions.name").alias("name"))
             .where(F.col("name").isNotNull()))
    counts = names.groupBy(F.window("created_ts", size, slide).alias("w"), "name").agg(F.count("*").alias("n"))
    return windowed(counts, "name", "n")


def language_counts(lines: DataFrame) -> DataFrame:
    """Running count of good posts per language."""
    return good_posts(lines).where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("n"))


def reject_counts(lines: DataFrame, size: str = "1 hour", delay: str = DELAY) -> DataFrame:
    """Good and rejected lines per aligned window of arrival time."""
    c = classify(lines).select("received_at", "good").withWatermark("received_at", delay)
    # The state names its columns by aggregate function, so the two counts use different ones.
    counts = (c.groupBy(F.window("received_at", size).alias("w"))
              .agg(F.count_if("good").alias("good"), F.sum((~F.col("good")).cast("long")).alias("rejected")))
    return windowed(counts, "good", "rejected")


def author_sessions(lines: DataFrame, gap_minutes: int = 30, delay: str = DELAY) -> DataFrame:
    """Posting sessions: runs of an account's posts, each less than the gap after the latest so far.

    Spark also joins posts exactly one gap apart, so its windows are a microsecond shorter.
    """
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    posts = (dated_posts(lines, delay).where(F.col("user.id").isNotNull())
             .select("created_ts", F.col("user.id").alias("user_id")))
    return _sessions(posts.groupBy("user_id", F.session_window("created_ts", gap).alias("w")).agg(F.count("*").alias("posts")))


def open_sessions(state: DataFrame) -> DataFrame:
    """Sessions not yet emitted, from the state of an ``author_sessions`` stream."""
    return _sessions(state.select("value.*").toDF("user_id", "w", "posts"))


def _sessions(df: DataFrame) -> DataFrame:
    end = F.col("w.end") + F.expr("interval 1 microsecond")
    return df.select("user_id", F.col("w.start").alias("session_start"), end.alias("session_end"), "posts")

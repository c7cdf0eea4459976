"""Streaming jobs run to completion over a capture folder's ``raw_posts`` lines.

Each job streams the lines (``availableNow`` trigger: everything present, in
micro-batches, then stop), writes its sinks and checkpoint below a fresh
folder of the session's shared checkpoint folder, and returns the drained
result read back from its sink.  Running a job's stream again on the same
checkpoint processes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.session import fresh_work_dir
from feedscope.streaming import aggregates, matches
from feedscope.streaming.capture import capture_batch
from feedscope.streaming.feed import dated_posts, read_feed
from feedscope.streaming.sinks import drain, first_delivery_sink


@dataclass
class FeedSource:
    """Where the feed's files land: a folder, an optional file-name glob, the file format."""
    folder: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    fmt: str = "parquet"

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_feed(spark, self.folder, self.file_glob, self.max_files_per_trigger, self.fmt)


def capture_source(base_dir: str) -> FeedSource:
    """The ``raw_posts`` table of a capture folder, read as a feed.

    The pattern matches the table by name, so it may be one file or a folder of part files.
    """
    return FeedSource(f"{base_dir}/raw_posts.parque[t]")


def read_state(spark: SparkSession, work: str) -> DataFrame:
    """What a stream's aggregation holds after its last finished batch: ``key`` and ``value``."""
    return spark.read.format("statestore").load(f"{work}/checkpoint")


def finished_and_open(spark: SparkSession, stream: DataFrame, work: str,
                      still_open: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drains a stream that emits each window once it is final; adds the windows still open.

    ``out`` below ``work`` holds the final windows only, for readers that follow the stream.
    """
    drain(stream.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    final = spark.read.schema(stream.schema).parquet(f"{work}/out")
    return final.unionByName(still_open(read_state(spark, work)))


def hashtag_windows(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Drains the hashtag-window stream; returns the count per window and hashtag."""
    return finished_and_open(spark, aggregates.hashtag_windows(source.lines(spark)), work,
                             lambda state: aggregates.open_windows(state, "hashtag", "n"))


def mention_windows(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Drains the mention-window stream; returns the count per window and name."""
    return finished_and_open(spark, aggregates.mention_windows(source.lines(spark)), work,
                             lambda state: aggregates.open_windows(state, "name", "n"))


def language_counts(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Drains the language-count stream; returns the total per language from its state."""
    drain(aggregates.language_counts(source.lines(spark)).writeStream.outputMode("update").format("noop"), f"{work}/checkpoint")
    return read_state(spark, work).select("key.*", "value.*").toDF("lang", "n")


def reject_counts(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Drains the feed-health stream; returns good and rejected lines per arrival hour."""
    counts = finished_and_open(spark, aggregates.reject_counts(source.lines(spark)), work,
                               lambda state: aggregates.open_windows(state, "good", "rejected"))
    return counts.drop("window_end")


def author_sessions(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Drains the session stream; returns the finished and the open sessions.

    Each task merges its posts into sessions before the shuffle, so a busy account sends few rows.
    """
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return finished_and_open(spark, aggregates.author_sessions(source.lines(spark)), work, aggregates.open_sessions)


def post_dedup(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Lands the first delivery of each dated post; returns all that have landed."""
    posts = dated_posts(source.lines(spark)).select("id", "created_ts", F.col("user.id").alias("user_id"))
    drain(posts.writeStream.foreachBatch(first_delivery_sink(f"{work}/out")), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("id", "created_ts", "user_id")


def repost_matches(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Appends each repost whose original was captured to a table; returns the table."""
    stream = matches.repost_matches(source.lines(spark), source.lines(spark))
    drain(stream.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def capture_archive(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Runs the capture fan-out and returns the kept posts: id, line, arrival time, text."""
    drain(source.lines(spark).writeStream.foreachBatch(capture_batch(f"{work}/sinks")), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sinks/posts").select("id", "value", "received_at", "text")


# Entry points of (spark, base_dir) for a capture folder's raw_posts table.

def stream_hashtag_windows(spark, base_dir):
    """Hourly hashtag counts by post time over the feed, tolerating a day of lateness."""
    return hashtag_windows(spark, capture_source(base_dir), fresh_work_dir(spark, "stream_hashtag_windows"))


def stream_mention_windows(spark, base_dir):
    """Mentions per display name in one-hour windows sliding every 15 minutes."""
    return mention_windows(spark, capture_source(base_dir), fresh_work_dir(spark, "stream_mention_windows"))


def stream_language_counts(spark, base_dir):
    """Running good-post counts per language, kept in checkpointed state."""
    return language_counts(spark, capture_source(base_dir), fresh_work_dir(spark, "stream_language_counts"))


def stream_reject_counts(spark, base_dir):
    """Good and rejected feed lines per hour of arrival."""
    return reject_counts(spark, capture_source(base_dir), fresh_work_dir(spark, "stream_reject_counts"))


def stream_author_sessions(spark, base_dir):
    """Posting sessions per account, split by 30 minutes of inactivity."""
    return author_sessions(spark, capture_source(base_dir), fresh_work_dir(spark, "stream_author_sessions"))


def stream_post_dedup(spark, base_dir):
    """One record per post id over the feed, appended to a Parquet sink."""
    return post_dedup(spark, capture_source(base_dir), fresh_work_dir(spark, "stream_post_dedup"))


def stream_repost_matches(spark, base_dir):
    """Reposts matched to their originals, with how long they took."""
    return repost_matches(spark, capture_source(base_dir), fresh_work_dir(spark, "stream_repost_matches"))


def capture_stream_archive(spark, base_dir):
    """Archive every line, keep tracked posts, quarantine rejects; returns the kept posts."""
    return capture_archive(spark, capture_source(base_dir), fresh_work_dir(spark, "capture_stream_archive"))

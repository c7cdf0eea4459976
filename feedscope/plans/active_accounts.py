"""How many accounts were active in any range of days, from stored daily summaries.

Distinct accounts cannot be added up, as one account is active on many days.  Each
day's accounts are therefore kept as a sketch of a few kilobytes, and sketches can be
merged.  A batch of posts adds a sketch to each day it touches; readers merge them, and
never read the posts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import event_time, utc_date
from feedscope.sources.parts import PartTable

SKETCHES = "day date, accounts binary"
#: Sketches have 2 to the power of this many cells: a standard error of about 0.7%.
PRECISION = 14


def create_summaries(spark: SparkSession, path: str) -> PartTable:
    return PartTable.create(spark, path, SKETCHES)


def add_batches(summaries: PartTable, posts: DataFrame, batch: Column) -> list[str]:
    """Adds posts to the summaries of their days; ``batch`` names the batch of each.

    Batches already added are skipped.  Returns the names of those added.
    """
    named = posts.withColumn("part", F.coalesce(batch.cast("string"), F.lit("unnamed")))
    new = sorted({r["part"] for r in named.select("part").distinct().collect()} - set(summaries.current()))  # one row for each batch
    if new:
        rows = (named.where(F.col("part").isin(new)).select("part", utc_date(event_time("created_at")).alias("day"), F.col("user.id").alias("account"))
                .where("day IS NOT NULL AND account IS NOT NULL"))
        summaries.write(rows.groupBy("part", "day").agg(F.hll_sketch_agg("account", F.lit(PRECISION)).alias("accounts")), new)
    return new


def daily_summaries(summaries: PartTable) -> DataFrame:
    """``day, accounts``: one sketch for each day with posts."""
    return summaries.read().groupBy("day").agg(F.hll_union_agg("accounts").alias("accounts"))


def accounts_between(summaries: PartTable, first: dt.date, last: dt.date) -> int:
    """An estimate of the distinct accounts that posted from ``first`` to ``last``, both included."""
    days = summaries.read().where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("accounts"))).first()[0] or 0


def active_accounts(summaries: PartTable, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """``day, days, accounts_estimate``: accounts active in the ``days`` up to each day with posts."""
    days = daily_summaries(summaries)

    def ends(length: int) -> Column:
        """The last days of all windows of that length that hold a day."""
        return F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda ahead: F.struct(F.date_add("day", ahead).alias("day"), F.lit(length).alias("days")))

    merged = (days.select("accounts", F.explode(F.flatten(F.array(*map(ends, windows)))).alias("end")).groupBy("end.day", "end.days")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts_estimate")))
    return merged.join(days.select("day"), "day", "left_semi").select("day", "days", "accounts_estimate")


def summarise_by_day(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Adds a capture to new summaries as one batch for each UTC day; returns the active accounts."""
    summaries = create_summaries(spark, path)
    add_batches(summaries, posts, utc_date(event_time("created_at")))
    return active_accounts(summaries)

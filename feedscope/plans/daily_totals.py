"""Daily totals of hashtags, mentions, languages and countries, kept current as the feed arrives.

Reports that rescan the whole capture get slower every day.  Here each batch of
lines is counted once and adds its own small part to the stored totals; readers add
up the parts.  A late post raises the totals of its own day.  A batch delivered again
is known by its name and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.common import top_k
from feedscope.functions.time import event_time, utc_date
from feedscope.sources.parts import PartTable
from feedscope.sources.raw import good_posts

TOTALS = "day date, kind string, item string, n long"


def create_totals(spark: SparkSession, path: str) -> PartTable:
    return PartTable.create(spark, path, TOTALS)


def open_totals(spark: SparkSession, path: str) -> PartTable:
    return PartTable(spark, path, TOTALS)


def count_items(posts: DataFrame, *keys: str) -> DataFrame:
    """``day, kind, item, n`` (after ``keys``): how often each item occurs in the posts of each UTC day.

    Repeats within a post count.  Hashtags ignore case; null items are left out.
    Posts without a readable time have a null day.
    """
    def items(kind: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("item")))

    found = F.concat(items("hashtag", F.transform("entities.hashtags", lambda h: F.lower(h["text"]))),
                     items("mention", F.col("entities.user_mentions.name")),
                     items("language", F.array("lang")), items("country", F.array("place.country")))
    return (posts.select(*keys, utc_date(event_time("created_at")).alias("day"), F.explode(found).alias("i"))
            .select(*keys, "day", "i.kind", "i.item").where(F.col("item").isNotNull())
            .groupBy(*keys, "day", "kind", "item").agg(F.count("*").alias("n")))


def add_batches(totals: PartTable, lines: DataFrame, batch: Column) -> list[str]:
    """Adds raw feed lines to the totals; ``batch`` names the batch each line came with.

    Batches already in the totals are skipped.  Returns the names of those added.
    All new ones are counted by one job.
    """
    named = lines.withColumn("part", F.coalesce(batch.cast("string"), F.lit("unnamed")))
    delivered = {r["part"] for r in named.select("part").distinct().collect()}  # one row for each batch
    new = sorted(delivered - set(totals.current()))
    if new:
        posts = good_posts(named.where(F.col("part").isin(new)), "part")
        totals.write(count_items(posts, "part"), new)
    return new


def current_totals(totals: PartTable) -> DataFrame:
    """``day, kind, item, n`` over all batches."""
    return totals.read().groupBy("day", "kind", "item").agg(F.sum("n").alias("n"))


def top_items(totals: PartTable, kind: str, k: int, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The ``k`` most frequent items of a kind, over all time or a range of days; ties in the order of items."""
    rows = totals.read().where(F.col("kind") == kind)
    rows = rows if first is None else rows.where(F.col("day") >= F.lit(first))
    rows = rows if last is None else rows.where(F.col("day") <= F.lit(last))
    return top_k(rows.groupBy("item").agg(F.sum("n").alias("n")), k, [F.desc("n"), F.col("item")])


def compact(totals: PartTable) -> None:
    """Merges the parts of all batches, for when reading many small ones becomes slow.

    The merged rows stand under the first batch's name.  All batches stay known.
    """
    parts = sorted(totals.current())
    if parts:
        totals.write(current_totals(totals).withColumn("part", F.lit(parts[0])), parts)


def refresh_by_day(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Adds a capture to new totals as one batch for each UTC day of arrival; returns the totals."""
    totals = create_totals(spark, path)
    add_batches(totals, lines, utc_date("received_at"))
    return current_totals(totals)

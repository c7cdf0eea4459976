"""Hashtag analyses.

A hashtag key is the element's text lower-cased with Spark's ``lower`` (the
Unicode default full case mapping); nothing else is trimmed or folded.  Every
occurrence counts, repeats inside one post included.  Counting is a grouped
``count`` whose partial aggregate runs before the shuffle, so a tag used by a
third of all posts costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.common import rank_within, top_k
from feedscope.functions.time import event_time, utc_date


def hashtag_occurrences(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag element, lower-cased, with the requested post columns."""
    return posts.select(*keep, F.explode("entities.hashtags").alias("h")).select(
        *keep, F.lower(F.col("h.text")).alias("hashtag"))


def trending_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags ignoring case; null texts form one null key."""
    counts = hashtag_occurrences(posts).groupBy("hashtag").agg(F.count("*").alias("n"))
    return top_k(counts, k, [F.desc("n"), F.asc_nulls_last("hashtag")])


def extract_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence with its post id, case and script kept."""
    return (posts.select(F.col("id").alias("post_id"), F.explode("entities.hashtags").alias("h"))
            .where(F.col("h.text").isNotNull())
            .select("post_id", F.col("h.text").alias("token")))


def _dated_tags(posts: DataFrame, *keep: str) -> DataFrame:
    dated = posts.select(*keep, utc_date(event_time("created_at")).alias("day"), "entities")
    return (hashtag_occurrences(dated.where(F.col("day").isNotNull()), "day", *keep)
            .where(F.col("hashtag").isNotNull()))


def daily_trending_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each UTC day."""
    counts = _dated_tags(posts).groupBy("day", "hashtag").agg(F.count("*").alias("n"))
    return rank_within(counts, ["day"], [F.desc("n"), F.asc("hashtag")], k).select(
        "day", "hashtag", "n", F.col("rank").cast("int"))


def hashtag_day_growth(posts: DataFrame) -> DataFrame:
    """Daily use of each hashtag with the previous calendar day's use and the change."""
    counts = _dated_tags(posts).groupBy("hashtag", "day").agg(F.count("*").alias("n"))
    w = Window.partitionBy("hashtag").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_n = F.lag("n").over(w)
    out = counts.select(
        "hashtag", "day", "n",
        F.when(prev_day == F.date_sub("day", 1), prev_n).otherwise(F.lit(0)).cast("bigint").alias("prev_n"))
    return out.withColumn("delta", F.col("n") - F.col("prev_n"))


def hashtag_first_seen(posts: DataFrame) -> DataFrame:
    """First time and first post of each hashtag, and its total occurrences (dated rows only)."""
    dated = posts.select("id", event_time("created_at").alias("ts"), "entities").where(
        F.col("ts").isNotNull())
    occ = hashtag_occurrences(dated, "id", "ts").where(F.col("hashtag").isNotNull())
    first = F.min(F.struct("ts", "id"))
    return (occ.groupBy("hashtag")
            .agg(first.alias("f"), F.count("*").alias("n"))
            .select("hashtag", F.col("f.ts").alias("first_ts"), F.col("f.id").alias("first_post_id"), "n"))


def top_hashtags_per_country(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags within each place country (exact country string)."""
    located = posts.where(F.col("place.country").isNotNull()).select(
        F.col("place.country").alias("country"), "entities")
    occ = hashtag_occurrences(located, "country").where(F.col("hashtag").isNotNull())
    counts = occ.groupBy("country", "hashtag").agg(F.count("*").alias("n"))
    return rank_within(counts, ["country"], [F.desc("n"), F.asc("hashtag")], k).select(
        "country", "hashtag", "n", F.col("rank").cast("int"))


def top_hashtags_per_language(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags within each post language."""
    occ = (hashtag_occurrences(posts.where(F.col("lang").isNotNull()), "lang")
           .where(F.col("hashtag").isNotNull()))
    counts = occ.groupBy("lang", "hashtag").agg(F.count("*").alias("n"))
    return rank_within(counts, ["lang"], [F.desc("n"), F.asc("hashtag")], k).select(
        "lang", "hashtag", "n", F.col("rank").cast("int"))


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Rows containing each unordered pair of distinct hashtags.

    Identical tag sets are counted first (a partial aggregate before the
    shuffle), so the pairs of a set that thousands of rows share are emitted
    once with a weight.  Pairs come from one post's own tags, whose number is
    bounded by the post's length.
    """
    tags = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col("entities.hashtags"), lambda h: F.lower(h["text"])),
        lambda t: t.isNotNull())))
    sets = (posts.select(tags.alias("tags")).where(F.size("tags") >= 2)
            .groupBy("tags").agg(F.count("*").alias("w")))
    idx = F.sequence(F.lit(0), F.size("tags") - 1)
    pairs = sets.select("w", F.explode(F.flatten(F.transform(
        idx, lambda i: F.transform(
            F.slice("tags", i + 2, F.size("tags")),
            lambda b: F.struct(F.get(F.col("tags"), i).alias("tag_a"), b.alias("tag_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.sum("w").cast("bigint").alias("n")))


def approx_top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """Heavy-hitter hashtags with their counts.

    The counts are exact: a grouped count keeps one partial row per distinct tag
    per task and spills when that does not fit, so memory stays bounded, and
    exact counts satisfy any error bound an estimate would.
    """
    counts = (hashtag_occurrences(posts).where(F.col("hashtag").isNotNull())
              .groupBy("hashtag").agg(F.count("*").alias("n_est")))
    return top_k(counts, k, [F.desc("n_est"), F.asc("hashtag")])

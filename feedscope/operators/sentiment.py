"""Sentiment analyses built on the lexicon scorer in ``feedscope.functions.sentiment``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.sentiment import label_counts, post_scores
from feedscope.functions.time import event_time, utc_date
from feedscope.operators.content import KEYWORDS

LABELS = ["negative", "positive", "neutral"]


def mentions_covid(text: Column) -> Column:
    """Upper-cased text contains COVID or CORONAVIRUS."""
    up = F.upper(text)
    return up.contains("COVID") | up.contains("CORONAVIRUS")


def post_polarity(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Hits, score, polarity and label for every post."""
    return post_scores(posts.select("id", "text"), lexicon, modifiers)


def sentiment_shares(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Share of each label among posts mentioning covid or coronavirus; always three rows."""
    sel = posts.where(F.coalesce(mentions_covid(F.col("text")), F.lit(False))).select("id", "text")
    counts = label_counts(sel, lexicon, modifiers)
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("n")) for s in LABELS]))
    return counts.select("posts", rows.alias("r")).select(
        "r.sentiment", "r.n", F.when(F.col("posts") > 0, F.col("r.n") * 100.0 / F.col("posts")).alias("pct"))


def sentiment_by_language(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Negative, neutral and positive rows per post language."""
    sel = posts.where(F.col("lang").isNotNull()).select("id", "lang", "text")
    return label_counts(sel, lexicon, modifiers, group=["lang"])


def sentiment_per_day(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Daily label counts among dated posts mentioning covid or coronavirus."""
    sel = (posts.select("id", utc_date(event_time("created_at")).alias("day"), "text")
           .where(F.col("day").isNotNull() & F.coalesce(mentions_covid(F.col("text")), F.lit(False))))
    return label_counts(sel, lexicon, modifiers, group=["day"])


def keyword_sentiment_shares(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                             keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """For each keyword and label: matching rows with that label and their share; 15 rows always.

    The keyword tests are functions of the text, so they ride along as part of
    the row key and every row is scored once for all keywords.
    """
    flags = [F.coalesce(F.col("text").contains(k), F.lit(False)).alias(f"k{i}") for i, k in enumerate(keywords)]
    sel = posts.select("id", "text", *flags)
    per_flags = label_counts(sel, lexicon, modifiers, group=[f"k{i}" for i in range(len(keywords))])
    aggs = []
    for i in range(len(keywords)):
        on = F.col(f"k{i}")
        aggs.append(F.sum(F.when(on, F.col("posts")).otherwise(F.lit(0))).alias(f"t{i}"))
        for s in LABELS:
            aggs.append(F.sum(F.when(on, F.col(s)).otherwise(F.lit(0))).alias(f"c{i}_{s}"))
    counts = per_flags.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.lit(s).alias("sentiment"),
                 F.coalesce(F.col(f"c{i}_{s}"), F.lit(0)).cast("bigint").alias("n"),
                 F.when(F.col(f"t{i}") > 0, F.col(f"c{i}_{s}") * 100.0 / F.col(f"t{i}")).alias("pct"))
        for i, k in enumerate(keywords) for s in LABELS]))
    return counts.select(rows.alias("r")).select("r.*")


def hashtag_sentiment(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Negative, neutral and positive posts per lower-cased hashtag.

    A post counts once for each distinct hashtag it carries; its label comes
    from its whole text.  Posts are scored and counted by their set of hashtags
    before the sets are taken apart, so no text is scored twice.
    """
    tags = F.array_sort(F.array_distinct(F.filter(F.transform(F.col("entities.hashtags"), lambda h: F.lower(h["text"])),
                                                  lambda t: t.isNotNull())))
    rows = posts.where(F.size("entities.hashtags") > 0).select("id", "text", tags.alias("tags"))
    counts = label_counts(rows, lexicon, modifiers, group=["tags"])
    return counts.withColumn("hashtag", F.explode("tags")).groupBy("hashtag").agg(
        *[F.sum(c).alias(c) for c in ("posts", "negative", "neutral", "positive")])

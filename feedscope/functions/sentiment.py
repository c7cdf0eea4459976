"""Lexicon polarity scoring as a join of tokens against the lexicon.

Scoring rule: drop non-ASCII characters, lower-case, and take the tokens
matching ``[a-z]+('[a-z]+)?``.  Each token found in the lexicon is a hit worth
``weight * a * b``: ``a`` is 3 right after an intensifier, else 2; ``b`` is -1
when either of the two preceding tokens is a negator, else 2.  ``polarity`` is
``score / (400 * hits)`` clamped to [-1, 1], and the label is the sign of the
integer score, so it is exact on any engine and partitioning.

Plan: every row's tokens are exploded next to their two predecessors, with one
marker row that stands for the row itself, and joined with the lexicon and the
modifiers; the cost per token does not depend on the lexicon's size.  One
grouped sum per row key ``(id, xxhash64(text), carried columns)`` then gives
hits, score and, from the markers, the rows that repeat the key (re-delivered
posts).  So one scan and one shuffle score and count all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import ascii_only

WORD_TOKEN = r"[a-z]+(?:'[a-z]+)?"

KEY = ["_pid", "_th"]


def word_tokens(text: Column) -> Column:
    """Scoring tokens of ``text``; an empty array for NULL text."""
    toks = F.regexp_extract_all(F.lower(ascii_only(text)), F.lit(WORD_TOKEN), 0)
    return F.coalesce(toks, F.array().cast("array<string>"))


def label(score: Column) -> Column:
    return (F.when(score < 0, F.lit("negative")).when(score > 0, F.lit("positive"))
            .otherwise(F.lit("neutral")))


def keyed(rows: DataFrame, text: str = "text", id_col: str = "id") -> DataFrame:
    """Adds the row key columns ``_pid`` and ``_th`` (post id and a 64-bit hash of the text)."""
    return rows.withColumn("_pid", F.col(id_col)).withColumn("_th", F.xxhash64(F.col(text)))


def key_scores(rows: DataFrame, lexicon: DataFrame, modifiers: DataFrame, carry: Sequence[str] = (),
               text: str = "text") -> DataFrame:
    """Per key: ``hits`` and ``score`` of one row, and ``m``, its rows.

    ``rows`` must already be ``keyed``; ``carry`` columns (functions of the row,
    such as language or day) become part of the key.
    """
    key = KEY + list(carry)
    t = F.col("_t")
    n = F.size(t)
    none = F.lit(None).cast("string")
    tokens = rows.select(*key, word_tokens(F.col(text)).alias("_t"))
    # The first element, without a token, is the marker.
    before = lambda k: F.slice(F.concat(F.array(*[none] * (k + 1)), t), 1, n + 1)
    spread = tokens.select(*key, F.explode(F.arrays_zip(
        before(0).alias("tok"), before(1).alias("p1"), before(2).alias("p2"))).alias("z"))
    lex = lexicon.select(F.col("word").alias("tok"), F.col("weight").cast("bigint").alias("w"))
    r1 = modifiers.select(F.col("word").alias("p1"), F.col("role").alias("r1"))
    r2 = modifiers.select(F.col("word").alias("p2"), F.col("role").alias("r2"))
    scored = (spread.select(*key, "z.tok", "z.p1", "z.p2").join(lex, "tok", "left")
              .where(F.col("w").isNotNull() | F.col("tok").isNull())
              .join(r1, "p1", "left").join(r2, "p2", "left")
              .select(*key, "tok", (F.col("w")
                                    * F.when(F.col("r1") == "intensifier", F.lit(3)).otherwise(F.lit(2))
                                    * F.when((F.col("r1") == "negator") | (F.col("r2") == "negator"), F.lit(-1))
                                    .otherwise(F.lit(2))).alias("s")))
    per_key = scored.groupBy(*key).agg(F.count_if(F.col("tok").isNull()).alias("m"), F.count("tok").alias("_hits"),
                                       F.coalesce(F.sum("s"), F.lit(0)).alias("_sum"))
    return per_key.select(*key, (F.col("_hits") / F.col("m")).cast("bigint").alias("hits"), "m",
                          (F.col("_sum") / F.col("m")).cast("bigint").alias("score"))


def polarity(hits: Column, score: Column) -> Column:
    return F.when(hits == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score / (F.lit(400.0) * hits))))


def with_polarity(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                  text: str = "text", id_col: str = "id") -> DataFrame:
    """Adds ``hits``, ``score``, ``polarity`` and ``sentiment`` to every row, all columns kept."""
    rows = keyed(posts, text, id_col)
    scores = key_scores(rows, lexicon, modifiers, text=text).drop("m")
    same = [rows[k].eqNullSafe(scores[k]) for k in KEY]
    return (rows.join(scores, same).drop(*KEY)
            .withColumns({"polarity": polarity(F.col("hits"), F.col("score")), "sentiment": label(F.col("score"))}))


def post_scores(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``id, hits, score, polarity, sentiment`` of every row, without a join back to the posts."""
    scores = key_scores(keyed(posts), lexicon, modifiers)
    return (scores.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "m")))
            .select(F.col("_pid").alias("id"), "hits", "score", polarity(F.col("hits"), F.col("score")).alias("polarity"),
                    label(F.col("score")).alias("sentiment")))


def label_counts(rows: DataFrame, lexicon: DataFrame, modifiers: DataFrame, group: Sequence[str] = (),
                 text: str = "text") -> DataFrame:
    """Rows per label (``posts, negative, neutral, positive``) for each value of ``group``."""
    scores = key_scores(keyed(rows, text), lexicon, modifiers, carry=group, text=text)
    zero = F.lit(0).cast("bigint")
    rows_where = lambda test: F.coalesce(F.sum(F.when(test, F.col("m"))), zero)
    return scores.groupBy(*group).agg(
        F.coalesce(F.sum("m"), zero).alias("posts"), rows_where(F.col("score") < 0).alias("negative"),
        rows_where(F.col("score") == 0).alias("neutral"), rows_where(F.col("score") > 0).alias("positive"))

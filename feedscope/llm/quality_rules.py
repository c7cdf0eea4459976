"""Filters documents by rules that vote, weighed by how reliable they prove to be.

Each rule calls a text good or bad, or abstains.  Expectation-maximisation over
the rules' agreement estimates how often each is right; a text is kept if it is
probably good.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.blocks import saved

WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
#: Very common words of English, French, German and Spanish prose.
COMMON = ("the", "of", "and", "to", "in", "is", "that", "for", "de", "la", "le", "et", "les", "des", "que", "un", "une",
          "der", "die", "und", "das", "den", "von", "zu", "el", "los", "en", "y", "del", "por")
VOTES = ("repetition", "word_length", "symbols", "lines", "capitals", "variety", "prose", "shouting")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)]))))

    def covered(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        repeated = let(placed, lambda s: F.filter(
            s, lambda e, k: (F.get(s, k - 1)["x"] == e["x"]) | F.coalesce(F.get(s, k + 1)["x"] == e["x"], F.lit(False))))
        starts = F.array_sort(F.transform(repeated, lambda e: e["i"]))
        # Each window adds what the one before it has not covered.
        empty = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, empty, lambda a, i: F.struct(
            (i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def measure(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, one row for each document; null texts have no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spaces = "\t\n\x0b\f\r "
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(spaces)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.coalesce(_repeated_words(words), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).alias("n_distinct"),
            F.size(F.filter(words, lambda w: w.isin(*COMMON))).alias("n_common"))

    words = F.array_remove(F.split(text, SPACE), "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), let(words, counts).alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), F.regexp_count(text, F.lit("[!?]")).alias("n_marks"),
    ).select("doc_id", "w.*", "n_symbols", "n_dup_lines", "n_capitals", "n_marks")


def cast_votes(counts: DataFrame) -> DataFrame:
    """Adds each rule's vote: 1 good, -1 bad, 0 abstains.

    Most rules only speak against a text: not being shouted, say, is no sign of
    quality, and a rule that always agrees would drown the others.
    """
    c, words = F.col, F.greatest(F.col("n_words"), F.lit(1))

    def bad(test: Column) -> Column:
        return F.when(test, -1).otherwise(0)

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    length = c("word_chars") / words
    rules = (
        bad(c("n_repeat_words") > 0.2 * words),
        bad((length < 2.5) | (length > 14)),
        bad(c("n_symbols") > 0.1 * words),
        bad(c("n_dup_lines") > 2),
        bad(c("n_capitals") > 0.3 * c("word_chars")),
        bad(c("n_distinct") < 0.15 * words),
        vote((c("n_common") < 0.05 * words) & (words >= 30), c("n_common") >= 0.1 * words),
        bad(c("n_marks") > 0.25 * words))
    return counts.withColumns({f"vote_{name}": rule for name, rule in zip(VOTES, rules)})


def good_chance(right: list[float], prior: float) -> Column:
    """Probability that a text is good, from its votes and each rule's reliability."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, r in zip(VOTES, right):
        odds += F.col(f"vote_{name}") * math.log(r / (1 - r))
    return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame, rounds: int = 12) -> tuple[list[float], float]:
    """How often each rule's votes are right, and the share of good texts.

    Texts with equal votes are counted together first, so a round reads at most
    3^8 rows.  Every estimate counts ten earlier cases at its starting value.
    """
    names = [f"vote_{name}" for name in VOTES]
    patterns = saved(votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    right, prior = [0.8] * len(names), 0.7
    for _ in range(rounds):
        good = good_chance(right, prior)
        agrees = [F.sum(F.col("n") * F.when(F.col(v) == 1, good).when(F.col(v) == -1, 1 - good).otherwise(0.0)) for v in names]
        voted = [F.sum(F.when(F.col(v) != 0, F.col("n")).otherwise(0)) for v in names]
        row = [float(x or 0) for x in patterns.agg(F.sum("n"), F.sum(F.col("n") * good), *agrees, *voted).first()]
        k = len(names)
        right = [min(max((a + 8) / (n + 10), 0.55), 0.99) for a, n in zip(row[2:2 + k], row[2 + k:])]
        prior = min(max((row[1] + 7) / (row[0] + 10), 0.05), 0.95)
    return right, prior


def filter_by_rules(docs: DataFrame) -> DataFrame:
    """Counts, votes, ``good_chance`` and ``kept`` of every document.

    ``base_failed`` marks texts of under ten words, or with over a fifth of
    their words in repeated windows; they are never kept.  A null text has no
    words.  Every row gives one row.
    """
    votes = saved(cast_votes(measure(docs)), "rule-votes")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    good = good_chance(*estimate(votes))
    return votes.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (good > 0.5)).alias("kept"), good.alias("good_chance"), *[f"vote_{name}" for name in VOTES])

"""Text expressions: ASCII cleaning, word tokens, tracked-term matching, link hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms the feed was captured with, as spelt by the capture job; one or two words each.
TRACKED_TERMS = [
    "coronavirus", "chinese virus", "COVID19", "COVID-19", "novel coronavirus", "lockdown",
    "COVIDIDIOTS", "social distance", "pandemic", "WHO", "hygenic", "quarantine", "isolation",
    "sanitizers", "contagious", "virus", "toilet rolles", "community spread", "spread",
    "economy", "recession", "Covid19Out", "gocorona",
]

# A term-matching token is a maximal run of letters, decimal digits, '_' and '-'.
TRACK_TOKEN = r"[\p{L}\p{Nd}_-]+"

# Anything outside U+0000..U+007F.
NON_ASCII = r"[^\x00-\x7F]"


def ascii_only(text: Column) -> Column:
    """``text`` without any non-ASCII character (emoji, accents, other scripts)."""
    return F.regexp_replace(text, NON_ASCII, "")


def track_tokens(text: Column) -> Column:
    """Distinct lower-case tokens of ``text`` used for tracked-term matching."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TRACK_TOKEN), 0))


def with_matched_terms(df: DataFrame, terms: Sequence[str], text: str = "text",
                       out: str = "matched") -> DataFrame:
    """Adds the terms (in the given order and spelling) whose every word is a token of ``text``.

    Null text matches nothing and gives an empty array.  The text's tokens are
    intersected with the terms' words once per row, and every term test looks
    into that array of at most a few words.  The intersection is produced by a
    generator (``inline`` of a one-element array): a filter on the result, such
    as keeping rows with a match, cannot be pushed below a generator, so Spark
    does not copy the tokenising expression into the filter once per term.
    """
    words = sorted({w for t in terms for w in t.lower().split()})
    present = F.array_intersect(F.coalesce(track_tokens(F.col(text)), F.array().cast("array<string>")),
                                F.array(*[F.lit(w) for w in words]))
    matched = F.filter(F.array(*[F.when(_all_present(F.col("_present"), t.lower().split()), F.lit(t))
                                 for t in terms]), lambda m: m.isNotNull())
    staged = df.select("*", F.inline(F.array(F.struct(present.alias("_present")))))
    return staged.withColumn(out, matched).drop("_present")


def _all_present(present: Column, words: list[str]) -> Column:
    cond = F.array_contains(present, words[0])
    for w in words[1:]:
        cond = cond & F.array_contains(present, w)
    return cond


def link_host(url: Column) -> Column:
    """Lower-cased host of a URL: after the first '://' up to '/', '?', '#', ':' or the end.

    NULL when there is no '://' or the host is empty.
    """
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#:]*)", 1))
    return F.when(url.contains("://") & (host != ""), host)

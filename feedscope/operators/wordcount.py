"""Hashtag and URL tokens, and word counts over token lines.

The token file holds one line per post with its hashtags (without '#') and
short URLs separated by single spaces.  Word counting splits lines on the
single space only and drops the empty pieces that doubled, leading or trailing
spaces leave; other white space stays part of the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_tokens(posts: DataFrame) -> DataFrame:
    """Per post: its hashtag texts then its short URLs, nulls dropped, case kept."""
    e = F.col("entities")
    tags = F.coalesce(F.transform(e["hashtags"], lambda h: h["text"]), F.array().cast("array<string>"))
    urls = F.coalesce(F.transform(e["urls"], lambda u: u["url"]), F.array().cast("array<string>"))
    toks = F.filter(F.concat(tags, urls), lambda t: t.isNotNull())
    return posts.select(F.col("id").alias("post_id"), toks.alias("tokens"))


def token_file_lines(posts: DataFrame) -> DataFrame:
    """The token file: one line per post, tokens joined by single spaces."""
    return post_tokens(posts).select(F.array_join("tokens", " ").alias("value"))


def entity_token_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of every distinct hashtag or short-URL token, compared exactly."""
    return (post_tokens(posts).select(F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count("*").alias("n")))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Words of text lines split on single spaces, empty pieces dropped, counted exactly."""
    words = lines.select(F.explode(F.split(F.col(value), " ")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count("*").alias("n"))


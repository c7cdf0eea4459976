"""Keywords, mentions, links, entity flattening and text cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.common import count_matches, top_k
from feedscope.functions.text import TRACKED_TERMS, ascii_only, link_host, with_matched_terms

# Keywords counted by the keyword analyses, matched as case-sensitive substrings.
KEYWORDS = ["covid", "pandemic", "masks", "lockdown", "stayhome"]


def keyword_counts(posts: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Rows whose text contains each keyword (case-sensitive); one row per keyword, zeros kept."""
    return count_matches(posts, F.col("text"), [(k, k) for k in keywords], "keyword")


def longest_post_per_keyword(posts: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """For each keyword, its longest matching post (code points), ties to the smallest id.

    One global aggregate evaluates every keyword in the same scan.
    """
    length = F.char_length("text").cast("bigint")
    best = posts.agg(*[
        F.min(F.when(F.col("text").contains(k), F.struct((-length).alias("neg_len"), F.col("id"))))
        .alias(f"k{i}") for i, k in enumerate(keywords)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}.id").alias("post_id"),
                 (-F.col(f"k{i}.neg_len")).alias("text_length"))
        for i, k in enumerate(keywords)]))
    return best.select(rows.alias("r")).select("r.*").where(F.col("post_id").isNotNull())


def top_mentions(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned display names; accounts sharing a name merge."""
    counts = (posts.select(F.explode("entities.user_mentions.name").alias("name"))
              .groupBy("name").agg(F.count("*").alias("n")))
    return top_k(counts, k, [F.desc("n"), F.asc_nulls_last("name")])


def mention_pairs(posts: DataFrame) -> DataFrame:
    """Mentions from each posting account to each mentioned account id."""
    m = (posts.where(F.col("user.id").isNotNull())
         .select(F.col("user.id").alias("source_id"),
                 F.explode("entities.user_mentions.id").alias("target_id"))
         .where(F.col("target_id").isNotNull()))
    return m.groupBy("source_id", "target_id").agg(F.count("*").alias("n"))


def post_entities(posts: DataFrame) -> DataFrame:
    """Each post's hashtag texts, mention names and short URLs as plain string arrays."""
    e = F.col("entities")
    return posts.select(
        F.col("id").alias("post_id"),
        F.transform(e["hashtags"], lambda x: x["text"]).alias("hashtags"),
        F.transform(e["user_mentions"], lambda x: x["name"]).alias("mention_names"),
        F.transform(e["urls"], lambda x: x["url"]).alias("urls"))


def extract_urls(posts: DataFrame, field: str = "url") -> DataFrame:
    """One row per link occurrence with its post id; ``field`` is ``url`` or ``expanded_url``."""
    if field not in ("url", "expanded_url"):
        raise ValueError(f"unsupported url field {field!r}")
    return (posts.select(F.col("id").alias("post_id"), F.explode("entities.urls").alias("u"))
            .where(F.col(f"u.{field}").isNotNull())
            .select("post_id", F.col(f"u.{field}").alias("token")))


def top_link_domains(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` web hosts that shared links point to most often."""
    hosts = (posts.select(F.explode("entities.urls.expanded_url").alias("u"))
             .select(link_host(F.col("u")).alias("host")).where(F.col("host").isNotNull()))
    return top_k(hosts.groupBy("host").agg(F.count("*").alias("n")), k,
                 [F.desc("n"), F.asc("host")])


def clean_text(posts: DataFrame) -> DataFrame:
    """Every post's text without non-ASCII characters."""
    return posts.select("id", ascii_only(F.col("text")).alias("clean_text"))


def track_filter(posts: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Posts whose text matches any tracked term by whole words, with the matching terms."""
    return with_matched_terms(posts.select("id", "text"), terms).where(F.size("matched") > 0)


def mention_reciprocity(posts: DataFrame) -> DataFrame:
    """Pairs of different accounts that mention each other, with the mentions each way.

    One row per unordered pair (``account_a < account_b``): ``a_to_b`` and
    ``b_to_a`` count mentions (repeats included) from each side.  The directed
    counts are aggregated first, so the join is on unique pairs and no account
    that mentions or is mentioned very often skews it.
    """
    directed = mention_pairs(posts).where(F.col("source_id") != F.col("target_id"))
    forward = directed.where(F.col("source_id") < F.col("target_id")).select(
        F.col("source_id").alias("account_a"), F.col("target_id").alias("account_b"), F.col("n").alias("a_to_b"))
    backward = directed.where(F.col("source_id") > F.col("target_id")).select(
        F.col("target_id").alias("account_a"), F.col("source_id").alias("account_b"), F.col("n").alias("b_to_a"))
    return forward.join(backward, ["account_a", "account_b"])

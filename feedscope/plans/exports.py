"""Exports that must read back unchanged: CSV of posts, the de-duplicated post table,
the token file and word-count pairs, and the seventeen-analysis report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.common import with_share
from feedscope.operators import accounts, activity, content, geo, hashtags, reposts, sentiment, wordcount
from feedscope.sources.files import from_one_line, on_one_line, read_csv, read_lines, write_csv, write_lines, write_parquet

POST_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
])


def export_posts_csv(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Writes id, time, author handle and text as CSV part files; returns the files read back.

    Raises an error if the files do not hold exactly the rows they were made from.
    """
    rows = posts.select("id", "created_at", F.col("user.screen_name").alias("screen_name"), "text")
    write_csv(rows, path)
    written = read_csv(spark, path, POST_CSV_SCHEMA)
    if digest(rows) != digest(written):
        raise ValueError(f"the CSV files in {path} differ from the posts they were written from")
    return written


def digest(rows: DataFrame) -> tuple:
    """The number of rows and a sum of their hashes, whatever their order; NULL and an empty string differ."""
    marked = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return tuple(rows.agg(F.count("*"), F.sum(marked.cast("decimal(38,0)"))).first())


def write_dedup_posts(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Writes the de-duplicated posts as a Parquet table and returns the table."""
    write_parquet(activity.dedup_posts(posts), path)
    return spark.read.parquet(path)


# Text pairs are written as "(word,count)", the layout of a saved word-count job.
_PAIR = r"^\((.*),(\d+)\)$"


def write_count_pairs(counts: DataFrame, key: str, path: str) -> None:
    line = F.concat(F.lit("("), on_one_line(F.col(key)), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    write_lines(counts.select(line.alias("value")), path)


def read_count_pairs(spark: SparkSession, path: str, key: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(from_one_line(F.regexp_extract("value", f"(?s){_PAIR}", 1)).alias(key),
                        F.regexp_extract("value", f"(?s){_PAIR}", 2).cast("bigint").alias("n"))


def hashtag_url_word_count(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Writes the token file and the token counts as text; returns the counts read back.

    The counts come from the token elements themselves, so a token is never cut
    or merged by the file's separator.
    """
    write_lines(wordcount.token_file_lines(posts).select(on_one_line(F.col("value")).alias("value")), f"{out_dir}/tokens")
    write_count_pairs(wordcount.entity_token_counts(posts), "token", f"{out_dir}/counts")
    return read_count_pairs(spark, f"{out_dir}/counts", "token")


def token_file_word_count(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Counts the words of a token file and writes the pairs as text; returns them read back."""
    write_count_pairs(wordcount.word_count(lines), "word", out_dir)
    return read_count_pairs(spark, out_dir, "word")


def count_words_in_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Counts the words of plain text files and writes the pairs as text; returns them read back."""
    return token_file_word_count(spark, read_lines(spark, path), out_dir)


def capture_word_count(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Writes the hashtags and short URLs of posts as text files, then counts the words in those files.

    Counting starts from the files, so any line break in a hashtag ends a word, as
    it would in files that another program wrote.
    """
    write_lines(wordcount.token_file_lines(posts), f"{out_dir}/tokens")
    return count_words_in_files(spark, f"{out_dir}/tokens", f"{out_dir}/counts")


def seventeen_analyses(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                       authors: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seventeen fixed analyses of the standard report, by their report names.

    ``authors`` may hold the stored author profiles of ``posts``, which five of
    the analyses otherwise work out each on their own.
    """
    return {
        "geotagged_posts": geo.geotagged_posts(posts),
        "top_verified_authors": accounts.top_verified_authors(posts, authors=authors),
        "top_influencers": reposts.top_influencers(posts),
        "trending_hashtags": hashtags.trending_hashtags(posts),
        "sentiment_shares": sentiment.sentiment_shares(posts, lexicon, modifiers),
        "top_languages": activity.top_languages(posts),
        "device_counts": activity.device_counts(posts),
        "posts_by_account_creation": activity.posts_by_account_creation(posts),
        "background_image_counts": accounts.background_image_counts(posts, authors=authors),
        "top_authors_by_friends": accounts.top_authors_by_friends(posts, authors=authors),
        "top_mentions": content.top_mentions(posts),
        "geo_enabled_counts": accounts.geo_enabled_counts(posts, authors=authors),
        "keyword_counts": content.keyword_counts(posts),
        "top_countries": geo.top_countries(posts),
        "top_located_authors": accounts.top_located_authors(posts, authors=authors),
        "top_reposted_texts": reposts.top_reposted_texts(posts),
        "corpus_totals": activity.corpus_totals(posts),
    }


def analysis_report(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    out_dir: str) -> DataFrame:
    """Runs the seventeen analyses over one load of posts and writes each as CSV with a header.

    All analyses share one DataFrame of posts but are not cached: each scan
    reads only the few (nested) columns its analysis needs, which on a large
    capture costs less than caching every column of every post.  The author
    profiles are worked out once and stored as ``author_profiles``.  Returns one
    row per analysis: its name, output folder and the number of rows read back.
    """
    write_parquet(accounts.author_profiles(posts), f"{out_dir}/author_profiles")
    authors = spark.read.parquet(f"{out_dir}/author_profiles")
    index = []
    for name, df in seventeen_analyses(posts, lexicon, modifiers, authors).items():
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        index.append((name, path))
    parts = [spark.read.options(header="true", multiLine="true", escape='"').csv(p)
             .agg(F.count("*").alias("rows")).select(F.lit(n).alias("analysis"), F.lit(p).alias("path"), "rows")
             for n, p in index]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_shares(posts: DataFrame) -> DataFrame:
    """The percentages of the report's pie charts: ``report, label, value, pct``.

    Each chart adds up to 100 percent of the rows it shows.
    """
    charts = {
        "verified_authors": (accounts.top_verified_authors(posts), "name", "followers_count"),
        "background_image": (accounts.background_image_counts(posts), "flag", "n"),
        "geo_enabled": (accounts.geo_enabled_counts(posts), "flag", "n"),
        "located_authors": (accounts.top_located_authors(posts), "screen_name", "followers_count"),
        "reposted_texts": (reposts.top_reposted_texts(posts), "text", "n"),
    }
    return reduce(DataFrame.unionByName, [
        with_share(rows.select(F.lit(name).alias("report"), F.col(label).cast("string").alias("label"), F.col(value).alias("value")), "value")
        for name, (rows, label, value) in charts.items()])

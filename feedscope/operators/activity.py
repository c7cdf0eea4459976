"""Volume analyses: clients, languages, days, hours, totals and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.common import count_matches, first_per_key, top_k, with_share
from feedscope.functions.time import event_time, utc_date, utc_hour

# Client families and the case-sensitive substring of ``source`` that marks each.
# They are tested independently, so one post may fall in several families or none.
DEVICE_PATTERNS = [("Android", "and"), ("iPhone", "iphone"), ("iPad", "ipad"), ("Web App", "Web App")]


def device_counts(posts: DataFrame, patterns: Sequence[tuple[str, str]] = DEVICE_PATTERNS) -> DataFrame:
    """Rows with a named author per client family; always one row per family."""
    return count_matches(posts, F.col("source"), patterns, "device",
                         extra=F.col("user.name").isNotNull())


def device_by_language(posts: DataFrame,
                       patterns: Sequence[tuple[str, str]] = DEVICE_PATTERNS) -> DataFrame:
    """Rows per client family and post language (named authors, non-null language)."""
    families = F.filter(
        F.array(*[F.when(F.col("source").contains(p), F.lit(label)) for label, p in patterns]),
        lambda d: d.isNotNull())
    rows = (posts.where(F.col("user.name").isNotNull() & F.col("lang").isNotNull())
            .select("lang", F.explode(families).alias("device")))
    return rows.groupBy("device", "lang").agg(F.count("*").alias("n"))


def top_languages(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent post languages (``und`` included)."""
    counts = posts.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("n"))
    return top_k(counts, k, [F.desc("n"), F.asc("lang")])


def language_shares(posts: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` languages with each one's percent of those ``k`` rows (pie-chart labels)."""
    return with_share(top_languages(posts, k), "n")


def country_language_counts(posts: DataFrame) -> DataFrame:
    """Rows per (place country, post language), exact strings."""
    return (posts.where(F.col("place.country").isNotNull() & F.col("lang").isNotNull())
            .groupBy(F.col("place.country").alias("country"), "lang")
            .agg(F.count("*").alias("n")))


def posts_by_account_creation(posts: DataFrame, k: int = 30) -> DataFrame:
    """Posts per author account-creation time, labelled by its first ten characters.

    The report's established "posts per day" chart groups by the author's full
    creation time, so two groups can share a label; ``posts_per_day`` counts by
    the post's own date.
    """
    counts = (posts.where(F.col("created_at").isNotNull())
              .groupBy(F.col("user.created_at").alias("account_created_at"))
              .agg(F.count("*").alias("n")))
    top = top_k(counts, k, [F.desc("n"), F.asc_nulls_last("account_created_at")])
    return top.select("account_created_at", "n",
                      F.substring("account_created_at", 1, 10).alias("day_label"))


def posts_per_day(posts: DataFrame) -> DataFrame:
    """Rows per UTC day of posting; undated rows form one NULL day."""
    return (posts.select(utc_date(event_time("created_at")).alias("day"))
            .groupBy("day").agg(F.count("*").alias("n")))


def repost_share_per_day(posts: DataFrame) -> DataFrame:
    """Daily rows, reposts and the repost percentage (dated rows only)."""
    daily = (posts.select(utc_date(event_time("created_at")).alias("day"),
                          F.col("retweeted_status").isNotNull().alias("is_repost"))
             .where(F.col("day").isNotNull())
             .groupBy("day").agg(F.count("*").alias("posts"), F.count_if("is_repost").alias("reposts")))
    return daily.withColumn("repost_pct", F.col("reposts") * 100.0 / F.col("posts"))


def hourly_activity(posts: DataFrame) -> DataFrame:
    """Rows, reposts and distinct authors per UTC hour of day over the whole capture."""
    rows = (posts.select(utc_hour(event_time("created_at")).alias("hour"),
                         F.col("retweeted_status").isNotNull().alias("is_repost"),
                         F.col("user.id").alias("user_id"))
            .where(F.col("hour").isNotNull()))
    return rows.groupBy("hour").agg(F.count("*").alias("posts"), F.count_if("is_repost").alias("reposts"),
                                    F.count_distinct("user_id").alias("authors"))


def corpus_totals(posts: DataFrame) -> DataFrame:
    """All rows, and distinct non-null posting-account ids."""
    return posts.agg(F.count("*").alias("post_count"),
                     F.count_distinct("user.id").alias("author_count"))


def approx_author_count(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct authors, in one pass."""
    return posts.agg(F.count("*").alias("post_count"),
                     F.approx_count_distinct("user.id", rsd).cast("bigint").alias("author_estimate"))


def approx_daily_distinct_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact rows and an estimate of distinct authors (never above the rows)."""
    daily = (posts.select(utc_date(event_time("created_at")).alias("day"), F.col("user.id").alias("uid"))
             .where(F.col("day").isNotNull())
             .groupBy("day").agg(F.count("*").alias("posts"),
                                 F.approx_count_distinct("uid", rsd).alias("est")))
    return daily.select("day", "posts", F.least("est", "posts").cast("bigint").alias("authors_estimate"))


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One record per post id: the re-delivery with the most followers, then the highest repost total.

    Remaining ties (identical counts, different rows) go to the higher author id,
    then the greater text, so repeated runs keep the same record.
    """
    rows = posts.select("id", F.col("user.id").alias("user_id"), F.col("user.followers_count").alias("followers_count"),
                        F.col("retweeted_status.retweet_count").alias("retweet_count"), "text")
    return first_per_key(rows, ["id"], [F.desc_nulls_last("followers_count"), F.desc_nulls_last("retweet_count"),
                                        F.desc_nulls_last("user_id"), F.desc_nulls_last("text")])


def activity_subtotals(posts: DataFrame) -> DataFrame:
    """Posts and distinct accounts by day, language and country, with every subtotal.

    Distinct accounts cannot be added up, so each of the eight levels is counted on
    its own, in one pass.  ``level`` names the columns a row is grouped by; null
    is a group like any other.
    """
    keys = ["day", "lang", "country"]
    rows = posts.select(utc_date(event_time("created_at")).alias("day"), "lang", F.col("place.country").alias("country"), F.col("user.id").alias("account"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    counts = rows.cube(*keys).agg(chosen.alias("chosen"), F.count("*").alias("posts"), F.count_distinct("account").alias("accounts"))
    return counts.select(F.when(F.col("chosen") == "", "total").otherwise(F.col("chosen")).alias("level"), *keys, "posts", "accounts")

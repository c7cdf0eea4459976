"""Author profiles and the account-level analyses built on them.

An author is one distinct non-null ``user.id`` of the posting accounts.  The
profile kept for it is the ``user`` snapshot of its row with the highest post
id, then the highest follower count.  The choice is ``row_number() == 1`` over
the author's rows: Spark plans it with a partial group limit on every map task
before the shuffle, so an account that posts a third of all rows still sends
one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.common import first_per_key, rank_within, top_k

PROFILE_FIELDS = ["name", "screen_name", "location", "verified", "followers_count",
                  "friends_count", "created_at", "geo_enabled", "profile_use_background_image"]


def latest_profiles(posts: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per author: ``user_id`` plus the latest snapshot's ``fields`` (default: all).

    Only the requested fields travel through the aggregate, so a query that
    needs three profile fields reads and shuffles three.  The account's
    ``created_at`` is named ``account_created_at``.
    """
    fields = list(fields or PROFILE_FIELDS)
    need = {"followers_count"} | set(fields)
    rows = posts.where(F.col("user.id").isNotNull()).select(
        F.col("id").alias("_post_id"), F.col("user.id").alias("user_id"),
        *[F.col(f"user.{f}").alias(f) for f in PROFILE_FIELDS if f in need])
    latest = first_per_key(rows, ["user_id"], [F.desc("_post_id"), F.desc_nulls_last("followers_count")])
    return latest.select("user_id", *[F.col(f).alias("account_created_at" if f == "created_at" else f)
                                      for f in fields])


def _profiles(posts: DataFrame, fields: list[str], authors: DataFrame | None) -> DataFrame:
    """The ``fields`` of every author, from the stored profile table ``authors`` if there is one."""
    return latest_profiles(posts, fields) if authors is None else authors.select("user_id", *fields)


def author_profiles(posts: DataFrame) -> DataFrame:
    """The author profile table: one latest snapshot per posting account."""
    return latest_profiles(posts)


def top_verified_authors(posts: DataFrame, k: int = 20, authors: DataFrame | None = None) -> DataFrame:
    """Verified authors with a name, by followers (latest snapshot), top ``k``."""
    a = _profiles(posts, ["name", "verified", "followers_count"], authors).where(
        F.col("verified") & F.col("name").isNotNull())
    return top_k(a.select("user_id", "name", "followers_count"), k,
                 [F.desc_nulls_last("followers_count"), F.asc("user_id")])


def top_authors_by_friends(posts: DataFrame, k: int = 20, authors: DataFrame | None = None) -> DataFrame:
    """Authors following the most accounts, top ``k``."""
    a = _profiles(posts, ["name", "friends_count"], authors)
    return top_k(a, k, [F.desc_nulls_last("friends_count"), F.asc("user_id")])


def top_located_authors(posts: DataFrame, k: int = 10, authors: DataFrame | None = None) -> DataFrame:
    """Authors with a stated location, by followers over all locations, top ``k``."""
    a = (_profiles(posts, ["screen_name", "location", "followers_count"], authors)
         .where(F.col("location").isNotNull()))
    return top_k(a, k, [F.desc_nulls_last("followers_count"), F.asc("user_id")])


def top_authors_per_location(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each stated location, its ``k`` authors with the most followers."""
    a = (latest_profiles(posts, ["screen_name", "location", "followers_count"])
         .where(F.col("location").isNotNull())
         .select("location", "user_id", "screen_name", "followers_count"))
    return rank_within(a, ["location"], [F.desc_nulls_last("followers_count"), F.asc("user_id")], k)


def follower_band_counts(posts: DataFrame) -> DataFrame:
    """Authors per follower band (number of decimal digits) and how many are verified."""
    a = latest_profiles(posts, ["verified", "followers_count"])
    fc = F.col("followers_count")
    band = (F.when(fc.isNull(), F.lit(None))
            .when(fc <= 0, F.lit(0))
            .otherwise(F.length(fc.cast("string")))).cast("int")
    return (a.groupBy(band.alias("band"))
            .agg(F.count("*").alias("authors"),
                 F.count_if(F.coalesce(F.col("verified"), F.lit(False))).alias("verified")))


def approx_follower_quantiles(posts: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate follower-count quantiles over authors (rank error about 1/accuracy)."""
    a = latest_profiles(posts, ["followers_count"]).where(F.col("followers_count").isNotNull())
    est = a.agg(F.percentile_approx("followers_count", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("f"))
    return (est.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.f").cast("bigint").alias("followers")))


def flag_counts(posts: DataFrame, flag: str, union_distinct: bool = True, authors: DataFrame | None = None) -> DataFrame:
    """Authors per value of a profile flag plus one per repost of an original by an author with it.

    The two sides' ``(count, flag)`` pairs are combined with a distinct union
    (the report's established definition), so equal counts for one flag collapse; pass
    ``union_distinct=False`` to add both sides in full.
    """
    original = F.col(f"retweeted_status.user.{flag}")
    both = (_profiles(posts, [flag], authors).where(F.col(flag).isNotNull()).groupBy(F.col(flag).alias("flag")).count()
            .unionByName(posts.where(original.isNotNull()).groupBy(original.alias("flag")).count()))
    return (both.distinct() if union_distinct else both).groupBy("flag").agg(F.sum("count").cast("bigint").alias("n"))


def background_image_counts(posts: DataFrame, union_distinct: bool = True, authors: DataFrame | None = None) -> DataFrame:
    return flag_counts(posts, "profile_use_background_image", union_distinct, authors)


def geo_enabled_counts(posts: DataFrame, union_distinct: bool = True, authors: DataFrame | None = None) -> DataFrame:
    return flag_counts(posts, "geo_enabled", union_distinct, authors)


def distinct_account_flags(posts: DataFrame, flag: str = "geo_enabled") -> DataFrame:
    """Distinct accounts per flag value, counting posting and reposted authors once each.

    Each account's snapshot is taken from the row with the highest post id where
    it appears as author or as reposted author, then the highest follower count.
    """
    if flag not in ("geo_enabled", "profile_use_background_image"):
        raise ValueError(f"unsupported flag {flag!r}")
    def seen(profile: str) -> DataFrame:
        return posts.select(F.col("id"), F.col(f"{profile}.id").alias("account"),
                            F.col(f"{profile}.followers_count").alias("followers"),
                            F.col(f"{profile}.{flag}").alias("flag_value"))

    both = seen("user").unionByName(seen("retweeted_status.user")).where(F.col("account").isNotNull())
    latest = first_per_key(both, ["account"], [F.desc("id"), F.desc_nulls_last("followers")])
    return latest.where(F.col("flag_value").isNotNull()).groupBy("flag_value").agg(
        F.count("*").alias("n"))


def author_activity_summary(posts: DataFrame) -> DataFrame:
    """Per posting account: rows, reposts, distinct hashtags, active period, peak followers."""
    from feedscope.functions.time import event_time
    tags = F.array_distinct(F.filter(F.transform(F.col("entities.hashtags"),
                                                 lambda h: F.lower(h["text"])),
                                     lambda t: t.isNotNull()))
    per_row = posts.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        F.col("retweeted_status").isNotNull().alias("is_repost"),
        tags.alias("tags"),
        event_time("created_at").alias("ts"),
        F.col("user.followers_count").alias("followers"))
    summary = per_row.groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.count_if("is_repost").alias("reposts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("followers").alias("max_followers"))
    # Distinct hashtags per account: deduplicate (account, tag) first, which is
    # a partial aggregate on each map task, then count.
    distinct_tags = (per_row.select("user_id", F.explode("tags").alias("tag"))
                     .distinct().groupBy("user_id").agg(F.count("*").alias("distinct_hashtags")))
    return (summary.join(distinct_tags, "user_id", "left")
            .select("user_id", "posts", "reposts",
                    F.coalesce("distinct_hashtags", F.lit(0)).cast("bigint").alias("distinct_hashtags"),
                    "first_ts", "last_ts", "max_followers"))

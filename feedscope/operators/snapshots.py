"""What an account's profile said at a given time: an as-of join over its snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.time import event_time, utc_date

RS = "retweeted_status"


def follower_snapshots(posts: DataFrame) -> DataFrame:
    """``account, ts, followers``: every account's followers at each second in which some post shows them.

    Posts show their author and, for a repost, the original's author.  Of several
    values in a second the highest counts.
    """
    ts = event_time("created_at")
    user = lambda path: F.struct(F.col(f"{path}.id").alias("account"), F.col(f"{path}.followers_count").alias("followers"))
    shown = posts.select(ts.alias("ts"), F.explode(F.array(user("user"), user(f"{RS}.user"))).alias("u"))
    return (shown.select("ts", "u.*").where("ts IS NOT NULL AND account IS NOT NULL AND followers IS NOT NULL")
            .groupBy("account", "ts").agg(F.max("followers").alias("followers")))


def as_of(questions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``questions`` (``account, ts`` and others) with the ``followers`` of the latest snapshot at or before ``ts``.

    Snapshots and questions are merged in order of time within each account and day;
    what an earlier day left behind is looked up among the account's days.  So no
    task sorts a whole account, however often it posts.
    """
    asked = questions.select("account", "ts", F.struct(*[c for c in questions.columns if c not in ("account", "ts")]).alias("question"))
    rows = (snapshots.withColumn("question", F.lit(None).cast(asked.schema["question"].dataType))
            .unionByName(asked.withColumn("followers", F.lit(None).cast("long"))).withColumn("day", utc_date("ts")))
    # Snapshots come before questions of the same second.
    so_far = Window.partitionBy("account", "day").orderBy("ts", F.col("question").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("today", F.last("followers", ignorenulls=True).over(so_far))
    days = rows.groupBy("account", "day").agg(F.max_by("followers", F.when(F.col("followers").isNotNull(), F.col("ts"))).alias("left"))
    before = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("account").alias("_account"), F.col("day").alias("_day"), F.last("left", ignorenulls=True).over(before).alias("earlier"))
    return (within.where("question IS NOT NULL")
            .join(days, (F.col("account") == F.col("_account")) & (F.col("day") == F.col("_day")))
            .select("account", "ts", "question.*", F.coalesce("today", "earlier").alias("followers")))


def repost_follower_gain(posts: DataFrame, hours: int = 24) -> DataFrame:
    """Followers that each reposted post's author gained in the hours after its first repost.

    ``followers_before`` and ``followers_after`` come from the author's latest snapshot
    at or before either time, so the gain is 0 if no later one was captured.
    """
    originals = (posts.select(F.col(f"{RS}.id").alias("original_id"), F.col(f"{RS}.user.id").alias("author_id"), event_time("created_at").alias("ts"))
                 .where("original_id IS NOT NULL AND ts IS NOT NULL")
                 .groupBy("original_id").agg(F.max("author_id").alias("author_id"), F.min("ts").alias("first_ts")))
    later = F.timestamp_seconds(F.unix_seconds("first_ts") + hours * 3600)
    times = F.explode(F.array(F.struct(F.lit(False).alias("after"), F.col("first_ts").alias("ts")), F.struct(F.lit(True).alias("after"), later.alias("ts"))))
    questions = originals.where("author_id IS NOT NULL").select(F.col("author_id").alias("account"), "original_id", times.alias("t")).select("account", "original_id", "t.*")
    found = as_of(questions, follower_snapshots(posts)).groupBy("original_id").agg(
        F.max(F.when(~F.col("after"), F.col("followers"))).alias("followers_before"), F.max(F.when(F.col("after"), F.col("followers"))).alias("followers_after"))
    return originals.join(found, "original_id", "left").select(
        "original_id", "author_id", "first_ts", "followers_before", "followers_after",
        (F.col("followers_after") - F.col("followers_before")).alias("gain"))

"""A stored capture that honours the feed's deletion notices.

A notice asks for a post to be removed, and reposts copy it.  Posts are stored by
day of arrival.  New notices are looked up among the stored ids, and only the days
that hold a named post are written anew.  Notices are stored too, since a
post can arrive after its notice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import utc_date
from feedscope.sources.parts import PartTable
from feedscope.sources.raw import deleted_ids, good_posts

POSTS = "id long, original_id long, value string, received_at timestamp"


def without(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """Posts that are not named by ``ids`` and do not repost one that is."""
    # A post that is no repost is looked up by its own id again, so that no task gets all of them as nulls.
    original = F.coalesce("original_id", posts["id"])
    gone = ids.select(F.col("id").alias("gone"))
    return posts.join(gone, posts["id"] == F.col("gone"), "left_anti").join(gone, original == F.col("gone"), "left_anti")


@dataclass(frozen=True)
class StoredCapture:
    """Post lines and the ids of deleted posts, both by day of arrival."""

    posts: PartTable
    deleted: PartTable

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> StoredCapture:
        return cls(PartTable.create(spark, f"{path}/posts", POSTS), PartTable.create(spark, f"{path}/deleted", "id long"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredCapture:
        return cls(PartTable(spark, f"{path}/posts", POSTS), PartTable(spark, f"{path}/deleted", "id long"))

    def deleted_ids(self) -> DataFrame:
        return self.deleted.read().select("id").distinct()

    def add(self, lines: DataFrame) -> list[str]:
        """Stores the lines of whole days of arrival and applies all notices; returns the earlier days written anew.

        A day added before is skipped.  Notices are stored last, so a run that fails can be repeated.
        """
        dated = lines.withColumn("part", F.coalesce(utc_date("received_at").cast("string"), F.lit("undated")))
        days = {r["part"] for r in dated.select("part").distinct().collect()}  # one row for each day
        new = sorted(days - set(self.deleted.current()))
        if not new:
            return []
        dated = dated.where(F.col("part").isin(new))
        notices = deleted_ids(dated, "part").distinct()
        touched = self.apply(notices.select("id").distinct())
        posts = good_posts(dated, "part").select("id", F.col("retweeted_status.id").alias("original_id"), "value", "received_at", "part")
        self.posts.write(without(posts, notices.select("id").union(self.deleted_ids()).distinct()), new)
        self.deleted.write(notices, new)
        return touched

    def apply(self, ids: DataFrame) -> list[str]:
        """Removes the posts that ``ids`` names and their reposts from the stored days; returns the days written anew."""
        stored = self.posts.read()
        named = stored.select("part", F.explode(F.array_distinct(F.array("id", F.coalesce("original_id", "id")))).alias("id"))
        days = sorted(r["part"] for r in named.join(ids, "id", "left_semi").select("part").distinct().collect())
        if days:
            self.posts.write(without(self.posts.read(days), ids), days)
        return days

    def current_posts(self) -> DataFrame:
        """``id, value, received_at`` of every post line that is still stored."""
        return self.posts.read().select("id", "value", "received_at")


def apply_delete_notices(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Stores a capture without the posts its notices name, in two deliveries; returns what is left.

    The second half of the days removes posts from the first half, as in daily use.
    """
    capture = StoredCapture.create(spark, path)
    middle = lines.select(F.percentile_approx(F.unix_seconds("received_at"), 0.5)).first()[0]
    early = F.coalesce(utc_date("received_at") <= utc_date(F.timestamp_seconds(F.lit(middle))), F.lit(True))
    for half in (lines.where(early), lines.where(~early)):
        capture.add(half)
    return capture.current_posts()

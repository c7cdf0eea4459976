"""Periods in which a hashtag was used far more than usual for how busy the feed was.

Each hour of the feed is either normal for a hashtag or part of a burst, in which
posts hold it twice as often.  The cheapest sequence of states explains the counts best:
entering a burst has a price, so single busy hours don't make one.

Only hours with the hashtag matter to the search, as the hours between them have a
cost that follows from the number of posts so far.  Spark counts the hashtags and
brings a hashtag's hours together; they are as many as the feed has hours at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.time import event_time
from feedscope.session import ship_library


def find_bursts(hours: list[tuple[int, int, int, int]], all_posts: int, entry_cost: float) -> Iterator[tuple[int, int, int, float]]:
    """First hour, last hour, posts and weight of each burst of one hashtag.

    ``hours`` lists, in order, each hour with the hashtag: the hour, its posts with
    the hashtag, all its posts, and all posts up to its end.
    """
    share = sum(h[1] for h in hours) / all_posts
    if 2 * share >= 1:
        return
    other = math.log((1 - 2 * share) / (1 - share))  # what a post without the hashtag speaks against a burst
    gains = [with_tag * math.log(2) + (posts - with_tag) * other for _, with_tag, posts, _ in hours]
    # What is saved over all hours being normal: up to an hour, and with a burst in it.
    best, burst, stays, skipped = [0.0], -math.inf, [], []
    for i, (_, _, posts, so_far) in enumerate(hours):
        between = other * (so_far - posts - hours[i - 1][3]) if i else 0.0
        skipped.append(between)
        stays.append(burst + between > best[-1] - entry_cost)
        burst = gains[i] + max(burst + between, best[-1] - entry_cost)
        best.append(max(best[-1], burst))
    i = len(hours) - 1
    while i >= 0:
        if best[i + 1] > best[i]:
            last = i
            while stays[i]:
                i -= 1
            run = range(i, last + 1)
            yield hours[i][0], hours[last][0], sum(hours[k][1] for k in run), sum(gains[k] for k in run) + sum(skipped[k] for k in run[1:])
        i -= 1


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """``hashtag, burst_start, burst_end, posts, weight`` of every burst, in whole UTC hours.

    Hashtags ignore case, and a post counts once for each of its hashtags.  Posts
    without a readable time are left out.  ``weight`` says how much better the hours
    are explained by a burst.
    """
    ship_library(posts.sparkSession)
    hour = F.floor(F.unix_seconds(event_time("created_at")) / 3600)
    rows = posts.select(hour.alias("hour"), F.array_distinct(F.transform("entities.hashtags", lambda h: F.lower(h["text"]))).alias("tags")).where("hour IS NOT NULL")
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = rows.groupBy("hour").agg(F.count("*").alias("all"))
    hours = hours.select("hour", "all", F.sum("all").over(so_far).alias("so_far"))  # one row for each hour of the feed
    total, count = hours.agg(F.max("so_far"), F.count("*")).first()
    tagged = rows.select("hour", F.explode("tags").alias("hashtag")).where("hashtag IS NOT NULL").groupBy("hashtag", "hour").agg(F.count("*").alias("n"))
    series = (tagged.join(hours, "hour").groupBy("hashtag")
              .agg(F.sort_array(F.collect_list(F.struct("hour", "n", "all", "so_far"))).alias("hours")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(tag, *burst) for tag, hours in zip(batch["hashtag"].to_pylist(), batch["hours"])
                     for burst in find_bursts([tuple(h.values()) for h in hours.as_py()], total, math.log(count))]
            columns = list(zip(*found)) or [[]] * 5
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["hashtag", "first", "last", "posts", "weight"])

    bursts = series.mapInArrow(search, "hashtag string, first long, last long, posts long, weight double")
    start = lambda c: F.timestamp_seconds(F.col(c) * 3600)
    return bursts.select("hashtag", start("first").alias("burst_start"), start("last").alias("burst_end"), "posts", "weight")

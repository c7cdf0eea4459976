"""Stored totals and a stored capture that keep up with the feed, and gaps in it.

All payload lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedscope.operators import gaps
from feedscope.plans import daily_totals, deletions
from feedscope.session import fresh_work_dir
from feedscope.sources.parts import PartTable

DAY = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def line(i, original=None, tags=(), lang="en", day=5, created=True):
    body = {"id": i, "lang": lang, "created_at": f"Tue Mar {day:02} 10:00:00 +0000 2024" if created else "junk",
            "entities": {"hashtags": [{"text": t} for t in tags], "user_mentions": [{"name": "Ann"}], "urls": []}}
    return json.dumps(body | ({"retweeted_status": {"id": original}} if original else {}))


def notice(i):
    return json.dumps({"delete": {"status": {"id": i}}})


def feed(spark, rows):
    """Lines with the number of days after 5 March on which they arrive."""
    return spark.createDataFrame([(value, DAY + dt.timedelta(days=day, hours=1)) for value, day in rows], "value string, received_at timestamp")


def counts(df):
    return {tuple(r)[:-1]: r[-1] for r in df.collect()}


# Tables of parts

def test_a_replaced_part_leaves_the_others_alone(spark):
    path = fresh_work_dir(spark, "parts")
    table = PartTable.create(spark, path, "x int")
    assert table.read().count() == 0 and table.read().columns == ["x", "part"]
    table.write(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b: 1/2")], "x int, part string"), ["a", "b: 1/2", "empty"])
    before = {p for p in Path(path).rglob("*.parquet")}
    table.write(spark.createDataFrame([(4, "a")], "x int, part string"), ["a"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(3, "b: 1/2"), (4, "a")]
    assert [tuple(r) for r in table.read(["a"]).collect()] == [(4, "a")]
    assert before <= {p for p in Path(path).rglob("*.parquet")}
    assert table.replaced_folders() == []  # the first folder still holds a current part
    table.write(spark.createDataFrame([], "x int, part string"), ["a", "b: 1/2", "empty"])
    assert len(table.replaced_folders()) == 2 and table.read().count() == 0


def test_a_write_that_was_not_logged_does_not_count(spark):
    table = PartTable.create(spark, fresh_work_dir(spark, "parts"), "x int")
    table.write(spark.createDataFrame([(1, "a")], "x int, part string"), ["a"])
    spark.createDataFrame([(9, "a")], "x int, part string").write.partitionBy("part").parquet(f"{table.path}/data/folder=half-done")
    assert [r["x"] for r in table.read().collect()] == [1]


# Daily totals

LINES = [(line(1, tags=["Flu", "flu", None]), 0), (line(1, tags=["Flu", "flu", None]), 0), (line(2, lang=None, tags=["FLU"]), 1),
         (line(3, day=5, tags=["late"]), 2), (line(4, created=False), 2), ("", 2), (notice(1), 2), (line(5, day=6) + " trailing", 2)]


def test_totals_count_every_item_on_its_own_day(spark):
    got = counts(daily_totals.refresh_by_day(spark, feed(spark, LINES), fresh_work_dir(spark, "totals")))
    day = DAY.date()
    assert got == {(day, "hashtag", "flu"): 5, (day, "hashtag", "late"): 1, (day, "mention", "Ann"): 4, (None, "mention", "Ann"): 1,
                   (day, "language", "en"): 3, (None, "language", "en"): 1}


def test_any_split_and_any_replay_give_the_same_totals(spark, odd_dir):
    from feedscope.sources.tables import read_raw_posts
    lines = read_raw_posts(spark, odd_dir)
    batch = F.pmod(F.xxhash64("value"), F.lit(4)).cast("string")
    totals = daily_totals.create_totals(spark, fresh_work_dir(spark, "totals"))
    assert daily_totals.add_batches(totals, lines.where(batch < "2"), batch) == ["0", "1"]
    daily_totals.compact(totals)
    assert daily_totals.add_batches(totals, lines.where(batch != "2"), batch) == ["3"]
    assert daily_totals.add_batches(daily_totals.open_totals(spark, totals.path), lines, batch) == ["2"]
    assert daily_totals.add_batches(totals, lines, batch) == []
    want = counts(daily_totals.refresh_by_day(spark, lines, fresh_work_dir(spark, "totals")))
    assert counts(daily_totals.current_totals(totals)) == want
    daily_totals.compact(totals)
    assert counts(daily_totals.current_totals(totals)) == want
    in_range = Counter()
    for (day, kind, item), n in want.items():
        if kind == "hashtag" and day is not None and day >= dt.date(2024, 3, 10):
            in_range[item] += n
    top = daily_totals.top_items(totals, "hashtag", 3, first=dt.date(2024, 3, 10)).collect()
    assert [tuple(r) for r in top] == sorted(in_range.items(), key=lambda x: (-x[1], x[0].encode()))[:3]


# Deletion notices

def kept(capture):
    return sorted(r["id"] for r in capture.current_posts().collect())


def test_notices_remove_posts_and_their_reposts_whenever_they_come(spark):
    capture = deletions.StoredCapture.create(spark, fresh_work_dir(spark, "capture"))
    assert capture.add(feed(spark, [(line(1), 0), (line(1), 0), (line(2), 1), (line(3, original=2), 2), (line(4, original=77), 2), (notice(50), 2)])) == []
    assert kept(capture) == [1, 1, 2, 3, 4]
    untouched = capture.posts.current()["2024-03-05"]
    # Post 50 comes after its notice; post 2 goes from one stored day and its repost from another.
    assert capture.add(feed(spark, [(notice(2), 3), (notice(2), 3), (notice(999), 3), (line(50), 3), (line(5, original=50), 3), (line(6), 3)])) == ["2024-03-06", "2024-03-07"]
    assert kept(capture) == [1, 1, 4, 6]
    assert capture.posts.current()["2024-03-05"] == untouched
    removed = {2, 3, 50, 5}
    current = [p for p in Path(capture.posts.path).rglob("*.parquet") if any(f"folder={f}/part={d}" in str(p) for d, (f, _) in capture.posts.current().items())]
    assert current and not any(r["id"] in removed for p in current for r in spark.read.parquet(str(p)).collect())


def test_applying_notices_again_changes_nothing(spark):
    capture = deletions.StoredCapture.create(spark, fresh_work_dir(spark, "capture"))
    lines = feed(spark, [(line(1), 0), (line(2), 1), (notice(2), 2)])
    capture.add(lines)
    files = capture.posts.current()
    assert capture.add(lines) == [] and capture.apply(capture.deleted_ids()) == []
    assert capture.posts.current() == files and kept(deletions.StoredCapture.open(spark, capture.posts.path.removesuffix("/posts"))) == [1]


# Gaps

def plain_gaps(times, seconds):
    times = sorted(set(times))
    return [(a, b, int((b - a).total_seconds())) for a, b in zip(times, times[1:]) if b - a >= dt.timedelta(seconds=seconds)]


@pytest.mark.parametrize("span", [1, 3, 10_000])
def test_gaps_equal_a_sweep_over_sorted_times(spark, monkeypatch, span):
    monkeypatch.setattr(gaps, "SPAN", span)
    rng = random.Random(span)
    times = [DAY + dt.timedelta(microseconds=rng.randrange(10**9) * rng.choice([1, 60, 600])) for _ in range(300)]
    times += [DAY - dt.timedelta(days=40 * 365), DAY + dt.timedelta(days=9), DAY + dt.timedelta(days=9, minutes=30)] * 2
    rows = spark.createDataFrame([("", t) for t in times] + [("", None)], "value string, received_at timestamp").repartition(7)
    got = gaps.capture_gaps(rows).selectExpr("unix_micros(gap_start)", "unix_micros(gap_end)", "gap_seconds").collect()
    micros = lambda t: (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    assert sorted(tuple(r) for r in got) == [(micros(a), micros(b), s) for a, b, s in plain_gaps(times, 1800)]


def test_gaps_of_an_empty_capture_and_a_bad_setting(spark):
    rows = spark.createDataFrame([], "value string, received_at timestamp")
    assert gaps.capture_gaps(rows).count() == 0
    with pytest.raises(ValueError):
        gaps.capture_gaps(rows, 0)

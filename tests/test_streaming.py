"""Streams over the feed equal the batch answer, in several micro-batches and across restarts."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root
from feedscope.streaming import jobs, matches
from feedscope.streaming.capture import capture_batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def capture(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def landing(spark, capture):
    """A capture's raw lines landed as several files, so streams see several micro-batches."""
    folder = f"{checkpoint_root(spark)}/landing-{uuid.uuid4().hex[:8]}"
    lines = spark.read.parquet(f"{capture}/raw_posts.parquet").withColumn(
        "week", F.date_trunc("week", "received_at"))
    weeks = [r.week for r in lines.select("week").distinct().orderBy("week").collect()]
    # One file per week, landed in arrival order, as a feed would deliver them.
    for week in weeks:
        (lines.where(F.col("week") == week).drop("week").coalesce(1)
         .write.mode("append").parquet(folder))
    return jobs.FeedSource(folder, max_files_per_trigger=1)


def work(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


CASES = [
    ("stream_language_counts", jobs.language_counts),
    ("stream_hashtag_windows", jobs.hashtag_windows),
    ("stream_mention_windows", jobs.mention_windows),
    ("stream_reject_counts", jobs.reject_counts),
    ("stream_post_dedup", jobs.post_dedup),
    ("stream_author_sessions", jobs.author_sessions),
    ("stream_repost_matches", jobs.repost_matches),
    ("capture_stream_archive", jobs.capture_archive),
]


@pytest.mark.parametrize("name,run", CASES, ids=[c[0] for c in CASES])
def test_restart_from_checkpoint_adds_nothing(spark, landing, name, run):
    folder = work(spark, name)
    first = sorted(map(tuple, run(spark, landing, folder).collect()), key=repr)
    second = sorted(map(tuple, run(spark, landing, folder).collect()), key=repr)
    assert first == second


def test_capture_writes_every_sink(spark, landing):
    folder = work(spark, "capture")
    kept = jobs.capture_archive(spark, landing, folder)
    raw_lines = spark.read.parquet(landing.folder)
    sinks = f"{folder}/sinks"
    assert spark.read.text(f"{sinks}/raw").count() == raw_lines.count()
    assert spark.read.text(f"{sinks}/encoded").count() == raw_lines.count()
    counts = spark.read.parquet(f"{sinks}/counts").agg(F.sum("good"), F.sum("rejected")).first()
    rejects = spark.read.parquet(f"{sinks}/rejects")
    assert counts[1] == rejects.count()
    assert counts[0] + counts[1] == raw_lines.count()
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {"blank", "malformed", "no_id"}
    assert kept.count() > 0
    assert "user" in spark.read.parquet(f"{sinks}/posts").columns


def test_a_captured_batch_is_counted_while_it_is_archived(spark):
    # The lines are made up for the test.
    lines = [json.dumps({"id": i, "text": "virus"}) for i in range(20)] + ["", None, "{", "[]", '{"id": null}']
    for name, rows in (("full", lines), ("empty", [])):
        batch = spark.createDataFrame([(x, dt.datetime(2024, 3, 5)) for x in rows], "value string, received_at timestamp").repartition(3)
        batch = batch.localCheckpoint()
        root = work(spark, "sinks")
        spark.sparkContext.setJobGroup(root, "capture")
        capture_batch(root)(batch, 0)
        spark.sparkContext.setJobGroup("", "")
        assert [tuple(r) for r in spark.read.parquet(f"{root}/counts").select("good", "rejected", "batch_id").collect()] == [
            (20 if rows else 0, 5 if rows else 0, 0)], name
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(root) for s in tracker.getJobInfo(job).stageIds]
        # One pass each for the lines, their encoded form, the kept posts and the rejects.
        assert rows == [] or [s.numTasks for s in stages].count(3) == 4


def feed_of(spark, *batches):
    """A feed that delivers each batch of ``(id, minute, user)`` posts, made up for the tests, as one file."""
    folder = work(spark, "feed")
    start = dt.datetime(2024, 3, 5)
    for batch in batches:
        lines = [(json.dumps({"id": i, "created_at": f"{start + dt.timedelta(minutes=m):%a %b %d %H:%M:%S +0000 %Y}",
                              "user": {"id": u}, "entities": {"hashtags": [{"text": "Tag"}]}}), start) for i, m, u in batch]
        spark.createDataFrame(lines, "value string, received_at timestamp").coalesce(1).write.mode("append").parquet(folder)
    return jobs.FeedSource(folder, max_files_per_trigger=1)


def sessions_of(minutes, gap=30):
    out = []
    for m in sorted(minutes):
        if out and m < out[-1][1] + gap:
            out[-1] = (out[-1][0], m, out[-1][2] + 1)
        else:
            out.append((m, m, 1))
    return out


def test_sessions_match_a_plain_sweep(spark):
    rng = random.Random(5)
    # The second batch joins sessions that the first left apart, and meets the gap exactly.
    posts = [[(0, 0, 1), (1, 50, 1), (2, 200, 1)], [(3, 25, 1), (4, 230, 1)]]
    for batch in posts:
        batch += [(100 + len(batch), rng.randrange(900), 2 + rng.randrange(3)) for _ in range(60)]
    got = jobs.author_sessions(spark, feed_of(spark, *posts), work(spark, "sessions")).selectExpr(
        "user_id", *[f"cast((unix_seconds({c}) - unix_seconds(timestamp'2024-03-05')) / 60 as int)" for c in ("session_start", "session_end")],
        "posts").collect()
    want = [(u, a, b + 30, n) for u in range(1, 5) for a, b, n in sessions_of([m for batch in posts for _, m, v in batch if v == u])]
    assert sorted(map(tuple, got)) == want


def test_an_id_that_returns_days_later_lands_once(spark):
    day = 24 * 60
    feed = feed_of(spark, [(1, 0, 1), (2, 5, 1)], [(3, 3 * day, 1)], [(1, 6 * day, 1), (4, 6 * day, 1)], [(1, 6 * day, 1)])
    assert sorted(r["id"] for r in jobs.post_dedup(spark, feed, work(spark, "dedup")).collect()) == [1, 2, 3, 4]


def test_only_final_windows_are_published_and_only_once(spark):
    day = 24 * 60
    folder = work(spark, "windows")
    feed = feed_of(spark, [(1, 0, 1)], [(2, 10, 1)], [(3, 3 * day, 1)], [(4, 3 * day + 1, 1)])
    every = jobs.hashtag_windows(spark, feed, folder).select("hashtag", "n").collect()
    assert [tuple(r) for r in every] == [("tag", 2), ("tag", 2)]
    assert [r["n"] for r in spark.read.parquet(f"{folder}/out").collect()] == [2]


def test_matching_parses_only_ids_and_times(spark, small_dir, capsys):
    lines = jobs.capture_source(small_dir).lines(spark)
    matches.repost_matches(lines, lines).explain()
    plan = capsys.readouterr().out
    assert "StreamingSymmetricHashJoin" in plan
    assert "screen_name" not in plan
    assert not [step for step in plan.splitlines() if "Filter" in step and "created_at" in step]


def test_odd_lines_neither_match_nor_disturb_matching(spark):
    # All lines are made up for the test.
    def line(pid, hour, copied=None, **others):
        return json.dumps({"id": pid, "created_at": f"Tue Mar 05 {hour:02d}:00:00 +0000 2024",
                           "retweeted_status": copied and {"id": copied}} | others)
    lines = [line(1, 3), line(1, 3), line(2, 4, 1), line(2, 4, 1), line(3, 5, 1, user=7, lang={}, entities="none"),
             line(4, 6, 1, created_at="yesterday"), line(5, 6, 1, created_at=None), line(6, 2, 1), line(7, 7, 99), line(8, 7, "1"),
             line(None, 8, 1), line(9, 9, 1) + "}", line(10, 9, 10), "", None, "[1]"]
    folder = work(spark, "odd-feed")
    spark.createDataFrame([(x, dt.datetime(2024, 3, 5)) for x in lines], "value string, received_at timestamp").write.parquet(folder)
    got = jobs.repost_matches(spark, jobs.FeedSource(folder), work(spark, "odd-matches"))
    assert sorted(map(tuple, got.select("repost_id", "original_id", "delay_seconds").collect())) == [(2, 1, 3600), (3, 1, 7200), (10, 10, 0)]

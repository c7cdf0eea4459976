"""Sources and views: JSON Lines with the declared schema, text lines, SQL views."""

from __future__ import annotations

import uuid

from feedscope.session import checkpoint_root
from feedscope.sources.files import read_lines, read_posts_json, write_lines
from feedscope.sources.tables import read_posts, register_views
from feedscope.streaming.feed import read_feed


def test_json_lines_round_trip_keeps_every_field(spark, odd_dir):
    posts = read_posts(spark, odd_dir)
    folder = f"{checkpoint_root(spark)}/jsonl-{uuid.uuid4().hex[:8]}"
    posts.write.json(folder)
    back = read_posts_json(spark, folder)
    assert back.schema == posts.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, posts.collect()))


def test_json_lines_keep_broken_lines_as_null_rows(spark):
    folder = f"{checkpoint_root(spark)}/jsonl-{uuid.uuid4().hex[:8]}"
    # Made-up lines: a good post, a blank line, an object without id and a truncated line.
    spark.createDataFrame([('{"id": 1, "text": "hi"}',), ("",), ('{"delete": {}}',), ('{"id": 2, "te',)],
                          "value string").coalesce(1).write.text(folder)
    rows = read_posts_json(spark, folder).select("id", "text").collect()
    assert (1, "hi") in [tuple(r) for r in rows]
    assert sum(1 for r in rows if r.id is None) == 2


def test_text_lines_round_trip(spark):
    folder = f"{checkpoint_root(spark)}/lines-{uuid.uuid4().hex[:8]}"
    lines = spark.createDataFrame([("a b",), ("ümlaut \U0001F600",), ("",)], "value string")
    write_lines(lines, folder)
    assert sorted(r.value for r in read_lines(spark, folder).collect()) == ["", "a b", "ümlaut \U0001F600"]


def test_views_answer_sql(spark, small_dir):
    register_views(read_posts(spark, small_dir))
    n = spark.sql("SELECT count(*) FROM posts").first()[0]
    authors = spark.sql("SELECT count(*) FROM authors").first()[0]
    reposts = spark.sql("SELECT count(original_id) FROM reposted").first()[0]
    tags = spark.sql("SELECT count(*) FROM entities LATERAL VIEW explode(hashtags) t AS h").first()[0]
    assert n == read_posts(spark, small_dir).count()
    assert authors == spark.sql("SELECT count(DISTINCT user.id) FROM posts").first()[0]
    assert reposts == spark.sql("SELECT count(*) FROM posts WHERE retweeted_status.id IS NOT NULL").first()[0]
    assert tags == spark.sql("SELECT sum(size(entities.hashtags)) FROM posts WHERE size(entities.hashtags) > 0").first()[0]


def test_text_feed_streams_lines(spark):
    folder = f"{checkpoint_root(spark)}/feed-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([('{"id": 1}',), ("junk",)], "value string").coalesce(1).write.text(folder)
    stream = read_feed(spark, folder, fmt="text")
    assert stream.isStreaming and stream.columns == ["value", "received_at"]


def test_text_landing_folder_feeds_the_capture(spark):
    from feedscope.streaming import jobs as stream_jobs
    folder = f"{checkpoint_root(spark)}/feed-{uuid.uuid4().hex[:8]}"
    # Made-up payload lines: one tracked post, one untracked post, one notice.
    lines = ['{"id": 5, "text": "Lockdown again", "lang": "en"}', '{"id": 6, "text": "hello"}', '{"limit": {}}']
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(folder)
    source = stream_jobs.FeedSource(folder, fmt="text")
    kept = stream_jobs.capture_archive(spark, source, f"{checkpoint_root(spark)}/cap-{uuid.uuid4().hex[:8]}")
    assert [(r.id, r.text) for r in kept.collect()] == [(5, "Lockdown again")]

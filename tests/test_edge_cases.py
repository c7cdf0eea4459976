"""Edge cases on small invented rows, with hand-computed answers."""

from __future__ import annotations

import datetime as dt

from feedscope.functions.time import event_time, utc_date
from feedscope.operators import activity, hashtags, wordcount


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_event_time_rejects_bad_layouts(spark):
    df = spark.createDataFrame([(s,) for s in ["Tue Mar 05 14:03:09 +0000 2024", "junk", "",
                                               "Fri Feb 30 10:00:00 +0000 2024", "2024-03-05T14:03:09Z",
                                               "Tue Mar 05 14:03:09 2024", None]], "c string")
    got = df.select(event_time("c").alias("t"), utc_date(event_time("c")).alias("d")).collect()
    assert got[0].d == dt.date(2024, 3, 5)
    assert all(r.t is None for r in got[1:])


def test_word_count_splits_on_single_spaces_only(spark):
    lines = spark.createDataFrame([("a  b ",), (" a\t",), ("",)], "value string")
    assert rows(wordcount.word_count(lines)) == [("a", 1), ("a\t", 1), ("b", 1)]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from feedscope.sources.tables import read_posts
    p = read_posts(spark, small_dir)
    a = rows(hashtags.daily_trending_hashtags(p))
    b = rows(hashtags.daily_trending_hashtags(p.repartition(13)))
    assert a == b
    assert rows(activity.language_shares(p)) == rows(activity.language_shares(p.repartition(5, "lang")))
    total = sum(r.pct for r in activity.language_shares(p).collect())
    assert abs(total - 100.0) < 1e-9

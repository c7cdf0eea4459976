"""Batch jobs that write files: ingest, upsert, CSV export and the report."""

from __future__ import annotations

import uuid

from feedscope.plans import exports, upsert
from feedscope.session import checkpoint_root
from feedscope.sources import raw
from feedscope.sources.tables import read_lexicon, read_modifiers, read_posts, read_raw_posts


def folder(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_upsert_is_split_independent_and_idempotent(spark, small_dir):
    good = raw.good_posts(read_raw_posts(spark, small_dir)).persist()
    once = upsert.choose_latest(upsert.batch_snapshots(good))
    halves = good.randomSplit([0.5, 0.5], seed=3)
    out = folder(spark, "upsert")
    for batch in (halves[0], halves[1], halves[1]):
        upsert.merge_batch(batch, f"{out}/table")
    upsert.compact(spark, f"{out}/table", f"{out}/compact")
    upsert.merge_batch(halves[0], f"{out}/compact")
    final = upsert.current_profiles(spark, f"{out}/compact")
    key = sorted(map(tuple, once.select(*upsert.PROFILE_TABLE_COLUMNS).collect()), key=repr)
    assert sorted(map(tuple, final.select(*upsert.PROFILE_TABLE_COLUMNS).collect()), key=repr) == key


def test_report_csv_files_read_back_as_the_analyses(spark, small_dir):
    from feedscope.sources.files import read_csv
    posts, lex, mods = read_posts(spark, small_dir), read_lexicon(spark, small_dir), read_modifiers(spark, small_dir)
    out = folder(spark, "report")
    index = exports.analysis_report(spark, posts, lex, mods, out)
    rows = {r.analysis: r.rows for r in index.collect()}
    assert len(rows) == 17
    assert rows["device_counts"] == 4 and rows["keyword_counts"] == 5 and rows["corpus_totals"] == 1
    for name, df in exports.seventeen_analyses(posts, lex, mods).items():
        back = read_csv(spark, f"{out}/{name}", df.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect())), name


def test_word_count_pairs_read_back(spark, small_dir):
    from feedscope.sources.tables import read_token_lines
    from feedscope.operators import wordcount
    lines = read_token_lines(spark, small_dir)
    back = exports.token_file_word_count(spark, lines, folder(spark, "wc"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wordcount.word_count(lines).collect()))


def test_words_of_plain_text_files(spark):
    path = folder(spark, "text")
    spark.createDataFrame([("a b  a",), ("",), ("B",)], "value string").write.text(path)
    assert dict(exports.count_words_in_files(spark, path, folder(spark, "wc")).collect()) == {"a": 2, "b": 1, "B": 1}

"""Raw payload lines: classification and the encoded archive, checked against Python's json."""

from __future__ import annotations

import json

from feedscope.session import fresh_work_dir
from feedscope.sources import encoded, raw
from feedscope.sources.tables import read_raw_posts


def python_reason(value):
    if value is None or value.strip() == "":
        return "blank"
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    i = obj.get("id")
    if isinstance(i, bool) or not isinstance(i, int) or not -2 ** 63 <= i < 2 ** 63:
        return "no_id"
    return None


def test_classification_matches_python_json(spark, odd_dir):
    got = raw.split_rejects(read_raw_posts(spark, odd_dir)).collect()
    assert len(got) == read_raw_posts(spark, odd_dir).count()
    for r in got:
        assert r.reason == python_reason(r.value), r.value[:200]
        assert r.good == (r.reason is None)
        if r.good:
            assert r.id == json.loads(r.value)["id"]


def test_invented_lines(spark):
    # Made-up payload lines covering each reason.
    lines = ['{"id": 12345678901234567890}', '{"id": 7, "text": "x"}', "   ", "", '{"id": 5',
             '{"delete": {"status": {"id": 1}}}', '{"id": null}', '[1, 2]', '{"id": "7"}', '{"id": 3} tail']
    df = spark.createDataFrame([(v, None) for v in lines], "value string, received_at timestamp")
    got = [r.reason for r in raw.split_rejects(df).collect()]
    assert got == ["no_id", None, "blank", "blank", "malformed", "no_id", "no_id", "malformed", "no_id",
                   "malformed"]


def test_blank_means_any_python_white_space(spark):
    # Made-up lines of white space only: no-break space, ideographic space, vertical tab.
    lines = ["\xa0", "\u3000 ", "\x0b\t", " x "]
    df = spark.createDataFrame([(v, None) for v in lines], "value string, received_at timestamp")
    got = [r.reason for r in raw.split_rejects(df).collect()]
    assert got == [python_reason(v) for v in lines] == ["blank", "blank", "blank", "malformed"]


def test_encoded_lines_decode_to_the_original(spark, odd_dir):
    df = read_raw_posts(spark, odd_dir)
    for r in raw.encode_archive_lines(df.select("received_at", "value")).collect():
        assert r.encoded.isascii()
    pairs = df.select("value", raw.json_string_literal(df["value"]).alias("e")).collect()
    for p in pairs:
        assert json.loads(p.e) == p.value
        assert p.e == json.dumps(p.value)


def test_encoding_escapes(spark):
    # Made-up text with quotes, controls, a slash, accents and an emoji.
    value = 'a"b\\c/d\n\t\x01é\U0001F600'
    df = spark.createDataFrame([(value, None)], "value string, received_at timestamp")
    enc = raw.encode_archive_lines(df).first().encoded
    assert enc == '"a\\"b\\\\c/d\\n\\t\\u0001\\u00e9\\ud83d\\ude00"'


def test_lines_are_encoded_without_python_workers(spark):
    # Made-up text: every character up to U+07FF, some beyond, and runs of each kind side by side.
    values = ["".join(map(chr, range(0x800))), "", "\x7f\x80", "\\u000a\n\\n", "a\u2028é\U0001F600\U0010FFFF\uffff$1", None]
    df = raw.encode_archive_lines(spark.createDataFrame([(v, None) for v in values], "value string, received_at timestamp"))
    assert [r["encoded"] for r in df.collect()] == [None if v is None else json.dumps(v) for v in values]
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_encoded_archive_without_separators_is_restored(spark):
    # Made-up payloads with everything that could look like the end of a literal.
    values = ['{"a": 1}', '{"a": "}\\"\\"{"}', "", "", '"', '""', "\\", '{"b": "\\\\"}', '}""{', '{}', "{", "}", "line\nbreak \u2028 é 🙂", '{"text": "\\"{}\\""}', '{"cut', "", '{"z": 2}', '"']
    for parts, order in ((1, values), (1, values[::-1]), (4, values * 3)):
        path = fresh_work_dir(spark, "encoded")
        encoded.write_encoded_archive(spark.createDataFrame([(v,) for v in order], "value string").repartition(parts), path)
        written = "".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
        assert len(written) == sum(len(json.dumps(v)) for v in order)
        assert sorted(r["value"] for r in encoded.read_encoded_archive(spark, path).collect()) == sorted(order)


def test_a_long_encoded_file_is_read_in_parts(spark):
    path = fresh_work_dir(spark, "encoded")
    values = [json.dumps({"id": i, "text": "x" * (i % 50)}) if i % 7 else "" for i in range(3000)]
    encoded.write_encoded_archive(spark.createDataFrame([(v,) for v in values], "value string").coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = encoded.read_encoded_archive(spark, path)
        assert found.rdd.getNumPartitions() > 10
        assert sorted(r["value"] for r in found.collect()) == sorted(values)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

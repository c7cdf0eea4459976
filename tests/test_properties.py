"""Property tests: generated inputs checked against plain-Python references."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedscope.functions.time import event_time

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def python_event_time(s):
    if s is None or len(s) != 30 or s[19:26] != " +0000 ":
        return None
    try:
        return dt.datetime.strptime(s[4:], "%b %d %H:%M:%S +0000 %Y").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


# Generated time strings: mostly well-formed, with impossible days, wrong zones
# and stray characters mixed in.
time_strings = st.builds(
    lambda wd, mon, day, h, m, s, zone, year: f"{wd} {mon} {day:02d} {h:02d}:{m:02d}:{s:02d} {zone} {year}",
    st.sampled_from(["Mon", "Tue", "Xyz"]), st.sampled_from(MONTHS), st.integers(0, 32),
    st.integers(0, 24), st.integers(0, 59), st.integers(0, 59),
    st.sampled_from(["+0000", "+0000", "+0100", "-0000"]), st.integers(2000, 2030))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(time_strings, st.text(max_size=32), st.none()), min_size=1, max_size=60))
def test_event_time_matches_strptime(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.t for r in df.select(F.unix_seconds(event_time("c")).alias("t")).collect()]
    exp = [None if python_event_time(v) is None else int(python_event_time(v).timestamp()) for v in values]
    assert got == exp


def python_tokens(text):
    import unicodedata
    tokens, cur = set(), []
    for ch in text.lower():
        if ch.isalpha() or unicodedata.category(ch) == "Nd" or ch in "_-":
            cur.append(ch)
        elif cur:
            tokens.add("".join(cur))
            cur = []
    if cur:
        tokens.add("".join(cur))
    return tokens


# Generated texts: words from the tracked terms in any case, other words,
# punctuation, digits and non-Latin letters, joined by assorted separators.
words = st.sampled_from(["covid19", "COVID-19", "social", "Distance", "toilet", "rolles", "who", "WHO's",
                         "virus", "viruses", "spread", "économie", "lockdown#", "corona", "virus_", "日本"])
texts = st.lists(st.tuples(words, st.sampled_from([" ", ", ", "\n", "!", "...", "/", ""])), max_size=12).map(
    lambda parts: "".join(w + sep for w, sep in parts))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(texts, st.none()), min_size=1, max_size=40))
def test_tracked_terms_match_python_tokens(spark, values):
    from feedscope.functions.text import TRACKED_TERMS, with_matched_terms
    df = spark.createDataFrame(list(enumerate(values)), "id long, text string")
    got = {r.id: list(r.matched) for r in with_matched_terms(df, TRACKED_TERMS).collect()}
    for i, v in enumerate(values):
        toks = set() if v is None else python_tokens(v)
        exp = [t for t in TRACKED_TERMS if all(w in toks for w in t.lower().split())]
        assert got[i] == exp, v


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=40))
def test_encoded_lines_round_trip(spark, values):
    import json

    from feedscope.sources.raw import encode_archive_lines
    df = spark.createDataFrame([(v, None) for v in values], "value string, received_at timestamp")
    encoded = [r.encoded for r in encode_archive_lines(df).collect()]
    assert all(e.isascii() for e in encoded)
    assert [json.loads(e) for e in encoded] == values

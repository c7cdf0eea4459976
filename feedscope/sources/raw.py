"""Raw payload lines: classification, parsing and the encoded archive form.

A line is a good post when it is one complete JSON object whose top-level
``id`` is a non-null integer.  Everything else is kept as a reject with a
reason, so no line is ever lost:

* ``blank``     - empty or only white space
* ``malformed`` - not one complete JSON object (truncated, invalid, an array...)
* ``no_id``     - an object without an integer ``id`` (deletion and rate-limit notices)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedscope.functions.time import event_time, utc_date
from feedscope.sources.schema import POST

REASONS = ("blank", "malformed", "no_id")

# Top-level keys of the feed's own notices: deleted posts and rate limits.
NOTICE_KEYS = ("delete", "limit")

# A blank line holds only these white-space characters (the set Python's str.isspace accepts).
BLANK_LINE = r"^[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]*$"


def is_object(value: Column) -> Column:
    """Whether a line is one complete JSON object."""
    # json_object_keys is NULL for invalid JSON and for any non-object value, but
    # it ignores what follows the object.  Text that follows would break the
    # array or the object that the line is put in here, whatever it closes.
    return (F.json_object_keys(value).isNotNull()
            & (F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1).eqNullSafe(True)
            & F.json_object_keys(F.concat(F.lit('{"line":'), value, F.lit("}"))).isNotNull())


def classify(raw: DataFrame, value: str = "value", fields: StructType | str = POST) -> DataFrame:
    """Adds ``post`` (the parsed record), ``reason`` and ``good`` to raw lines.

    ``fields`` may name fewer fields of a post to parse; ``id`` must be one of them.
    """
    v = F.col(value)
    parsed = F.from_json(v, fields)
    reason = (F.when(v.isNull() | v.rlike(BLANK_LINE), F.lit("blank"))
              .when(~is_object(v), F.lit("malformed"))
              .when(F.col("post.id").isNull(), F.lit("no_id")))
    return (raw.withColumn("post", parsed).withColumn("reason", reason)
            .withColumn("good", F.col("reason").isNull()))


def is_notice(value: Column) -> Column:
    """Whether a line without a post id is one of the feed's notices."""
    return F.coalesce(F.arrays_overlap(F.json_object_keys(value), F.array(*map(F.lit, NOTICE_KEYS))), F.lit(False))


def split_rejects(raw: DataFrame) -> DataFrame:
    """Every line with ``good``, its ``reason`` (NULL when good) and the post id of good lines."""
    c = classify(raw)
    return c.select("value", "received_at", "good", "reason",
                    F.when(F.col("good"), F.col("post.id")).alias("id"))


def good_posts(raw: DataFrame, *keep: str) -> DataFrame:
    """Parsed post records of the good lines, with the line's ``value``, ``received_at`` and columns to ``keep``."""
    c = classify(raw).where(F.col("good"))
    return c.select("value", "received_at", *keep, "post.*")


def deleted_ids(raw: DataFrame, *keep: str) -> DataFrame:
    """``id`` of the post that each deletion notice names, with the line's columns to ``keep``."""
    notice = F.from_json("value", "delete struct<status: struct<id: bigint>>")
    return (raw.where(is_object(F.col("value"))).select(*keep, notice["delete"]["status"]["id"].alias("id"))
            .where(F.col("id").isNotNull()).select("id", *keep))


def typed_posts(posts: DataFrame) -> DataFrame:
    """Post records with event time and flags: the columns of the ingested post table."""
    ts = event_time("created_at")
    return posts.select(
        "id", ts.alias("created_ts"), utc_date(ts).alias("created_date"),
        F.col("user.id").alias("user_id"), F.col("retweeted_status").isNotNull().alias("is_repost"), "text")


# What JSON writes in short; all else outside printable ASCII is written as four hex digits.
SHORT_ESCAPES = {"\\u000a": "\\n", "\\u000d": "\\r", "\\u0009": "\\t", "\\u0008": "\\b", "\\u000c": "\\f"}


def json_string_literal(value: Column) -> Column:
    """Each value as an ASCII-only JSON string literal (``\\uXXXX`` escapes, lower-case hex)."""
    def escaped(run: Column) -> Column:
        plain = F.replace(F.replace(run, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        coded = F.regexp_replace(F.lower(F.hex(F.encode(run, "UTF-16BE"))), "(.{4})", r"\\u$1")
        for long, short in SHORT_ESCAPES.items():
            coded = F.replace(coded, F.lit(long), F.lit(short))
        return F.when(F.ascii(run).between(32, 126), plain).otherwise(coded)

    runs = F.regexp_extract_all(value, F.lit("[ -~]+|[^ -~]+"), 0)
    return F.concat(F.lit('"'), F.array_join(F.transform(runs, escaped), ""), F.lit('"'))


def encode_archive_lines(raw: DataFrame) -> DataFrame:
    """The encoded-archive form of each raw line, next to its arrival time."""
    return raw.select("received_at", json_string_literal(F.col("value")).alias("encoded"))

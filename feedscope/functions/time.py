"""Event time of a post, parsed from its text form ``Tue Mar 05 14:03:09 +0000 2024``.

The weekday is skipped rather than checked, the zone must be the literal
``+0000``, and anything else - empty, ISO layout, missing zone, 30 February -
gives NULL instead of an error.  Parsing the ``+0000`` as an offset, and taking
dates and hours from epoch seconds, keeps every result independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout of post and account times once the four weekday characters are skipped.
TIME_LAYOUT = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(created_at: Column | str) -> Column:
    """``created_at`` as a TIMESTAMP, or NULL when it does not follow the layout."""
    c = _col(created_at)
    return F.when(
        (F.length(c) == 30) & (F.substring(c, 4, 1) == " ") & (F.substring(c, 20, 7) == F.lit(" +0000 ")),
        F.try_to_timestamp(F.substring(c, 5, 26), F.lit(TIME_LAYOUT)),
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(86400)) / 3600).cast("int")


def with_event_time(posts: DataFrame, source: str = "created_at") -> DataFrame:
    """Adds ``created_ts`` and ``created_date`` (UTC) to a post frame."""
    return (posts.withColumn("created_ts", event_time(source))
            .withColumn("created_date", utc_date("created_ts")))

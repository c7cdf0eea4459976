"""Times in which the capture received nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots whose neighbours are looked up in one task.
SPAN = 10_000


def capture_gaps(lines: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    """``gap_start, gap_end, gap_seconds``: arrivals at least ``min_gap_seconds`` apart with none between.

    Time is cut into slots as long as the shortest gap.  Two arrivals in one slot are
    closer than that, so the first and last of each slot say everything: the
    lines themselves are never sorted.  Slots then look at the next one within
    spans of slots, and the last of a span at the first of the next span.
    """
    if min_gap_seconds <= 0:
        raise ValueError("min_gap_seconds must be positive")
    width = min_gap_seconds * 1_000_000
    time = F.unix_micros("received_at")
    slots = (lines.where("received_at IS NOT NULL").groupBy(F.floor(time / F.lit(width).cast("decimal(20,0)")).cast("long").alias("slot"))
             .agg(F.min(time).alias("first"), F.max(time).alias("last"))
             .withColumn("span", F.floor(F.col("slot") / SPAN)))
    spans = slots.groupBy("span").agg(F.min("first").alias("first"))
    after = spans.select("span", F.lead("first").over(Window.orderBy("span")).alias("next_span"))  # one row for each span
    next_slot = F.lead("first").over(Window.partitionBy("span").orderBy("slot"))
    gaps = (slots.withColumn("next", next_slot).join(after, "span")
            .select("last", F.coalesce("next", "next_span").alias("next")).where(F.col("next") - F.col("last") >= width))
    return gaps.select(F.timestamp_micros("last").alias("gap_start"), F.timestamp_micros("next").alias("gap_end"),
                       F.expr("(next - last) div 1000000").alias("gap_seconds"))

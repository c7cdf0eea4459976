"""Capture of the live feed: archive every line, keep tracked posts, quarantine rejects.

One ``foreachBatch`` function fans each micro-batch out to five sinks.  The
batch is classified once and persisted for the writes; good and rejected lines
are counted while the first one runs.  Every sink writes
a folder named after the batch id in overwrite mode, so a batch that Spark
replays after a failure, or a restart from the checkpoint, never duplicates a
row in any sink:

* ``raw/``      - every line verbatim, as text
* ``encoded/``  - every line as an ASCII JSON string literal, one per line
* ``posts/``    - good posts matching a tracked term, with the declared post schema
* ``rejects/``  - rejected lines with their reason
* ``counts/``   - good and rejected lines of the batch
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedscope.functions.text import TRACKED_TERMS, with_matched_terms
from feedscope.sources.raw import classify, json_string_literal
from feedscope.streaming.sinks import batch_folder, write_batch

SINKS = ("raw", "encoded", "posts", "rejects", "counts")


def capture_batch(root: str, terms: Sequence[str] = TRACKED_TERMS):
    """The ``foreachBatch`` function writing one micro-batch to every sink under ``root``."""
    def fan_out(batch: DataFrame, batch_id: int) -> None:
        c = classify(batch).persist()
        try:
            seen = Observation()
            (c.observe(seen, F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("rejected"))
             .select("value").write.mode("overwrite").text(batch_folder(f"{root}/raw", batch_id)))
            (c.select(json_string_literal(F.col("value")).alias("value"))
             .write.mode("overwrite").text(batch_folder(f"{root}/encoded", batch_id)))
            kept = (with_matched_terms(c.where(F.col("good")).select("value", "received_at", "post.*"), terms)
                    .where(F.size("matched") > 0))
            write_batch(kept, f"{root}/posts", batch_id)
            write_batch(c.where(~F.col("good")).select("value", "received_at", "reason"),
                        f"{root}/rejects", batch_id)
            counts = batch.sparkSession.range(0, 1, 1, 1).select(
                *[F.lit(seen.get[name]).cast("long").alias(name) for name in ("good", "rejected")], F.lit(batch_id).alias("batch_id"))
            write_batch(counts, f"{root}/counts", batch_id)
        finally:
            c.unpersist()
    return fan_out

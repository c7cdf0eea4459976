"""Replay-safe sinks and running a stream until its input is drained.

``foreachBatch`` may run a micro-batch again after a failure.  Every sink here
overwrites a folder named after the batch id - one that only this stream
writes - so a replay rewrites the same files instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def first_delivery_sink(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lands each ``id`` once, however late it is delivered again.

    A batch is compared with the ids landed by earlier batches.  Ids grow with
    time, so the range of a batch's ids leaves out most of the landed files.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["id"]).persist()
        try:
            new = rows
            if batch_id > 0:
                low, high = rows.agg(F.min("id"), F.max("id")).first()
                landed = (batch.sparkSession.read.schema(batch.schema.add("batch_id", "long")).parquet(root)
                          .where((F.col("batch_id") < batch_id) & F.col("id").between(low, high)))
                new = rows.join(landed.select("id"), "id", "left_anti")
            write_batch(new, root, batch_id)
        finally:
            rows.unpersist()
    return sink


def run_until_drained(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and surfaces its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def drain(writer, checkpoint: str) -> None:
    """Starts a configured ``DataStreamWriter`` on everything available now and waits for it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_drained(q)

"""Looks up corpus-wide values for every document without a join per word or n-gram.

A model over a corpus (counts of words, probabilities of n-grams) is a table of
64-bit keys and numbers that can be too large for one machine, and each document
needs a few thousand of its rows.  Documents therefore travel in compressed
blocks of some megabytes.  Each block asks for its distinct keys once, a shuffled
join answers them, and the answers come back to the block.  A key that occurs in
every document is one row for each block, however often it occurs.

Blocks are numbered by the scan's partitions, so ``docs`` must be a stored table
or a checkpoint: a lost task then rebuilds the same blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.kernels import release_memory
from feedscope.session import fresh_work_dir, ship_library

BLOCK_BYTES = 16 << 20

Keys = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
Answer = Callable[..., pa.Table]


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read from there."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bundles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroups Arrow batches into tables of about ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * size // max(size, 4 * batch.nbytes))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            total += held[-1].nbytes
            if total >= size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def to_blocks(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """Rows of ``docs`` in compressed blocks: ``block``, ``body``, spread by block."""
    ship_library(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, table in enumerate(bundles(batches, size)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([(part << 32) + n], pa.int64()), "body": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.mapInArrow(pack, "block long, body binary").repartition(parts, "block")


def unpack(body: bytes) -> pa.Table:
    with pa.ipc.open_stream(body) as stream:
        return stream.read_all().combine_chunks()


def corpus_counts(docs: DataFrame, keys: Keys, size: int = BLOCK_BYTES) -> DataFrame:
    """``key, n``: what ``keys`` counts in each bundle of documents, summed over the corpus."""
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in bundles(batches, size):
            key, n = keys(table)
            for start in range(0, len(key), 1 << 18):
                part = slice(start, start + (1 << 18))
                yield pa.RecordBatch.from_arrays([pa.array(key[part].view(np.int64)), pa.array(n[part])], ["key", "n"])
            del key, n
            release_memory()

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def answer_blocks(blocks: DataFrame, keys: Keys, values: DataFrame, answer: Answer, schema: str) -> DataFrame:
    """Calls ``answer(documents, keys, *values)`` for each block.

    ``keys`` names the distinct keys of a block and ``values`` holds ``key`` and
    one or more columns of numbers.  Keys without a row are left out.
    """
    columns = [c for c in values.columns if c != "key"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                key, _ = keys(unpack(body.as_buffer()))
                for start in range(0, len(key), 1 << 18):
                    part = key[start:start + (1 << 18)].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block)), pa.array(part)], ["block", "key"])
                release_memory()

    def reply(documents: pa.Table, found: pa.Table) -> pa.Table:
        key, *numbers = (found[c].to_numpy() for c in ("key", *columns))
        out = pa.concat_tables(answer(unpack(x.as_buffer()), key.view(np.uint64), *numbers) for x in documents["body"])
        release_memory()
        return out

    asked = blocks.mapInArrow(ask, "block long, key long")
    found = asked.join(values, "key").select("block", "key", *columns)
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(reply, schema)

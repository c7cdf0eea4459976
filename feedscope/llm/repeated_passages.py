"""Removes passages that already occur earlier in the corpus, byte for byte.

A byte goes if some ``length``-byte string that covers it also starts earlier,
in a document with a smaller id or further up in the same one.

Every such string is assigned to one short anchor inside it, chosen by its
content alone, so equal strings always share their anchor.  Anchors that occur
once settle most of the text.  Around the others the bytes are brought together
by anchor, where equal strings meet and all but the first are marked.  What some
megabytes of text repeat among themselves is settled there, so a line that most
documents share is sent on once for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.blocks import bundles, to_blocks, unpack
from feedscope.llm.kernels import SpanHasher, counted, slices, utf8
from feedscope.session import ship_library

BLOCK_BYTES = 8 << 20
SLICE = 2 << 20
#: Room for a position in the longest text, beside the leading bits of a hash.
_PLACE = np.uint64((1 << 31) - 1)


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``key, text, first, last``: each anchor with the starts of the strings assigned to it.

    The anchor of a string is its part of ``2/5 length`` bytes with the smallest
    hash, the leftmost one of equals.
    """
    empty = np.zeros(0, np.int64)
    width = max(1, 2 * length // 5)
    hashes = SpanHasher(data).windows(width)
    span = length - width + 1
    if len(hashes) < span:
        return np.zeros(0, np.uint64), empty, empty, empty
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    count = np.maximum(np.diff(at) - length + 1, 0)
    text = np.repeat(np.arange(len(at) - 1), count)
    starts = at[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    if not len(starts):
        return np.zeros(0, np.uint64), empty, empty, empty
    places = (least[starts] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    last = np.r_[first[1:], len(places)] - 1
    return hashes[places[first]], text[first], starts[first], starts[last]


def _text_slices(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, at = utf8(table["text"])
    for start, stop in slices(np.diff(at), SLICE):
        yield start, data[at[start]:at[stop]], at[start:stop + 1] - at[start]


def repeated_anchors(blocks: DataFrame, length: int) -> DataFrame:
    """``block, key`` of the anchors that occur at least twice in the corpus."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                found = [anchors(data, at, length)[0] for _, data, at in _text_slices(unpack(body.as_buffer()))]
                key, n = counted(np.concatenate([np.zeros(0, np.uint64), *found]))
                for start in range(0, len(key), 1 << 18):
                    part = slice(start, start + (1 << 18))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(key[part]), block)), pa.array(key[part].view(np.int64)), pa.array(n[part])], ["block", "key", "n"])

    asked = blocks.mapInArrow(ask, "block long, key long, n long")
    return asked.withColumn("total", F.sum("n").over(Window.partitionBy("key"))).where("total > 1").select("block", "key")


def redundant(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Which pieces, given in order, hold only strings that earlier pieces or their own beginning have."""
    count = last - first + 1
    begins = np.cumsum(count) - count
    starts = np.repeat(first - begins, count) + np.arange(count.sum())
    hashes = SpanHasher(data).spans(starts, starts + length)
    order = np.argsort(hashes, kind="stable")
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return np.logical_and.reduceat(later, begins) if len(begins) else np.zeros(0, bool)


def surroundings(blocks: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """``key, doc_id, block, text, start, stop, bytes``: what the strings at each repeated anchor cover.

    ``bytes`` is null, and ``key`` any number, where all of it is known to repeat.
    """

    def cut(documents: pa.Table, found: pa.Table) -> pa.Table:
        keys, out = np.sort(found["key"].to_numpy()), []
        for block, body in zip(documents["block"].to_pylist(), documents["body"]):
            table = unpack(body.as_buffer())
            ids = table["doc_id"].combine_chunks()
            place = np.argsort(pc.sort_indices(ids, null_placement="at_end").to_numpy())
            for offset, data, at in _text_slices(table):
                key, text, first, last = anchors(data, at, length)
                key = key.view(np.int64)
                near = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                some = np.flatnonzero(keys[near] == key) if len(keys) else np.zeros(0, np.int64)
                some = some[np.lexsort((first[some], text[some], place[text[some] + offset]))]
                text, first, last, raw = text[some], first[some], last[some], data.tobytes()
                known = redundant(data, first, last, length)
                out.append(pa.table({
                    "key": np.where(known, block, key[some]), "doc_id": ids.take(pa.array(text + offset)),
                    "block": np.full(len(some), block), "text": text + offset, "start": first - at[:-1][text], "stop": last + length - at[:-1][text],
                    "bytes": pa.array([None if k else raw[a:b + length] for a, b, k in zip(first.tolist(), last.tolist(), known.tolist())], pa.binary())}))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        cut, "key long, doc_id long, block long, text long, start long, stop long, bytes binary")


def later_copies(pieces: DataFrame, length: int) -> DataFrame:
    """``block, text, start, stop``: bytes covered by strings that also start earlier."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, seen = None, np.zeros(0, np.uint64)
        for table in bundles(batches, 4 << 20):
            unseen = pc.is_valid(table["bytes"])
            yield from table.filter(pc.invert(unseen)).select(["block", "text", "start", "stop"]).combine_chunks().to_batches()
            table = table.filter(unseen)
            if not len(table):
                continue
            column = table["bytes"].combine_chunks().cast(pa.large_binary())
            at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2], np.uint8)[at[0]:at[-1]]
            at = at - at[0]
            count = np.diff(at) - length + 1
            piece = np.repeat(np.arange(len(count)), count)
            shift = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
            hashes = SpanHasher(data).windows(length)[at[:-1][piece] + shift]
            order = np.argsort(hashes, kind="stable")
            later = np.zeros(len(hashes), bool)
            later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
            keys = table["key"].to_numpy()
            if keys[0] == open_key:  # the anchor began in the last bundle
                later[np.isin(hashes, seen)] = True
            if keys[-1] != open_key:
                open_key, seen = keys[-1], seen[:0]
            seen = np.union1d(seen, hashes[keys[piece] == open_key])
            marked = np.flatnonzero(later)
            new = np.r_[True, (np.diff(marked) > 1) | (np.diff(piece[marked]) > 0)][:len(marked)]
            first, last = marked[new], marked[np.r_[new[1:], True][:len(marked)]]
            if len(first):
                of = pa.array(piece[first])
                start = table["start"].to_numpy()[piece[first]]
                yield pa.RecordBatch.from_arrays([
                    table["block"].combine_chunks().take(of), table["text"].combine_chunks().take(of),
                    pa.array(start + shift[first]), pa.array(start + shift[last] + length)], ["block", "text", "start", "stop"])

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", F.col("doc_id").asc_nulls_last(), "block", "text", "start"]
    return (pieces.repartition(parts, "key").sortWithinPartitions(*order)
            .mapInArrow(mark, "block long, text long, start long, stop long"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document; ``kept`` is what is left, in UTF-8 bytes.

    Matches stay inside a document and are judged on the input as it came.
    A null text counts as empty; texts under ``length`` bytes stay whole.  Rows
    that share an id keep the order of the table's files.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = to_blocks(docs, BLOCK_BYTES)
    copies = later_copies(surroundings(blocks, repeated_anchors(blocks, length), length), length)

    def rest(documents: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        for body in documents["body"]:
            table = unpack(body.as_buffer())
            data, at = utf8(table["text"])
            text = found["text"].to_numpy()
            edges = np.bincount(at[text] + found["start"].to_numpy(), minlength=len(data) + 1).astype(np.int32)
            edges -= np.bincount(at[text] + found["stop"].to_numpy(), minlength=len(data) + 1).astype(np.int32)
            keep = np.cumsum(edges)[:-1] == 0
            begins = np.r_[True, keep[:-1]][:len(keep)] & ~keep
            begins[at[:-1][at[:-1] < at[1:]]] = ~keep[at[:-1][at[:-1] < at[1:]]]
            left, spans = np.r_[0, np.cumsum(keep)], np.r_[0, np.cumsum(begins)]
            kept, ends = data[keep].tobytes(), left[at]
            out.append(pa.table({
                "doc_id": table["doc_id"], "n_bytes": np.diff(at), "n_removed": np.diff(at) - np.diff(ends), "n_spans": np.diff(spans[at]),
                "kept": pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())}))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(
        rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

"""Finds rows of another label that look almost as close to an anchor as its positives.

Anchors meet all rows in blocks.  Of each block only pairs that can still count go
on: an anchor's best positives, then the best negatives in the window below each of
them.  The pairs are shuffled by anchor and sorted by falling score, so one pass
over the stream opens a window at each positive and emits the negatives that follow.
It holds a few open windows, never an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.common import first_per_key, rank_within
from feedscope.llm.blocks import saved, to_blocks, unpack
from feedscope.session import ship_library

#: Pairs scored at once.
PAIRS = 1 << 22
ANCHOR_BYTES = 2 << 20
PAIR_SCHEMA = "anchor long, score long, negative boolean, id long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``id, label, v``: components times ``scale`` as integers, of rows that can take part."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    F.transform(number, lambda x: F.floor(x * scale)).alias("v")))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def first_columns(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` highest finite scores; ties go to the first columns."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, -count, axis=1)[:, -count]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], column[rank < count]


def best_positives(anchors: dict, rows: dict, count: int) -> Iterator[dict]:
    """Each anchor's best rows of the same label in a block."""
    for label in np.intersect1d(anchors["label"], rows["label"]):
        mine, theirs = (np.flatnonzero(side["label"] == label) for side in (anchors, rows))
        step = max(1, PAIRS // len(theirs))
        for start in range(0, len(mine), step):
            part = mine[start:start + step]
            scores = anchors["v"][part] @ rows["v"][theirs].T
            scores[anchors["id"][part][:, None] == rows["id"][theirs]] = -np.inf
            i, j = first_columns(scores, count)
            yield {"anchor": anchors["id"][part][i], "score": scores[i, j].astype(np.int64),
                   "negative": np.zeros(len(i), bool), "id": rows["id"][theirs[j]]}


def best_negatives(anchors: dict, rows: dict, count: int, percent: int) -> Iterator[dict]:
    """Each anchor's best rows of other labels in a block, below each of its positives."""
    tops = anchors["tops"]  # scores of the positives; NaN where there are fewer
    step = max(1, PAIRS // len(rows["id"]))
    for start in range(0, len(tops), step):
        part = slice(start, start + step)
        scores = anchors["v"][part] @ rows["v"].T
        scores[anchors["label"][part][:, None] == rows["label"]] = -np.inf
        found = []
        for top in tops[part].T:
            inside = (scores <= top[:, None]) & (100 * scores >= percent * top[:, None])
            some = np.flatnonzero(inside.any(1))
            if len(some):
                i, j = first_columns(np.where(inside[some], scores[some], -np.inf), count)
                found.append(some[i] * scores.shape[1] + j)
        i, j = np.divmod(np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64), scores.shape[1])
        yield {"anchor": anchors["id"][part][i], "score": scores[i, j].astype(np.int64),
               "negative": np.ones(len(i), bool), "id": rows["id"][j]}


def meet(anchors: DataFrame, blocks: DataFrame, score: Callable[[dict, dict], Iterator[dict]]) -> DataFrame:
    """What ``score`` finds between all anchors and all blocks of rows.

    Blocks are dealt to as many lanes as there are shuffle partitions, and each lane gets all anchors.
    """
    lanes = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = to_blocks(anchors, ANCHOR_BYTES).select(F.col("body").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    dealt = blocks.select("body", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int").alias("lane"))

    def columns(table: pa.Table, width: int) -> dict:
        table = table.sort_by("id")
        out = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "v": matrix(table["v"], width)}
        if "tops" in table.column_names:
            sizes = [len(x) for x in table["tops"]]
            out["tops"] = matrix(table["tops"], max(sizes))
            out["tops"][np.arange(max(sizes)) >= np.array(sizes)[:, None]] = np.nan
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, body in zip(batch["asked"], batch["body"]):
                tables = unpack(asked.as_buffer()), unpack(body.as_buffer())
                width = max(len(v) for table in tables for v in table["v"])
                for found in score(*(columns(table, width) for table in tables)):
                    yield pa.RecordBatch.from_pydict(found)

    return dealt.join(asked, "lane").select("asked", "body").mapInArrow(run, PAIR_SCHEMA)


def negatives_below(pairs: Iterator[tuple], count: int, percent: int) -> Iterator[tuple]:
    """The negatives of each positive, from pairs sorted by anchor, falling score, positives first, and id."""
    current, windows = None, []
    for anchor, score, negative, other in pairs:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([other, score, 0])
            continue
        windows = [w for w in windows if w[2] < count and 100 * score >= percent * w[1]]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], other, window[1], score


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` chooses the anchors.
    A score is the inner product of two vectors whose components were multiplied
    by ``scale`` and rounded down, so scores are exact.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each of them the
    ``negatives`` best rows of other labels are returned that score at most as much
    and at least ``percent`` of it; ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part.  Shorter vectors count as if they ended in zeros.  Repeated rows count as often
    as they occur, but an anchor is searched for once and never meets its own id.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = whole_vectors(vectors, scale)
    blocks = saved(to_blocks(rows), "vector-blocks")
    anchors = whole_vectors(vectors.where(is_anchor), scale)
    anchors = saved(first_per_key(anchors, ["id"], [F.col("label"), F.col("v")]), "anchors")
    found = meet(anchors, blocks, lambda a, r: best_positives(a, r, positives))
    best = saved(rank_within(found, ["anchor"], [F.desc("score"), F.col("id")], positives).drop("rank"), "positives")
    tops = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("tops"))
    asked = saved(anchors.join(tops, "id"), "windows")
    pairs = best.union(meet(asked, blocks, lambda a, r: best_negatives(a, r, negatives, percent)))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        sorted_pairs = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held = []
        for row in negatives_below(sorted_pairs, negatives, percent):
            held.append(row)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (pairs.repartition(parts, "anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
            .mapInArrow(stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))

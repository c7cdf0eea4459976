"""Scores texts with a context-tree weighting model of their bytes.

A byte is coded as eight binary choices.  Each choice is predicted from the
bytes before it by a Krichevsky-Trofimov estimate at every context length from 0
to ``depth``, and the tree weighs the lengths by how well each explained the
training text.  Byte counts, node weights and predictions are tables that grow
with the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.blocks import answer_blocks, corpus_counts, saved, to_blocks
from feedscope.llm.kernels import SPACES, KeyCounts, KeyIndex, SpanHasher, counted, slices, utf8

SPACE, END = 32, 10
#: Bytes handled at once; keeps working arrays near the processor's cache.
SLICE = 1 << 20
#: Keys of the tree handled at once, rounded up to whole subtrees.
KEYS = 1 << 20
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(SPACES)] = SPACE
_PLAIN[65:91] += 32
_WORD = np.uint64(1 << 63)


def plain_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as lower-case words that each end in a space, and an end byte after each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    data, at = utf8(pc.binary_join_element_wise(texts, pa.scalar(" \n", pa.large_string()), pa.scalar("", pa.large_string())))
    data = _PLAIN[data]
    data[at[1:] - 1] = END
    keep = data != SPACE
    keep[1:] |= (data[:-1] != SPACE) & (data[:-1] != END)
    return data[keep], np.r_[0, np.cumsum(keep)[at[1:] - 1]]


def token_keys(data: np.ndarray) -> np.ndarray:
    """A key for each word and each end byte, in order."""
    ends = np.flatnonzero((data == SPACE) | (data == END))
    starts = np.r_[0, ends[:-1] + 1]
    return SpanHasher(data).spans(starts, np.where(data[ends] == END, ends + 1, ends)) | _WORD


def context_keys(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it in its text; before a text stand end bytes."""
    keys = data.astype(np.uint64)
    for back in range(1, depth + 1):
        before = np.r_[np.full(back, END, np.uint8), data[:-back]][:len(data)]
        for first in range(back):
            before[(at[:-1] + first)[at[:-1] + first < at[1:]]] = END
        keys |= before.astype(np.uint64) << np.uint64(8 * back)
    return keys


def held_out(ids: pa.ChunkedArray, folds: int, fold: int) -> np.ndarray:
    """Whether the checksum of each id's digits falls into the fold kept out of training."""
    return np.array([x is not None and zlib.crc32(str(x).encode()) % folds == fold for x in ids.to_pylist()], bool)


def _text_slices(table: pa.Table):
    sizes = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
    for start, stop in slices(sizes, SLICE):
        yield start, stop, *plain_bytes(table["text"].slice(start, stop - start))


def _keys(depth: int, folds: int, fold: int):
    """Distinct keys of some documents, counted in those for training only."""

    def keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        test = held_out(table["doc_id"], folds, fold)
        found = KeyCounts()
        for start, stop, data, at in _text_slices(table):
            ends = np.flatnonzero((data == SPACE) | (data == END))
            for pair, where in ((token_keys(data), ends), (context_keys(data, at, depth), np.arange(len(data)))):
                tested = test[start:stop][np.searchsorted(at, where, side="right") - 1]
                for side in (True, False):
                    key, n = counted(pair[tested == side])
                    found.add(key, n * (not side))
        return found.total()

    return keys


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after six steps up; exact to about 1e-9 for x >= 0.5."""
    y = x + 6
    steps = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - steps


class Level:
    """All nodes of one context length: a node is a context with the bits of the next byte so far.

    ``zeros`` and ``ones`` count the next bits seen there and ``below`` is the
    log weight of the longer contexts.
    """

    def __init__(self, nodes, zeros, ones, below=None):
        self.nodes, at, self.inside = np.unique(nodes, return_index=True, return_inverse=True)
        total = lambda x: np.bincount(self.inside, x, len(self.nodes))
        self.zeros, self.ones = total(zeros), total(ones)
        self.all = (_log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
                    - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi))
        self.stop = np.ones(len(self.nodes))
        if below is not None:
            below = total(below)
            self.stop = 1 / (1 + np.exp(np.minimum(below - self.all, 700)))
            self.all = np.logaddexp(self.all, below) - math.log(2)

    def up(self, length: int) -> Level:
        """The level of contexts one byte shorter, of ``length`` bytes."""
        parents = self.nodes & np.uint64((1 << 8 * length + 8) - 1)
        return Level(parents, self.zeros, self.ones, self.all)

    def chance(self, sure, open_):
        """Chance of a 1, as a sum over the lengths so far, and the weight left for longer contexts."""
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return sure + open_ * self.stop * one, open_ * (1 - self.stop)


def _levels(keys: np.ndarray, n: np.ndarray, depth: int, top: int) -> list[Level]:
    """Levels from ``depth`` to ``top`` context bytes; the first one's ``inside`` has eight parts, one for each bit."""
    context, byte = keys >> np.uint64(8) << np.uint64(8), (keys & np.uint64(255)) | np.uint64(256)
    nodes = np.concatenate([context | byte >> np.uint64(8 - bit) for bit in range(8)])
    one = np.concatenate([(byte >> np.uint64(7 - bit)) & np.uint64(1) for bit in range(8)]).astype(np.float64)
    n = np.tile(n.astype(np.float64), 8)
    levels = [Level(nodes, n * (1 - one), n * one)]
    for length in range(depth - 1, top - 1, -1):
        levels.append(levels[-1].up(length))
    return levels


def whole_subtrees(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.Table]:
    """Tables of at least ``KEYS`` keys that end where a subtree does, from keys sorted by subtree."""
    held, count, last = [], 0, None
    for batch in batches:
        tree = (batch["key"].to_numpy() >> 8) & ((1 << 8 * top) - 1)
        new = np.flatnonzero(tree != last) if count >= KEYS else []
        if len(new):
            yield pa.Table.from_batches([*held, batch.slice(0, new[0])])
            held, count, batch = [], 0, batch.slice(new[0])
        held.append(batch)
        count, last = count + batch.num_rows, tree[-1]
    if held:
        yield pa.Table.from_batches(held)


def tree_model(counts: DataFrame, depth: int) -> DataFrame:
    """``key, value``: log10 probability of each byte after its context.

    ``counts`` has a row for every context and byte (``key`` as made by
    ``context_keys``) with its count ``n``, which may be 0.  Contexts that share
    their last bytes form a subtree; a task handles its subtrees one after another,
    each of at most 2^24 keys.  The top of the tree, with contexts of up to ``depth - 3``
    bytes, is what the subtrees' roots add up to.
    """
    top = depth - 2
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = F.expr(f"shiftright(key, 8) & {(1 << 8 * top) - 1}")
    counts = counts.withColumn("tree", split).repartition(parts, "tree").sortWithinPartitions("tree").drop("tree")

    def roots(batches):
        for table in whole_subtrees(batches, top):
            level = _levels(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), depth, top)[-1]
            yield pa.RecordBatch.from_pydict({
                "node": level.nodes.view(np.int64), "zeros": level.zeros, "ones": level.ones, "below": level.all})

    roots_ = counts.mapInArrow(roots, "node long, zeros double, ones double, below double")
    parent = F.col("node").bitwiseAND((1 << 8 * top) - 1)
    crown = roots_.groupBy(parent.alias("node")).agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow().to_pandas()
    levels = [Level(crown["node"].to_numpy().view(np.uint64), *(crown[c].to_numpy() for c in ("zeros", "ones", "below")))]
    for length in range(top - 2, -1, -1):
        levels.append(levels[-1].up(length))
    sure, open_ = levels[-1].chance(np.zeros(len(levels[-1].nodes)), 1.0)
    for longer, shorter in zip(levels[-2::-1], levels[:0:-1]):
        sure, open_ = longer.chance(sure[shorter.inside], open_[shorter.inside])
    crown_nodes = levels[0].nodes

    def values(batches):
        for table in whole_subtrees(batches, top):
            key = table["key"].to_numpy().view(np.uint64)
            levels = _levels(key, table["n"].to_numpy(), depth, top)
            at = np.searchsorted(crown_nodes, levels[-1].nodes & np.uint64((1 << 8 * top) - 1))
            one, rest = levels[-1].chance(sure[at], open_[at])
            for longer, shorter in zip(levels[-2::-1], levels[:0:-1]):
                one, rest = longer.chance(one[shorter.inside], rest[shorter.inside])
            value = np.zeros(len(key))
            for bit, inside in enumerate(levels[0].inside.reshape(8, -1)):
                is_one = (key >> np.uint64(7 - bit)) & np.uint64(1) == 1
                value += np.log10(np.where(is_one, one[inside], 1 - one[inside]))
            yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "value": value})

    return counts.mapInArrow(values, "key long, value double")


def score_texts(docs: DataFrame, depth: int = 5, folds: int = 5, fold: int = 1) -> DataFrame:
    """The log10 probability of every text under a model of the documents outside ``fold``.

    Texts are compared as lower-case words with one end mark.  Besides ``score``
    the result has the same text's ``base_score`` under smoothed word
    frequencies, ``bits_per_byte`` (the model's code length), ``n_tokens``,
    ``n_known`` (tokens seen in training) and ``train_tokens``.  A null text
    counts as empty, a null id as training data; every row gives one row, and
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keys = _keys(depth, folds, fold)
    counts = saved(corpus_counts(docs, keys), "corpus-counts")
    words = counts.where("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    model = tree_model(counts.where("key >= 0"), depth)
    values = words.select("key", F.col("n").cast("double").alias("value")).unionByName(model)

    def answer(table: pa.Table, key: np.ndarray, value: np.ndarray) -> pa.Table:
        index, out = KeyIndex(key), []
        test = held_out(table["doc_id"], folds, fold)
        for start, stop, data, at in _text_slices(table):
            seen = value[index.find(token_keys(data))]
            ends = np.flatnonzero((data == SPACE) | (data == END))
            first = np.searchsorted(ends, at[:-1])
            bytes_ = value[index.find(context_keys(data, at, depth))]
            score = np.add.reduceat(bytes_, at[:-1])
            out.append(pa.table({
                "doc_id": table["doc_id"].slice(start, stop - start), "held_out": test[start:stop],
                "n_tokens": np.diff(np.r_[first, len(ends)]), "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                "train_tokens": np.full(stop - start, total, np.int64),
                "base_score": np.add.reduceat(np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1))), first),
                "score": score, "bits_per_byte": -score / math.log10(2) / np.diff(at)}))
        return pa.concat_tables(out)

    return answer_blocks(to_blocks(docs), keys, values, answer,
                         "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                         "base_score double, score double, bits_per_byte double")

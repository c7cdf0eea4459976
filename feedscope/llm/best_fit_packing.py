"""Packs tokenised documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths, as attention stays inside a piece).  The largest
pieces go first; each goes to the open sequence that fits it in all three and
suits it best, either by the smallest weighted remainder or by the largest
weighted dot product of its needs and what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedscope.llm.blocks import bundles, saved
from feedscope.llm.kernels import KeyIndex, SpanHasher, slices, utf8, word_bounds
from feedscope.session import ship_library

#: Ends every document.
END_ID = 0
#: Words remembered by a worker; past that it starts afresh, which only costs time.
MEMORY_WORDS = 1_500_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and case.

    No token of theirs spans two words, so each distinct word is encoded once
    and texts are put together from the words' ids.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.forget()

    def forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.full(1, END_ID, np.uint32)
        self.first, self.size = np.zeros(1, np.int64), np.ones(1, np.int64)  # entry 0 is the end

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        got = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, got), np.int64, len(got))
        self.keys = np.r_[self.keys, keys]
        self.first = np.r_[self.first, len(self.ids) + np.cumsum(size) - size]
        self.size = np.r_[self.size, size]
        self.ids = np.r_[self.ids, np.fromiter((i for x in got for i in x), np.uint32, int(size.sum()))]

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text closed by ``END_ID``, and where each text starts."""
        data, at = utf8(texts)
        data = _LOWER[data]
        starts, ends, first = word_bounds(data, at)
        keys = SpanHasher(data).spans(starts, ends)
        if len(self.keys) > MEMORY_WORDS:
            self.forget()
        found = KeyIndex(self.keys).find(keys)
        if (new := np.flatnonzero(found < 0)).size:
            fresh, where = np.unique(keys[new], return_index=True)
            raw, where = data.tobytes(), new[where]
            self.learn(fresh, [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            found[new] = len(self.keys) - len(fresh) + np.searchsorted(fresh, keys[new])
        words = np.insert(found + 1, first[1:], 0)
        size = self.size[words]
        stop = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[words] - (stop - size), size) + np.arange(size.sum())]
        return ids, np.r_[0, stop[first[1:] + np.arange(len(at) - 1)]]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(model: str) -> WordTokenizer:
    if (key := hash(model)) not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(model)
    return _tokenizers[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of every document's pieces."""
    ship_library(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    model_ = docs.sparkSession.sparkContext.broadcast(model)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model_.value)
        for table in bundles(batches, 8 << 20):
            sizes = np.diff(utf8(table["text"])[1])
            for begin, stop in slices(sizes, 2 << 20):
                ids, at = tokenizer.encode(table["text"].slice(begin, stop - begin))
                length = np.diff(at)
                pieces = -(-length // max_tokens)
                doc = np.repeat(np.arange(len(length)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * max_tokens
                size = np.minimum(length[doc] - start, max_tokens)
                raw, where = memoryview(ids.astype("<u4").view(np.uint8)), at[:-1][doc] + start
                crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(where.tolist(), size.tolist())]
                columns = {"doc_id": table["doc_id"].slice(begin, stop - begin).combine_chunks().take(pa.array(doc)),
                           "piece": pa.array(piece, pa.int32()), "start": start, "length": size, "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.r_[where, at[-1]], pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(sizes: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float], rule: str) -> np.ndarray:
    """The bin of each piece, for ``sizes`` in tokens given largest first."""
    full = np.array(capacity, np.float64)
    scale = np.array(weights, np.float64) / full**2
    left = np.empty((3, len(sizes)))
    bins, numbers, opened, live = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0, 0
    smallest = np.array([sizes[-1], 1, sizes[-1] ** 2], np.float64) if len(sizes) else full
    for i, size in enumerate(sizes.tolist()):
        need = np.array([size, 1, size * size], np.float64)
        now = left[:, :live]
        fits = np.flatnonzero((now >= need[:, None]).all(0))
        if fits.size:
            after = now[:, fits] - need[:, None]
            suits = scale @ after**2 if rule == "norm" else -((scale * need) @ now[:, fits])
            b = fits[np.argmin(suits)]
        else:
            b, live, opened = live, live + 1, opened + 1
            left[:, b], numbers[b] = full, opened - 1
        left[:, b] -= need
        bins[i] = numbers[b]
        if (left[:, b] < smallest).any():  # nothing fits any more: its place goes to the last open bin
            live -= 1
            left[:, b], numbers[b] = left[:, live], numbers[live]
    return bins


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, max_documents: int | None = None,
                   max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
                   rule: str = "norm", group_pieces: int = 20_000, with_ids: bool = False) -> DataFrame:
    """Places every document's tokens in sequences of at most ``max_tokens``.

    Documents longer than that are cut; their full pieces fill a sequence each.
    The rest is dealt at random into groups of about ``group_pieces`` that are
    packed independently, so a task's work stays bounded while each group is
    large enough to fill its sequences.  Returns a row for each piece with its
    ``sequence_id`` and ``offset``.  A null or empty text is its end token
    alone; repeated rows are packed as often as they occur.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, max_tokens, with_ids), "token-pieces")
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    lone = F.col("length") == max_tokens
    count = pieces.where(~lone).count()
    groups = max(1, round(count / group_pieces))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins = best_fit(group["length"].to_numpy(), capacity, weights, rule)
        group["sequence_id"] = bins * groups + key[0]
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="part")

    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    packed = pieces.where(~lone).withColumn("part", part).groupBy("part").applyInPandas(place, schema)
    alone = pieces.where(lone).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone)

"""Joins documents whose sets of five-word shingles are at least 0.8 alike.

MinHash signatures are cut into bands; texts that share a band are candidates
and are compared on their full shingle sets.  Equal texts are collapsed first,
and candidates are compared inside a task, which returns one row for each text:
how many documents it is linked to and one link that keeps its group connected.
So the output grows with the documents, whatever the size of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.common import first_per_key
from feedscope.llm.blocks import bundles, saved
from feedscope.llm.kernels import SpanHasher, mix, slices, utf8, word_bounds
from feedscope.operators.graphs import connected_components
from feedscope.session import ship_library

WORDS = 5
#: Texts compared with each other in one task; larger candidate groups are compared block by block.
GROUP_TEXTS = 1500
#: Shingles compared at once.
COLUMNS = 4096
_FACTORS = np.random.default_rng(11).integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)


def band_count(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` minima needed to catch a pair of that similarity with that chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit shingle hashes of all texts, and where each text's begin.

    A text of one to four words has a single shingle of them all; one without words has none.
    """
    data, at = utf8(texts)
    starts, ends, first = word_bounds(data, at)
    words = SpanHasher(data).spans(starts, ends)
    size = np.diff(first)
    count = np.where(size >= WORDS, size - WORDS + 1, np.minimum(size, 1))
    begins = np.r_[0, np.cumsum(count)]
    at = np.repeat(first[:-1] - begins[:-1], count) + np.arange(begins[-1])
    padded = np.r_[words, np.zeros(WORDS, np.uint64)]
    room = np.repeat(size, count)
    total = np.zeros(len(at), np.uint64)
    for j, factor in enumerate(_FACTORS):
        total += np.where(room > j, padded[at + j], np.uint64(0)) * factor
    return mix(total), begins


class BandHasher:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int):
        rng = np.random.default_rng(5)
        self.bands, self.rows = bands, rows
        self.flips = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
        self.factors = rng.integers(0, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)

    def __call__(self, hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """A row of band hashes for each set; sets must not be empty."""
        small = (hashes >> np.uint64(32)).astype(np.uint32)
        out = np.zeros((self.bands, len(begins) - 1), np.uint64)
        for i, (flip, factor) in enumerate(zip(self.flips, self.factors)):
            least = np.minimum.reduceat((small ^ flip) * factor, begins[:-1])
            out[i // self.rows] = mix(out[i // self.rows] + least + np.uint64(i + 1))
        return out.T


def text_key() -> list:
    """128 bits that stand for a text; null counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def distinct_texts(docs: DataFrame, hasher: BandHasher) -> DataFrame:
    """One row for each different text: ``id``, its key, ``copies``, ``first_doc`` and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in bundles(batches, 8 << 20):
            for start, stop in slices(np.diff(utf8(table["text"])[1]), 400_000):
                part = table.slice(start, stop - start)
                hashes, begins = shingles(part["text"])
                some = np.flatnonzero(np.diff(begins))
                bands = np.zeros((len(part), hasher.bands), np.uint64)
                if len(some):
                    bands[some] = hasher(hashes, np.r_[begins[:-1][some], begins[-1]])
                ends = np.r_[0, np.cumsum(np.where(np.diff(begins) > 0, hasher.bands, 0))]
                yield pa.RecordBatch.from_pydict({
                    **{c: part[c].combine_chunks() for c in ("doc_id", "k1", "k2")},
                    "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[some].ravel().view(np.int64)))})

    signed = docs.select("doc_id", *text_key(), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, k1 long, k2 long, bands array<long>")
    texts = signed.groupBy("k1", "k2").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands"))
    return saved(texts.withColumn("id", F.monotonically_increasing_id()), "distinct-texts")


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``bucket, band, n, id``: texts that share a band.

    Of bands shared by exactly the same texts only the first is kept.
    """
    banded = (texts.select("id", F.posexplode("bands").alias("band", "hash"))
              .select("id", "band", F.xxhash64("band", "hash").alias("bucket")))
    shared = banded.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("band").alias("band"),
        F.bit_xor(F.xxhash64("id")).alias("m1"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("m2")).where("n > 1")
    chosen = (shared.groupBy("n", "m1", "m2").agg(F.min(F.struct("band", "bucket")).alias("b"))
              .select("n", F.col("b.band").alias("band"), F.col("b.bucket").alias("bucket")))
    return banded.drop("band").join(chosen, "bucket")


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = list(zip(*[batch[k].to_pylist() for k in keys]))
        start = 0
        for i, value in enumerate(values):
            if value != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets shares."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    mine = shared[column]
    owner, column = owner[mine], number[column[mine]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    total = int(shared.sum())
    for begin in range(0, total, COLUMNS):
        a, b = np.searchsorted(column, (begin, begin + COLUMNS))
        has = np.zeros((len(sets), min(COLUMNS, total - begin)), np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        out += has @ has.T
    return out


def compare(group: pa.Table, similarity: float) -> dict[str, np.ndarray]:
    """Verified links among the texts of one group: ``id, hub, links`` for each linked text."""
    ids, side = group["id"].to_numpy(), group["side"].to_numpy()
    band, copies = group["band"][0].as_py(), group["copies"].to_numpy()
    bands = np.array(group["bands"].to_pylist())
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
    common, size = common_counts(sets), np.array([len(s) for s in sets], np.float32)
    linked = common >= similarity * (size[:, None] + size - common) - 1e-3
    np.fill_diagonal(linked, False)
    if side.any():  # two blocks of a larger group: each block is compared with itself elsewhere
        linked &= side[:, None] != side
    first = linked.copy()
    for earlier in range(band):  # a pair counts in the first band it shares
        first &= bands[:, earlier][:, None] != bands[:, earlier]
    hub = np.arange(len(ids))
    while True:
        near = np.minimum(hub, np.where(linked, hub, len(ids)).min(1))
        near = near[near]
        if (near == hub).all():
            break
        hub = near
    some = linked.any(1)
    return {"id": ids[some], "hub": ids[hub][some], "links": (first @ copies)[some]}


def text_links(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``id, hub, links`` rows from all candidate groups."""
    members = candidate_groups(texts)
    members = saved(members, "candidate-groups")
    wanted = texts.join(members.select("id").distinct(), "id", "left_semi").select("id", "k1", "k2", "first_doc", "copies", "bands")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, begins = shingles(batch["text"])
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("id", "copies", "bands")], pa.array(sets, pa.binary())], ["id", "copies", "bands", "shingles"])

    keyed = docs.select("doc_id", *text_key(), F.col("text").cast("string").alias("text"))
    found = (keyed.join(wanted, ["k1", "k2"]).where(F.col("doc_id").eqNullSafe(F.col("first_doc")))
             .select("id", "copies", "bands", "text")
             .mapInArrow(gather, "id long, copies long, bands array<long>, shingles binary").dropDuplicates(["id"]))
    return compare_members(members, found, similarity)


def compare_members(members: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """``id, hub, links`` of the sets linked inside each bucket of ``members``; large buckets go block by block.

    ``members`` has ``bucket, band, n, id`` and ``found`` the sets: ``id, copies, bands, shingles``.
    """

    blocks = F.ceil(F.col("n") / GROUP_TEXTS).cast("int")
    mine = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")).cast("int")
    placed = (members.withColumn("blocks", blocks).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "bucket", "band", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
                      (F.col("mine") > F.col("other")).alias("side")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["bucket", "i", "j"]):
            if group.num_rows > 1:
                yield pa.RecordBatch.from_pydict(compare(group, similarity))

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.join(found, "id").repartition(parts, "bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(verify, "id long, hub long, links long"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, group`` of everything linked directly or through others."""
    edges = links.where("id != hub").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    edges = edges.union(edges.select("dst", "src")).distinct()
    groups = connected_components(edges.select(F.col("src").alias("id")).distinct(), edges)
    return groups.select(F.col("user_id").alias("id"), F.col("component_id").alias("group"))


def near_duplicate_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9995, rows: int = 5) -> DataFrame:
    """``k1, k2, id, first_doc, copies, links, class_text, class_id`` of every different text.

    ``class_text`` is the text that stands for the group and ``class_id`` its
    smallest document id.
    """
    ship_library(docs.sparkSession)
    texts = distinct_texts(docs, BandHasher(band_count(similarity, recall, rows), rows))
    links = saved(text_links(docs, texts, similarity), "text-links")
    texts = (texts.drop("bands")
             .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(linked_groups(links), "id", "left")
             .withColumns({"links": F.coalesce("links", F.lit(0)), "group": F.coalesce("group", "id")}))
    # Documents with ids come first.
    first = F.min(F.struct(F.col("first_doc").isNull().alias("no_id"), "first_doc", "id")).alias("f")
    classes = texts.groupBy("group").agg(first).select("group", F.col("f.id").alias("class_text"), F.col("f.first_doc").alias("class_id"))
    return texts.join(classes, "group").drop("group")


def link_documents(docs: DataFrame, **settings) -> DataFrame:
    """``doc_id, class_id, n_links`` of every document.

    Documents are linked if their shingle sets are at least ``similarity``
    alike, or their texts are equal; a class is everything linked directly or
    through others, named by its smallest document id.  ``n_links`` counts
    linked documents.  Null texts count as empty, and texts without words are
    linked only to equal texts.  Repeated rows are copies of each other.
    """
    texts = near_duplicate_texts(docs, **settings).select(
        "k1", "k2", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *text_key()).join(texts, ["k1", "k2"]).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest id."""
    texts = near_duplicate_texts(docs, **settings).where("id = class_text").select("k1", "k2")
    keyed = docs.select(F.struct("*").alias("document"), *text_key()).join(texts, ["k1", "k2"])
    return first_per_key(keyed, ["k1", "k2"], [F.col("document.doc_id").asc_nulls_last()]).select("document.*")

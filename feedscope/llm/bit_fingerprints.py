"""Links documents whose SimHash fingerprints differ in few bits.

A fingerprint holds, for each of 64 bits, what most of a text's shingle hashes
say.  Fingerprints within the radius agree on at least two of ``radius + 2``
pieces, so each goes to a bucket for every pair of pieces.  A bucket with too many
fingerprints is split again by the bits that are still free: after three steps
(of radius 2) only eight are, which no more than 256 fingerprints can fill.  So no
task ever compares an unbounded group, and no link is lost.

Inside a bucket the fingerprints are stored as bit planes, 64 of them to a machine
word, and all distances are counted at once by bitwise adders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedscope.llm.blocks import saved
from feedscope.llm.kernels import slices
from feedscope.llm.near_duplicates import linked_groups
from feedscope.session import ship_library

WORDS = 3
SEED = 42
#: Shingles hashed at once, which bounds the memory that a long text takes.
CHUNK = 1 << 16
#: Fingerprints compared with each other at once; a bucket of up to ``BUCKET`` is not divided.
BLOCK, BUCKET = 1024, 4096
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's three-word shingles, as a signed 64-bit number; 0 without words.

    A to Z are lower-cased; a text of one or two words has one shingle of them all.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    size = min(WORDS, len(words))
    if not size:
        return 0
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(islice(words, i, None) for i in range(size)))), repeat(SEED))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while len(part := np.fromiter(islice(hashes, CHUNK), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, print`` of every document."""
    ship_library(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, print long")


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers ``i < j`` of all fingerprints that differ in at most ``radius`` bits.

    Each row is compared with all later ones, 64 to a machine word.  The counters
    start so high that one bit too many makes them overflow; a row whose
    counters have all overflowed is abandoned.
    """
    n = len(prints)
    lanes = -(-n // 64) * 64
    bits = np.zeros((lanes, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    rows, column = np.arange(n), np.arange(lanes)
    far = np.ascontiguousarray(np.packbits((column <= rows[:, None]) | (column >= n), axis=1, bitorder="little")).view(np.uint64)
    start = (1 << radius.bit_length()) - 1 - radius
    counter = [np.full_like(far, ALL if start >> digit & 1 else 0) for digit in range(radius.bit_length())]
    for at, plane in enumerate(planes):
        carry = plane ^ (np.uint64(0) - bits[rows, at].astype(np.uint64))[:, None]
        for digit in counter:
            both = digit & carry
            digit ^= carry
            carry = both
        far |= carry
        if at % 8 == 7:
            alive = (far != ALL).any(1)
            if not alive.all():
                rows, far, counter = rows[alive], far[alive], [digit[alive] for digit in counter]
            if not len(rows):
                break
    i, j = np.nonzero(np.unpackbits(~far.view(np.uint8), axis=1, bitorder="little"))
    return rows[i], j


def hubs(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest one it is linked to, directly or through others."""
    hub = np.arange(n)
    while True:
        least, near = np.minimum(hub[i], hub[j]), hub.copy()
        np.minimum.at(near, i, least)
        np.minimum.at(near, j, least)
        near = near[near]
        if (near == hub).all():
            return hub
        hub = near


def masks(known: int, radius: int) -> list[int]:
    """``known`` with two more of ``radius + 2`` pieces of the other bits, in every choice of two."""
    free = np.array_split([bit for bit in range(64) if not known >> bit & 1], radius + 2)
    return [known | sum(1 << int(bit) for piece in pair for bit in piece) for pair in combinations(free, 2)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """``id, hub``: links that connect all fingerprints within the radius inside each bucket (``mask, key, print``)."""

    def link(prints: np.ndarray) -> pa.RecordBatch:
        hub = hubs(len(prints), *near_pairs(prints, radius))
        some = hub != np.arange(len(prints))
        return pa.RecordBatch.from_pydict({"id": prints[some], "hub": prints[hub[some]]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, [batch[c].to_numpy() for c in ("mask", "key", "print")]], axis=1)
            new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
            if not len(new):
                continue
            # The last bucket may go on in the next batch.
            begins = np.r_[0, new]
            for a, b in slices(np.diff(begins), BLOCK):
                yield link(held[2, begins[a]:begins[b]])
            held = held[:, new[-1]:]
        yield link(held[2])

    parts = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (buckets.select("mask", "key", "print").repartition(parts, "mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(compare, "id long, hub long").distinct())


def print_links(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """``id, hub`` links that connect all of the distinct ``prints`` within the radius of each other."""
    step, known, found = prints.select("print", F.lit(0).cast("long").alias("mask")), [0], []
    while True:
        finer = {mask: masks(mask, radius) for mask in known}
        choices = F.create_map(*[x for mask, more in finer.items() for x in (
            F.lit(signed(mask)).cast("long"), F.array(*[F.lit(signed(m)).cast("long") for m in more]))])
        placed = saved(step.select("print", F.explode(choices[F.col("mask")]).alias("mask"))
                       .withColumn("key", F.col("print").bitwiseAND(F.col("mask"))), "fingerprint-buckets")
        large = saved(placed.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > bucket).drop("n"), "large-buckets")
        if large.isEmpty():
            return _union([*found, bucket_links(placed, radius)])
        found.append(saved(bucket_links(placed.join(large, ["mask", "key"], "left_anti"), radius), "fingerprint-links"))
        step, known = placed.join(large, ["mask", "key"], "left_semi").select("print", "mask"), [m for more in finer.values() for m in more]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def link_fingerprints(docs: DataFrame, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Fingerprints (16 lower-case hex digits) are linked if they differ in at most
    ``radius`` bits; ``component_id`` is the smallest document id that can be
    reached over links, the document's own included.  Null texts and texts without
    words have fingerprint zero, which is linked like any other.  Repeated rows
    stay.  Rows without an id take part, and ``component_id`` is null only if no
    document of the component has one.
    """
    signed_docs = saved(document_fingerprints(docs), "document-fingerprints")
    prints = saved(signed_docs.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "fingerprints")
    groups = linked_groups(saved(print_links(prints, radius), "fingerprint-links"))
    placed = (prints.join(groups, prints["print"] == groups["id"], "left")
              .select("print", "first_doc", F.coalesce("group", "print").alias("group")))
    components = placed.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    found = placed.join(components, "group").select("print", "component_id")
    return signed_docs.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

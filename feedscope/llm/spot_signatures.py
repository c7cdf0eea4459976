"""Fingerprints documents by SpotSigs: short chains of content words after common words.

Common words ("the", "is") are frequent in prose and rare in menus and lists, so
the chains that follow them describe what a text says.  A fingerprint is the set
of a text's chains, written as a string; two are compared by the share of chains
they have in common.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.blocks import bundles, saved
from feedscope.llm.kernels import KeyIndex, SpanHasher, mix, utf8, word_bounds
from feedscope.llm.near_duplicates import compare_members, linked_groups
from feedscope.session import ship_library

#: Words that start a chain, in English, French, German and Spanish.
ANCHORS = ("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this",
           "to", "was", "with", "au", "aux", "ce", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que",
           "qui", "sur", "un", "une", "das", "dem", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "und", "von", "zu",
           "con", "del", "el", "es", "lo", "los", "las", "no", "para", "por", "se", "su", "una", "y")
#: Content words in a chain.
CHAIN = 2
#: Bits kept of a chain's hash; four characters of the fingerprint.
BITS = 24
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Everything in ASCII but letters and digits separates words.
_LOWER[[c for c in range(128) if not chr(c).isalnum()]] = 32
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _word_keys(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, at = utf8(texts)
    data = _LOWER[data]
    starts, ends, first = word_bounds(data, at)
    return SpanHasher(data).spans(starts, ends), first


def chains(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Distinct ``text number << BITS | chain`` of all texts, in order.

    The start of a text is an anchor too, so every text with a word has a chain;
    that one takes any words.  Chains at the end of a text may be shorter.
    """
    keys, first = _word_keys(texts)
    anchors = KeyIndex(_word_keys(pa.array(ANCHORS))[0]).find(keys) >= 0
    content = np.flatnonzero(~anchors)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    spots = np.flatnonzero(anchors)
    total = keys[spots] * _FACTORS[0]
    after = np.searchsorted(content, spots)
    found = np.zeros(len(spots), bool)
    for j in range(CHAIN):
        at = np.minimum(after + j, max(len(content) - 1, 0))
        if len(content):
            inside = (after + j < len(content)) & (content[at] < first[1:][text[spots]])
            total += np.where(inside, keys[content[at]] * _FACTORS[1 + j % 2] * np.uint64(2 * j + 1), np.uint64(0))
            found |= inside
    opening = first[:-1][np.diff(first) > 0]
    start = keys[opening]
    second = np.minimum(opening + 1, max(len(keys) - 1, 0))
    if len(keys):
        start = start + np.where(text[second] == text[opening], keys[second] * _FACTORS[1], np.uint64(0))
    hashes = np.r_[mix(total[found]), mix(start)] >> np.uint64(64 - BITS)
    return np.unique(np.r_[text[spots[found]], text[opening]].astype(np.uint64) << np.uint64(BITS) | hashes)


def to_strings(found: np.ndarray, n: int) -> list[str]:
    """Each text's chains as base-64 digits, four for each chain in order."""
    small = (found & np.uint64((1 << BITS) - 1)).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:]
    digits = base64.b64encode(small.tobytes()).decode()
    ends = 4 * np.searchsorted(found, np.arange(n + 1, dtype=np.uint64) << np.uint64(BITS))
    return [digits[a:b] for a, b in zip(ends[:-1], ends[1:])]


def likeness(a: np.ndarray, b: np.ndarray, n: int, at_least: float = 0.0) -> np.ndarray:
    """Jaccard similarity of the ``n`` pairs of chain sets in ``a`` and ``b``; two empty sets are alike.

    Set lengths bound the similarity: pairs that cannot reach ``at_least`` get 0
    without a look at their chains.
    """
    text = lambda x: (x >> np.uint64(BITS)).astype(np.int64)
    size_a, size_b = (np.bincount(text(x), minlength=n) for x in (a, b))
    hopeful = np.minimum(size_a, size_b) >= at_least * np.maximum(size_a, size_b)
    both = np.sort(np.concatenate([x[hopeful[text(x)]] for x in (a, b)]))
    common = np.bincount(text(both[1:][both[1:] == both[:-1]]), minlength=n)
    union = size_a + size_b - common
    return np.where(union == 0, 1.0, common / np.maximum(union, 1)) * hopeful


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; texts without a word have an empty one."""
    ship_library(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in bundles(batches, 2 << 20):
            prints = to_strings(chains(table["text"]), len(table))
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(sign, "doc_id long, fingerprint string")


def prefixes(prints: DataFrame, similarity: float) -> DataFrame:
    """``bucket, band, n, id``: fingerprints of comparable length that share one of their rarest chains.

    Two sets this similar have one in common among the rarest ``size -
    ceil(similarity * size) + 1`` chains of each, and lie in the same or in
    neighbouring length classes.  Each is therefore put in its own class and the next.
    """
    chain = F.explode(F.regexp_extract_all("fingerprint", F.lit("(.{4})"), 1)).alias("chain")
    spread = prints.select("id", (F.length("fingerprint") / 4).cast("long").alias("size"), chain)
    seen = spread.groupBy("chain").agg(F.count("*").alias("times"))
    # A chain of a single fingerprint takes its place in the order but can bring no other.
    rank = F.row_number().over(Window.partitionBy("id").orderBy("times", "chain"))
    length_class = F.floor(F.log("size") / -math.log(similarity) + 1e-9)
    placed = (spread.join(seen, "chain").withColumn("rank", rank)
              .where((F.col("rank") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1) & (F.col("times") > 1))
              .select("id", "chain", F.explode(F.array(length_class, length_class + 1)).alias("length_class"))
              .select("id", F.xxhash64("chain", "length_class").alias("bucket")))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return placed.join(sizes, "bucket").select("bucket", F.lit(0).alias("band"), "n", "id")


def similar_documents(prints: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of every row of ``fingerprint``'s result.

    Documents are linked if their fingerprints are equal or at least
    ``similarity`` alike; a class is everything linked directly or through
    others, named by its smallest document id.  Documents without a word form
    one class.
    """
    ship_library(prints.sparkSession)
    prints = saved(prints.select("doc_id", "fingerprint"), "fingerprints")
    different = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).withColumn("id", F.monotonically_increasing_id())
    different = saved(different, "different-fingerprints")
    members = saved(prefixes(different.where("fingerprint != ''"), similarity), "fingerprint-buckets")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for digits in batch["fingerprint"].to_pylist():
                small = np.frombuffer(base64.b64decode(digits), np.uint8).reshape(-1, 3).astype(np.uint64)
                sets.append((small @ np.array([1 << 16, 1 << 8, 1], np.uint64)).tobytes())
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "copies": pa.array([1] * len(sets), pa.int64()),
                "bands": pa.array([[0]] * len(sets), pa.list_(pa.int64())), "shingles": pa.array(sets, pa.binary())})

    sets = (different.join(members.select("id").distinct(), "id", "left_semi").select("id", "fingerprint")
            .mapInArrow(decode, "id long, copies long, bands array<long>, shingles binary"))
    links = saved(compare_members(members, sets, similarity), "fingerprint-links")
    placed = different.join(linked_groups(links), "id", "left").withColumn("group", F.coalesce("group", "id"))
    classes = placed.groupBy("group").agg(F.min("first_doc").alias("class_id"))
    return prints.join(placed.join(classes, "group").select("fingerprint", "class_id"), "fingerprint").select("doc_id", "class_id")


def compare_texts(rows: DataFrame, *others: str) -> DataFrame:
    """``rows`` with the ``fingerprint`` of their ``text``, and how alike the texts in other columns are to it.

    Each column named in ``others`` gives ``<name>_fingerprint`` and ``near_<name>``,
    from 0 to 1; the texts themselves go, and all other columns stay.  Null
    texts count as empty; two texts without a word are alike.
    """
    ship_library(rows.sparkSession)
    kept = {name: kind for name, kind in rows.dtypes if name not in ("text", *others)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in bundles(batches, 2 << 20):
            n, own = len(table), chains(table["text"])
            out = {name: table[name].combine_chunks() for name in kept} | {"fingerprint": to_strings(own, n)}
            for name in others:
                found = chains(table[name])
                out |= {f"{name}_fingerprint": to_strings(found, n), f"near_{name}": likeness(own, found, n)}
            yield pa.RecordBatch.from_pydict(out)

    schema = [f"`{name}` {kind}" for name, kind in kept.items()] + ["fingerprint string"]
    schema += [f"{name}_fingerprint string, near_{name} double" for name in others]
    texts = rows.select(*[f"`{name}`" for name in kept], *[F.col(c).cast("string").alias(c) for c in ("text", *others)])
    return texts.mapInArrow(compare, ", ".join(schema))

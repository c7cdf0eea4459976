"""SimHash links, hash-tree proofs and hard negatives against plain rewrites, on invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.llm import bit_fingerprints, hard_negatives, merkle_manifest
from tests.llm.rows import documents, ordered

xxhash = pytest.importorskip("xxhash")


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    documents(spark).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


# SimHash

def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """The smallest of each fingerprint's component."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_their_components(docs):
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    label, first = plain_components(sorted({p for _, p in rows}), 2), {}
    for i, p in rows:
        known = [x for x in (first.get(label[p]), i) if x is not None]
        first[label[p]] = min(known, default=None)
    want = [(i, f"{p:016x}", first[label[p]]) for i, p in rows]
    assert ordered(tuple(r) for r in bit_fingerprints.link_fingerprints(docs).collect()) == ordered(want)


def test_a_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(f"Word{i % 37}" for i in range(900))
    monkeypatch.setattr(bit_fingerprints, "CHUNK", 100)
    assert bit_fingerprints.fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
@pytest.mark.parametrize("n", [1, 64, 65, 300])
def test_near_pairs_equal_all_distances(n, radius):
    rng = np.random.default_rng(n)
    prints = rng.integers(-2**63, 2**63, 5)[rng.integers(0, 5, n)]
    for _ in range(3):
        prints = prints ^ (np.int64(1) << rng.integers(0, 63, n)) * rng.integers(0, 2, n)
    want = {(i, j) for i in range(n) for j in range(i + 1, n) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
    assert set(zip(*(x.tolist() for x in bit_fingerprints.near_pairs(prints, radius)))) == want


@pytest.mark.parametrize("bucket", [4096, 300])
def test_crowded_buckets_are_split_without_losing_a_link(spark, bucket):
    """Fingerprints that all share most bits fill the same buckets."""
    rng = random.Random(5)
    prints = {rng.getrandbits(14) | 0xABCD << 40 for _ in range(900)} | {rng.getrandbits(64) - 2**63 for _ in range(50)}
    links = bit_fingerprints.print_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2, bucket).collect()
    label = {p: p for p in prints}
    for _ in range(60):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    unsigned = {p % 2**64: p for p in prints}
    groups = lambda of: {frozenset(p for p in prints if of[p] == x) for x in set(of.values())}
    plain = plain_components(sorted(unsigned), 2)
    assert groups(label) == groups({p: plain[p % 2**64] for p in prints})


# Hash tree

def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and each one's steps to it."""
    steps, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(k, min(k + 16, len(level))) for k in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for owner in owners[k]:
                    steps[owner].append(("".join(level[run.start:k]), "".join(level[k + 1:run.stop])))
        owners = [sum((owners[k] for k in run), []) for run in runs]
        level = [digest("".join(level[run.start:run.stop])) for run in runs]
    return (level or [None])[0], steps


def proofs(rows):
    """What the manifest holds for ``doc_id, source, leaf`` rows."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0], r[2]) if r[0] is not None else (False, 0, r[2]))
        trees.append(plain_tree([r[2] for r in sources[name]]))
    root, tops = plain_tree([subroot for subroot, _ in trees])
    return [(*row, subroot, root, [*own, *top]) for name, (subroot, steps), top in zip(names, trees, tops)
            for row, own in zip(sources[name], steps)]


def proved(leaves):
    return [(r["doc_id"], r["source"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in merkle_manifest.prove(leaves).collect()]


def test_leaf_holds_every_value_with_its_length(docs):
    text = lambda r: "".join("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in merkle_manifest.COLUMNS)
    want = [digest(text(r)) for r in docs.collect()]
    assert sorted(want) == sorted(r[0] for r in docs.select(merkle_manifest.leaf_digest()).collect())


def test_proofs_of_documents(docs):
    leaves = docs.select("doc_id", "source", merkle_manifest.leaf_digest().alias("leaf"))
    assert ordered(map(repr, proved(leaves))) == ordered(map(repr, proofs([tuple(r) for r in leaves.collect()])))


@pytest.mark.parametrize("sizes", [[], [1], [16], [17], [1, 300, 16, 2], [1] * 18])
def test_proofs_of_trees_of_any_height(spark, sizes):
    rows = [(i, f"s{s:02}", digest(f"{s} {i}")) for s, size in enumerate(sizes) for i in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    assert sorted(proved(leaves)) == sorted(proofs(rows))


def test_a_changed_document_no_longer_leads_to_the_root(docs):
    changed = merkle_manifest.leaf_digest(text=F.concat("text", F.lit("!")))
    leaves = docs.select("doc_id", "source", merkle_manifest.leaf_digest().alias("leaf"), changed.alias("found"), F.col("text").isNull().alias("same"))
    fold = lambda c: merkle_manifest.fold(F.col(c), F.col("proof")) == F.col("root")
    got = merkle_manifest.prove(leaves).select(fold("leaf"), fold("found"), "same").collect()
    assert len(got) == docs.count() and all(whole and changed == same for whole, changed, same in got)


# Hard negatives

def plain_negatives(rows):
    usable = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, v in usable:
        if anchor % 10:
            continue
        others = sorted((-product(v, w), i, other) for i, other, w in usable if i != anchor)
        for top, positive, _ in [o for o in others if o[2] == label][:5]:
            inside = [o for o in others if o[2] != label and -80 * top <= -100 * o[0] <= -100 * top][:5]
            yield from ((anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(inside, 1))


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """Random vectors with many copies and ties, and rows that take no part."""
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(4 if i % 9 else 3)], rng.randrange(3), 1) for i in range(240)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0], i % 2, 2) for i in range(240, 400)]
    rows += [(400, None, 1, 3), (410, [1.0, None], 1, 3), (420, [float("nan")], 1, 3), (430, [float("inf")], 1, 3), (440, [1.0], None, 3), (None, [1.0], 1, 3),
             (450, [], 1, 3)]
    path = str(tmp_path_factory.mktemp("vectors") / "vectors.parquet")
    schema = "vec_id long, embedding array<float>, label int, score int"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(path)
    return spark.read.parquet(path), rows


def test_hard_negatives(vectors):
    table, rows = vectors
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_negatives(rows)) and got


def test_hard_negatives_in_small_steps(vectors, monkeypatch):
    table, rows = vectors
    monkeypatch.setattr(hard_negatives, "PAIRS", 100)
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_negatives(rows))


def test_no_vectors_give_no_negatives(vectors):
    assert hard_negatives.mine_negatives(vectors[0].where("false"), F.col("vec_id") % 10 == 0).isEmpty()

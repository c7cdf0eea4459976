"""Every operator against a plain rewrite, on invented rows that include odd ones."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.llm import (best_fit_packing, context_tree, language_id, near_duplicates, personal_data, quality_rules,
                           repeated_passages, source_mixing, spot_signatures)
from tests.llm.rows import documents, ordered, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    documents(spark).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(i, 1, 0) for i, _ in rows if i is not None and i < 50] + [(None, 1, 0), (51, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_context_tree_word_frequencies(docs, rows):
    tokens = lambda t: [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t)] + [None]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    seen = Counter(w for i, t in rows if not out(i) for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    want = [(i, out(i), len(tokens(t)), sum(w in seen for w in tokens(t)), n,
             round(sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 6)) for i, t in rows]
    got = context_tree.score_texts(docs).collect()
    assert ordered(want) == ordered([(*r[:5], round(r["base_score"], 6)) for r in got])
    assert all(r["score"] < 0 for r in got)


class PlainTree:
    """Context-tree weighting by its textbook recursion over contexts of up to ``depth`` bytes."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.longer = depth, Counter(), defaultdict(set)
        for text in texts:
            for context, byte in self.steps(text):
                for bit in range(8):
                    for length in range(depth + 1):
                        node = context[depth - length:], byte >> (8 - bit), bit
                        self.counts[node, byte >> (7 - bit) & 1] += 1
                        if length < depth:
                            self.longer[node].add(context[depth - length - 1:])

    def steps(self, text):
        padded = b"\n" * self.depth + text
        return [(padded[i:i + self.depth], byte) for i, byte in enumerate(text)]

    @functools.cache
    def weights(self, node):
        """Log weight of the node's own estimate, and of its longer contexts."""
        a, b = self.counts[node, 0], self.counts[node, 1]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        return own, sum(self.total((context, *node[1:])) for context in self.longer[node])

    def total(self, node):
        own, below = self.weights(node)
        return own if len(node[0]) == self.depth else np.logaddexp(own, below) - math.log(2)

    def one(self, context, prefix, bit, length=0):
        node = context[self.depth - length:], prefix, bit
        a, b = self.counts[node, 0], self.counts[node, 1]
        chance = (b + 0.5) / (a + b + 1)
        if length == self.depth:
            return chance
        own, below = self.weights(node)
        stop = 1 / (1 + math.exp(below - own))
        return stop * chance + (1 - stop) * self.one(context, prefix, bit, length + 1)

    def score(self, text):
        chances = [(self.one(context, byte >> (8 - bit), bit), byte >> (7 - bit) & 1) for context, byte in self.steps(text) for bit in range(8)]
        return sum(math.log10(p if one else 1 - p) for p, one in chances)


@pytest.mark.parametrize("keys", [1 << 20, 50])
def test_context_tree_score_equals_the_textbook(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(context_tree, "KEYS", keys)
    rng, path = random.Random(2), str(tmp_path / "documents.parquet")
    rows = [(i, prose(rng, "en", 12)) for i in range(25)] + [(30, None), (31, "abab " * 9)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(2).write.parquet(path)
    plain = lambda t: "".join(w.lower() + " " for w in (t or "").split()).encode() + b"\n"
    tree = PlainTree([plain(t) for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1], 5)
    got = {r["doc_id"]: r["score"] for r in context_tree.score_texts(spark.read.parquet(path)).collect()}
    assert got == pytest.approx({i: tree.score(plain(t)) for i, t in rows}, rel=1e-4)


def test_context_tree_is_a_distribution(spark):
    """After a training text, the chances of all 256 next bytes add up to 1."""
    keys = [(97 << 16) + (98 << 8) + b for b in range(256)] + [(1 << 16) + (98 << 8) + 99]
    counts = spark.createDataFrame([(k, 5 if k % 256 == 99 else 0) for k in keys], "key long, n long")
    value = {r["key"]: r["value"] for r in context_tree.tree_model(counts, 2).collect()}
    assert sum(10 ** value[k] for k in keys[:256]) == pytest.approx(1)
    assert value[keys[99]] == max(value[k] for k in keys[:256])


def plain_chains(text):
    """Each anchor word with the two content words after it, and the first two words, by the definition."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    content = [(i, w) for i, w in enumerate(words) if w not in spot_signatures.ANCHORS]
    found = {(anchor, *[w for j, w in content if j > i][:2]) for i, anchor in enumerate(words) if anchor in spot_signatures.ANCHORS}
    return {c for c in found if len(c) > 1} | ({("start", *words[:2])} if words else set())


def test_spot_signatures_compare_texts(docs):
    texts = docs.select("doc_id", "text", "links", F.substring("text", 1, 200).alias("edited"), F.lit("the house").alias("other"))
    got = spot_signatures.compare_texts(texts, "edited", "other")
    assert got.columns == ["doc_id", "links", "fingerprint", "edited_fingerprint", "near_edited", "other_fingerprint", "near_other"]
    rows, prints = {r["links"]: r for r in got.collect()}, defaultdict(set)
    assert len(rows) == docs.count()
    for r in texts.collect():
        own, found = plain_chains(r["text"]), rows[r["links"]]
        for name in ("edited", "other"):
            other = plain_chains(r[name])
            assert found[f"near_{name}"] == pytest.approx(len(own & other) / len(own | other) if own | other else 1.0, abs=0.01), r["links"]
        assert len(found["fingerprint"]) == pytest.approx(4 * len(own), abs=8)
        prints[r["text"]].add(found["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_similar_fingerprints_match_all_pairs(spark, docs, similarity):
    # Made-up edits: the longest prose with more and more of its words replaced.
    words = max((r["text"] for r in docs.where("length(text) < 2000 and text like '% the %'").collect()), key=len).split()
    edits = spark.createDataFrame([(1000 + k, " ".join(words[:len(words) - 3 * k] + [f"new{k}"] * 3 * k)) for k in range(12)], "doc_id long, text string")
    prints = spot_signatures.fingerprint(docs.select("doc_id", "text").union(edits))
    rows = [(r["doc_id"], {r["fingerprint"][i:i + 4] for i in range(0, len(r["fingerprint"]), 4)}) for r in prints.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a == b or len(a & b) >= similarity * len(a | b) > 0:
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    assert len(names) < len({frozenset(c) for _, c in rows}), "some fingerprints should differ and still be alike"
    want = [(i, names[g]) for (i, _), g in zip(rows, group)]
    assert ordered(want) == ordered([tuple(r) for r in spot_signatures.similar_documents(prints, similarity).collect()])


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing(docs, rows, rule):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer, want = Tokenizer.from_file(file), []
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256].tobytes())) for k in range(0, len(ids), 256)]
    got = best_fit_packing.pack_documents(docs, file, max_tokens=256, max_documents=9, rule=rule, group_pieces=40).collect()
    assert ordered(want) == ordered([tuple(r[:5]) for r in got])
    bins = defaultdict(list)
    for r in got:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for b in map(sorted, bins.values()):
        assert len(b) <= 9 and sum(n for _, n in b) <= 256
        assert [at for at, _ in b] == [sum(n for _, n in b[:k]) for k in range(len(b))]


def test_quality_rules_counts(docs, rows):
    def count(t):
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        times = Counter(windows)
        inside = {i + j for i, x in enumerate(windows) if times[x] > 1 for j in range(5)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(inside)

    got = quality_rules.filter_by_rules(docs)
    assert ordered([(i, *count(t)) for i, t in rows]) == ordered([tuple(r[:6]) for r in got.collect()])
    assert got.where("base_failed and kept").count() == 0
    assert "Python" not in got._jdf.queryExecution().toString()


def test_language_id(docs):
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    got = language_id.identify_language(docs, model).join(docs.select("doc_id", "lang", "text").distinct(), "doc_id").collect()
    clear = [r for r in got if r["lang"] and r["text"] and len(r["text"]) > 40]
    assert sum(r["lang"] == r["lang_pred"] for r in clear) >= 0.95 * len(clear)
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in got if not any(c.isalpha() for c in r["text"] or ""))


def test_personal_data(spark):
    # Invented addresses, numbers and keys.
    text = "mail ann.b@mail.example.org, 10.0.0.7 or 999.1.1.1; card 4111 1111 1111 1111, +44 (20) 7946-0958 password=a8f3kd92lqpz7x"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words"), (4, "a" * 50_000 + "9" * 50_000 + "@")], "doc_id long, text string")
    model = personal_data.fit(docs)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["exact"]] == [
        ("email", "ann.b@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958")]
    assert not found[2]["spans"] and not found[3]["spans"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, model).collect()}
    assert "<email>" in clean[1] and "4111" not in clean[1] and clean[2] is None and clean[3] == "plain words"


def test_long_secrets_are_masked_whole(spark):
    # Invented keys of 342 characters, alone and after the word that announces them.
    key = "".join(random.Random(5).choices("ABCDEFGHJKabcdefghjk23456789", k=342))
    docs = spark.createDataFrame([(1, f"take {key} now"), (2, f"token={key} now"), (3, f"password={key}.{key} now")], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.fit(docs)).collect()}
    assert clean == {1: "take <secret> now", 2: "token=<secret> now", 3: "password=<secret> now"}


def test_near_duplicates(docs, rows, monkeypatch):
    def shingles(t):
        w = WORD.findall(t)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, parent, links = [shingles(t) for _, t in rows], list(range(len(rows))), [0] * len(rows)

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, (_, t) in enumerate(rows):
        for j, (_, u) in enumerate(rows):
            if i != j and (t == u or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0):
                links[i] += 1
                parent[max(root(i), root(j))] = min(root(i), root(j))
    classes = defaultdict(list)
    for i in range(len(rows)):
        classes[root(i)].append(rows[i][0])
    smallest = {k: min((x for x in ids if x is not None), default=None) for k, ids in classes.items()}
    want = [(rows[i][0], smallest[root(i)], links[i]) for i in range(len(rows))]
    assert ordered(want) == ordered([tuple(r) for r in near_duplicates.link_documents(docs).collect()])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(classes)


def test_large_groups_are_compared_in_blocks(spark, docs, monkeypatch):
    want = ordered([tuple(r) for r in near_duplicates.link_documents(docs).collect()])
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 1)
    assert ordered([tuple(r) for r in near_duplicates.link_documents(docs).collect()]) == want


def test_source_mixing(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "big" if i % 10 else "small", 5) for i in range(20_000)], "doc_id long, text string, source string, copy int")
    got = {r["source"]: r["n"] for r in source_mixing.mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(got["big"] - 10_000) < 500 and abs(got["small"] - 10_000) < 500
    spread = [r["n"] for r in source_mixing.mix_sources(docs, {"small": 1}, total=4.0).groupBy("doc_id").agg(F.count("*").alias("n")).collect()]
    assert abs(np.mean(spread) - 40) < 1 and abs(np.var(spread) - 40) < 5  # a Poisson distribution's variance is its mean


def plain_copies(mean, number):
    """How many copies a number between 0 and 1 stands for: the distribution, added up until it is passed."""
    chance = total = math.exp(-mean)
    copies = 0
    while total < number:
        copies += 1
        chance *= mean / copies
        total += chance
    return copies


def test_source_mixing_draws_each_document_by_inverting_the_distribution(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "big" if i % 10 else None, 77) for i in range(1000)], "doc_id long, text string, source string, copy int")
    numbers = {r[0]: r[1] for r in docs.select("doc_id", source_mixing.uniform(F.lit(17), F.lit(1), F.col("doc_id"), F.col("text"))).collect()}
    weight = {"big": 900**0.5, None: 100**0.5}
    mean = {s: 1000 * w / sum(weight.values()) / n for (s, w), n in zip(weight.items(), (900, 100))}
    want = {i: plain_copies(mean["big" if i % 10 else None], u) for i, u in numbers.items()}
    got = source_mixing.mix_sources(docs)
    assert got.columns == docs.columns and {r["copy"] for r in got.collect()} == {77}
    assert Counter(r["doc_id"] for r in got.collect()) == {i: n for i, n in want.items() if n}


def test_repeated_passages(docs, rows):
    length, seen, want = 100, set(), []
    for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        b = t.encode()
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if b[k:k + length] in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(b[k:k + length])
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    got = repeated_passages.remove_repeats(docs, length).collect()
    assert ordered(want) == ordered([(*r[:4], bytes(r["kept"])) for r in got])


def test_text_without_letters_has_no_language(spark, docs):
    texts = ["½", "² Ⅷ", "12 345 ... !", "", None, "🙂", "_"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r)[1:] for r in language_id.identify_language(rows, language_id.fit(docs)).collect()} == {("und", 0.0)}


def test_written_out_addresses_are_found_whole():
    # Made-up addresses, one longer than any real one.
    for address in ("ann at example dot com", f"{'long.name' * 30} at {'host' * 40} dot {'company' * 3}"):
        text, exact, loose = personal_data.candidates(f"please write to {address} today")
        assert not exact and [text[start:end] for start, end, *_ in loose] == [address]


def plain_base_spans(text):
    """What the four exact patterns find, each from left to right without a second try."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15)]
    return {(m.start(), m.end(), kind) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m[0])}


def test_base_spans_on_random_text():
    rng = random.Random(7)
    pieces = ["4111 1111 1111 1111", "@", ".", "+", "-", " ", "(", ")", "1", "23", "456", "255", "a", "b.c", "_", "%", "x@y.z", "10.0.0.1", "+1 (555) 010-9999"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert {tuple(s[:3]) for s in personal_data.exact_spans(text)} == plain_base_spans(text), text


def plain_log_chances(grams, needed, order):
    """Interpolated Kneser-Ney by its textbook recursion, with three discounts for each order."""
    if order == 0:
        return lambda gram: 1 / 256
    rare = Counter(min(n, 5) for n in grams.values() if n)
    base = rare[1] / (rare[1] + 2 * rare[2]) if rare[1] else 0.0
    cut = [0] + [min(max(k - (k + 1) * base * rare[k + 1] / rare[k], 0.1), k - 0.1) if rare[k] else usual for k, usual in ((1, 0.5), (2, 1.0), (3, 1.5))]
    follows = Counter(g[1:] for g, n in grams.items() if n)
    below = plain_log_chances({g[1:]: follows[g[1:]] for g in needed}, {g[1:] for g in needed}, order - 1)
    total, spare = Counter(), Counter()
    for g, n in grams.items():
        total[g[:-1]] += n
        spare[g[:-1]] += cut[min(n, 3)]
    return lambda g: ((grams.get(g, 0) - cut[min(grams.get(g, 0), 3)] + spare[g[:-1]] * below(g[1:])) / total[g[:-1]]) if total[g[:-1]] else below(g[1:])

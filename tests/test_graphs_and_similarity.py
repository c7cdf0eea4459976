"""Iterative graph jobs and near-duplicate texts against brute-force answers."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from feedscope.operators import graphs
from feedscope.sources.tables import read_posts


def numpy_pagerank(edges, damping=0.85, rounds=500):
    ids = sorted({x for s, d, _ in edges for x in (s, d)})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _, w in edges:
        out[ix[s]] += w
    r = np.full(n, 1 / n)
    for _ in range(rounds):
        c = np.zeros(n)
        for s, d, w in edges:
            c[ix[d]] += r[ix[s]] * w / out[ix[s]]
        r = (1 - damping) / n + damping * (c + r[out == 0].sum() / n)
    return {v: r[ix[v]] for v in ids}


def test_pagerank_converges_on_capture(spark, small_dir):
    posts = read_posts(spark, small_dir)
    got = dict(graphs.repost_graph_pagerank(posts).collect())
    edges = [(r.src, r.dst, r.w) for r in graphs.repost_edges(posts).collect()]
    exp = numpy_pagerank(edges, rounds=300)
    assert set(got) == set(exp)
    assert max(abs(got[k] - exp[k]) for k in exp) < 1e-9


def test_components_match_union_find(spark, small_dir):
    posts = read_posts(spark, small_dir)
    got = {tuple(r) for r in graphs.mention_graph_components(posts).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in posts.selectExpr("user.id AS a", "explode(entities.user_mentions.id) AS b").collect():
        if r.a is not None and r.b is not None:
            ra, rb = find(r.a), find(r.b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in list(parent)}
    low, size = {}, Counter(comp.values())
    for x, c in comp.items():
        low[c] = min(low.get(c, x), x)
    assert got == {(x, low[comp[x]], size[comp[x]]) for x in comp}


def jaccard(a, b):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y) if x and y else None


def linked_groups(texts, similarity=0.7):
    """What grouping all pairs by brute force gives: ``text, group_text, group_size, posts``."""
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))}
    posts = Counter(t for t in texts if t is not None)
    sets, group = {t: sh(t) for t in posts}, {t: t for t in posts}
    for a, b in itertools.combinations(posts, 2):
        if group[a] != group[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {t: new if g == old else g for t, g in group.items()}
    size = Counter(group.values())
    return sorted((t, group[t], size[group[t]], posts[t]) for t in posts)


def test_salting_hubs_changes_nothing(spark, small_dir):
    posts = read_posts(spark, small_dir)
    plain = dict(graphs.repost_graph_pagerank(posts, tol=0.0, max_iter=8).collect())
    salted = dict(graphs.repost_graph_pagerank(posts, tol=0.0, max_iter=8, hub_degree=2, salts=4).collect())
    assert set(plain) == set(salted)
    assert max(abs(plain[k] - salted[k]) for k in plain) < 1e-12
    comps = {tuple(r) for r in graphs.mention_graph_components(posts).collect()}
    salted_comps = {tuple(r) for r in graphs.mention_graph_components(posts, hub_degree=1, salts=4).collect()}
    assert comps == salted_comps

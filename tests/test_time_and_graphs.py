"""As-of lookups, active accounts, bursts, subtotals and graph cores against plain rewrites.

All posts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedscope.functions.time import event_time, utc_date
from feedscope.operators import activity, bursts, graphs, snapshots
from feedscope.plans import active_accounts
from feedscope.session import fresh_work_dir
from feedscope.sources.tables import read_posts


def at(day, hour=0, minute=0):
    return f"Tue Mar {day:02} {hour:02}:{minute:02}:00 +0000 2024"


# As-of lookups

def test_latest_snapshot_at_or_before_equals_a_search_for_each_row(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    time = lambda: start + dt.timedelta(hours=rng.randrange(24 * 12))
    known = {(a, time()): rng.randrange(1000) for a in [1] * 60 + [2] * 3 for _ in range(2)}
    asked = [(a, time(), n) for n, a in enumerate([1] * 80 + [2] * 20 + [3] * 3)]
    got = snapshots.as_of(spark.createDataFrame(asked, "account long, ts timestamp, n int"),
                          spark.createDataFrame([(a, t, f) for (a, t), f in known.items()], "account long, ts timestamp, followers long"))
    want = {n: known.get(max(((b, u) for b, u in known if b == a and u <= t), key=lambda k: k[1], default=None)) for a, t, n in asked}
    assert {r["n"]: r["followers"] for r in got.collect()} == want


# Active accounts

def test_active_accounts_are_near_the_exact_numbers(spark, small_dir):
    posts = read_posts(spark, small_dir)
    days = defaultdict(set)
    for r in posts.select(utc_date(event_time("created_at")).alias("d"), F.col("user.id").alias("u")).where("d IS NOT NULL AND u IS NOT NULL").collect():
        days[r["d"]].add(r["u"])
    exact = {(d, n): len(set().union(*[days.get(d - dt.timedelta(days=k), set()) for k in range(n)])) for d in days for n in (7, 28)}
    summaries = active_accounts.create_summaries(spark, fresh_work_dir(spark, "sketches"))
    batch = F.pmod(F.xxhash64("id"), F.lit(2)).cast("string")
    assert active_accounts.add_batches(summaries, posts.where(batch == "1"), batch) == ["1"]
    assert active_accounts.add_batches(summaries, posts, batch) == ["0"]
    assert active_accounts.add_batches(summaries, posts, batch) == []
    got = {(r["day"], r["days"]): r["accounts_estimate"] for r in active_accounts.active_accounts(summaries).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    first, last = dt.date(2024, 3, 10), dt.date(2024, 3, 12)
    union = len(days[first] | days[first + dt.timedelta(days=1)] | days[last])
    assert abs(active_accounts.accounts_between(summaries, first, last) - union) <= 0.05 * union
    assert active_accounts.accounts_between(summaries, dt.date(2000, 1, 1), dt.date(2000, 1, 2)) == 0
    assert {r["n"] for r in summaries.read().select(F.length("accounts").alias("n")).collect()} <= set(range(20_000))


# Bursts

def cheapest_states(with_tag, posts):
    """The cost of the best sequence of states, of all there are."""
    share = sum(with_tag) / sum(posts)
    cost = lambda r, d, q: -(r * math.log(q) + (d - r) * math.log(1 - q))
    return min(sum(cost(r, d, 2 * share if s else share) for r, d, s in zip(with_tag, posts, states))
               + math.log(len(posts)) * sum(b > a for a, b in zip((0, *states), states))
               for states in itertools.product((0, 1), repeat=len(posts)))


@pytest.mark.parametrize("seed", range(30))
def test_bursts_are_the_cheapest_sequence(seed):
    rng = random.Random(seed)
    posts = [rng.randrange(5, 60) for _ in range(10)]
    with_tag = [min(d, rng.choice([0, 0, 1, 2, 12])) for d in posts]
    if not 0 < 2 * sum(with_tag) < sum(posts):
        pytest.skip("no bursts by definition")
    so_far = list(itertools.accumulate(posts))
    found = list(bursts.find_bursts([(h, r, d, s) for h, (r, d, s) in enumerate(zip(with_tag, posts, so_far)) if r], sum(posts), math.log(10)))
    share, cost = sum(with_tag) / sum(posts), 0.0
    inside = {h for first, last, *_ in found for h in range(first, last + 1)}
    for h, (r, d) in enumerate(zip(with_tag, posts)):
        q = 2 * share if h in inside else share
        cost -= r * math.log(q) + (d - r) * math.log(1 - q)
    assert cost + math.log(10) * len(found) == pytest.approx(cheapest_states(with_tag, posts))
    for first, last, n, weight in found:
        assert n == sum(with_tag[first:last + 1])
        assert weight == pytest.approx(sum(r * math.log(2) + (d - r) * math.log((1 - 2 * share) / (1 - share))
                                           for r, d in zip(with_tag[first:last + 1], posts[first:last + 1])))


# Subtotals

def test_each_subtotal_equals_its_own_count(spark, odd_dir):
    posts = read_posts(spark, odd_dir)
    got = defaultdict(list)
    for r in activity.activity_subtotals(posts).collect():
        got[r["level"]].append(tuple(r)[1:])
    keys = {"day": utc_date(event_time("created_at")), "lang": F.col("lang"), "country": F.col("place.country")}
    for size in range(4):
        for chosen in itertools.combinations(keys, size):
            columns = [keys[k].alias(k) if k in chosen else F.lit(None).alias(k) for k in keys]
            want = posts.select(*columns, "user").groupBy(*keys).agg(F.count("*"), F.count_distinct("user.id")).collect()
            assert sorted(map(repr, got.pop(",".join(chosen) or "total"))) == sorted(repr(tuple(r)) for r in want)
    assert not got


# Graph cores

def plain_cores(nodes, edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
    degree, left, core, k = {n: len(near[n]) for n in nodes}, set(nodes), {}, 0
    while left:
        node = min(left, key=degree.get)
        k = max(k, degree[node])
        core[node] = k
        left.remove(node)
        for other in near[node] & left:
            degree[other] -= 1
    return core


@pytest.mark.parametrize("hub_degree", [10_000, 3])
def test_cores_equal_peeling_one_by_one(spark, hub_degree):
    rng = random.Random(6)
    pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(150)} | {(50, i) for i in range(40)} | {(60, 61), (61, 62), (62, 63)}
    edges = {(a, b) for a, b in pairs if a != b} | {(b, a) for a, b in pairs if a != b}
    nodes = {a for a, _ in edges} | {99}
    got = graphs.graph_cores(spark.createDataFrame([(n,) for n in nodes], "id long"), spark.createDataFrame(list(edges), "src long, dst long"), hub_degree=hub_degree)
    want = plain_cores(nodes, edges)
    assert {r["id"]: (r["neighbours"], r["core"]) for r in got.collect()} == {n: (sum(a == n for a, _ in edges), want[n]) for n in nodes}


def test_only_nodes_that_lost_a_neighbour_at_their_core_are_counted_anew(spark):
    cores = spark.createDataFrame([(i, False, core) for i, core in enumerate([5, 3, 4, 2, 6, 4])], "id long, hub boolean, core long")
    told = spark.createDataFrame([(i, 3, 5) for i in (0, 1, 2, 2, 3, 4)], "id long, now long, before long")
    assert sorted(r["id"] for r in graphs.held_up_less(cores, told).collect()) == [0, 2]

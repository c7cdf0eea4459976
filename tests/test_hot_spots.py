"""Hot spots against a comparison of all pairs, on made-up points."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest

from feedscope.operators import hotspots


def kilometres(a, b):
    (la, lo), (ma, mo) = (tuple(map(math.radians, p[1:])) for p in (a, b))
    h = math.sin((la - ma) / 2) ** 2 + math.cos(la) * math.cos(ma) * math.sin((lo - mo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def plain_hot_spots(points, radius, least):
    near = {p: [q for q in points if kilometres(p, q) <= radius] for p in points}
    dense = {p for p in points if len(near[p]) >= least}
    spot = {}
    for start in sorted(dense):
        if start not in spot:
            group, waiting = {start}, [start]
            while waiting:
                new = [q for q in near[waiting.pop()] if q in dense and q not in group]
                group.update(new)
                waiting += new
            spot |= dict.fromkeys(group, min(p[0] for p in group))
    for p in set(points) - dense:
        spot[p] = min(((kilometres(p, q), spot[q]) for q in near[p] if q in dense), default=(0, None))[1]
    return spot


def towns(rng):
    """Towns of many sizes, some in a chain, at the date line and at a pole."""
    centres = [(10, 20), (10.6, 20.3), (11.2, 20.5), (50, 179.9), (50.1, -179.9), (89.9, 0), (89.9, 120), (-33, 151), (-33.9, 151.2)]
    for lat, lon in centres:
        for _ in range(rng.choice([1, 2, 5, 30])):
            yield min(lat + rng.gauss(0, 0.1), 90.0), (lon + rng.gauss(0, 0.1) + 180) % 360 - 180
    for _ in range(30):
        yield rng.uniform(8, 13), rng.uniform(18, 23)


def test_every_cube_around_a_point_is_tried_once(spark):
    point = spark.sql("SELECT named_struct('x', 5L, 'y', -1L, 'z', 0L) AS cube")
    cubes = hotspots.with_cubes_around(point, "cube", "near").select("near.*").collect()
    assert sorted(map(tuple, cubes)) == list(product(range(3, 8), range(-3, 2), range(-2, 3)))

"""Places where geotagged posts crowd together, whatever their shape.

A point is dense if enough points lie within a radius of it; dense points within
the radius of each other share a hot spot.  Points are kept as positions in space, so
neither the date line nor the poles are special, and space is cut into cubes whose
corners are one radius apart.  So all points of a cube are neighbours: a cube with
enough points is dense as a whole, and no two points of it need to be compared.

What remains to be compared is small.  Cubes with few points are compared with the
cubes around them.  Two dense cubes are linked if any two of their points are close
enough; one point of each is tried first, then one of each smaller cube inside them,
as long as that can change the answer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.graphs import checkpointed, connected_components
from feedscope.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: Cubes are cut into 4 x 4 x 4 smaller ones this many times; for 50 km the last are 11 cm wide.
LEVELS = 9
AXES = ("x", "y", "z")


def cube(level: int) -> Column:
    """The cube of a level that a point lies in: 0 for the largest."""
    return F.struct(*[F.shiftright(f"{axis}_step", 2 * (LEVELS - level)).alias(axis) for axis in AXES])


def located_points(posts: DataFrame, side: float) -> DataFrame:
    """``id, lat, lon`` of every different point, its position on a sphere of radius 1, and that in steps of the smallest cube."""
    lat, lon = (F.get("geo.coordinates", F.lit(i)) for i in (0, 1))
    points = (posts.select("id", lat.alias("lat"), lon.alias("lon"))
              .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).distinct())
    a, b = F.radians("lat"), F.radians("lon")
    points = points.withColumns({"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)})
    return points.withColumns({f"{axis}_step": F.floor(F.col(axis) / (side / 4**LEVELS)) for axis in AXES}).withColumn("cube", cube(0))


def squared_distance(a: str, b: str) -> Column:
    return sum((F.pow(F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}"), 2) for axis in AXES), F.lit(0.0))


def with_cubes_around(rows: DataFrame, cube: str, out: str) -> DataFrame:
    """Each row once for every cube at most two steps from its ``cube`` along each axis, named ``out``."""
    for axis in AXES:
        rows = rows.withColumn(f"step_{axis}", F.explode(F.lit([-2, -1, 0, 1, 2])))
    moved = F.struct(*[(F.col(f"{cube}.{axis}") + F.col(f"step_{axis}")).alias(axis) for axis in AXES])
    return rows.withColumn(out, moved).drop(*[f"step_{axis}" for axis in AXES])


def close_pairs(few: DataFrame, many: DataFrame, reach: float) -> DataFrame:
    """``a, b, apart``: points of ``few`` with every point of ``many`` within reach, and the squared distance."""
    moved = with_cubes_around(few.select(F.struct("*").alias("a")), "a.cube", "cube")
    pairs = moved.join(many.select(F.struct("*").alias("b"), "cube"), "cube").select("a", "b", squared_distance("a", "b").alias("apart"))
    return pairs.where(F.col("apart") <= reach**2)


def linked_cubes(cubes: DataFrame, dense: DataFrame, reach: float, side: float) -> DataFrame:
    """``src, dst``: cubes, by their ``node``, with two dense points within reach of each other."""
    end = lambda name, node: (F.col("node").alias(node), F.col("cube").alias(f"cube_{name}"), F.col("point").alias(name), F.col("n").alias(f"n_{name}"))
    one_way = with_cubes_around(cubes.select(*end("a", "src")), "cube_a", "cube_b").where("cube_b > cube_a")
    pairs = one_way.join(cubes.select(*end("b", "dst")), "cube_b")
    close = F.col("apart") <= reach**2
    found = None
    for level in range(LEVELS + 1):
        # No two points of these cubes can be nearer than this allows.
        slack = 2 * math.sqrt(3) * side / 4**level
        tried = checkpointed(pairs.select("src", "dst", "cube_a", "cube_b", squared_distance("a", "b").alias("apart"), (F.col("n_a") + F.col("n_b") > 2).alias("more"))
                             .where(F.col("apart") <= (reach + slack) ** 2))
        linked = tried.where(close).select("src", "dst")
        undecided = tried.where(~close & F.col("more")).select("src", "dst", "cube_a", "cube_b")
        if level > 0:  # before, there is one row for two cubes
            linked = linked.distinct()
            undecided = undecided.join(linked, ["src", "dst"], "left_anti")
        found = linked if found is None else found.union(linked)
        if level == LEVELS or undecided.isEmpty():
            return found
        smaller = dense.groupBy(cube(level).alias("outer"), cube(level + 1).alias("inner")).agg(F.first(F.struct(*AXES)).alias("point"), F.count("*").alias("n"))
        part = lambda end: smaller.select(F.col("outer").alias(f"cube_{end}"), F.col("inner").alias(f"inner_{end}"), F.col("point").alias(end), F.col("n").alias(f"n_{end}"))
        pairs = (undecided.join(part("a"), "cube_a").join(part("b"), "cube_b")
                 .select("src", "dst", F.col("inner_a").alias("cube_a"), F.col("inner_b").alias("cube_b"), "a", "b", "n_a", "n_b"))


def geo_hot_spots(posts: DataFrame, radius_km: float = 50.0, min_points: int = 3) -> DataFrame:
    """``id, lat, lon, hot_spot`` of every different geotagged point; ``hot_spot`` is null outside of any.

    A point with at least ``min_points`` points within the radius, itself included,
    is dense.  A hot spot is named by the smallest id of its dense points.  Any
    other point joins the hot spot of the nearest dense point within the radius.
    Posts without a valid latitude and longitude are left out.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    reach = 2 * math.sin(radius_km / EARTH_KM / 2)  # the same distance as a straight line
    side = reach / math.sqrt(3) * (1 - 1e-9)
    points = checkpointed(located_points(posts, side))
    sizes = points.groupBy("cube").agg(F.count("*").alias("n"))
    sized = checkpointed(points.join(sizes, "cube").select(*points.columns, "n"))
    lone = sized.where(F.col("n") < min_points).drop("n")
    near = close_pairs(lone, points, reach).groupBy("a").agg(F.count("*").alias("n"))
    judged = checkpointed(near.select("a.*", (F.col("n") >= min_points).alias("dense")))
    crowded = sized.where(F.col("n") >= min_points).drop("n")
    dense = crowded.union(judged.where("dense").drop("dense"))

    cubes = dense.groupBy("cube").agg(F.min("id").alias("first"), F.first(F.struct(*AXES)).alias("point"), F.count("*").alias("n"))
    cubes = checkpointed(cubes.withColumn("node", F.monotonically_increasing_id()))
    links = linked_cubes(cubes, dense, reach, side)
    both_ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = checkpointed(links.select(F.inline(both_ways)))
    groups = connected_components(cubes.select(F.col("node").alias("id")), links).select(F.col("user_id").alias("node"), "component_id")
    named = cubes.join(groups, "node")
    spots = named.groupBy("component_id").agg(F.min("first").alias("hot_spot"))
    spots = checkpointed(named.join(spots, "component_id").select("cube", "hot_spot"))

    inside = dense.join(spots, "cube").select("id", "lat", "lon", "hot_spot")
    nearest = F.min(F.struct("apart", "b.hot_spot")).alias("nearest")
    edge = judged.where("NOT dense").drop("dense")
    joined = close_pairs(edge, dense.join(spots, "cube"), reach).groupBy("a.id", "a.lat", "a.lon").agg(nearest)
    outside = edge.select("id", "lat", "lon").join(joined, ["id", "lat", "lon"], "left").select("id", "lat", "lon", "nearest.hot_spot")
    return inside.union(outside)

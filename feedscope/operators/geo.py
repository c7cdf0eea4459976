"""Geotagged posts, place countries, WKT points and a grid density map.

Coordinates are ``[latitude, longitude]``; ``get`` returns NULL for a missing
element instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.common import top_k



def _lat() -> Column:
    return F.get(F.col("geo.coordinates"), 0)


def _lon() -> Column:
    return F.get(F.col("geo.coordinates"), 1)


def geotagged_posts(posts: DataFrame) -> DataFrame:
    """Every post with a geo struct, duplicates kept, with its author and coordinates."""
    return posts.where(F.col("geo").isNotNull()).select(
        F.col("user.name").alias("name"), F.col("user.screen_name").alias("screen_name"),
        F.col("user.id").alias("user_id"), _lat().alias("lat"), _lon().alias("lon"))


def top_countries(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` place countries with the most rows, names as written."""
    counts = (posts.where(F.col("place.country").isNotNull())
              .groupBy(F.col("place.country").alias("country")).agg(F.count("*").alias("n")))
    return top_k(counts, k, [F.desc("n"), F.asc("country")])


def _fixed8(x: Column) -> Column:
    # The double's shortest decimal form, rounded half-up to 8 places, in plain notation.
    return F.round(x.cast("decimal(38,18)"), 8).cast("decimal(38,8)").cast("string")


def geo_points_wkt(posts: DataFrame) -> DataFrame:
    """Each geotagged post as a well-known-text point, longitude first."""
    g = posts.where(F.col("geo").isNotNull()).select("id", _lat().alias("lat"), _lon().alias("lon"))
    wkt = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                 F.concat(F.lit("POINT ("), _fixed8(F.col("lon")), F.lit(" "), _fixed8(F.col("lat")),
                          F.lit(")")))
    return g.withColumn("wkt", wkt)


def geo_density(posts: DataFrame, cell_deg: float = 10) -> DataFrame:
    """Rows per latitude/longitude grid cell of ``cell_deg`` degrees."""
    g = posts.select(_lat().alias("lat"), _lon().alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (g.groupBy(F.floor(F.col("lat") / cell_deg).cast("bigint").alias("lat_cell"),
                      F.floor(F.col("lon") / cell_deg).cast("bigint").alias("lon_cell"))
            .agg(F.count("*").alias("n")))

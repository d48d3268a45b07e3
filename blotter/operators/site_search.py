"""The nearest of any number of sites, found down a pyramid of cells.

Points and sites lie on the unit sphere in three dimensions, where straight
distance orders them as great-circle distance does, at the poles and the date
line too. Each level cuts space into cubes a quarter as wide as the level above.
A position follows only those cubes that may hold its nearest site: their
closest corner must not lie beyond the farthest corner of another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.session import fresh_path

FIRST_LEVEL = 1  # cubes with sides of 2 / 4**1
LAST_LEVEL = 10  # about 12 m
SITES_PER_CUBE = 16
AXES = ("x", "y", "z")


def nearest_by_cells(points: DataFrame, sites: DataFrame) -> DataFrame:
    """For each different position (``lat``, ``lon``) its nearest site.

    ``sites`` has ``lat``, ``lon``, ``site`` (what to return) and ``order``, which
    decides between equal distances. Returns ``lat``, ``lon``, ``site`` and ``km``.
    """
    # Of sites at one place only the first can ever be chosen.
    places = sites.groupBy("lat", "lon").agg(F.min(F.struct("order", "site")).alias("first"))
    places = _saved(_on_sphere(places), "sites")
    ways = _on_sphere(points.where("lat is not null and lon is not null").distinct())
    level = FIRST_LEVEL
    cubes = places.select(_cube(level).alias("cube")).distinct()
    ways = ways.select("*", F.explode(_all_cubes(cubes)).alias("cube"))
    ways = _saved(_possible(ways, level), "site-search")
    for level in range(FIRST_LEVEL + 1, _depth(places) + 1):
        below = places.select(_cube(level - 1).alias("cube"), _cube(level).alias("below")).distinct()
        ways = _saved(_possible(ways.join(below, "cube").drop("cube").withColumnRenamed("below", "cube"), level), "site-search")
    there = places.select(_cube(level).alias("cube"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "first")
    best = F.min(F.struct(haversine_km("lat", "lon", "lat2", "lon2").alias("km"), "first.order", "first.site"))
    return ways.join(there, "cube").groupBy("lat", "lon").agg(best.alias("best")).select("lat", "lon", "best.site", "best.km")


def _on_sphere(places: DataFrame) -> DataFrame:
    phi, lam = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)})


def _side(level: int) -> float:
    return 2 / 4**level


def _cube(level: int) -> Column:
    return F.struct(*(F.floor(F.col(axis) / _side(level)).alias(axis) for axis in AXES))


def _all_cubes(cubes: DataFrame) -> Column:
    """The cubes of the first level as a value; there is room for 64 at most."""
    rows = [tuple(r.cube) for r in cubes.collect()]
    return F.array(*(F.struct(*(F.lit(v).cast("long").alias(axis) for axis, v in zip(AXES, row, strict=True))) for row in rows))


def _possible(ways: DataFrame, level: int) -> DataFrame:
    """Drops cubes that lie beyond the whole of another one."""
    side = _side(level)
    off = [F.abs(F.col(axis) - (F.col("cube")[axis] + 0.5) * side) for axis in AXES]
    nearest = sum((F.pow(F.greatest(d - side / 2, F.lit(0.0)), 2) for d in off), F.lit(0.0))
    farthest = sum((F.pow(d + side / 2, 2) for d in off), F.lit(0.0))
    reach = F.min(farthest).over(Window.partitionBy("lat", "lon"))
    kept = ways.withColumn("_reach", reach).where(nearest <= F.col("_reach") * (1 + 1e-9) + 1e-18)
    return kept.drop("_reach")


def _depth(places: DataFrame) -> int:
    """The first level on which no cube holds many sites."""
    cubes = F.array(*(F.struct(F.lit(k).alias("level"), _cube(k).alias("cube")) for k in range(FIRST_LEVEL, LAST_LEVEL)))
    counts = places.select(F.explode(cubes).alias("at")).groupBy("at").count()
    fullest = counts.groupBy("at.level").agg(F.max("count").alias("n"))
    return min((r.level for r in fullest.where(F.col("n") <= SITES_PER_CUBE).collect()), default=LAST_LEVEL)


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, "staging", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

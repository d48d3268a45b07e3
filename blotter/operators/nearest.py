"""Point-to-site distances: the nearest site of every point, or all of them.

A small site table, such as police stations, is carried into the plan as one
array value once its size is checked. Every point is then measured against
every site inside its own task: there is no join, no shuffle of point rows, and
identical points stay separate rows. Larger site tables are searched through
cells of space (see ``blotter.operators.site_search``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import haversine_km
from blotter.operators.site_search import nearest_by_cells

# Largest site table carried into the plan as an array value.
DEFAULT_MAX_SITES = 5_000


def _site_array(
    sites: DataFrame,
    site_lat: str,
    site_lon: str,
    keep: Sequence[str],
    max_sites: int,
) -> Column | None:
    """The sites with both coordinates as one array-of-struct literal.

    Returns None when there is no such site. Raises when the table exceeds
    ``max_sites`` rows.
    """
    valid = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
    fields = [site_lat, site_lon, *[c for c in keep if c not in (site_lat, site_lon)]]
    types = {f.name: f.dataType for f in valid.schema.fields}
    rows = valid.select(*fields).limit(max_sites + 1).collect()
    if len(rows) > max_sites:
        raise ValueError(
            f"site table has more than {max_sites} rows with coordinates; "
            "raise max_sites or partition the points and sites by region first"
        )
    if not rows:
        return None
    structs = [
        F.struct(*[F.lit(r[f]).cast(types[f]).alias(f) for f in fields]) for r in rows
    ]
    return F.array(*structs)


def _empty_with(points: DataFrame, extra: T.StructType) -> DataFrame:
    return points.limit(0).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra.fields]
    )


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    site_lat: str = "y",
    site_lon: str = "x",
    tie_break: Sequence[str] = ("prec", "fid"),
    site_cols: Sequence[str] = ("fid", "division"),
    distance_col: str = "distance_km",
    max_sites: int = DEFAULT_MAX_SITES,
) -> DataFrame:
    """Each point with its single closest site and the great-circle km to it.

    Sites without coordinates are ignored; equal distances go to the site
    that is smallest in ``tie_break`` order. No sites gives no rows. A point
    with a NULL coordinate gets NULL site columns. Up to ``max_sites`` sites are
    compared directly; any number beyond that is searched through cells.
    """
    keep = list(dict.fromkeys([*tie_break, *site_cols]))
    located = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
    if located.limit(max_sites + 1).count() > max_sites:
        order = [F.col(c) for c in tie_break]
        found = F.struct(*[F.col(c) for c in site_cols])
        listed = located.select(F.col(site_lat).alias("lat"), F.col(site_lon).alias("lon"), F.struct(*order).alias("order"), found.alias("site"))
        near = nearest_by_cells(points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon")), listed)
        near = near.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "site", F.col("km").alias("_km"))
        return points.join(near, (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon")), "left").select(
            *[points[f"`{c}`"] for c in points.columns], *[F.col("site")[c].alias(c) for c in site_cols], F.col("_km").alias(distance_col)
        )
    arr = _site_array(sites, site_lat, site_lon, keep, max_sites)
    site_types = {f.name: f.dataType for f in sites.schema.fields}
    if arr is None:
        extra = T.StructType(
            [T.StructField(c, site_types[c]) for c in site_cols]
            + [T.StructField(distance_col, T.DoubleType())]
        )
        return _empty_with(points, extra)

    def measure(s: Column) -> Column:
        # Struct order makes array_min pick the smallest distance, then the
        # smallest tie-break values.
        return F.struct(
            haversine_km(F.col(lat), F.col(lon), s[site_lat], s[site_lon]).alias("_d"),
            *[s[c].alias(f"_t{i}") for i, c in enumerate(tie_break)],
            *[s[c].alias(c) for c in site_cols],
        )

    best = F.when(
        F.col(lat).isNotNull() & F.col(lon).isNotNull(),
        F.array_min(F.transform(arr, measure)),
    )
    return (
        points.withColumn("_nearest", best)
        .select(
            *[F.col(f"`{c}`") for c in points.columns],
            *[F.col("_nearest")[c].alias(c) for c in site_cols],
            F.col("_nearest")["_d"].alias(distance_col),
        )
    )


def site_distances(
    points: DataFrame,
    sites: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    site_lat: str = "y",
    site_lon: str = "x",
    site_cols: Sequence[str] = ("fid", "division"),
    distance_col: str = "distance_km",
    max_sites: int = DEFAULT_MAX_SITES,
) -> DataFrame:
    """One row per point and site with coordinates, with the distance between them.

    The output has points times sites rows by definition; the site table is
    bounded by ``max_sites``.
    """
    arr = _site_array(sites, site_lat, site_lon, list(site_cols), max_sites)
    site_types = {f.name: f.dataType for f in sites.schema.fields}
    if arr is None:
        extra = T.StructType(
            [T.StructField(c, site_types[c]) for c in site_cols]
            + [T.StructField(distance_col, T.DoubleType())]
        )
        return _empty_with(points, extra)

    def pair(s: Column) -> Column:
        return F.struct(
            *[s[c].alias(c) for c in site_cols],
            haversine_km(F.col(lat), F.col(lon), s[site_lat], s[site_lon]).alias(distance_col),
        )

    return points.select("*", F.inline(F.transform(arr, pair)))

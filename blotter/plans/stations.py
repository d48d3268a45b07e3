"""Firearm incidents and police stations: assigned and nearest distances.

The station table is a small lookup. Assigned-station reports join it on the
patrol area under a size-checked broadcast; nearest-station reports carry
the checked station list into each task (``blotter.operators.nearest``), so
firearm incidents are never shuffled before the final small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.geo import haversine_km
from blotter.operators.joins import broadcast_if_small
from blotter.operators.nearest import nearest_site, site_distances
from blotter.plans.incidents_sql import INCIDENTS_CTE, haversine_sql
from blotter.schemas import STREET_PREMISE

# Row bound for broadcasting the station table in area joins.
MAX_BROADCAST_STATIONS = 100_000


def firearm_incidents(incidents: DataFrame) -> DataFrame:
    """Positioned firearm incidents: lat and lon non-zero, weapon code 100..199."""
    return incidents.where(
        (F.col("lat") != 0) & (F.col("lon") != 0) & is_firearm("weapon_used_cd")
    ).select("dr_no", "date_occ", "time_occ", "area", "weapon_used_cd", "lat", "lon")


def _stations_by_area(stations: DataFrame) -> DataFrame:
    return broadcast_if_small(
        stations.select(
            F.col("prec").alias("area"),
            "fid",
            "division",
            F.col("y").alias("station_lat"),
            F.col("x").alias("station_lon"),
        ),
        MAX_BROADCAST_STATIONS,
    )


def assigned_station_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Each firearm incident joined to every station serving its area, with the distance."""
    joined = firearm_incidents(incidents).join(_stations_by_area(stations), "area", "inner")
    return joined.select(
        "dr_no",
        "date_occ",
        "area",
        "fid",
        "division",
        haversine_km("lat", "lon", "station_lat", "station_lon").alias("distance_km"),
    )


def _distance_summary(rows: DataFrame, key) -> DataFrame:
    return rows.groupBy(key).agg(
        F.avg("distance_km").alias("avg_distance"), F.count(F.lit(1)).alias("count")
    )


def assigned_station_distance_by_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean km to the assigned station and the count, per occurrence year."""
    rows = assigned_station_per_incident(incidents, stations)
    return _distance_summary(rows, F.year("date_occ").alias("year")).orderBy(
        F.col("year").asc_nulls_first()
    )


def assigned_station_distance_by_division(
    incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Mean km to the assigned station and the count, per station division."""
    rows = assigned_station_per_incident(incidents, stations)
    return _distance_summary(rows, "division").orderBy(
        F.col("count").desc(), F.col("division").asc()
    )


def nearest_station_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Each firearm incident with its closest station (ties to lower prec, then fid)."""
    points = firearm_incidents(incidents).select("dr_no", "date_occ", "lat", "lon")
    return nearest_site(
        points, stations, site_lat="y", site_lon="x", tie_break=("prec", "fid"),
        site_cols=("fid", "division"),
    )


def nearest_station_distance_by_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean km to the closest station and the count, per occurrence year."""
    rows = nearest_station_per_incident(incidents, stations)
    return _distance_summary(rows, F.year("date_occ").alias("year")).orderBy(
        F.col("year").asc_nulls_first()
    )


def nearest_station_distance_by_division(
    incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Mean km to the closest station and the count, per that station's division."""
    rows = nearest_station_per_incident(incidents, stations)
    return _distance_summary(rows, "division").orderBy(
        F.col("count").desc(), F.col("division").asc()
    )


def incident_station_pairs(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every firearm incident against every station with coordinates, with the distance."""
    points = firearm_incidents(incidents).select("dr_no", "date_occ", "lat", "lon")
    return site_distances(points, stations, site_lat="y", site_lon="x", site_cols=("fid", "division"))


def nearest_vs_assigned_station_by_division(
    incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Per assigned division: firearm incidents, those nearer another station, mean extra km."""
    nearest = nearest_site(
        firearm_incidents(incidents),
        stations,
        tie_break=("prec", "fid"),
        site_cols=("fid",),
        distance_col="nearest_km",
    ).withColumnRenamed("fid", "nearest_fid")
    joined = nearest.join(_stations_by_area(stations), "area", "inner").withColumn(
        "assigned_km", haversine_km("lat", "lon", "station_lat", "station_lon")
    )
    return (
        joined.groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(~F.col("nearest_fid").eqNullSafe(F.col("fid"))).alias("elsewhere"),
            F.avg(F.col("assigned_km") - F.col("nearest_km")).alias("avg_extra_km"),
        )
        .orderBy(F.col("incidents").desc(), F.col("division").asc())
    )


def station_catchment_overlap(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per pair of divisions: firearm incidents of one whose closest station is the other's.

    Each firearm incident is paired with every station serving its area (its
    assigned division) and with its closest station (the nearest division);
    pairs where the two divisions differ are counted, with the mean extra km
    to the assigned station. Shows where patrol boundaries and station
    placement disagree. Columns: assigned_division, nearest_division,
    incidents, avg_extra_km.
    """
    nearest = nearest_site(
        firearm_incidents(incidents),
        stations,
        tie_break=("prec", "fid"),
        site_cols=("division",),
        distance_col="nearest_km",
    ).withColumnRenamed("division", "nearest_division")
    joined = nearest.join(_stations_by_area(stations), "area", "inner").where(
        ~F.col("nearest_division").eqNullSafe(F.col("division"))
    )
    extra = haversine_km("lat", "lon", "station_lat", "station_lon") - F.col("nearest_km")
    return (
        joined.groupBy(F.col("division").alias("assigned_division"), "nearest_division")
        .agg(F.count(F.lit(1)).alias("incidents"), F.avg(extra).alias("avg_extra_km"))
        .orderBy(
            F.col("incidents").desc(),
            F.col("assigned_division").asc_nulls_first(),
            F.col("nearest_division").asc_nulls_first(),
        )
    )


def station_workload_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division: all, firearm and street incidents of the areas its stations serve.

    Incidents are counted per area first, so the station join works on one
    row per area.
    """
    per_area = incidents.groupBy("area").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(is_firearm("weapon_used_cd")).alias("firearm_incidents"),
        F.count_if(F.col("premis_desc") == F.lit(STREET_PREMISE)).alias("street_incidents"),
    )
    joined = per_area.join(_stations_by_area(stations), "area", "inner")
    return (
        joined.groupBy("division")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("firearm_incidents").alias("firearm_incidents"),
            F.sum("street_incidents").alias("street_incidents"),
        )
        .orderBy(F.col("incidents").desc(), F.col("division").asc())
    )


_FIREARMS_CTE = INCIDENTS_CTE + """,
firearms AS (
    SELECT dr_no, date_occ, time_occ, area, weapon_used_cd, lat, lon FROM incidents
    WHERE lat <> 0 AND lon <> 0 AND weapon_used_cd BETWEEN 100 AND 199
)"""

_ASSIGNED_CTE = _FIREARMS_CTE + f""",
assigned AS (
    SELECT f.dr_no, f.date_occ, f.area, s.fid, s.division,
           {haversine_sql('f.lat', 'f.lon', 's.y', 's.x')} AS distance_km
    FROM firearms f JOIN police_stations s ON s.prec = f.area
)"""

_NEAREST_CTE = _FIREARMS_CTE + f""",
numbered AS (SELECT row_number() OVER () AS rid, * FROM firearms),
pairs AS (
    SELECT f.*, s.fid, s.division, s.prec, {haversine_sql('f.lat', 'f.lon', 's.y', 's.x')} AS distance_km
    FROM numbered f CROSS JOIN police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL
),
nearest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, prec, fid) AS rn
        FROM pairs
    ) WHERE rn = 1
)"""

FIREARM_INCIDENTS_SQL = _FIREARMS_CTE + """
SELECT * FROM firearms
"""

ASSIGNED_STATION_PER_INCIDENT_SQL = _ASSIGNED_CTE + """
SELECT dr_no, date_occ, area, fid, division, distance_km FROM assigned
"""

ASSIGNED_STATION_DISTANCE_BY_YEAR_SQL = _ASSIGNED_CTE + """
SELECT CAST(year(date_occ) AS INTEGER) AS year, avg(distance_km) AS avg_distance,
       count(*) AS count
FROM assigned GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ASSIGNED_STATION_DISTANCE_BY_DIVISION_SQL = _ASSIGNED_CTE + """
SELECT division, avg(distance_km) AS avg_distance, count(*) AS count
FROM assigned GROUP BY 1 ORDER BY 3 DESC, 1
"""

NEAREST_STATION_PER_INCIDENT_SQL = _NEAREST_CTE + """
SELECT dr_no, date_occ, lat, lon, fid, division, distance_km FROM nearest
"""

NEAREST_STATION_DISTANCE_BY_YEAR_SQL = _NEAREST_CTE + """
SELECT CAST(year(date_occ) AS INTEGER) AS year, avg(distance_km) AS avg_distance,
       count(*) AS count
FROM nearest GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

NEAREST_STATION_DISTANCE_BY_DIVISION_SQL = _NEAREST_CTE + """
SELECT division, avg(distance_km) AS avg_distance, count(*) AS count
FROM nearest GROUP BY 1 ORDER BY 3 DESC, 1
"""

INCIDENT_STATION_PAIRS_SQL = _NEAREST_CTE + """
SELECT dr_no, date_occ, lat, lon, fid, division, distance_km FROM pairs
"""

NEAREST_VS_ASSIGNED_STATION_BY_DIVISION_SQL = _NEAREST_CTE + f""",
both_sites AS (
    SELECT s.division, s.fid AS assigned_fid, n.fid AS nearest_fid,
           {haversine_sql('n.lat', 'n.lon', 's.y', 's.x')} - n.distance_km AS extra_km
    FROM nearest n JOIN police_stations s ON s.prec = n.area
)
SELECT division, count(*) AS incidents,
       count(*) FILTER (WHERE nearest_fid IS DISTINCT FROM assigned_fid) AS elsewhere,
       avg(extra_km) AS avg_extra_km
FROM both_sites GROUP BY 1 ORDER BY 2 DESC, 1
"""

STATION_CATCHMENT_OVERLAP_SQL = _NEAREST_CTE + f"""
SELECT s.division AS assigned_division, n.division AS nearest_division, count(*) AS incidents,
       avg({haversine_sql('n.lat', 'n.lon', 's.y', 's.x')} - n.distance_km) AS avg_extra_km
FROM nearest n JOIN police_stations s ON s.prec = n.area
WHERE n.division IS DISTINCT FROM s.division
GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST
"""

STATION_WORKLOAD_BY_DIVISION_SQL = INCIDENTS_CTE + """
SELECT s.division, count(*) AS incidents,
       count(*) FILTER (WHERE i.weapon_used_cd BETWEEN 100 AND 199) AS firearm_incidents,
       count(*) FILTER (WHERE i.premis_desc = 'STREET') AS street_incidents
FROM incidents i JOIN police_stations s ON s.prec = i.area
GROUP BY 1 ORDER BY 2 DESC, 1
"""

"""Profiles of the incidents: areas, premises, offences, weapons, victims, places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import descent_label, is_firearm
from blotter.functions.text import mocode_list
from blotter.operators.ranking import top_k, top_n_per_group
from blotter.plans.incidents_sql import DESCENT_LABEL_SQL, INCIDENTS_CTE
from blotter.schemas import ARREST_STATUSES


def _n() -> F.Column:
    return F.count(F.lit(1))


def positioned(incidents: DataFrame) -> DataFrame:
    """Incidents with both coordinates non-NULL and non-zero (pushed to the scan)."""
    return incidents.where((F.col("lat") != 0) & (F.col("lon") != 0))


def incidents_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per patrol area, most first (ties by area, NULL last)."""
    return (
        incidents.groupBy("area")
        .agg(_n().alias("incidents"))
        .orderBy(F.col("incidents").desc(), F.col("area").asc_nulls_last())
    )


def top_premises_per_area(incidents: DataFrame, n: int = 3) -> DataFrame:
    """Each area's ``n`` most common premise texts (exact text, ties by text)."""
    counts = (
        incidents.where(F.col("premis_desc").isNotNull())
        .groupBy("area", "premis_desc")
        .agg(_n().alias("incidents"))
    )
    return top_n_per_group(
        counts, ["area"], [F.col("incidents").desc(), F.col("premis_desc").asc()], n, "rank"
    ).select("area", "rank", "premis_desc", "incidents")


def top_crime_types_per_year(incidents: DataFrame, n: int = 5) -> DataFrame:
    """Each occurrence year's ``n`` most frequent main offence codes (ties by code)."""
    counts = incidents.groupBy(F.year("date_occ").alias("year"), "crm_cd").agg(
        _n().alias("incidents")
    )
    return top_n_per_group(
        counts, ["year"], [F.col("incidents").desc(), F.col("crm_cd").asc()], n, "rank"
    ).select("year", "rank", "crm_cd", "incidents")


def firearm_share_by_area(incidents: DataFrame) -> DataFrame:
    """Per area: incidents, firearm incidents and their share."""
    return (
        incidents.groupBy("area")
        .agg(_n().alias("incidents"), F.count_if(is_firearm()).alias("firearm_incidents"))
        .withColumn("firearm_share", F.col("firearm_incidents") / F.col("incidents"))
        .orderBy(F.col("firearm_share").desc(), F.col("area").asc())
    )


def arrest_rate_by_area(incidents: DataFrame) -> DataFrame:
    """Per area: incidents, adult or juvenile arrests, and the arrest rate."""
    arrest = F.coalesce(F.col("status").isin(*ARREST_STATUSES), F.lit(False))
    return (
        incidents.groupBy("area")
        .agg(_n().alias("incidents"), F.count_if(arrest).alias("arrests"))
        .withColumn("arrest_rate", F.col("arrests") / F.col("incidents"))
        .orderBy(F.col("area").asc_nulls_last())
    )


def weapon_type_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per recorded weapon code and description, flagged when a firearm."""
    return (
        incidents.groupBy("weapon_used_cd", "weapon_desc")
        .agg(_n().alias("incidents"))
        .withColumn("firearm", is_firearm("weapon_used_cd"))
        .orderBy(
            F.col("incidents").desc(),
            F.col("weapon_used_cd").asc_nulls_first(),
            F.col("weapon_desc").asc_nulls_first(),
        )
    )


def victims_by_descent(incidents: DataFrame) -> DataFrame:
    """Victims per labelled descent; codes match exactly, unlisted codes pass through."""
    return (
        incidents.where(F.col("vict_descent").isNotNull())
        .groupBy(descent_label("vict_descent").alias("descent"))
        .agg(_n().alias("victims"))
        .orderBy(F.col("victims").desc(), F.col("descent").asc())
    )


def victim_age_by_area(incidents: DataFrame) -> DataFrame:
    """Per area: victims of known age (above 0), the rest, and age mean, min and max."""
    known = F.col("vict_age") > 0
    age = F.when(known, F.col("vict_age"))
    return (
        incidents.groupBy("area")
        .agg(
            F.count_if(F.coalesce(known, F.lit(False))).alias("victims"),
            F.count_if(~F.coalesce(known, F.lit(False))).alias("unknown_age"),
            F.avg(age).alias("avg_age"),
            F.min(age).alias("min_age"),
            F.max(age).alias("max_age"),
        )
        .orderBy(F.col("area").asc_nulls_last())
    )


def mocode_frequency(incidents: DataFrame) -> DataFrame:
    """Incidents per modus-operandi code and their share of all incidents.

    The per-code counts are one partial aggregate; the incident total is a
    scalar subquery that Spark runs once and inlines into the division.
    """
    counts = incidents.select(F.explode(mocode_list("mocodes")).alias("mocode")).groupBy(
        "mocode"
    ).agg(_n().alias("incidents"))
    total = incidents.select(_n()).scalar()
    return counts.withColumn("share", F.col("incidents") / total).orderBy(
        F.col("incidents").desc(), F.col("mocode").asc()
    )


def multi_offense_reports(incidents: DataFrame) -> DataFrame:
    """Incidents by how many of crm_cd_1..crm_cd_4 are filled."""
    filled = sum(
        (F.col(c).isNotNull().cast("int") for c in ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")),
        F.lit(0),
    )
    return (
        incidents.groupBy(filled.alias("offense_codes"))
        .agg(_n().alias("incidents"))
        .orderBy("offense_codes")
    )


def first_and_last_incident_per_area(incidents: DataFrame) -> DataFrame:
    """Per area, the earliest and the latest incident by occurrence date.

    Struct minima and maxima are ordinary partial aggregates, so a very busy
    area is combined on the map side instead of sorted in one task.
    """
    first = F.min(F.struct("date_occ", "dr_no"))
    last = F.max(F.struct("date_occ", "dr_no"))
    return (
        incidents.where(F.col("date_occ").isNotNull())
        .groupBy("area")
        .agg(first.alias("f"), last.alias("l"))
        .select(
            "area",
            F.col("f.dr_no").alias("first_dr_no"),
            F.col("f.date_occ").alias("first_date"),
            F.col("l.dr_no").alias("last_dr_no"),
            F.col("l.date_occ").alias("last_date"),
        )
        .orderBy(F.col("area").asc_nulls_last())
    )


def hot_locations(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` street points with the most incidents (ties by lat, then lon)."""
    counts = positioned(incidents).groupBy("lat", "lon").agg(_n().alias("incidents"))
    order = [F.col("incidents").desc(), F.col("lat").asc(), F.col("lon").asc()]
    top = top_k(counts, order, k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "lat", "lon", "incidents"
    ).orderBy("rank")


def spatial_grid_counts(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Incidents and firearm incidents per grid cell of 1/cells_per_degree degrees."""
    return (
        positioned(incidents)
        .groupBy(
            F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("lon") * cells_per_degree).cast("int").alias("cell_lon"),
        )
        .agg(_n().alias("incidents"), F.count_if(is_firearm()).alias("firearm_incidents"))
        .orderBy("cell_lat", "cell_lon")
    )


INCIDENTS_BY_AREA_SQL = INCIDENTS_CTE + """
SELECT area, count(*) AS incidents FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

TOP_PREMISES_PER_AREA_SQL = INCIDENTS_CTE + """
SELECT area, CAST(rank AS INTEGER) AS rank, premis_desc, incidents FROM (
    SELECT area, premis_desc, count(*) AS incidents,
           row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, premis_desc) AS rank
    FROM incidents WHERE premis_desc IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 3
"""

TOP_CRIME_TYPES_PER_YEAR_SQL = INCIDENTS_CTE + """
SELECT year, CAST(rank AS INTEGER) AS rank, crm_cd, incidents FROM (
    SELECT year, crm_cd, incidents,
           row_number() OVER (PARTITION BY year ORDER BY incidents DESC, crm_cd) AS rank
    FROM (SELECT CAST(year(date_occ) AS INTEGER) AS year, crm_cd, count(*) AS incidents
          FROM incidents GROUP BY 1, 2)
) WHERE rank <= 5
"""

FIREARM_SHARE_BY_AREA_SQL = INCIDENTS_CTE + """
SELECT area, count(*) AS incidents,
       count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm_incidents,
       (count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199)) / count(*) AS firearm_share
FROM incidents GROUP BY 1
"""

ARREST_RATE_BY_AREA_SQL = INCIDENTS_CTE + """
SELECT area, count(*) AS incidents, count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       (count(*) FILTER (WHERE status IN ('AA', 'JA'))) / count(*) AS arrest_rate
FROM incidents GROUP BY 1 ORDER BY 1 NULLS LAST
"""

WEAPON_TYPE_COUNTS_SQL = INCIDENTS_CTE + """
SELECT weapon_used_cd, weapon_desc, count(*) AS incidents,
       coalesce(weapon_used_cd BETWEEN 100 AND 199, false) AS firearm
FROM incidents GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST
"""

VICTIMS_BY_DESCENT_SQL = INCIDENTS_CTE + f"""
SELECT {DESCENT_LABEL_SQL} AS descent, count(*) AS victims
FROM incidents WHERE vict_descent IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

VICTIM_AGE_BY_AREA_SQL = INCIDENTS_CTE + """
SELECT area, count(*) FILTER (WHERE vict_age > 0) AS victims,
       count(*) FILTER (WHERE NOT coalesce(vict_age > 0, false)) AS unknown_age,
       avg(vict_age) FILTER (WHERE vict_age > 0) AS avg_age,
       min(vict_age) FILTER (WHERE vict_age > 0) AS min_age,
       max(vict_age) FILTER (WHERE vict_age > 0) AS max_age
FROM incidents GROUP BY 1 ORDER BY 1 NULLS LAST
"""

MOCODE_FREQUENCY_SQL = INCIDENTS_CTE + """,
numbered AS (SELECT row_number() OVER () AS rid, mocodes FROM incidents),
codes AS (
    SELECT DISTINCT rid, code FROM (
        SELECT rid, unnest(string_split_regex(mocodes, '[ ]+')) AS code FROM numbered
    ) WHERE code <> ''
)
SELECT code AS mocode, count(*) AS incidents,
       count(*) / (SELECT count(*) FROM incidents) AS share
FROM codes GROUP BY 1 ORDER BY 2 DESC, 1
"""

MULTI_OFFENSE_REPORTS_SQL = INCIDENTS_CTE + """
SELECT CAST((crm_cd_1 IS NOT NULL)::INT + (crm_cd_2 IS NOT NULL)::INT + (crm_cd_3 IS NOT NULL)::INT
            + (crm_cd_4 IS NOT NULL)::INT AS INTEGER) AS offense_codes, count(*) AS incidents
FROM incidents GROUP BY 1 ORDER BY 1
"""

FIRST_AND_LAST_INCIDENT_PER_AREA_SQL = INCIDENTS_CTE + """
SELECT area,
       arg_min(dr_no, (date_occ, dr_no)) AS first_dr_no, min(date_occ) AS first_date,
       arg_max(dr_no, (date_occ, dr_no)) AS last_dr_no, max(date_occ) AS last_date
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1
"""

HOT_LOCATIONS_SQL = INCIDENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, lat, lon) AS INTEGER) AS rank,
       lat, lon, count(*) AS incidents
FROM incidents WHERE lat <> 0 AND lon <> 0 GROUP BY lat, lon
ORDER BY rank LIMIT 10
"""

SPATIAL_GRID_COUNTS_SQL = INCIDENTS_CTE + """
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
       count(*) AS incidents,
       count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm_incidents
FROM incidents WHERE lat <> 0 AND lon <> 0 GROUP BY 1, 2
"""

"""When in the day incidents happen: counts by part of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import part_of_day
from blotter.plans.incidents_sql import DAY_PART_SQL, INCIDENTS_CTE
from blotter.schemas import STREET_PREMISE


def street_incidents(incidents: DataFrame, premise: str = STREET_PREMISE) -> DataFrame:
    """Incidents whose premise text is exactly ``premise`` (case and blanks matter)."""
    return incidents.where(F.col("premis_desc") == F.lit(premise))


def street_crime_by_daypart(incidents: DataFrame, premise: str = STREET_PREMISE) -> DataFrame:
    """Street incidents per part of the day, largest first (ties by part name)."""
    return (
        street_incidents(incidents, premise)
        .groupBy(part_of_day("time_occ").alias("part_of_day"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
        .orderBy(F.col("crime_count").desc(), F.col("part_of_day").asc())
    )


def street_crime_by_daypart_lines(
    incidents: DataFrame, premise: str = STREET_PREMISE
) -> DataFrame:
    """The day-part counts as text lines such as ``('night', 1234)``, largest first."""
    counts = street_crime_by_daypart(incidents, premise)
    label = F.lower(F.col("part_of_day"))
    return counts.select(
        F.format_string("('%s', %d)", label, F.col("crime_count")).alias("value"),
        F.col("crime_count"),
        label.alias("label"),
    ).orderBy(F.col("crime_count").desc(), F.col("label").asc()).select("value")


def street_daypart_by_area(incidents: DataFrame, premise: str = STREET_PREMISE) -> DataFrame:
    """Street incidents per patrol area and part of the day."""
    return (
        street_incidents(incidents, premise)
        .groupBy("area", part_of_day("time_occ").alias("part_of_day"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
        .orderBy(F.col("area").asc_nulls_first(), "part_of_day")
    )


def incidents_by_daypart_and_premise(incidents: DataFrame) -> DataFrame:
    """Incidents per premise text (exact, NULL a group) and part of the day."""
    return (
        incidents.groupBy("premis_desc", part_of_day("time_occ").alias("part_of_day"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("premis_desc").asc_nulls_first(), "part_of_day")
    )


STREET_CRIME_BY_DAYPART_SQL = INCIDENTS_CTE + f"""
SELECT {DAY_PART_SQL} AS part_of_day, count(*) AS crime_count
FROM incidents WHERE premis_desc = 'STREET'
GROUP BY 1 ORDER BY crime_count DESC, part_of_day
"""

STREET_CRIME_BY_DAYPART_LINES_SQL = INCIDENTS_CTE + f"""
SELECT value FROM (
    SELECT '(''' || lower({DAY_PART_SQL}) || ''', ' || CAST(count(*) AS VARCHAR) || ')' AS value,
           count(*) AS n, lower({DAY_PART_SQL}) AS label
    FROM incidents WHERE premis_desc = 'STREET' GROUP BY 3
) ORDER BY n DESC, label
"""

STREET_DAYPART_BY_AREA_SQL = INCIDENTS_CTE + f"""
SELECT area, {DAY_PART_SQL} AS part_of_day, count(*) AS crime_count
FROM incidents WHERE premis_desc = 'STREET'
GROUP BY 1, 2 ORDER BY area NULLS FIRST, part_of_day
"""

INCIDENTS_BY_DAYPART_AND_PREMISE_SQL = INCIDENTS_CTE + f"""
SELECT premis_desc, {DAY_PART_SQL} AS part_of_day, count(*) AS incidents
FROM incidents GROUP BY 1, 2 ORDER BY premis_desc NULLS FIRST, part_of_day
"""

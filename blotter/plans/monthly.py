"""Calendar reports: counts by year, month, day, weekday and hour of occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.operators.ranking import top_n_per_group
from blotter.plans.incidents_sql import INCIDENTS_CTE
from blotter.schemas import STREET_PREMISE



def _year():
    return F.year("date_occ").alias("year")


def _month():
    return F.month("date_occ").alias("month")


def top_months_per_year(incidents: DataFrame, n: int = 3) -> DataFrame:
    """Each year's ``n`` busiest months of occurrence, with their count and rank.

    A NULL occurrence date forms the group with NULL year and month. Equal
    counts rank by month ascending. Ordered by year (NULL first), then rank.
    """
    counts = incidents.groupBy(_year(), _month()).agg(F.count(F.lit(1)).alias("crime_total"))
    ranked = top_n_per_group(
        counts, ["year"], [F.col("crime_total").desc(), F.col("month").asc()], n, "row_num"
    )
    return ranked.select("year", "month", "crime_total", "row_num").orderBy(
        F.col("year").asc_nulls_first(), F.col("row_num").asc()
    )


# The same report as one SQL statement over a named view; {view} and {n}
# are filled in by top_months_per_year_sql.
TOP_MONTHS_STATEMENT = """
WITH months AS (
    SELECT trunc(date_occ, 'MM') AS first_day, count(*) AS crime_total,
           rank() OVER (PARTITION BY year(trunc(date_occ, 'MM'))
                        ORDER BY count(*) DESC, trunc(date_occ, 'MM')) AS row_num
    FROM {view}
    GROUP BY trunc(date_occ, 'MM')
)
SELECT year(first_day) AS year, month(first_day) AS month, crime_total, row_num
FROM months
WHERE row_num <= :n
ORDER BY first_day IS NOT NULL, year, row_num
"""


def top_months_per_year_sql(
    spark: SparkSession, incidents: DataFrame, n: int = 3, view: str = "incidents"
) -> DataFrame:
    """``top_months_per_year`` as SQL text over ``incidents`` registered as a view."""
    if not view.isidentifier():
        raise ValueError(f"view name must be an identifier: {view!r}")
    incidents.createOrReplaceTempView(view)
    return spark.sql(TOP_MONTHS_STATEMENT.format(view=view), args={"n": n})


def incidents_by_year_month(incidents: DataFrame) -> DataFrame:
    """Incidents per year and month of occurrence; NULL dates are one group."""
    return (
        incidents.groupBy(_year(), _month())
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def incidents_by_area_year(incidents: DataFrame) -> DataFrame:
    """Incidents per patrol area and year of occurrence; NULLs are groups."""
    return (
        incidents.groupBy("area", _year())
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("area").asc_nulls_first(), F.col("year").asc_nulls_first())
    )


def case_status_by_year(incidents: DataFrame) -> DataFrame:
    """Incidents per year of occurrence and case status as recorded."""
    return (
        incidents.groupBy(_year(), "status")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("status").asc_nulls_first())
    )


def monthly_counts_pivot(incidents: DataFrame) -> DataFrame:
    """A year-by-month grid: one row per year, m01..m12 and their total.

    Each month is a conditional count inside one aggregate, so the grid is
    built in a single pass with map-side partial counts.
    """
    month = F.month("date_occ")
    cells = [F.count_if(month == m).alias(f"m{m:02d}") for m in range(1, 13)]
    return (
        incidents.where(F.col("date_occ").isNotNull())
        .groupBy(_year())
        .agg(*cells, F.count(F.lit(1)).alias("total"))
        .orderBy("year")
    )


def yearly_change_in_crime(incidents: DataFrame) -> DataFrame:
    """Incidents per year and the change from the calendar year before.

    ``previous`` is NULL when the year before has no incidents. The window
    runs over one row per year, so its single partition stays tiny.
    """
    yearly = (
        incidents.where(F.col("date_occ").isNotNull())
        .groupBy(_year())
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    previous = F.when(prev_year == F.col("year") - 1, F.lag("incidents").over(w))
    return (
        yearly.withColumn("previous", previous)
        .withColumn("change", F.col("incidents") - F.col("previous"))
        .withColumn(
            "change_pct", F.col("change").cast("double") / F.col("previous") * F.lit(100.0)
        )
        .select("year", "incidents", "previous", "change", "change_pct")
        .orderBy("year")
    )


def daily_incident_counts(incidents: DataFrame) -> DataFrame:
    """Per day of occurrence: all, firearm and street incidents."""
    return (
        incidents.where(F.col("date_occ").isNotNull())
        .groupBy(F.col("date_occ").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(is_firearm()).alias("firearm_incidents"),
            F.count_if(F.col("premis_desc") == F.lit(STREET_PREMISE)).alias("street_incidents"),
        )
        .orderBy("day")
    )


def weekday_hour_counts(incidents: DataFrame) -> DataFrame:
    """Incidents by ISO weekday (1 Monday .. 7 Sunday) and hour of occurrence.

    The hour is NULL for times outside 0..2359.
    """
    t = F.col("time_occ")
    hour = F.when((t >= 0) & (t <= 2359), F.floor(t / 100).cast("int"))
    return (
        incidents.where(F.col("date_occ").isNotNull())
        .groupBy((F.weekday("date_occ") + 1).alias("weekday"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy("weekday", F.col("hour").asc_nulls_first())
    )


TOP_MONTHS_PER_YEAR_SQL = INCIDENTS_CTE + """
SELECT CAST(year(date_occ) AS INTEGER) AS year, CAST(month(date_occ) AS INTEGER) AS month,
       count(*) AS crime_total,
       CAST(rank() OVER (PARTITION BY year(date_occ)
                         ORDER BY count(*) DESC, month(date_occ)) AS INTEGER) AS row_num
FROM incidents
GROUP BY year(date_occ), month(date_occ)
QUALIFY row_num <= 3
ORDER BY 1 NULLS FIRST, 4
"""

INCIDENTS_BY_YEAR_MONTH_SQL = INCIDENTS_CTE + """
SELECT CAST(year(date_occ) AS INTEGER) AS year, CAST(month(date_occ) AS INTEGER) AS month,
       count(*) AS incidents
FROM incidents GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

INCIDENTS_BY_AREA_YEAR_SQL = INCIDENTS_CTE + """
SELECT area, CAST(year(date_occ) AS INTEGER) AS year, count(*) AS incidents
FROM incidents GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

CASE_STATUS_BY_YEAR_SQL = INCIDENTS_CTE + """
SELECT CAST(year(date_occ) AS INTEGER) AS year, status, count(*) AS incidents
FROM incidents GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

MONTHLY_COUNTS_PIVOT_SQL = INCIDENTS_CTE + "SELECT CAST(year(date_occ) AS INTEGER) AS year, " + ", ".join(
    f"count(*) FILTER (WHERE month(date_occ) = {m}) AS m{m:02d}" for m in range(1, 13)
) + """, count(*) AS total
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1 ORDER BY 1
"""

YEARLY_CHANGE_IN_CRIME_SQL = INCIDENTS_CTE + """,
yearly AS (SELECT CAST(year(date_occ) AS INTEGER) AS year, count(*) AS incidents
           FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1)
SELECT y.year, y.incidents, p.incidents AS previous, y.incidents - p.incidents AS change,
       CAST(y.incidents - p.incidents AS DOUBLE) / p.incidents * 100 AS change_pct
FROM yearly y LEFT JOIN yearly p ON p.year = y.year - 1
ORDER BY y.year
"""

DAILY_INCIDENT_COUNTS_SQL = INCIDENTS_CTE + """
SELECT date_occ AS day, count(*) AS incidents,
       count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm_incidents,
       count(*) FILTER (WHERE premis_desc = 'STREET') AS street_incidents
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WEEKDAY_HOUR_COUNTS_SQL = INCIDENTS_CTE + """
SELECT CAST(isodow(date_occ) AS INTEGER) AS weekday,
       CAST(CASE WHEN time_occ BETWEEN 0 AND 2359 THEN time_occ // 100 END AS INTEGER) AS hour,
       count(*) AS incidents
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

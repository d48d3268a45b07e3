"""Approximate reports: sketches and samples for questions where an estimate will do.

Each estimate here is a mergeable sketch that Spark builds as a partial
aggregate in every task and merges after the shuffle, so the shuffled data
per group is one sketch, however many rows the group holds:

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use the Greenwald-Khanna summary behind ``percentile_approx``;
* frequent modus-operandi codes are counted per code with a map-side
  combine, whose output is bounded by the code vocabulary, not the rows.

The sampled report draws a Bernoulli sample inside each task and scales the
counts up, the usual way to get a quick picture of a very large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_date
from blotter.functions.text import mocode_list
from blotter.plans.incidents_sql import INCIDENTS_CTE
from blotter.plans.profiles import positioned
from blotter.plans.stations import nearest_station_per_incident

# Relative standard deviation asked of the HyperLogLog++ sketches. 1% keeps
# estimates well inside a 5% band (16 KB per sketch); 2% keeps them inside a
# 10% band with a sketch a quarter of that size, so less is shuffled.
DISTINCT_RSD = 0.01
COARSE_DISTINCT_RSD = 0.02

# Accuracy parameter of percentile_approx: the rank error is at most
# 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_points_by_area(
    incidents: DataFrame, rsd: float = COARSE_DISTINCT_RSD
) -> DataFrame:
    """Per patrol area, the estimated number of distinct (lat, lon) points with incidents."""
    return (
        positioned(incidents)
        .groupBy("area")
        .agg(
            F.approx_count_distinct(F.struct("lat", "lon"), rsd)
            .cast("double")
            .alias("est_points")
        )
        .orderBy(F.col("area").asc_nulls_first())
    )


def approx_distinct_reports_by_year(raw_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per filing year of the raw rows (repeats included), the estimated distinct report numbers."""
    return (
        raw_rows.groupBy(F.year(parse_report_date(F.col("date_rptd"))).alias("year"))
        .agg(F.approx_count_distinct("dr_no", rsd).cast("double").alias("est_reports"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def approx_nearest_distance_quantiles_by_division(
    incidents: DataFrame, stations: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per nearest-station division: firearm incidents and their median and p90 distance."""
    rows = nearest_station_per_incident(incidents, stations)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("division")
        .agg(F.count(F.lit(1)).alias("incidents"), q.alias("q"))
        .select(
            "division",
            "incidents",
            F.col("q")[0].alias("p50_km"),
            F.col("q")[1].alias("p90_km"),
        )
        .orderBy(F.col("incidents").desc(), F.col("division").asc())
    )


def approx_median_reporting_delay_by_year(
    incidents: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per occurrence year: reports with both dates, and the median and p95 filing delay in days."""
    delay = F.datediff("date_rptd", "date_occ")
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (
        incidents.where(F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull())
        .groupBy(F.year("date_occ").alias("year"))
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
        .select(
            "year",
            "reports",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p95_days"),
        )
        .orderBy("year")
    )


def approx_top_mocodes(incidents: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Modus-operandi codes carried by at least ``min_share`` of incidents, with their share.

    Codes are counted once per incident with a map-side combine, so the
    shuffle carries one row per code and task; the incident total is a
    scalar subquery that Spark runs once and inlines.
    """
    counts = (
        incidents.select(F.explode(mocode_list("mocodes")).alias("mocode"))
        .groupBy("mocode")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = incidents.select(F.count(F.lit(1))).scalar()
    return (
        counts.select("mocode", (F.col("n") / total).alias("est_share"))
        .where(F.col("est_share") >= F.lit(min_share))
        .orderBy(F.col("est_share").desc(), F.col("mocode").asc())
    )


def sampled_monthly_counts(
    incidents: DataFrame, fraction: float = 0.1, seed: int = 20100101
) -> DataFrame:
    """Incidents per occurrence year and month estimated from a Bernoulli sample of reports.

    ``sampled`` is the number of sampled incidents and ``est_incidents`` that
    number divided by ``fraction``. The sample is drawn row by row inside each
    task, so no shuffle is needed before the small final count.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return (
        incidents.sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy(F.year("date_occ").alias("year"), F.month("date_occ").alias("month"))
        .agg(F.count(F.lit(1)).alias("sampled"))
        .select(
            "year",
            "month",
            "sampled",
            (F.col("sampled") / F.lit(fraction)).alias("est_incidents"),
        )
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


# DuckDB statements over the raw tables with the exact values the estimates
# approximate; tests compare each estimate with them within its tolerance.

EXACT_DISTINCT_POINTS_BY_AREA_SQL = INCIDENTS_CTE + """
SELECT area, count(DISTINCT (lat, lon)) AS points
FROM incidents
WHERE lat <> 0 AND lon <> 0
GROUP BY area
"""

EXACT_DISTINCT_REPORTS_BY_YEAR_SQL = """
WITH raw_rows AS (
    SELECT dr_no, date_rptd FROM crime_reports_hist
    UNION ALL
    SELECT dr_no, date_rptd FROM crime_reports_recent
)
SELECT year(CASE WHEN regexp_full_match(date_rptd,
                '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
            THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS year,
       count(DISTINCT dr_no) AS reports
FROM raw_rows
GROUP BY 1
"""

EXACT_REPORTING_DELAYS_SQL = INCIDENTS_CTE + """
SELECT year(date_occ) AS year, date_diff('day', date_occ, date_rptd) AS delay
FROM incidents
WHERE date_occ IS NOT NULL AND date_rptd IS NOT NULL
"""

APPROX_TOP_MOCODES_SQL = INCIDENTS_CTE + """,
numbered AS (SELECT row_number() OVER () AS rid, mocodes FROM incidents),
codes AS (
    SELECT DISTINCT rid, code FROM (
        SELECT rid, unnest(string_split_regex(mocodes, '[ ]+')) AS code FROM numbered
    ) WHERE code <> ''
)
SELECT code AS mocode, count(*) / (SELECT count(*) FROM incidents) AS est_share
FROM codes
GROUP BY code
HAVING count(*) / (SELECT count(*) FROM incidents) >= 0.01
ORDER BY est_share DESC, mocode
"""

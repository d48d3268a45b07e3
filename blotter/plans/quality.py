"""Data quality of the raw extracts: rule checks, repeated report numbers, delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_date
from blotter.plans.incidents_sql import INCIDENTS_CTE
from blotter.schemas import RAW_REPORT_COLUMNS
from blotter.sources.extracts import union_extracts
from blotter.sources.sinks import write_parquet

# Areas are numbered 1 to 21.
AREA_RANGE = (1, 21)


def validation_rules() -> dict[str, Column]:
    """Rule name -> predicate that is true when a raw row breaks the rule.

    Every predicate is NULL-safe (never NULL itself), so a row's rule list
    and the per-rule counts agree.
    """
    occ = parse_report_date(F.col("date_occ"))
    rptd = parse_report_date(F.col("date_rptd"))
    t = F.col("time_occ")
    lo, hi = AREA_RANGE

    def safe(c: Column) -> Column:
        return F.coalesce(c, F.lit(True))

    return {
        "bad_date_occ": occ.isNull(),
        "bad_date_rptd": rptd.isNull(),
        "reported_before_occurred": F.coalesce(rptd < occ, F.lit(False)),
        "bad_time": safe((t < 0) | (t > 2359) | (t % 100 > 59)),
        "no_position": safe((F.col("lat") == 0) | (F.col("lon") == 0)),
        "bad_area": safe(~F.col("area").between(lo, hi)),
        "bad_age": safe(F.col("vict_age") < 0),
    }


def flag_violations(raw: DataFrame, column: str = "violations") -> DataFrame:
    """Raw rows with the sorted names of the rules they break (empty when none)."""
    rules = validation_rules()
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()])
    return raw.withColumn(column, F.filter(names, lambda x: x.isNotNull()))


def split_valid(raw: DataFrame, column: str = "violations") -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, unchanged; rows breaking some rule, with rule names)."""
    flagged = flag_violations(raw, column)
    ok = flagged.where(F.size(column) == 0).drop(column)
    bad = flagged.where(F.size(column) > 0)
    return ok, bad


def violation_counts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule per extract, zero counts included (one pass per extract).

    Each rule is a conditional count inside one aggregate; the wide row of
    counts is then unpivoted to (extract, rule, violating_rows).
    """
    rules = validation_rules()
    parts = [
        df.agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()]).select(
            F.lit(label).alias("extract"), *rules.keys()
        )
        for label, df in extracts.items()
    ]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.unionByName(p)
    return wide.unpivot("extract", list(rules.keys()), "rule", "violating_rows").orderBy(
        "extract", "rule"
    )


def quarantine_invalid(
    spark: SparkSession, extracts: dict[str, DataFrame], quarantine_path: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write rows breaking any rule to ``quarantine_path``; return valid rows and counts.

    The quarantine holds the raw columns, the rule names (``violations``)
    and the extract label, partitioned by extract and replaced on each run.
    Valid rows are returned unchanged, per extract, as lazy DataFrames.
    Counts per (extract, rule), zeros included, are taken from the written
    quarantine, which is far smaller than the extracts.
    """
    flagged = [
        flag_violations(df).withColumn("extract", F.lit(label)) for label, df in extracts.items()
    ]
    bad = flagged[0]
    for f in flagged[1:]:
        bad = bad.unionByName(f)
    write_parquet(bad.where(F.size("violations") > 0), quarantine_path, partition_by=["extract"])
    valid = {label: split_valid(df)[0] for label, df in extracts.items()}
    # With no bad row there is no file to take the schema from.
    quarantined = spark.read.schema(bad.schema).parquet(quarantine_path)
    found = (
        quarantined.select("extract", F.explode("violations").alias("rule"))
        .groupBy("extract", "rule")
        .agg(F.count(F.lit(1)).alias("violating_rows"))
    )
    grid = spark.createDataFrame(
        [(e, r) for e in extracts for r in validation_rules()], "extract string, rule string"
    )
    counts = (
        grid.join(F.broadcast(found), ["extract", "rule"], "left")
        .select(
            "extract", "rule", F.coalesce("violating_rows", F.lit(0)).cast("long").alias("violating_rows")
        )
        .orderBy("extract", "rule")
    )
    return valid, counts


def report_number_conflicts(hist: DataFrame, recent: DataFrame) -> DataFrame:
    """Report numbers on two or more raw rows, with repeat and version counts.

    Rows are first grouped on all raw columns (one row per distinct version,
    with its copies per extract), then per report number; both steps are
    partial aggregates, so heavily repeated rows collapse before shuffling.
    """
    tagged = union_extracts(
        hist.withColumn("_hist", F.lit(1)), recent.withColumn("_hist", F.lit(0))
    )
    versions = tagged.groupBy(*RAW_REPORT_COLUMNS).agg(
        F.sum("_hist").alias("h"), F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy("dr_no")
        .agg(
            F.sum("n").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("h").alias("in_hist"),
            F.sum(F.col("n") - F.col("h")).alias("in_recent"),
        )
        .where(F.col("raw_rows") >= 2)
        .select(
            "dr_no",
            F.col("raw_rows").cast("long"),
            "distinct_rows",
            F.col("in_hist").cast("long"),
            F.col("in_recent").cast("long"),
        )
    )


def report_status_changes(hist: DataFrame, recent: DataFrame) -> DataFrame:
    """Report numbers whose set of statuses differs between the two extracts.

    The status sets per report number are bounded by the small status
    vocabulary, so collecting them per group stays small.
    """
    both = hist.select("dr_no", "status", F.lit(True).alias("_hist")).unionByName(
        recent.select("dr_no", "status", F.lit(False).alias("_hist"))
    )
    per_report = both.groupBy("dr_no").agg(
        F.count_if(F.col("_hist")).alias("h"),
        F.count_if(~F.col("_hist")).alias("r"),
        F.array_sort(F.collect_set(F.when(F.col("_hist"), F.col("status")))).alias(
            "hist_statuses"
        ),
        F.array_sort(F.collect_set(F.when(~F.col("_hist"), F.col("status")))).alias(
            "recent_statuses"
        ),
    )
    return per_report.where(
        (F.col("h") > 0) & (F.col("r") > 0) & (F.col("hist_statuses") != F.col("recent_statuses"))
    ).select("dr_no", "hist_statuses", "recent_statuses")


def reporting_delay_by_year(incidents: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per occurrence year: reports with both dates, mean delay in days, late reports."""
    delay = F.datediff("date_rptd", "date_occ")
    return (
        incidents.where(F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull())
        .groupBy(F.year("date_occ").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.avg(delay).alias("avg_delay_days"),
            F.count_if(delay > F.lit(late_after_days)).alias("late_reports"),
        )
        .orderBy("year")
    )


# DuckDB statements over the raw tables that restate these jobs.

_DATE_SHAPE = "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M'"


def _parsed_date_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, {_DATE_SHAPE}) "
        f"THEN CAST(try_strptime({column}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END"
    )


VALIDATE_CRIME_EXTRACTS_SQL = f"""
WITH raw_rows AS (
    SELECT 'hist' AS extract, * FROM crime_reports_hist
    UNION ALL
    SELECT 'recent' AS extract, * FROM crime_reports_recent
),
parsed AS (
    SELECT *, {_parsed_date_sql('date_occ')} AS occ, {_parsed_date_sql('date_rptd')} AS rptd
    FROM raw_rows
),
flags AS (
    SELECT
        extract,
        occ IS NULL AS bad_date_occ,
        rptd IS NULL AS bad_date_rptd,
        coalesce(rptd < occ, false) AS reported_before_occurred,
        coalesce(time_occ < 0 OR time_occ > 2359 OR time_occ % 100 > 59, true) AS bad_time,
        coalesce(lat = 0 OR lon = 0, true) AS no_position,
        coalesce(NOT (area BETWEEN 1 AND 21), true) AS bad_area,
        coalesce(vict_age < 0, true) AS bad_age
    FROM parsed
),
extracts AS (SELECT * FROM (VALUES ('hist'), ('recent')) AS e(extract)),
counts AS (
    SELECT e.extract,
        count(*) FILTER (WHERE bad_date_occ) AS bad_date_occ,
        count(*) FILTER (WHERE bad_date_rptd) AS bad_date_rptd,
        count(*) FILTER (WHERE reported_before_occurred) AS reported_before_occurred,
        count(*) FILTER (WHERE bad_time) AS bad_time,
        count(*) FILTER (WHERE no_position) AS no_position,
        count(*) FILTER (WHERE bad_area) AS bad_area,
        count(*) FILTER (WHERE bad_age) AS bad_age
    FROM extracts e LEFT JOIN flags f ON e.extract = f.extract
    GROUP BY e.extract
)
SELECT extract, rule, CAST(violating_rows AS BIGINT) AS violating_rows
FROM counts UNPIVOT (violating_rows FOR rule IN (
    bad_date_occ, bad_date_rptd, reported_before_occurred, bad_time, no_position, bad_area, bad_age
))
ORDER BY extract, rule
"""

REPORT_NUMBER_CONFLICTS_SQL = """
WITH raw_rows AS (
    SELECT 1 AS h, * FROM crime_reports_hist
    UNION ALL
    SELECT 0 AS h, * FROM crime_reports_recent
),
versions AS (
    SELECT * EXCLUDE (h), count(*) AS n, sum(h) AS hn
    FROM raw_rows
    GROUP BY ALL
)
SELECT dr_no,
    CAST(sum(n) AS BIGINT) AS raw_rows,
    count(*) AS distinct_rows,
    CAST(sum(hn) AS BIGINT) AS in_hist,
    CAST(sum(n - hn) AS BIGINT) AS in_recent
FROM versions
GROUP BY dr_no
HAVING sum(n) >= 2
"""

REPORT_STATUS_CHANGES_SQL = """
WITH h AS (
    SELECT dr_no, coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), [])
        AS hist_statuses
    FROM crime_reports_hist GROUP BY dr_no
),
r AS (
    SELECT dr_no, coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), [])
        AS recent_statuses
    FROM crime_reports_recent GROUP BY dr_no
)
SELECT h.dr_no, hist_statuses, recent_statuses
FROM h JOIN r ON h.dr_no = r.dr_no
WHERE hist_statuses <> recent_statuses
"""

REPORTING_DELAY_BY_YEAR_SQL = INCIDENTS_CTE + """
SELECT CAST(year(date_occ) AS INTEGER) AS year,
    count(*) AS reports,
    avg(date_rptd - date_occ) AS avg_delay_days,
    count(*) FILTER (WHERE date_rptd - date_occ > 30) AS late_reports
FROM incidents
WHERE date_occ IS NOT NULL AND date_rptd IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

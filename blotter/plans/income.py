"""Victims and ZIP areas: reverse geocoding, incomes and the income extremes.

Point-level reports collapse incidents to one row per (point, key) before
the lookup join, so a very busy street point becomes one partial count on
each map task instead of a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import descent_label
from blotter.functions.text import currency_to_double
from blotter.operators.geocode import attach_zip, numeric_geocodes
from blotter.operators.joins import JOIN_STRATEGIES, join_with_strategy, semi_join
from blotter.operators.ranking import union_extremes
from blotter.plans.base_table import occurred_in_year
from blotter.plans.incidents_sql import DESCENT_LABEL_SQL, INCIDENTS_CTE
from blotter.schemas import CITY_COMMUNITY_PREFIX


def _n() -> F.Column:
    return F.count(F.lit(1))


def clean_incomes(incomes: DataFrame, prefix: str = CITY_COMMUNITY_PREFIX) -> DataFrame:
    """Income rows of communities starting with ``prefix``, with a numeric income."""
    return incomes.where(F.col("community").startswith(prefix)).select(
        "zip_code", "community", currency_to_double("estimated_median_income").alias("income")
    )


def geocode_incidents_to_zip(
    incidents: DataFrame, geocodes: DataFrame, strategy: str = "broadcast"
) -> DataFrame:
    """Every incident matched to every lookup row at exactly its position."""
    points = incidents.select("dr_no", "date_occ", "lat", "lon", "vict_descent")
    return attach_zip(points, geocodes, strategy).select(
        "dr_no", "date_occ", "lat", "lon", "vict_descent", "zipcode"
    )


def _point_counts(incidents: DataFrame, keys: list[str]) -> DataFrame:
    """Incidents per exact position and extra keys (a partial aggregate per task)."""
    return (
        incidents.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon", *keys)
        .agg(_n().alias("n"))
    )


def zips_with_incidents(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame, strategy: str = "broadcast"
) -> DataFrame:
    """Distinct income rows whose ZIP holds at least one geocoded incident."""
    points = incidents.select("lat", "lon").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).distinct()
    zips = attach_zip(points, geocodes, strategy).select(F.col("zipcode").alias("zip_code"))
    return semi_join(incomes.distinct(), zips.distinct(), "zip_code", strategy)


def _victim_zip_counts(
    incidents: DataFrame, geocodes: DataFrame, year: int, strategy: str
) -> DataFrame:
    """Victims of one year with a descent code, counted per ZIP and code."""
    victims = occurred_in_year(incidents, year).where(F.col("vict_descent").isNotNull())
    counts = _point_counts(victims, ["vict_descent"])
    geo = numeric_geocodes(geocodes)
    joined = join_with_strategy(counts, geo, ["lat", "lon"], "inner", strategy)
    return joined.groupBy(F.col("zipcode").alias("zip_code"), "vict_descent").agg(
        F.sum("n").alias("n")
    )


def _semi(left: DataFrame, right: DataFrame, key: str, strategy: str) -> DataFrame:
    """Semi-join under a strategy; nested loops run as an inner join on distinct keys.

    Spark plans left-semi joins without honouring the replicated nested-loop
    hint, and an inner join against distinct keys returns the same rows.
    """
    if strategy == "nested_loop":
        keys = right.select(key).distinct()
        return join_with_strategy(left, keys, key, "inner", strategy)
    return semi_join(left, right, key, strategy)


def income_extremes(
    incidents: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    year: int = 2015,
    k: int = 3,
    prefix: str = CITY_COMMUNITY_PREFIX,
    strategy: str = "auto",
) -> DataFrame:
    """The ``k`` richest and ``k`` poorest city ZIPs among those with victims in ``year``.

    Candidates are distinct city income rows with a readable income whose
    ZIP holds a geocoded victim of that year. Output: side ('high', 'low'),
    rank, zip_code, income; ties go to the smaller ZIP text.
    """
    zip_counts = _victim_zip_counts(incidents, geocodes, year, strategy)
    city = incomes.where(F.col("community").startswith(prefix)).distinct()
    candidates = _semi(city, zip_counts.select("zip_code"), "zip_code", strategy).select(
        "zip_code", currency_to_double("estimated_median_income").alias("income")
    )
    return union_extremes(candidates, "income", k, tie_break=["zip_code"]).select(
        "side", "rank", "zip_code", "income"
    )


def victim_descent_in_income_extremes(
    incidents: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    year: int = 2015,
    k: int = 3,
    prefix: str = CITY_COMMUNITY_PREFIX,
    strategy: str = "auto",
) -> DataFrame:
    """Victims of ``year`` by labelled descent over the income-extreme ZIPs.

    Steps: city income rows with a numeric income; the year's incidents with
    a descent code; reverse geocoding (each matching lookup row counts);
    income rows restricted to ZIPs that occur there; the ``k`` highest and
    ``k`` lowest incomes; victims in those ZIPs, each ZIP counted once, by
    descent; codes replaced by labels. All three joins use ``strategy``.
    """
    zip_counts = _victim_zip_counts(incidents, geocodes, year, strategy)
    city = incomes.where(F.col("community").startswith(prefix)).distinct()
    candidates = _semi(city, zip_counts.select("zip_code"), "zip_code", strategy).select(
        "zip_code", currency_to_double("estimated_median_income").alias("income")
    )
    picked = union_extremes(candidates, "income", k, tie_break=["zip_code"]).select("zip_code")
    in_picked = _semi(zip_counts, picked, "zip_code", strategy)
    return (
        in_picked.groupBy("vict_descent")
        .agg(F.sum("n").alias("victim_count"))
        .select(descent_label("vict_descent").alias("descent"), "victim_count")
        .orderBy(F.col("victim_count").desc(), F.col("descent").asc())
    )


def victim_descent_by_join_strategy(
    incidents: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    year: int = 2015,
    k: int = 3,
    strategies: tuple[str, ...] = ("broadcast", "shuffle_hash", "sort_merge", "nested_loop"),
) -> DataFrame:
    """The income-extremes victim report once per join strategy, checked for agreement.

    Rows carry the strategy name. If any strategy gives a different count for
    a descent, or misses one, evaluating the result raises an error.
    """
    for s in strategies:
        if s not in JOIN_STRATEGIES:
            raise ValueError(f"unknown join strategy {s!r}")
    parts = [
        victim_descent_in_income_extremes(incidents, geocodes, incomes, year, k, strategy=s)
        .select(F.lit(s).alias("strategy"), "descent", "victim_count")
        for s in strategies
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("descent")
    agree = (F.min("victim_count").over(w) == F.max("victim_count").over(w)) & (
        F.count(F.lit(1)).over(w) == F.lit(len(strategies))
    )
    return out.withColumn(
        "victim_count",
        F.when(agree, F.col("victim_count")).otherwise(
            F.raise_error(F.lit("join strategies disagree")).cast("long")
        ),
    ).orderBy("strategy", F.col("victim_count").desc(), "descent")


def victim_descent_by_zip(
    incidents: DataFrame, geocodes: DataFrame, strategy: str = "broadcast"
) -> DataFrame:
    """Victims over all years by ZIP and labelled descent (each matching lookup row counts)."""
    counts = _point_counts(incidents.where(F.col("vict_descent").isNotNull()), ["vict_descent"])
    joined = attach_zip(counts, geocodes, strategy)
    return (
        joined.groupBy("zipcode", descent_label("vict_descent").alias("descent"))
        .agg(F.sum("n").alias("victims"))
        .orderBy(F.col("zipcode").asc_nulls_first(), "descent")
    )


def incidents_per_zip(
    incidents: DataFrame, geocodes: DataFrame, strategy: str = "broadcast"
) -> DataFrame:
    """Geocoded incidents per ZIP, most first; a point listed twice counts twice."""
    joined = attach_zip(_point_counts(incidents, []), geocodes, strategy)
    return (
        joined.groupBy("zipcode")
        .agg(F.sum("n").alias("incidents"))
        .orderBy(F.col("incidents").desc(), F.col("zipcode").asc_nulls_first())
    )


def geocode_coverage_by_year(
    incidents: DataFrame, geocodes: DataFrame, strategy: str = "broadcast"
) -> DataFrame:
    """Per occurrence year: positioned incidents, and how many find a ZIP.

    An incident is matched when its position is in the lookup at all; a
    position listed several times still counts once.
    """
    located = incidents.where((F.col("lat") != 0) & (F.col("lon") != 0))
    per_year = located.groupBy(F.year("date_occ").alias("year"), "lat", "lon").agg(
        _n().alias("n")
    )
    known = numeric_geocodes(geocodes).select("lat", "lon").distinct().withColumn(
        "hit", F.lit(True)
    )
    flagged = join_with_strategy(per_year, known, ["lat", "lon"], "left", strategy)
    return (
        flagged.groupBy("year")
        .agg(
            F.sum("n").alias("located"),
            F.coalesce(F.sum(F.when(F.col("hit"), F.col("n"))), F.lit(0)).alias("matched"),
        )
        .withColumn("unmatched", F.col("located") - F.col("matched"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def zip_lookup_conflicts(geocodes: DataFrame) -> DataFrame:
    """Lookup points (read as numbers) that map to two or more distinct ZIPs."""
    pairs = numeric_geocodes(geocodes).where(F.col("zipcode").isNotNull()).distinct()
    return (
        pairs.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("zip_count"), F.sort_array(F.collect_list("zipcode")).alias("zips"))
        .where(F.col("zip_count") >= 2)
        .orderBy("lat", "lon")
    )


GEOCODES_CTE = """,
geo AS (
    SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, zipcode
    FROM zip_geocodes
    WHERE TRY_CAST(lat AS DOUBLE) IS NOT NULL AND TRY_CAST(lon AS DOUBLE) IS NOT NULL
)"""

_CLEAN_INCOME_SQL = """CASE WHEN regexp_full_match(regexp_replace(estimated_median_income, '[^0-9.]', '', 'g'),
        '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
     THEN CAST(regexp_replace(estimated_median_income, '[^0-9.]', '', 'g') AS DOUBLE) END"""

CLEAN_INCOMES_SQL = f"""
SELECT zip_code, community, {_CLEAN_INCOME_SQL} AS income
FROM zip_incomes WHERE starts_with(community, 'Los Angeles')
"""

GEOCODE_INCIDENTS_TO_ZIP_SQL = INCIDENTS_CTE + GEOCODES_CTE + """
SELECT i.dr_no, i.date_occ, i.lat, i.lon, i.vict_descent, g.zipcode
FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
"""

ZIPS_WITH_INCIDENTS_SQL = INCIDENTS_CTE + GEOCODES_CTE + """
SELECT DISTINCT zip_code, community, estimated_median_income FROM zip_incomes
WHERE zip_code IN (SELECT g.zipcode FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon)
"""

_EXTREMES_CTE = INCIDENTS_CTE + GEOCODES_CTE + f""",
victims AS (
    SELECT g.zipcode AS zip_code, i.vict_descent
    FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
    WHERE year(i.date_occ) = 2015 AND i.vict_descent IS NOT NULL
),
candidates AS (
    SELECT zip_code, {_CLEAN_INCOME_SQL} AS income FROM (
        SELECT DISTINCT * FROM zip_incomes WHERE starts_with(community, 'Los Angeles')
    ) WHERE zip_code IN (SELECT zip_code FROM victims)
),
extremes AS (
    SELECT * FROM (
        SELECT 'high' AS side, CAST(row_number() OVER (ORDER BY income DESC, zip_code) AS INTEGER) AS rank,
               zip_code, income FROM candidates WHERE income IS NOT NULL
    ) WHERE rank <= 3
    UNION ALL
    SELECT * FROM (
        SELECT 'low' AS side, CAST(row_number() OVER (ORDER BY income ASC, zip_code) AS INTEGER) AS rank,
               zip_code, income FROM candidates WHERE income IS NOT NULL
    ) WHERE rank <= 3
)"""

RICHEST_AND_POOREST_ZIPS_SQL = _EXTREMES_CTE + """
SELECT side, rank, zip_code, income FROM extremes
"""

VICTIM_DESCENT_IN_INCOME_EXTREMES_SQL = _EXTREMES_CTE + f"""
SELECT {DESCENT_LABEL_SQL} AS descent, count(*) AS victim_count
FROM victims WHERE zip_code IN (SELECT zip_code FROM extremes)
GROUP BY vict_descent ORDER BY victim_count DESC, descent
"""

VICTIM_DESCENT_BY_JOIN_STRATEGY_SQL = _EXTREMES_CTE + f""",
report AS (
    SELECT {DESCENT_LABEL_SQL} AS descent, count(*) AS victim_count
    FROM victims WHERE zip_code IN (SELECT zip_code FROM extremes) GROUP BY vict_descent
)
SELECT s.strategy, r.descent, r.victim_count
FROM (VALUES ('broadcast'), ('nested_loop'), ('shuffle_hash'), ('sort_merge')) s(strategy)
CROSS JOIN report r
ORDER BY s.strategy, r.victim_count DESC, r.descent
"""

VICTIM_DESCENT_BY_ZIP_SQL = INCIDENTS_CTE + GEOCODES_CTE + f"""
SELECT g.zipcode, {DESCENT_LABEL_SQL} AS descent, count(*) AS victims
FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
WHERE i.vict_descent IS NOT NULL GROUP BY 1, 2
"""

INCIDENTS_PER_ZIP_SQL = INCIDENTS_CTE + GEOCODES_CTE + """
SELECT g.zipcode, count(*) AS incidents
FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

GEOCODE_COVERAGE_BY_YEAR_SQL = INCIDENTS_CTE + GEOCODES_CTE + """,
points AS (SELECT DISTINCT lat, lon FROM geo)
SELECT CAST(year(i.date_occ) AS INTEGER) AS year, count(*) AS located,
       count(p.lat) AS matched, count(*) - count(p.lat) AS unmatched
FROM incidents i LEFT JOIN points p ON i.lat = p.lat AND i.lon = p.lon
WHERE i.lat <> 0 AND i.lon <> 0
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ZIP_LOOKUP_CONFLICTS_SQL = """
WITH geo AS (
    SELECT DISTINCT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, zipcode
    FROM zip_geocodes
    WHERE TRY_CAST(lat AS DOUBLE) IS NOT NULL AND TRY_CAST(lon AS DOUBLE) IS NOT NULL
      AND zipcode IS NOT NULL
)
SELECT lat, lon, count(*) AS zip_count, list_sort(list(zipcode)) AS zips
FROM geo GROUP BY 1, 2 HAVING count(*) >= 2 ORDER BY 1, 2
"""

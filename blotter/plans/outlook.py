"""Reports that look past raw counts: real hot spots, final counts, and current change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.geocode import numeric_geocodes
from blotter.plans.incidents_sql import INCIDENTS_CTE
from blotter.plans.income import CLEAN_INCOMES_SQL, GEOCODES_CTE, clean_incomes
from blotter.plans.profiles import positioned


def hotspot_significance(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Getis-Ord Gi* of each map cell: how far the incidents around it exceed chance.

    Only cells with incidents count, each with itself and those of its eight
    neighbours that exist. The score is NULL where it has no meaning: one cell
    only, a neighbourhood of all cells, or equal counts everywhere.
    """
    place = [F.floor(F.col(c) * cells_per_degree).cast("int") for c in ("lat", "lon")]
    cells = positioned(incidents).groupBy(place[0].alias("cell_lat"), place[1].alias("cell_lon")).agg(
        F.count("*").alias("incidents")
    )
    # Each cell adds its count to the nine neighbourhoods that it belongs to.
    steps = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    around = (
        cells.select("*", F.explode(steps).alias("step"))
        .groupBy((F.col("cell_lat") + F.col("step.a")).alias("cell_lat"), (F.col("cell_lon") + F.col("step.b")).alias("cell_lon"))
        .agg(F.sum("incidents").alias("around"), F.count("*").alias("w"))
    )
    overall = cells.agg(
        F.count("*").alias("n"), F.avg("incidents").alias("mean"), F.stddev_pop("incidents").alias("spread"),
        (F.min("incidents") < F.max("incidents")).alias("varied"),
    )
    w, n = F.col("w"), F.col("n")
    score = (F.col("around") - w * F.col("mean")) / (F.col("spread") * F.sqrt((n * w - w * w) / (n - 1)))
    return (
        cells.join(around, ["cell_lat", "cell_lon"])
        .join(F.broadcast(overall))  # one row
        .select("cell_lat", "cell_lon", "incidents", "around", F.when((n > 1) & (w < n) & F.col("varied"), score).alias("z_score"))
    )


def _months(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def nowcast_monthly_incidents(incidents: DataFrame) -> DataFrame:
    """Each month's incidents so far and the number to expect once late reports are in.

    From the months long enough ago, growth by one more month of waiting is
    learned for every lag; a month still waiting is multiplied by the growth of
    all lags ahead of it.
    """
    filed = incidents.where("date_rptd >= date_occ").select(_months("date_occ").alias("m"), _months("date_rptd").alias("filed"))
    late = filed.groupBy("m", (F.col("filed") - F.col("m")).alias("lag")).agg(F.count("*").alias("n"))
    # From here on there is one row per month and lag, whatever the number of incidents.
    latest = filed.agg(F.max("filed").alias("latest"))
    late = late.join(F.broadcast(latest))  # one row
    age = F.col("latest") - F.col("m")
    # An incident with this lag counts for every later lag too, up to the age of its month.
    counted = late.select("n", "lag", F.explode(F.sequence(F.lit(0), age)).alias("k"), age.alias("age"))
    triangle = counted.where("k < age").groupBy("k").agg(
        F.sum(F.when(F.col("lag") <= F.col("k"), F.col("n"))).alias("by_then"),
        F.sum(F.when(F.col("lag") <= F.col("k") + 1, F.col("n"))).alias("one_later"),
    )
    growth = triangle.select("k", F.coalesce(F.try_divide("one_later", "by_then"), F.lit(1.0)).alias("g"))
    ahead = Window.orderBy(F.desc("k"))  # one row per month of waiting
    factors = growth.select("k", F.product("g").over(ahead).alias("factor"))
    months = late.groupBy("m").agg(F.sum("n").alias("reported"), F.first("latest").alias("latest"))
    return months.join(factors, F.col("k") == F.col("latest") - F.col("m"), "left").select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "reported",
        (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("estimated_final"),
    )


def release_victim_table(incidents: DataFrame, k: int = 5) -> DataFrame:
    """One row per incident with the victim's profile blanked where it is rare.

    A profile (decade of age, sex, descent) stays only if at least ``k`` incidents
    of the same year and area have it. Profiles are counted in a partial
    aggregate and joined back, so a large group never meets in one task.
    """
    age = F.when(F.col("vict_age") > 0, F.floor(F.col("vict_age") / 10) * 10).cast("int")
    rows = incidents.select(F.year("date_occ").alias("occ_year"), "area", "crm_cd", age.alias("age_from"), "vict_sex", "vict_descent")
    profile = ["occ_year", "area", "age_from", "vict_sex", "vict_descent"]
    common = rows.groupBy(*profile).count().where(F.col("count") >= k).select(*(F.col(c).alias(f"_{c}") for c in profile))
    same = F.lit(True)
    for c in profile:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    shown = common.withColumn("_shown", F.lit(True))
    masked = F.col("_shown").isNull()
    return rows.join(shown, same, "left").select(
        "occ_year", "area", "crm_cd",
        *(F.when(~masked, F.col(c)).alias(c) for c in ("age_from", "vict_sex", "vict_descent")),
        masked.alias("masked"),
    )


def command_briefing(incidents: DataFrame, as_of: str | None = None) -> DataFrame:
    """Incidents per area and offence in the last 28 days and the year to date, with the periods before.

    ``as_of`` is a date as text; by default the latest filing date.
    """
    day = incidents.agg(F.max("date_rptd").alias("as_of")) if as_of is None else incidents.sparkSession.range(1).select(
        F.lit(as_of).cast("date").alias("as_of")
    )
    end, date = F.col("as_of"), F.col("date_occ")
    year_before = F.add_months(end, -12)  # 28 February for 29 February
    periods = {
        "last_28": (F.date_sub(end, 27), end),
        "previous_28": (F.date_sub(end, 55), F.date_sub(end, 28)),
        "year_to_date": (F.trunc(end, "year"), end),
        "last_year_to_date": (F.trunc(year_before, "year"), year_before),
    }
    counted = (
        incidents.select("area", "crm_cd", "date_occ")
        .join(F.broadcast(day))  # one row
        .where((date <= end) & (date >= F.least(F.trunc(year_before, "year"), F.date_sub(end, 55))))
        .groupBy("area", "crm_cd")
        .agg(*(F.count_if(date.between(a, b)).alias(name) for name, (a, b) in periods.items()))
    )
    before = F.col("last_year_to_date")
    return counted.where(" + ".join(periods) + " > 0").select(
        "*", F.try_divide(F.col("year_to_date") - before, before).alias("ytd_change")
    )


def incidents_by_income_quarter(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """Incidents and firearm use in four equal groups of ZIP codes, from poorest to richest.

    A point listed under several ZIP codes counts for the smallest of them, so
    no incident counts twice.
    """
    firearm = F.count_if(F.col("weapon_used_cd").between(100, 199))
    at_point = incidents.where("lat is not null and lon is not null").groupBy("lat", "lon").agg(
        F.count("*").alias("n"), firearm.alias("armed")
    )
    one_zip = numeric_geocodes(geocodes).groupBy("lat", "lon").agg(F.min("zipcode").alias("zip_code"))
    in_zip = at_point.join(one_zip, ["lat", "lon"]).groupBy("zip_code").agg(F.sum("n").alias("n"), F.sum("armed").alias("armed"))
    income = clean_incomes(incomes).groupBy("zip_code").agg(F.max("income").alias("income")).where("income is not null")
    quarter = F.ntile(4).over(Window.orderBy("income", "zip_code"))  # one row per ZIP code
    return (
        in_zip.join(income, "zip_code")
        .withColumn("quarter", quarter)
        .groupBy("quarter")
        .agg(
            F.count("*").alias("zips"),
            F.min("income").alias("min_income"),
            F.max("income").alias("max_income"),
            F.sum("n").alias("incidents"),
            F.sum("armed").alias("firearm_incidents"),
            (F.sum("armed") / F.sum("n")).alias("firearm_share"),
        )
    )


HOTSPOT_SIGNIFICANCE_SQL = INCIDENTS_CTE + """, cells AS (
    SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon, count(*) AS incidents
    FROM incidents WHERE lat <> 0 AND lon <> 0 GROUP BY ALL
), totals AS (
    SELECT count(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s FROM cells
), near AS (
    SELECT a.cell_lat, a.cell_lon, a.incidents, CAST(sum(b.incidents) AS BIGINT) AS around, count(*) AS w
    FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 GROUP BY ALL
)
SELECT cell_lat, cell_lon, incidents, around,
    CASE WHEN n > 1 AND w < n AND s > 0 THEN (around - w * m) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM near, totals
"""

NOWCAST_MONTHLY_INCIDENTS_SQL = INCIDENTS_CTE + """, filed AS (
    SELECT year(date_occ) * 12 + month(date_occ) - 1 AS m, year(date_rptd) * 12 + month(date_rptd) - 1 AS f
    FROM incidents WHERE date_rptd >= date_occ
), latest AS (SELECT max(f) AS a FROM filed
), lags AS (SELECT unnest(range(0, (SELECT a - min(m) FROM filed, latest GROUP BY a))) AS k
), growth AS (
    SELECT k, coalesce(count(*) FILTER (f - m <= k + 1) / nullif(count(*) FILTER (f - m <= k), 0), 1) AS g
    FROM lags, latest, filed WHERE m <= a - k - 1 GROUP BY k
)
SELECT make_date(m // 12, m % 12 + 1, 1) AS month, count(*) AS reported,
    count(*) * coalesce((SELECT product(g) FROM growth WHERE k >= a - m), 1) AS estimated_final
FROM filed, latest GROUP BY m, a
"""

RELEASE_VICTIM_TABLE_SQL = INCIDENTS_CTE + """, profiles AS (
    SELECT CAST(year(date_occ) AS INTEGER) AS occ_year, area, crm_cd,
        CASE WHEN vict_age > 0 THEN CAST(vict_age // 10 * 10 AS INTEGER) END AS age_from, vict_sex, vict_descent
    FROM incidents
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY occ_year, area, age_from, vict_sex, vict_descent) < 5 AS masked FROM profiles
)
SELECT occ_year, area, crm_cd, CASE WHEN NOT masked THEN age_from END AS age_from,
    CASE WHEN NOT masked THEN vict_sex END AS vict_sex, CASE WHEN NOT masked THEN vict_descent END AS vict_descent, masked
FROM sized
"""

COMMAND_BRIEFING_SQL = INCIDENTS_CTE + """, day AS (SELECT max(date_rptd) AS d FROM incidents), counted AS (
    SELECT area, crm_cd,
        count(*) FILTER (date_occ > d - 28) AS last_28,
        count(*) FILTER (date_occ > d - 56 AND date_occ <= d - 28) AS previous_28,
        count(*) FILTER (date_occ >= date_trunc('year', d)) AS year_to_date,
        count(*) FILTER (date_occ BETWEEN date_trunc('year', d - INTERVAL 1 YEAR) AND d - INTERVAL 1 YEAR) AS last_year_to_date
    FROM incidents, day WHERE date_occ <= d GROUP BY ALL
)
SELECT *, (year_to_date - last_year_to_date) / nullif(last_year_to_date, 0) AS ytd_change
FROM counted WHERE last_28 + previous_28 + year_to_date + last_year_to_date > 0
"""

INCIDENTS_BY_INCOME_QUARTER_SQL = INCIDENTS_CTE + GEOCODES_CTE + f""", one_zip AS (
    SELECT lat, lon, min(zipcode) AS zip_code FROM geo GROUP BY lat, lon
), in_zip AS (
    SELECT zip_code, count(*) AS n, count(*) FILTER (weapon_used_cd BETWEEN 100 AND 199) AS armed
    FROM incidents JOIN one_zip USING (lat, lon) GROUP BY zip_code
), ranked AS (
    SELECT *, ntile(4) OVER (ORDER BY income, zip_code) AS quarter
    FROM in_zip JOIN (SELECT zip_code, max(income) AS income FROM ({CLEAN_INCOMES_SQL}) GROUP BY zip_code) USING (zip_code)
    WHERE income IS NOT NULL
)
SELECT CAST(quarter AS INTEGER) AS quarter, count(*) AS zips, min(income) AS min_income, max(income) AS max_income,
    CAST(sum(n) AS BIGINT) AS incidents, CAST(sum(armed) AS BIGINT) AS firearm_incidents, sum(armed) / sum(n) AS firearm_share
FROM ranked GROUP BY quarter
"""

"""Runnable jobs: each reads the tables in one folder and returns its report.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir``
holds one Parquet file or folder per table (``crime_reports_hist``,
``crime_reports_recent``, ``police_stations``, ``zip_geocodes``,
``zip_incomes``). Reports and tables that are saved keep one place from run to
run (see ``blotter.session.published_path``), where a complete new result
replaces the last one, and are returned as read back from there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans import (
    base_table,
    dayparts,
    estimates,
    income,
    investigations,
    merge,
    models,
    monthly,
    outlook,
    profiles,
    quality,
    spatial,
    stations,
)
from blotter.schemas import INCIDENT_SCHEMA
from blotter.session import fresh_path, published_path, shared_dir
from blotter.sources.extracts import incidents_from_extracts, load_incidents, read_extract
from blotter.sources.lookups import read_geocodes, read_incomes, read_stations
from blotter.sources.published import publish_csv, publish_lines
from blotter.sources.sinks import read_csv_back, write_csv, write_parquet
from blotter.sources.versioned import commit_new_version, is_committed, path_signature, version_path


# Base tables built in this process: input signature -> written folder.
_BUILT_INCIDENTS: dict[tuple, str] = {}


class Tables:
    """The tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def hist(self) -> DataFrame:
        return read_extract(self.spark, self.path("crime_reports_hist"))

    def recent(self) -> DataFrame:
        return read_extract(self.spark, self.path("crime_reports_recent"))

    def signature(self) -> tuple:
        """Names this session and the state of both extracts."""
        extracts = (self.path("crime_reports_hist"), self.path("crime_reports_recent"))
        return (self.spark.sparkContext.applicationId, *(path_signature(self.spark, p) for p in extracts))

    def incidents(self) -> DataFrame:
        """The de-duplicated incidents table, built once per session and input version.

        The first call unions both extracts, drops repeated rows (one shuffle
        over all raw columns), parses the dates and writes the result as
        Parquet below the shared folder. Later calls in the same session over
        unchanged extracts scan that table, so each report reads only the
        columns it needs, with its filters pushed into the scan, and no report
        repeats the de-duplication shuffle.
        """
        key = self.signature()
        out = _BUILT_INCIDENTS.get(key)
        if out is None or not is_committed(self.spark, out):
            out = fresh_path(self.spark, "tables", "incidents")
            write_parquet(incidents_from_extracts(self.hist(), self.recent()), out)
            _BUILT_INCIDENTS[key] = out
        return self.spark.read.schema(INCIDENT_SCHEMA).parquet(out)

    def stations(self) -> DataFrame:
        return read_stations(self.spark, self.path("police_stations"))

    def geocodes(self) -> DataFrame:
        return read_geocodes(self.spark, self.path("zip_geocodes"))

    def incomes(self) -> DataFrame:
        return read_incomes(self.spark, self.path("zip_incomes"))


def _published_csv(spark: SparkSession, report: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Replace the saved report of that name, one CSV file, and return it read back."""
    path = f"{(folder or published_path(spark, 'reports')).rstrip('/')}/{name}.csv"
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in report.schema.fields])
    publish_csv(report, path)
    return read_csv_back(spark, path, schema)


def _new_version(
    spark: SparkSession, name: str, table: DataFrame, write: Callable[[DataFrame, str], None] = write_parquet
) -> str:
    """Replace the saved table of that name and return where the new version lies."""
    root = published_path(spark, "tables", name)
    return version_path(root, commit_new_version(spark, root, table, write))


# Calendar reports


def top_months_per_year(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each year's three busiest months, saved as one CSV file."""
    report = monthly.top_months_per_year(Tables(spark, tables_dir).incidents())
    return _published_csv(spark, report, "top_months_per_year", folder)


def top_months_per_year_sql(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The same report stated in SQL over a view named ``incidents``, saved as one CSV file."""
    report = monthly.top_months_per_year_sql(spark, Tables(spark, tables_dir).incidents())
    return _published_csv(spark, report, "top_months_per_year_sql", folder)


def incidents_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.incidents_by_year_month(Tables(spark, tables_dir).incidents())


def incidents_by_area_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.incidents_by_area_year(Tables(spark, tables_dir).incidents())


def case_status_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.case_status_by_year(Tables(spark, tables_dir).incidents())


def monthly_counts_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_counts_pivot(Tables(spark, tables_dir).incidents())


def yearly_change_in_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.yearly_change_in_crime(Tables(spark, tables_dir).incidents())


def daily_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.daily_incident_counts(Tables(spark, tables_dir).incidents())


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.weekday_hour_counts(Tables(spark, tables_dir).incidents())


# Parts of the day


def street_crime_by_daypart(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Street incidents per part of the day, saved as one CSV file."""
    report = dayparts.street_crime_by_daypart(Tables(spark, tables_dir).incidents())
    return _published_csv(spark, report, "street_crime_by_daypart", folder)


def street_crime_by_daypart_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The day-part counts as ``('label', n)`` lines in one text file, read back."""
    report = dayparts.street_crime_by_daypart_lines(Tables(spark, tables_dir).incidents())
    path = f"{(folder or published_path(spark, 'reports')).rstrip('/')}/street_crime_by_daypart_lines.txt"
    publish_lines(report, path)
    return spark.read.text(path)


def street_daypart_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dayparts.street_daypart_by_area(Tables(spark, tables_dir).incidents())


def incidents_by_daypart_and_premise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dayparts.incidents_by_daypart_and_premise(Tables(spark, tables_dir).incidents())


# Profiles


def incidents_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.incidents_by_area(Tables(spark, tables_dir).incidents())


def top_premises_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_premises_per_area(Tables(spark, tables_dir).incidents())


def top_crime_types_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_crime_types_per_year(Tables(spark, tables_dir).incidents())


def firearm_share_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.firearm_share_by_area(Tables(spark, tables_dir).incidents())


def arrest_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.arrest_rate_by_area(Tables(spark, tables_dir).incidents())


def weapon_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.weapon_type_counts(Tables(spark, tables_dir).incidents())


def victims_by_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.victims_by_descent(Tables(spark, tables_dir).incidents())


def victim_age_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.victim_age_by_area(Tables(spark, tables_dir).incidents())


def mocode_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.mocode_frequency(Tables(spark, tables_dir).incidents())


def multi_offense_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.multi_offense_reports(Tables(spark, tables_dir).incidents())


def first_and_last_incident_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.first_and_last_incident_per_area(Tables(spark, tables_dir).incidents())


def hot_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.hot_locations(Tables(spark, tables_dir).incidents())


def spatial_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.spatial_grid_counts(Tables(spark, tables_dir).incidents())


# ZIP areas and incomes


def clean_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income.clean_incomes(Tables(spark, tables_dir).incomes())


def geocode_incidents_to_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return income.geocode_incidents_to_zip(t.incidents(), t.geocodes())


def zips_with_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return income.zips_with_incidents(t.incidents(), t.geocodes(), t.incomes())


def richest_and_poorest_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return income.income_extremes(t.incidents(), t.geocodes(), t.incomes())


def victim_descent_in_income_extremes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Victims of 2015 by descent over the income-extreme ZIPs, saved as CSV."""
    t = Tables(spark, tables_dir)
    report = income.victim_descent_in_income_extremes(t.incidents(), t.geocodes(), t.incomes())
    return _published_csv(spark, report, "victim_descent_in_income_extremes", folder)


def victim_descent_by_join_strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return income.victim_descent_by_join_strategy(t.incidents(), t.geocodes(), t.incomes())


def victim_descent_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return income.victim_descent_by_zip(t.incidents(), t.geocodes())


def incidents_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return income.incidents_per_zip(t.incidents(), t.geocodes())


def geocode_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return income.geocode_coverage_by_year(t.incidents(), t.geocodes())


def zip_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income.zip_lookup_conflicts(Tables(spark, tables_dir).geocodes())


# Police stations


def firearm_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.firearm_incidents(Tables(spark, tables_dir).incidents())


def assigned_station_per_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stations.assigned_station_per_incident(t.incidents(), t.stations())


def assigned_station_distance_by_year(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = stations.assigned_station_distance_by_year(t.incidents(), t.stations())
    return _published_csv(spark, report, "assigned_station_distance_by_year", folder)


def assigned_station_distance_by_division(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = stations.assigned_station_distance_by_division(t.incidents(), t.stations())
    return _published_csv(spark, report, "assigned_station_distance_by_division", folder)


def nearest_station_per_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stations.nearest_station_per_incident(t.incidents(), t.stations())


def nearest_station_distance_by_year(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = stations.nearest_station_distance_by_year(t.incidents(), t.stations())
    return _published_csv(spark, report, "nearest_station_distance_by_year", folder)


def nearest_station_distance_by_division(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = stations.nearest_station_distance_by_division(t.incidents(), t.stations())
    return _published_csv(spark, report, "nearest_station_distance_by_division", folder)


def incident_station_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stations.incident_station_pairs(t.incidents(), t.stations())


def nearest_vs_assigned_station_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stations.nearest_vs_assigned_station_by_division(t.incidents(), t.stations())


def station_catchment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stations.station_catchment_overlap(t.incidents(), t.stations())


def station_workload_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stations.station_workload_by_division(t.incidents(), t.stations())


# Base table


def count_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per extract and distinct incidents, read off the session's built table."""
    t = Tables(spark, tables_dir)
    return base_table.count_built_incidents(t.hist(), t.recent(), t.incidents())


def ingest_crime_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the base table from both extracts and return it as read back from Parquet.

    Reports of this session over the same extracts read the new table.
    """
    t = Tables(spark, tables_dir)
    path = _new_version(spark, "incidents", incidents_from_extracts(t.hist(), t.recent()))
    _BUILT_INCIDENTS[t.signature()] = path
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path)


def load_csv_extracts(spark: SparkSession, hist_csv: str, recent_csv: str) -> DataFrame:
    """Rebuild the base table from extracts in CSV files and return it as read back."""
    path = _new_version(spark, "incidents", load_incidents(spark, hist_csv, recent_csv, fmt="csv"))
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path)


def refresh_saved_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild the base table, save the nine standard reports in ``folder``, and list them.

    One row per report: its name, the rows now saved for it, and the total of
    its counts. Each report replaces its last version when it is complete.
    """
    ingest_crime_extracts(spark, tables_dir)
    number_in_line = F.regexp_extract("value", r", (\d+)\)$", 1).cast("long")
    counted = {
        top_months_per_year: F.col("crime_total"),
        top_months_per_year_sql: F.col("crime_total"),
        street_crime_by_daypart: F.col("crime_count"),
        street_crime_by_daypart_lines: number_in_line,
        victim_descent_in_income_extremes: F.col("victim_count"),
        assigned_station_distance_by_year: F.col("count"),
        assigned_station_distance_by_division: F.col("count"),
        nearest_station_distance_by_year: F.col("count"),
        nearest_station_distance_by_division: F.col("count"),
    }
    listed = [
        report(spark, tables_dir, folder).agg(
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("saved_rows"),
            F.coalesce(F.sum(count), F.lit(0)).cast("long").alias("total"),
        )
        for report, count in counted.items()
    ]
    return reduce(DataFrame.unionByName, listed)


def partition_base_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    incidents = Tables(spark, tables_dir).incidents()
    path = _new_version(spark, "incidents_by_year", incidents, base_table.write_partitioned_by_year)
    return base_table.read_partitioned_by_year(spark, path)


def csv_round_trip_base_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _new_version(spark, "incidents_csv", Tables(spark, tables_dir).incidents(), write_csv)
    return read_csv_back(spark, path, INCIDENT_SCHEMA)


def incidents_in_year(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    return base_table.occurred_in_year(Tables(spark, tables_dir).incidents(), year)


def assign_incident_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base_table.assign_incident_ids(Tables(spark, tables_dir).incidents())


# Data quality


def validate_crime_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rule-breaking raw rows, save the others, and return the per-rule counts."""
    t = Tables(spark, tables_dir)
    valid, counts = quality.quarantine_invalid(
        spark,
        {"hist": t.hist(), "recent": t.recent()},
        fresh_path(spark, "quarantine", "crime_extracts"),
    )
    for extract, rows in valid.items():
        write_parquet(rows, fresh_path(spark, "valid", extract))
    return counts


def report_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.report_number_conflicts(t.hist(), t.recent())


def report_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.report_status_changes(t.hist(), t.recent())


def reporting_delay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reporting_delay_by_year(Tables(spark, tables_dir).incidents())


def upsert_recent_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the older extract as the current table, then merge the recent one into it."""
    t = Tables(spark, tables_dir)
    root = fresh_path(spark, "tables", "current_reports")
    merge.merge_into_table(spark, root, t.hist(), "hist")
    return merge.merge_into_table(spark, root, t.recent(), "recent")


# Investigations


def crime_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigations.crime_series(Tables(spark, tables_dir).incidents())


def solved_case_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return investigations.solved_case_leads(t.hist().unionByName(t.recent()))


# Outlook


def hotspot_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.hotspot_significance(Tables(spark, tables_dir).incidents())


def nowcast_monthly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.nowcast_monthly_incidents(Tables(spark, tables_dir).incidents())


def command_briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.command_briefing(Tables(spark, tables_dir).incidents())


def incidents_by_income_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlook.incidents_by_income_quarter(t.incidents(), t.geocodes(), t.incomes())


def release_victim_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the released victim table and return it as read back."""
    released = outlook.release_victim_table(Tables(spark, tables_dir).incidents())
    return spark.read.schema(released.schema).parquet(_new_version(spark, "released_victims", released))


# Estimates


def approx_distinct_points_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_points_by_area(Tables(spark, tables_dir).incidents())


def approx_distinct_reports_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct report numbers per filing year over the raw rows of both extracts."""
    t = Tables(spark, tables_dir)
    return estimates.approx_distinct_reports_by_year(t.hist().unionByName(t.recent()))


def approx_nearest_distance_quantiles_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return estimates.approx_nearest_distance_quantiles_by_division(t.incidents(), t.stations())


def approx_median_reporting_delay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_median_reporting_delay_by_year(Tables(spark, tables_dir).incidents())


def approx_top_mocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_top_mocodes(Tables(spark, tables_dir).incidents())


def sampled_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.sampled_monthly_counts(Tables(spark, tables_dir).incidents())


# Spatial summaries


def incident_median_center_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.median_center_by_area(spark, Tables(spark, tables_dir).incidents())


def crime_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.crime_hotspot_clusters(Tables(spark, tables_dir).incidents())


# Learned reports


def arrest_outcome_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.arrest_outcome_classifier(Tables(spark, tables_dir).incidents())


def arrest_classifier_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the arrest classifier; its scores are saved once and reread."""
    scored = models.arrest_outcome_classifier(Tables(spark, tables_dir).incidents())
    shared_dir(spark)
    return models.arrest_classifier_quality(scored.checkpoint(eager=True))


def firearm_involvement_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.firearm_involvement_classifier(Tables(spark, tables_dir).incidents())


def monthly_incident_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_incident_forecast(Tables(spark, tables_dir).incidents())


def monthly_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_forecast_backtest(Tables(spark, tables_dir).incidents())

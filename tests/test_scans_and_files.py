"""What reaches the Parquet scan, and what comes back from written files."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.plans import quality
from blotter.schemas import RAW_REPORT_SCHEMA
from blotter.session import fresh_path
from blotter.sources.extracts import read_extract
from blotter.sources.sinks import read_csv_back, write_csv


def _clean_report(spark, **values):
    """One made-up report row that breaks no rule."""
    row = dict.fromkeys(RAW_REPORT_SCHEMA.fieldNames()) | {
        "dr_no": 1, "date_rptd": "01/06/2020 12:00:00 AM", "date_occ": "01/06/2020 12:00:00 AM",
        "time_occ": 900, "area": 3, "vict_age": 30, "crm_cd": 510, "crm_cd_desc": "VEHICLE - STOLEN",
        "lat": 34.0, "lon": -118.0,
    } | values
    return spark.createDataFrame([tuple(row.values())], RAW_REPORT_SCHEMA)


def test_firearm_range_is_pushed_into_the_scan(spark):
    path = fresh_path(spark, "test", "weapons")
    spark.createDataFrame([(99,), (100,), (199,), (200,), (None,)], "weapon_used_cd int").write.parquet(path)
    table = spark.read.parquet(path)
    plan = table.where(is_firearm())._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(weapon" in pushed and "LessThanOrEqual(weapon" in pushed  # Spark shortens the list
    assert table.where(is_firearm()).count() == 2
    assert table.where(is_firearm().isNull()).count() == 0


def test_clean_extracts_count_zero_for_every_rule(spark):
    clean = _clean_report(spark)
    valid, counts = quality.quarantine_invalid(
        spark, {"hist": clean, "recent": clean}, fresh_path(spark, "test", "quarantine")
    )
    assert [r["violating_rows"] for r in counts.collect()] == [0] * 14
    assert valid["hist"].count() == 1


def test_csv_keeps_quotes_blanks_and_line_breaks(spark):
    report = _clean_report(spark, location='1 "A"  ST,\nREAR ', cross_street="B ")
    path = fresh_path(spark, "test", "csv")
    write_csv(report, path)
    assert read_csv_back(spark, path, RAW_REPORT_SCHEMA).collect() == report.collect()
    assert read_extract(spark, path, fmt="csv").where(F.col("location").contains("REAR ")).collect() == report.collect()


def test_csv_files_stay_small_and_come_back_whole(spark):
    table = spark.range(10).selectExpr("id", "concat('a ', id, '\\n') as text").coalesce(1)
    path = fresh_path(spark, "test", "csv")
    write_csv(table, path, rows_per_file=4)
    back = read_csv_back(spark, path, table.schema)
    assert len(back.inputFiles()) == 3
    assert sorted(back.collect()) == sorted(table.collect())

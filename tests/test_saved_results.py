"""Reports replaced at a fixed place, and extracts loaded from CSV."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans.merge import CURRENT_SCHEMA, latest_version_per_report, merge_into_table, tag_source
from blotter.schemas import RAW_REPORT_SCHEMA
from blotter.sources.csv_records import read_csv_records
from blotter.sources.extracts import read_extract
from blotter.sources.published import publish_csv
from blotter.sources.split_table import current_parts, part_of, read_split, update_split


def test_refresh_leaves_one_current_result_per_report(spark, sf0001, tmp_path):
    folder = str(tmp_path / "reports")
    first = catalog.refresh_saved_reports(spark, sf0001, folder).collect()
    kept = sorted(f for f in os.listdir(folder) if not f.startswith("."))
    again = catalog.refresh_saved_reports(spark, sf0001, folder).collect()
    assert first == again and len(first) == 9
    assert kept == sorted(f for f in os.listdir(folder) if not f.startswith("."))
    assert {f.split(".")[0] for f in kept} == {r.report for r in first}
    saved = {r.report: r for r in first}
    months = catalog.top_months_per_year(spark, sf0001).collect()
    assert saved["top_months_per_year"].saved_rows == len(months)
    assert saved["top_months_per_year"].total == sum(r.crime_total for r in months)
    with open(f"{folder}/street_crime_by_daypart.csv") as table, open(f"{folder}/street_crime_by_daypart_lines.txt") as lines:
        counts = [int(r["crime_count"]) for r in csv.DictReader(table)]
        assert [int(line.split(", ")[1].rstrip(")\n")) for line in lines] == counts


def test_a_failed_run_leaves_the_last_report(spark, tmp_path):
    path = str(tmp_path / "report.csv")
    publish_csv(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        publish_csv(spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) as id"), path)
    assert open(path).read() == "id\n0\n1\n2\n"
    assert [f for f in os.listdir(tmp_path) if not f.startswith(".")] == ["report.csv"]
    publish_csv(spark.range(0), path)
    assert open(path).read().strip() in ("", "id")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_records_run_over_lines_and_file_splits(spark, tmp_path, end):
    fields = "a int, b string, c string, d double"
    schema = spark.createDataFrame([], fields).schema
    texts = [
        "plain", " blanks  kept ", 'a "quoted" word', "comma, here", "back\\slash\\", "line\nbreak", "\n\n", 'both "\n" , \\', "0344",
        "x" * 300 + "\n" * 40 + "y", 'ends in quote"', '"', "", "carriage\rreturn", "two\r\nmarks",
    ]
    rows = [(k, texts[k % len(texts)], None if k % 4 == 0 else texts[(7 * k) % len(texts)], k / 8) for k in range(900)]
    for part in range(2):
        with open(tmp_path / f"part{part}.csv", "w", newline="") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerow(["first\nname", "b", "c", "d"])
            writer.writerows(rows[part::2])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        got = sorted(read_csv_records(spark, str(tmp_path), schema).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in got] == [(a, b or None, c or None, d) for a, b, c, d in rows]


def test_extracts_come_back_from_csv(spark, odd_dir, tmp_path):
    raw = read_extract(spark, f"{odd_dir}/crime_reports_recent.parquet")
    raw.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "csv"))
    back = read_extract(spark, str(tmp_path / "csv"), fmt="csv")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in RAW_REPORT_SCHEMA]
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()


def test_a_small_update_leaves_other_parts_unwritten(spark, odd_dir, tmp_path):
    root, recent = str(tmp_path / "table"), read_extract(spark, f"{odd_dir}/crime_reports_recent.parquet")
    merge_into_table(spark, root, recent, "hist")
    before = current_parts(spark, root)
    number = recent.agg(F.max("dr_no")).first()[0]
    rows = merge_into_table(spark, root, recent.where(F.col("dr_no") == number).limit(1), "recent")
    after = current_parts(spark, root)
    assert len(before) > 20 and [p for p in after if after[p] != before[p]] == [
        spark.range(1).select(part_of(F.lit(number))).first()[0]
    ]
    assert rows.count() == recent.select("dr_no").distinct().count()
    assert rows.where("source = 'recent'").select("dr_no").collect() == [(number,)]


def test_a_merge_deals_its_rows_out_once(spark, odd_dir, tmp_path):
    plans = []

    def merge(rows, part):
        merged = latest_version_per_report(rows, part)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    root, recent = str(tmp_path / "table"), read_extract(spark, f"{odd_dir}/crime_reports_recent.parquet")
    for source in ("hist", "recent"):
        update_split(tag_source(recent, source), root, "dr_no", CURRENT_SCHEMA, merge)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    rows = read_split(spark, root, CURRENT_SCHEMA)
    assert rows.count() == rows.select("dr_no").distinct().count() == recent.select("dr_no").distinct().count()

"""Base-table and data-quality jobs against DuckDB statements and brute force."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import merge, quality
from blotter.schemas import RAW_REPORT_COLUMNS, RAW_REPORT_SCHEMA
from blotter.session import fresh_path
from blotter.sources.extracts import deduplicate_reports
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_incident_ids_unique(spark, request, which):
    folder = request.getfixturevalue(which)
    out = catalog.assign_incident_ids(spark, folder)
    stats = out.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("incident_id").alias("ids"),
        F.count_if(F.col("incident_id").isNull()).alias("null_ids"),
    ).first()
    incidents = catalog.count_incidents(spark, folder).first().incidents
    assert stats.rows == stats.ids == incidents
    assert stats.null_ids == 0
    assert out.columns[-1] == "incident_id"


def test_quarantine_holds_exactly_the_bad_rows(spark, odd_dir):
    t = catalog.Tables(spark, odd_dir)
    path = fresh_path(spark, "test", "quarantine")
    valid, _ = quality.quarantine_invalid(spark, {"hist": t.hist(), "recent": t.recent()}, path)
    bad = spark.read.parquet(path)
    for label, raw in (("hist", t.hist()), ("recent", t.recent())):
        n_bad = bad.where(F.col("extract") == label).count()
        assert n_bad + valid[label].count() == raw.count()
        assert valid[label].columns == raw.columns
    assert bad.where(F.size("violations") == 0).count() == 0


def _expected_current(folder: str) -> pd.DataFrame:
    """Brute force: per dr_no, the allowed winning rows of the merge."""
    _, hist = duckdb_rows("SELECT * FROM crime_reports_hist", folder)
    _, recent = duckdb_rows("SELECT * FROM crime_reports_recent", folder)
    cols = RAW_REPORT_COLUMNS
    frame = pd.concat(
        [
            pd.DataFrame(hist, columns=cols).assign(source="hist", prec=0),
            pd.DataFrame(recent, columns=cols).assign(source="recent", prec=1),
        ],
        ignore_index=True,
    )
    shape = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M$"
    ok = frame["date_rptd"].fillna("").str.match(shape)
    parsed = pd.to_datetime(frame["date_rptd"].where(ok), format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
    frame["filed"] = parsed.dt.normalize().fillna(pd.Timestamp("1900-01-01"))
    frame = frame[frame["prec"] == frame.groupby("dr_no")["prec"].transform("max")]
    return frame[frame["filed"] == frame.groupby("dr_no")["filed"].transform("max")]


def _key(row) -> tuple:
    return tuple("<null>" if pd.isna(v) else v for v in row)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_upsert_keeps_one_allowed_version(spark, request, which):
    folder = request.getfixturevalue(which)
    got = catalog.upsert_recent_extract(spark, folder).toPandas()
    allowed = _expected_current(folder)
    assert got["dr_no"].is_unique
    assert set(got["dr_no"]) == set(allowed["dr_no"])
    cols = [*RAW_REPORT_COLUMNS, "source"]
    allowed_rows = {_key(r) for r in allowed[cols].itertuples(index=False)}
    for r in got[cols].itertuples(index=False):
        assert _key(r) in allowed_rows, r


def test_upsert_is_idempotent(spark, odd_dir):
    t = catalog.Tables(spark, odd_dir)
    root = fresh_path(spark, "test", "current")
    merge.merge_into_table(spark, root, t.hist(), "hist")
    once = merge.merge_into_table(spark, root, t.recent(), "recent")
    first = sorted(map(_key, once.toPandas().itertuples(index=False)))
    twice = merge.merge_into_table(spark, root, t.recent(), "recent")
    assert sorted(map(_key, twice.toPandas().itertuples(index=False))) == first


def test_reports_are_compared_once_after_the_shuffle(spark):
    row = [None] * len(RAW_REPORT_SCHEMA)
    reports = spark.createDataFrame([[1, *row[1:]], [1, *row[1:]], [2, *row[1:]]], RAW_REPORT_SCHEMA)
    distinct = deduplicate_reports(reports)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(r.dr_no for r in distinct.collect()) == [1, 2]

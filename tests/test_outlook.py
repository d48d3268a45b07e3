"""Hot spots, expected final counts, briefings and released tables against SQL and odd inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from blotter import catalog
from blotter.plans import outlook
from tests.compare import assert_same_rows

REPORTS = [
    (catalog.hotspot_significance, outlook.HOTSPOT_SIGNIFICANCE_SQL),
    (catalog.nowcast_monthly_incidents, outlook.NOWCAST_MONTHLY_INCIDENTS_SQL),
    (catalog.release_victim_table, outlook.RELEASE_VICTIM_TABLE_SQL),
    (catalog.command_briefing, outlook.COMMAND_BRIEFING_SQL),
    (catalog.incidents_by_income_quarter, outlook.INCIDENTS_BY_INCOME_QUARTER_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_equals_its_sql(spark, odd_dir, report, sql):
    assert_same_rows(report(spark, odd_dir), sql, odd_dir)


def test_scores_without_meaning_are_null(spark):
    for rows in ([(1.005, 1.005)], [(1.005, 1.005), (1.015, 1.005)], [(k / 10 + 0.005, 1.0) for k in range(9)]):
        scored = outlook.hotspot_significance(spark.createDataFrame(rows, "lat double, lon double")).collect()
        assert scored and {r.z_score for r in scored} == {None}


def test_final_counts_follow_the_triangle(spark):
    def filed(month, lag, n):
        return [(dt.date(2020, month, 1), dt.date(2020, month + lag, 2))] * n

    # 2 of 6 came one month late in January, 3 of 9 in February, 1 of 5 two months late in January.
    rows = filed(1, 0, 4) + filed(1, 1, 2) + filed(1, 2, 1) + filed(2, 0, 6) + filed(2, 1, 3) + filed(3, 0, 10)
    frame = spark.createDataFrame(rows + [(None, None)], "date_occ date, date_rptd date")
    got = {r.month.month: (r.reported, r.estimated_final) for r in outlook.nowcast_monthly_incidents(frame).collect()}
    one, two = (6 + 9) / (4 + 6), 7 / 6
    assert got == {1: (7, 7.0), 2: (9, pytest.approx(9 * two)), 3: (10, pytest.approx(10 * one * two))}

"""Calendar reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from blotter import catalog
from blotter.plans import monthly
from tests.compare import assert_same_rows

CASES = [
    (catalog.top_months_per_year, monthly.TOP_MONTHS_PER_YEAR_SQL, True),
    (catalog.top_months_per_year_sql, monthly.TOP_MONTHS_PER_YEAR_SQL, True),
    (catalog.incidents_by_year_month, monthly.INCIDENTS_BY_YEAR_MONTH_SQL, True),
    (catalog.incidents_by_area_year, monthly.INCIDENTS_BY_AREA_YEAR_SQL, True),
    (catalog.case_status_by_year, monthly.CASE_STATUS_BY_YEAR_SQL, True),
    (catalog.monthly_counts_pivot, monthly.MONTHLY_COUNTS_PIVOT_SQL, True),
    (catalog.yearly_change_in_crime, monthly.YEARLY_CHANGE_IN_CRIME_SQL, True),
    (catalog.daily_incident_counts, monthly.DAILY_INCIDENT_COUNTS_SQL, True),
    (catalog.weekday_hour_counts, monthly.WEEKDAY_HOUR_COUNTS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder, ordered=ordered)

"""ZIP-area and police-station reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from blotter import catalog
from blotter.plans import income, stations
from tests.compare import assert_same_rows

CASES = [
    (catalog.clean_incomes, income.CLEAN_INCOMES_SQL, False),
    (catalog.geocode_incidents_to_zip, income.GEOCODE_INCIDENTS_TO_ZIP_SQL, False),
    (catalog.zips_with_incidents, income.ZIPS_WITH_INCIDENTS_SQL, False),
    (catalog.richest_and_poorest_zips, income.RICHEST_AND_POOREST_ZIPS_SQL, False),
    (catalog.victim_descent_in_income_extremes, income.VICTIM_DESCENT_IN_INCOME_EXTREMES_SQL, True),
    (catalog.victim_descent_by_join_strategy, income.VICTIM_DESCENT_BY_JOIN_STRATEGY_SQL, True),
    (catalog.victim_descent_by_zip, income.VICTIM_DESCENT_BY_ZIP_SQL, False),
    (catalog.incidents_per_zip, income.INCIDENTS_PER_ZIP_SQL, True),
    (catalog.geocode_coverage_by_year, income.GEOCODE_COVERAGE_BY_YEAR_SQL, True),
    (catalog.zip_lookup_conflicts, income.ZIP_LOOKUP_CONFLICTS_SQL, True),
    (catalog.firearm_incidents, stations.FIREARM_INCIDENTS_SQL, False),
    (catalog.assigned_station_per_incident, stations.ASSIGNED_STATION_PER_INCIDENT_SQL, False),
    (catalog.assigned_station_distance_by_year, stations.ASSIGNED_STATION_DISTANCE_BY_YEAR_SQL, True),
    (
        catalog.assigned_station_distance_by_division,
        stations.ASSIGNED_STATION_DISTANCE_BY_DIVISION_SQL,
        True,
    ),
    (catalog.nearest_station_per_incident, stations.NEAREST_STATION_PER_INCIDENT_SQL, False),
    (catalog.nearest_station_distance_by_year, stations.NEAREST_STATION_DISTANCE_BY_YEAR_SQL, True),
    (
        catalog.nearest_station_distance_by_division,
        stations.NEAREST_STATION_DISTANCE_BY_DIVISION_SQL,
        True,
    ),
    (catalog.incident_station_pairs, stations.INCIDENT_STATION_PAIRS_SQL, False),
    (
        catalog.nearest_vs_assigned_station_by_division,
        stations.NEAREST_VS_ASSIGNED_STATION_BY_DIVISION_SQL,
        True,
    ),
    (catalog.station_catchment_overlap, stations.STATION_CATCHMENT_OVERLAP_SQL, True),
    (catalog.station_workload_by_division, stations.STATION_WORKLOAD_BY_DIVISION_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder, ordered=ordered)

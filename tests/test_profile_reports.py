"""Day-part and profile reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from blotter import catalog
from blotter.plans import dayparts, profiles
from tests.compare import assert_same_rows

CASES = [
    (catalog.street_crime_by_daypart, dayparts.STREET_CRIME_BY_DAYPART_SQL, True),
    (catalog.street_crime_by_daypart_lines, dayparts.STREET_CRIME_BY_DAYPART_LINES_SQL, True),
    (catalog.street_daypart_by_area, dayparts.STREET_DAYPART_BY_AREA_SQL, True),
    (catalog.incidents_by_daypart_and_premise, dayparts.INCIDENTS_BY_DAYPART_AND_PREMISE_SQL, True),
    (catalog.incidents_by_area, profiles.INCIDENTS_BY_AREA_SQL, True),
    (catalog.top_premises_per_area, profiles.TOP_PREMISES_PER_AREA_SQL, False),
    (catalog.top_crime_types_per_year, profiles.TOP_CRIME_TYPES_PER_YEAR_SQL, False),
    (catalog.firearm_share_by_area, profiles.FIREARM_SHARE_BY_AREA_SQL, False),
    (catalog.arrest_rate_by_area, profiles.ARREST_RATE_BY_AREA_SQL, True),
    (catalog.weapon_type_counts, profiles.WEAPON_TYPE_COUNTS_SQL, True),
    (catalog.victims_by_descent, profiles.VICTIMS_BY_DESCENT_SQL, True),
    (catalog.victim_age_by_area, profiles.VICTIM_AGE_BY_AREA_SQL, True),
    (catalog.mocode_frequency, profiles.MOCODE_FREQUENCY_SQL, True),
    (catalog.multi_offense_reports, profiles.MULTI_OFFENSE_REPORTS_SQL, True),
    (catalog.first_and_last_incident_per_area, profiles.FIRST_AND_LAST_INCIDENT_PER_AREA_SQL, False),
    (catalog.hot_locations, profiles.HOT_LOCATIONS_SQL, True),
    (catalog.spatial_grid_counts, profiles.SPATIAL_GRID_COUNTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder, ordered=ordered)

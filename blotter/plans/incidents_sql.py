"""DuckDB statements that restate the incidents table, used to check the jobs.

Each check query starts with this common table expression: both extracts,
identical rows once, and the two date texts parsed to dates when they have
the zero-padded 'MM/dd/yyyy hh:mm:ss a' shape.
"""

INCIDENTS_CTE = r"""
WITH raw_rows AS (
    SELECT * FROM crime_reports_hist
    UNION ALL
    SELECT * FROM crime_reports_recent
),
distinct_rows AS (SELECT DISTINCT * FROM raw_rows),
incidents AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
             THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_rptd,
        CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
             THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS date_occ
    )
    FROM distinct_rows
)
"""

DESCENT_LABEL_SQL = """CASE vict_descent
    WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese'
    WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian'
    WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native'
    WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian'
    WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan'
    WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White'
    WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian' ELSE vict_descent END"""

DAY_PART_SQL = """CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'Morning'
    WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'Afternoon'
    WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'Evening'
    ELSE 'Night' END"""

HAVERSINE_SQL = """(2 * 6371.4 * atan2(sqrt(LEAST_H), sqrt(1 - LEAST_H)))"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km in DuckDB SQL, with h capped at 1."""
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    capped = f"(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return HAVERSINE_SQL.replace("LEAST_H", capped)

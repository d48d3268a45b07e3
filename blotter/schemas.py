"""Declared schemas and fixed vocabularies of the incident tables.

Every reader in this package applies these schemas instead of inferring
types, so a job behaves the same on any Spark version and ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of a raw report extract, in file order. Both extracts share
# this layout; they are unioned by position.
RAW_REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

RAW_REPORT_COLUMNS: list[str] = [name for name, _ in RAW_REPORT_FIELDS]

RAW_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in RAW_REPORT_FIELDS]
)

# Columns that hold dates as 'MM/dd/yyyy hh:mm:ss a' text in the extracts.
DATE_COLUMNS: tuple[str, ...] = ("date_rptd", "date_occ")

# Text layout of the extract date columns.
REPORT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# The base incidents table: the raw layout with the two date columns as dates.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DateType() if name in DATE_COLUMNS else dtype, True)
        for name, dtype in RAW_REPORT_FIELDS
    ]
)

INCIDENT_COLUMNS: list[str] = RAW_REPORT_COLUMNS

STATION_SCHEMA = T.StructType(
    [
        T.StructField("fid", T.IntegerType(), True),
        T.StructField("division", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("prec", T.IntegerType(), True),
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
    ]
)

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.StringType(), True),
        T.StructField("lon", T.StringType(), True),
        T.StructField("zipcode", T.StringType(), True),
    ]
)

INCOME_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.StringType(), True),
        T.StructField("community", T.StringType(), True),
        T.StructField("estimated_median_income", T.StringType(), True),
    ]
)

# Victim descent codes and their labels, as published with the source data.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

# Parts of the day as half-open ranges over HHMM time; anything else is Night.
DAY_PARTS: tuple[tuple[int, int, str], ...] = (
    (500, 1200, "Morning"),
    (1200, 1700, "Afternoon"),
    (1700, 2100, "Evening"),
)
DAY_PART_DEFAULT = "Night"

# Weapon codes 100 to 199 are firearms.
FIREARM_CODE_RANGE = (100, 199)

# Earth radius in km used by every distance in this package.
EARTH_RADIUS_KM = 6371.4

# Case status codes that mean an arrest (adult, juvenile).
ARREST_STATUSES: tuple[str, ...] = ("AA", "JA")

# Premise text of street incidents, compared exactly.
STREET_PREMISE = "STREET"

# Community prefix of the city's own ZIP areas in the income table.
CITY_COMMUNITY_PREFIX = "Los Angeles"

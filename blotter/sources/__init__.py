"""Readers of the raw extracts and lookups, and the report sinks."""

from blotter.sources.extracts import (
    deduplicate_reports,
    incidents_from_extracts,
    load_incidents,
    parse_report_dates,
    read_extract,
    union_extracts,
)
from blotter.sources.lookups import (
    read_csv_inferred,
    read_csv_strings,
    read_geocodes,
    read_incomes,
    read_stations,
)
from blotter.sources.sinks import (
    read_csv_back,
    write_csv,
    write_parquet,
    write_single_csv,
    write_text_lines,
)

__all__ = [
    "deduplicate_reports",
    "incidents_from_extracts",
    "load_incidents",
    "parse_report_dates",
    "read_csv_back",
    "read_csv_inferred",
    "read_csv_strings",
    "read_extract",
    "read_geocodes",
    "read_incomes",
    "read_stations",
    "union_extracts",
    "write_csv",
    "write_parquet",
    "write_single_csv",
    "write_text_lines",
]

"""Column expressions: every function here maps Columns to a Column.

They stay inside Spark's code generation, so a job that uses them keeps
its whole-stage pipelines and never calls back into Python.
"""

from blotter.functions.dates import parse_report_date, valid_report_date_text
from blotter.functions.codes import (
    bucket_by_ranges,
    decode_labels,
    descent_label,
    is_firearm,
    part_of_day,
)
from blotter.functions.text import currency_to_double, mocode_list, strip_non_numeric

__all__ = [
    "bucket_by_ranges",
    "currency_to_double",
    "decode_labels",
    "descent_label",
    "is_firearm",
    "mocode_list",
    "parse_report_date",
    "part_of_day",
    "strip_non_numeric",
    "valid_report_date_text",
]

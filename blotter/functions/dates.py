"""Parsing of the extracts' 12-hour US timestamp text into dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.schemas import REPORT_DATE_FORMAT

# Shape of a zero-padded 'MM/dd/yyyy hh:mm:ss a' value. Checking the shape
# first keeps unpadded text such as '1/8/2015 12:00:00 AM' out, whatever
# parser policy the session uses.
REPORT_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M$"


def valid_report_date_text(text: Column) -> Column:
    """True when the text has the zero-padded report timestamp shape."""
    return text.rlike(REPORT_DATE_SHAPE)


def parse_report_date(
    text: Column | str, fmt: str = REPORT_DATE_FORMAT, strict: bool = False
) -> Column:
    """The calendar date of report timestamp text; the clock part is dropped.

    Text that does not fit the format, impossible dates such as February 30,
    and NULL give NULL. With ``strict=True`` a value that does not parse
    raises instead (NULL stays NULL).
    """
    c = F.col(text) if isinstance(text, str) else text
    if strict:
        return F.to_date(c, fmt)
    if fmt == REPORT_DATE_FORMAT:
        return F.when(valid_report_date_text(c), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)

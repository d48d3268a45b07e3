"""Cleaning of free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_numeric(text: Column | str) -> Column:
    """Delete every character but digits and '.'."""
    return F.regexp_replace(_col(text), r"[^0-9.]", "")


def currency_to_double(text: Column | str) -> Column:
    """Currency text such as '$52,806' or '$250,000+' as a double.

    Signs are deleted with the other symbols, so '-$5' reads as 5. Text left
    empty or unreadable ('n/a', '1.2.3') and NULL give NULL.
    """
    digits = strip_non_numeric(text)
    return F.when(digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), digits.try_cast("double"))


def mocode_list(mocodes: Column | str = "mocodes") -> Column:
    """Distinct modus-operandi codes of a space-separated list.

    Runs of blanks separate codes, empty pieces are dropped, and a code
    listed twice counts once. NULL gives an empty array.
    """
    parts = F.split(F.coalesce(_col(mocodes), F.lit("")), "[ ]+")
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))

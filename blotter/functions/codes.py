"""Labels and classes derived from coded columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.schemas import DAY_PART_DEFAULT, DAY_PARTS, DESCENT_LABELS, FIREARM_CODE_RANGE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_by_ranges(
    value: Column | str, ranges: Iterable[tuple[int, int, str]], default: str
) -> Column:
    """Label of the first half-open range [lo, hi) holding the value, else default.

    NULL matches no range, so it gets the default.
    """
    v = _col(value)
    expr = None
    for lo, hi, label in ranges:
        cond = (v >= lo) & (v < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def part_of_day(time_hhmm: Column | str = "time_occ") -> Column:
    """Morning [500, 1200), Afternoon [1200, 1700), Evening [1700, 2100), else Night."""
    return bucket_by_ranges(time_hhmm, DAY_PARTS, DAY_PART_DEFAULT)


def decode_labels(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Replace listed codes by their labels; other codes and NULL pass through."""
    c = _col(code)
    if not labels:
        return c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def descent_label(code: Column | str = "vict_descent") -> Column:
    """Victim descent code as its published label."""
    return decode_labels(code, DESCENT_LABELS)


def is_firearm(weapon_code: Column | str = "weapon_used_cd") -> Column:
    """True for weapon codes 100 to 199, false otherwise, including NULL.

    Written as a NULL check and a range on the integer code, which both reach
    the Parquet scan when used as a filter.
    """
    lo, hi = FIREARM_CODE_RANGE
    c = _col(weapon_code)
    return c.isNotNull() & c.between(lo, hi)

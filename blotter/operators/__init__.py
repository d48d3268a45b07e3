"""Relational building blocks shared by the reports.

Joins take a ``strategy`` that becomes a Spark join hint; broadcasts are
guarded by a row-count check so a side that outgrows the bound falls back
to a shuffle join instead of exhausting executor memory.
"""

from blotter.operators.joins import (
    JOIN_STRATEGIES,
    broadcast_if_small,
    join_with_strategy,
    semi_join,
)
from blotter.operators.ranking import bottom_k, rank_within, top_k, top_n_per_group, union_extremes
from blotter.operators.nearest import nearest_site, site_distances
from blotter.operators.geocode import attach_zip, numeric_geocodes
from blotter.operators.python_rows import (
    apply_scalar_function,
    filter_rows_by_function,
    map_rows_to_pairs,
    sum_by_key,
)

__all__ = [
    "apply_scalar_function",
    "filter_rows_by_function",
    "map_rows_to_pairs",
    "sum_by_key",
    "JOIN_STRATEGIES",
    "attach_zip",
    "bottom_k",
    "broadcast_if_small",
    "join_with_strategy",
    "nearest_site",
    "numeric_geocodes",
    "rank_within",
    "semi_join",
    "site_distances",
    "top_k",
    "top_n_per_group",
    "union_extremes",
]

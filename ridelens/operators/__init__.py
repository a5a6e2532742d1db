"""Generic DataFrame operators used by the ride jobs."""

from ridelens.operators.aggregates import (
    all_true,
    lenient_sum,
    money_total,
    n_distinct,
    strict_count_where,
    strict_sum,
)
from ridelens.operators.bins import scatter_bins
from ridelens.operators.relational import (
    dense_key,
    left_join_suffixed,
    lowercase_columns,
    rows_at_max,
    rows_at_min,
    with_dense_key,
)

__all__ = [
    "all_true",
    "dense_key",
    "left_join_suffixed",
    "lenient_sum",
    "lowercase_columns",
    "money_total",
    "n_distinct",
    "rows_at_max",
    "rows_at_min",
    "scatter_bins",
    "strict_count_where",
    "strict_sum",
    "with_dense_key",
]

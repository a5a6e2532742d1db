"""Aggregate expressions whose NULL rules differ from Spark's defaults.

Spark skips NULL in ``count(DISTINCT)`` and ``sum``; the ride reports need a
distinct count in which NULL is one more value, and sums that are NULL as soon
as one input is unknown. Money is summed in decimal so that the result does
not depend on how rows are spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import ColumnOrName, as_column

# Wide enough for any fare total; ten decimals keep every cent exact.
MONEY_SUM_TYPE = "decimal(38,10)"


def n_distinct(c: ColumnOrName) -> Column:
    """Exact distinct count in which NULL counts as one value."""
    return F.count_distinct(F.struct(as_column(c)))


def lenient_sum(c: ColumnOrName) -> Column:
    """Sum that skips NULL; 0 when every input is NULL or there are no rows."""
    return F.coalesce(F.sum(as_column(c)), F.lit(0))


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is NULL as soon as one input is NULL; 0 for no rows."""
    col = as_column(c)
    return F.when(F.count(col) == F.count(F.lit(1)), lenient_sum(col))


def money_total(c: ColumnOrName, strict: bool = False) -> Column:
    """Sum of a money column, taken in decimal and returned as double."""
    dec = as_column(c).cast(MONEY_SUM_TYPE)
    total = strict_sum(dec) if strict else lenient_sum(dec)
    return total.cast("double")


def strict_count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds; NULL if ``cond`` is unknown anywhere."""
    return F.when(F.count(cond) == F.count(F.lit(1)), F.count_if(cond))


def all_true(cond: Column) -> Column:
    """True when ``cond`` is true on every row; an unknown value counts as false."""
    return F.bool_and(F.coalesce(cond, F.lit(False)))

"""Small helpers shared by the Column-expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_column(c: ColumnOrName) -> Column:
    """Accepts a column name or a Column and returns a Column."""
    return F.col(c) if isinstance(c, str) else c


def typed_null(spark_type: str) -> Column:
    """A NULL literal of the given SQL type."""
    return F.lit(None).cast(spark_type)

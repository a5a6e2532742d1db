"""Binned scatter summaries: the data behind a scatter plot, at any scale.

Drawing one point per ride does not scale; counting rides per cell of a grid
does, and keeps the shape of the cloud.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import ColumnOrName, as_column


def scatter_bins(
    df: DataFrame,
    x: ColumnOrName,
    y: ColumnOrName,
    x_width: float,
    y_width: float,
    by: Optional[str] = None,
    size: Optional[ColumnOrName] = None,
) -> DataFrame:
    """Counts rows per grid cell of width ``x_width`` by ``y_width``.

    Rows with a NULL ``x`` or ``y`` are dropped. Returns ``[by,] x_bin, y_bin,
    n, mean_x, mean_y[, mean_size]``; ``by`` is compared exactly and NULL is a
    group of its own.
    """
    xc: Column = as_column(x)
    yc: Column = as_column(y)
    cells = df.select(
        *([F.col(by)] if by else []),
        xc.cast("double").alias("__x"),
        yc.cast("double").alias("__y"),
        *([as_column(size).cast("double").alias("__size")] if size is not None else []),
    ).where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    cells = cells.withColumns(
        {
            "x_bin": F.floor(F.col("__x") / F.lit(float(x_width))).cast("long"),
            "y_bin": F.floor(F.col("__y") / F.lit(float(y_width))).cast("long"),
        }
    )
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("__x").alias("mean_x"),
        F.avg("__y").alias("mean_y"),
    ]
    if size is not None:
        aggs.append(F.avg("__size").alias("mean_size"))
    keys = ([by] if by else []) + ["x_bin", "y_bin"]
    return cells.groupBy(*keys).agg(*aggs)

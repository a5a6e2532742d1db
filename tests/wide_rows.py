"""Builds small wide-table frames from a few hand-written rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans.enrich import WIDE_COLUMN_TYPES


def wide_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A frame with every wide-table column; columns a row omits are NULL."""
    schema = ", ".join(f"`{c}` {t}" for c, t in WIDE_COLUMN_TYPES)
    data = [tuple(r.get(c) for c, _ in WIDE_COLUMN_TYPES) for r in rows]
    return spark.createDataFrame(data, schema)

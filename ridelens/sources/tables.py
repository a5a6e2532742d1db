"""Reading the ride feeds stored as Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scans one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered ride records."""
    return read_table(spark, tables_dir, "rides")


def read_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver records."""
    return read_table(spark, tables_dir, "drivers")


def read_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV exports, one row per text line."""
    return read_table(spark, tables_dir, "landing_lines")

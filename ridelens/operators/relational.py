"""Relational building blocks: suffixed joins, ties at an extreme, dense keys."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name; refuses names that would collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


#: Rows from which a table is taken to be too large for every task to hold it whole.
MANY_ROWS = 500_000


def as_lookup(table: DataFrame) -> DataFrame:
    """``table`` for the right side of a join with a table that may hold one key very often.

    Where it has ``MANY_ROWS`` or more, tasks look its rows up in a hash table of their keys, so that the other side
    is neither sorted nor held in memory, however often it has a key. Spark chooses the join of a smaller one.
    """
    return table.hint("shuffle_hash") if table.count() >= MANY_ROWS else table


def left_join_suffixed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_ride", "_driver"),
) -> DataFrame:
    """Left equi-join in which NULL keys match each other.

    Columns present on both sides get a suffix on both sides; the key appears
    once. A key repeated on the right repeats the left row, as any equi-join
    does. Spark picks the join algorithm from the sizes it measures, and its
    adaptive execution splits partitions of a key that holds a large share of
    the left rows.
    """
    clashes = (set(left.columns) & set(right.columns)) - {key}
    left_named = left.select(
        *[F.col(c).alias(c + suffixes[0]) if c in clashes else F.col(c) for c in left.columns]
    )
    right_key = f"__{key}_right"
    right_named = right.select(
        *[
            F.col(c).alias(right_key) if c == key else F.col(c).alias(c + suffixes[1]) if c in clashes else F.col(c)
            for c in right.columns
        ]
    )
    joined = left_named.join(
        right_named, left_named[key].eqNullSafe(right_named[right_key]), "left"
    )
    return joined.drop(right_key)


def rows_at_min(df: DataFrame, c: str) -> DataFrame:
    """Every row tied at the minimum non-null value of ``c``.

    The minimum is a one-value scalar subquery, so no row is sorted or moved
    to a single partition.
    """
    return df.where(F.col(c) == df.select(F.min(c)).scalar())


def rows_at_max(df: DataFrame, c: str) -> DataFrame:
    """Every row tied at the maximum non-null value of ``c``."""
    return df.where(F.col(c) == df.select(F.max(c)).scalar())


def dense_key(order_by: Sequence[str], name: str) -> Column:
    """Gap-free bigint key from 1, ascending with NULLs last.

    The window has no partition, so apply it only to the few distinct members
    of a dimension, never to ride rows.
    """
    window = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return F.dense_rank().over(window).cast("long").alias(name)


def with_dense_key(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Prepends ``name`` as a dense key over ``order_by``."""
    return df.select(dense_key(order_by, name), *df.columns)

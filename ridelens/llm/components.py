"""Groups of linked keys, found by contracting the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.storage import snapshot


def connected_groups(links: DataFrame) -> DataFrame:
    """``key`` and ``group`` for every key that occurs in ``links`` (columns ``a`` and ``b``, both long).

    Keys that links connect, directly or through others, get the same group, which is one of them.
    In each round every key moves to the neighbour with the smallest hash, itself included, and
    the links are drawn anew between where their ends have moved. The hash order is random, so long chains
    shrink as fast as stars, in about log(n) rounds. Only tables of keys are
    shuffled; nothing is collected.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    edges = snapshot(both, "links")
    groups = edges.select(F.col("a").alias("key"), F.col("a").alias("group")).distinct()
    while not edges.isEmpty():
        near = edges.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        moved = snapshot(near.select("a", F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a")).alias("to")), "moves")
        groups = groups.join(moved, F.col("group") == F.col("a"), "left").select("key", F.coalesce("to", "group").alias("group"))
        groups = snapshot(groups, "groups")
        ends = moved.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = snapshot(edges.join(moved, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct(), "links")
    return groups

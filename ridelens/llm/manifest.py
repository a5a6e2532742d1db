"""A Merkle manifest of a table: one root digest that vouches for every row.

The rows of a group, in order, are the leaves of a tree whose nodes are digests of
two neighbours; the groups' own roots are the leaves of a last tree. Trees are
built from aligned blocks of leaves. The builder of a block appends every node
when it is complete, so its log is the tree in postorder. There a node's place
follows from the sizes of the subtrees before it, and the proof of a leaf is
read from the log by arithmetic alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.sources.storage import snapshot

#: Levels of a tree in one block; a builder holds 2**BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 12
PROOF_TYPE = "array<struct<left boolean, digest string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 (lower-case hexadecimal) of the values one after the other.

    Each is written as its length in bytes, a colon and the value, or as ``-``
    if it is NULL, so no two rows are written alike.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def write_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes over ``leaves`` up to ``levels`` above them, each appended when it is complete.

    A node over a single one, at the right edge, is the digest of that one alone.
    """
    log, waiting, last = [], [b""] * (levels + 1), len(leaves) - 1
    for i, node in enumerate(leaves):
        log.append(node)
        level = 0
        while level < levels and (i >> level & 1 or i == last):
            left = waiting[level] if i >> level & 1 else b""
            node = sha256(left + node).hexdigest().encode()
            log.append(node)
            level += 1
        waiting[level] = node
    return log


def log_place(level: int, node: np.ndarray, n_leaves: int) -> np.ndarray:
    """Where the log of ``n_leaves`` leaves holds the given nodes of a level.

    A node is written with its last leaf, ``level`` places after it. Before leaf
    i stand i leaves and the nodes that they complete: 2 i less the one bits of i.
    """
    last = np.minimum((node + 1) << level, n_leaves) - 1
    return 2 * last - np.bitwise_count(last) + level


def _levels(size: int, most: int) -> int:
    """Levels above the leaves in a block of a tree with ``size`` leaves."""
    return min(most, (size - 1).bit_length())


def _place_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place from 0 within its ``tree``, and ``size``, the leaves of that tree.

    Rows are sorted by ranges, and each range learns how many rows of its trees come before it.
    """
    by = ["tree", *order]
    rows = snapshot(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("range", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    runs = snapshot(runs.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "leaf-ranges")
    return rows.join(runs, ["tree", "range"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Builds the trees over ``nodes`` (``tree``, ``at``, ``size``, ``digest``), a table of logged blocks for every ``levels`` levels.

    The roots of the blocks are the leaves of the next table; the last one holds one row for each tree.
    """

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, at, size = (block[c][0].as_py() for c in ("tree", "at", "size"))
        log = write_log([d.encode() for d in block["digest"].to_pylist()], _levels(size, levels))
        row = {"tree": tree, "at": at >> levels, "size": -(-size >> levels), "digest": log[-1].decode(), "log": b"".join(log)}
        return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("digest", pa.string()), ("log", pa.binary())]))

    tables = []
    while not tables or not nodes.where("size > 1").isEmpty():
        dealt = nodes.select("tree", "at", "size", "digest", F.shiftright("at", levels).alias("block")).groupBy("tree", "block")
        nodes = snapshot(dealt.applyInArrow(build, "tree string, at long, size long, digest string, log binary"), "tree-logs")
        tables.append(nodes)
    return tables


def _prove(nodes: DataFrame, logs: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``subroot``, ``root`` and ``proof`` of their block in ``logs``, to whose proof their own steps are added."""

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.drop_columns("block")
        upper, log = block["proof"][0].as_py(), np.frombuffer(block["log"][0].as_py(), "S64")
        at, n = leaves["at"].to_numpy() & ((1 << levels) - 1), len(leaves)
        own = _levels(leaves["size"][0].as_py(), levels)
        steps = own + len(upper)
        digest, left, known = np.empty((n, steps), "S64"), np.zeros((n, steps), bool), np.ones((n, steps), bool)
        for level in range(own):
            beside = (at >> level) ^ 1
            known[:, level] = beside << level < n
            digest[:, level] = log[log_place(level, np.where(known[:, level], beside, 0), n)]
            left[:, level] = beside & 1 == 0
        for k, step in enumerate(upper, own):
            digest[:, k], left[:, k], known[:, k] = (step["digest"] or "").encode(), step["left"], step["digest"] is not None
        digests = pa.array(digest.ravel(), pa.binary(), mask=~known.ravel()).cast(pa.string())
        proof = pa.StructArray.from_arrays([pa.array(left.ravel()), digests], ["left", "digest"])
        for c in ("subroot", "root"):
            leaves = leaves.append_column(c, pa.array([block[c][0].as_py()] * n, pa.string()))
        return leaves.append_column("proof", pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * steps), proof))

    dealt = nodes.withColumn("block", F.shiftright("at", levels)).groupBy("tree", "block")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return dealt.cogroup(logs.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInArrow(prove, f"{kinds}, subroot string, root string, proof {PROOF_TYPE}")


def _descend(leaves: DataFrame, tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """``leaves`` with their proofs, from the ``tops`` (``tree``, ``subroot``, ``root``, ``proof``) of their trees down."""
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for blocks, nodes in zip(reversed(tables), [*reversed([t.drop("log") for t in tables[:-1]]), leaves], strict=True):
        logs = blocks.select("tree", "at", "log").join(above.select("tree", "at", "subroot", "root", "proof"), ["tree", "at"])
        above = _prove(nodes, logs, levels)
    return above


def prove_rows(rows: DataFrame, group_column: str, order_by: str, digest_column: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: the digests that lead from a row to the root.

    ``digest_column`` holds each row's own digest. Rows of a group follow each
    other by ``order_by`` (NULL first), then digest; groups by their name as bytes,
    NULL first. ``proof`` lists, from the leaf up, the neighbour's digest and whether it
    stands to the left; where a node has no neighbour the digest is NULL. Rows
    that repeat are leaves of their own. An empty table gives no rows.
    Columns named ``subroot``, ``root`` or ``proof`` are replaced, all others kept.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order_by).alias("place"), F.col(digest_column).alias("digest"), F.struct(*kept).alias("given"))
    leaves = _place_leaves(snapshot(leaves, "row-digests"), ["place", "digest"]).drop("place")
    trees = _grow(leaves, block_levels)

    groups = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
    groups = _place_leaves(groups, ["place"])
    crown = _grow(groups, block_levels)
    root = crown[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF_TYPE).alias("proof"))
    tops = _descend(groups, crown, root, block_levels).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    return _descend(leaves, trees, snapshot(tops, "group-proofs"), block_levels).select("given.*", "subroot", "root", "proof")


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a leaf and its proof; it differs from the manifest's if the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf

    def parent(node: Column, step: Column) -> Column:
        beside = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(beside, node)).otherwise(F.concat(node, beside)), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of a proof's digests, one after the other."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["digest"]), ""), 256)

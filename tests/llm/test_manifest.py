"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm.manifest import fold_proof, log_place, proof_digest, prove_rows, record_digest, write_log


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree_over(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str | None]:
    found = []
    for nodes in levels[:-1]:
        beside = at ^ 1
        found.append(nodes[beside] if beside < len(nodes) else None)
        at //= 2
    return found


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 13, 64])
def test_log_holds_every_node_where_its_place_says(n):
    leaves = [digest(str(i)) for i in range(n)]
    levels = tree_over(leaves)
    log = write_log([x.encode() for x in leaves], len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        places = log_place(level, np.arange(len(nodes)), n)
        assert [log[p].decode() for p in places] == nodes


@pytest.mark.parametrize("block_levels", [1, 3, 12])
def test_proofs_of_odd_rows(spark, odd_docs, block_levels):
    docs = odd_docs.withColumn("root", F.lit("a column of the table")).withColumn("tree", F.lit(1))
    leaves = docs.withColumn("leaf", record_digest("doc_id", "lang", "text"))
    found = prove_rows(leaves, "lang", "doc_id", block_levels=block_levels).withColumns({"folded": fold_proof("leaf"), "steps": proof_digest()}).collect()

    def written(v) -> str:
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups: dict = {}
    for r in odd_docs.collect():
        leaf = digest(written(r.doc_id), written(r.lang), written(r.text))
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: tree_over([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    crown = tree_over([trees[g][-1][0] for g in names])
    wanted = []
    for k, g in enumerate(names):
        for i, leaf in enumerate(trees[g][0]):
            proof = siblings(trees[g], i) + siblings(crown, k)
            wanted.append((leaf, trees[g][-1][0], crown[-1][0], digest(*filter(None, proof)), crown[-1][0]))
    assert sorted((r.leaf, r.subroot, r.root, r.steps, r.folded) for r in found) == sorted(wanted)
    assert {r.tree for r in found} == {1}


def test_changed_rows_don_t_fold_to_the_root(spark, odd_docs):
    leaves = odd_docs.withColumn("leaf", record_digest("doc_id", "text")).withColumn("delivered", record_digest("doc_id", F.concat("text", F.lit("!"))))
    found = prove_rows(leaves, "lang", "doc_id").select("text", (fold_proof("delivered") == F.col("root")).alias("verified"))
    assert {(r.text is None, r.verified) for r in found.collect()} == {(True, True), (False, False)}


def test_no_rows(no_docs):
    assert prove_rows(no_docs.withColumn("leaf", record_digest("doc_id")), "lang", "doc_id").count() == 0

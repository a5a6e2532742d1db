"""Near copies by weighted minimum hashing of word shingles.

A text is the multiset of its runs of five words. Its signature is a BagMinHash:
each shingle starts Poisson processes over the range of its count, cut into
intervals that double, and every register of the signature keeps the earliest point that falls
to it. Two texts agree in a register with a chance equal to their weighted
Jaccard similarity, the size of the multisets' intersection over that of their union.

Texts that agree in a whole band of registers are compared exactly. Within a
band's bucket all texts are first compared with one of them, which settles large groups of
near copies in one pass. As one minus the similarity is a distance, those
comparisons also rule out most of the other pairs; the rest are compared in
blocks. So no link is lost within a bucket, and no list of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import connected_groups
from ridelens.llm.text_arrays import Slices, batches_of, code_points, mix64, words_of
from ridelens.sources.storage import snapshot

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Texts with a similarity of 0.8 share a band with a chance of 0.996, those with 0.5 with 0.17.
BANDS, BAND_ROWS = 24, 7
REGISTERS = BANDS * BAND_ROWS
#: Texts of a bucket that one task compares with each other, or with as many others.
BLOCK_TEXTS = 200


def shingles(texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Hashes of each text's runs of ``width`` words, ascending, repeats included; case and punctuation are ignored.

    A text of fewer words is one shingle, and so is one without words, as it stands.
    """
    points, bounds = code_points([t.lower() for t in texts])
    starts, ends, first = words_of(points, bounds)
    letters = Slices(points)
    names = Slices(letters.hashes(starts, ends))
    runs = mix64(names.every(width))
    whole = np.where(np.diff(first) > 0, names.hashes(first[:-1], first[1:]), letters.hashes(bounds[:-1], bounds[1:]))
    spans = zip(first[:-1].tolist(), first[1:].tolist(), strict=True)
    return [np.sort(runs[a : b - width + 1]) if b - a >= width else whole[i : i + 1] for i, (a, b) in enumerate(spans)]


def bag_signatures(bags: list[np.ndarray]) -> np.ndarray:
    """A row of ``REGISTERS`` numbers for each multiset, given as its elements in ascending order."""
    found = [np.unique(b, return_counts=True) for b in bags]
    bag = np.repeat(np.arange(len(bags)), [len(u) for u, _ in found])
    element, count = np.concatenate([u for u, _ in found]), np.concatenate([c for _, c in found])
    # A count n covers the intervals [0, 1), [1, 2), [2, 4), [4, 8)... up to n, each with a process of its own.
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(element)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    bag, count = bag[at], count[at]
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(low, 1.0)
    seed = mix64(element[at] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    earliest = np.full((len(bags), REGISTERS), np.inf)
    latest, time, step = np.full(len(bags), np.inf), np.zeros(len(at)), 0
    while len(bag):
        step += 1
        draw = mix64(seed + np.uint64(step * 0xD1342543DE82EF95 & (2**64 - 1)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        live = time < latest[bag]
        bag, count, low, rate, seed, time, draw = (x[live] for x in (bag, count, low, rate, seed, time, draw))
        place = mix64(draw ^ np.uint64(0x5851F42D4C957F2D))
        inside = low + rate * ((place >> np.uint64(32)).astype(np.float64) * 2.0**-32) < count
        register = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
        np.minimum.at(earliest.reshape(-1), (bag * REGISTERS + register)[inside], time[inside])
        open_bags = np.flatnonzero(np.bincount(bag, minlength=len(bags)))
        latest[open_bags] = earliest[open_bags].max(1)
    return earliest


def _bands(signatures: np.ndarray) -> np.ndarray:
    bits = signatures.view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    name = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for k in range(BAND_ROWS):
        name = mix64(name + bits[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
    return name.view(np.int64)


def _numbered(bag: np.ndarray) -> np.ndarray:
    """The elements made distinct: each with how often it came before."""
    place = np.arange(len(bag))
    first = np.maximum.accumulate(np.where(np.append(True, bag[1:] != bag[:-1]), place, 0))
    return np.sort(bag + mix64((place - first).astype(np.uint64)))  # the first of each kind stays as it is


def _likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two numbered multisets."""
    both = np.sort(np.concatenate([left, right]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def _read(bag: bytes) -> np.ndarray:
    return np.frombuffer(bag, np.uint64)


def _sign(rows: DataFrame) -> DataFrame:
    """``id``, ``source`` (hash of the text), ``body`` (hash of the shingles) and ``bands`` of each row of ``id``, ``source``, ``text``."""
    kind = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in batches_of(texts):
                bags = shingles(texts[part])
                bands = _bands(bag_signatures(bags))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(1)[part], pa.array(_bodies(bags)), lists], ["id", "source", "body", "bands"])

    return rows.mapInArrow(sign, f"id {kind}, source long, body long, bands array<long>")


def _bodies(bags: list[np.ndarray]) -> np.ndarray:
    return np.array([int(mix64(b + np.uint64(len(b))).sum(dtype=np.uint64)) for b in bags], np.uint64).view(np.int64)


def _bags(rows: DataFrame) -> DataFrame:
    """``body`` and ``bag`` (the shingles, made distinct) of each text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in batches_of(texts):
                bags = shingles(texts[part])
                yield pa.RecordBatch.from_arrays([pa.array(_bodies(bags)), pa.array([_numbered(b).tobytes() for b in bags], pa.binary())], ["body", "bag"])

    return rows.select("text").mapInArrow(describe, "body long, bag binary")


def _compare_with_leaders(pairs: DataFrame) -> DataFrame:
    """``body``, ``leader`` and ``likeness`` of rows that hold both bags."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = [_likeness(_read(a.as_py()), _read(b.as_py())) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(likeness, pa.float64())], ["body", "leader", "likeness"])

    return pairs.select("body", "leader", "bag", "leader_bag").mapInArrow(compare, "body long, leader long, likeness double")


def _compare_blocks(rows: DataFrame, similarity: float) -> DataFrame:
    """Links between the texts of each bucket, compared block by block, of which one is not yet linked."""
    size = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    own = F.pmod(F.xxhash64("body"), F.col("blocks"))
    dealt = rows.join(size, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(group: pa.Table) -> pa.Table:
        body, settled, own = (group[c].to_numpy() for c in ("body", "settled", "own"))
        bags = [_read(b.as_py()) for b in group["bag"]]
        sizes, root = np.array([len(b) for b in bags]), np.arange(len(bags))
        crossing = group["low"][0] != group["high"][0]
        links = []
        for i in range(len(bags)):
            later = np.arange(i + 1, len(bags))
            fits = np.minimum(sizes[i], sizes[later]) >= similarity * np.maximum(sizes[i], sizes[later])
            fits &= ~(settled[i] & settled[later]) & ((own[later] != own[i]) | (not crossing))
            for j in later[fits].tolist():
                if root[i] != root[j] and _likeness(bags[i], bags[j]) >= similarity:
                    links.append((body[i], body[j]))
                    root[root == root[j]] = root[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    columns = dealt.select("bucket", "low", "high", "own", "body", "settled", "bag")
    return columns.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def find_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Groups documents that are near copies: the id column, ``group_id`` (the group's smallest id) and ``group_size``.

    Two texts are linked if the weighted Jaccard similarity of their shingles is
    ``similarity`` or more, and linked texts are in one group, also through others. Texts that
    differ in case, white space and punctuation alone are equal. NULL texts
    count as empty, and all empty texts are one group. Every input row gives one row; NULL ids
    do not count as the smallest.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("source"), text.alias("text"))
    signed = snapshot(_sign(rows), "signatures")

    buckets = signed.select("body", "bands").dropDuplicates(["body"]).select("body", F.explode("bands").alias("bucket"))
    buckets = snapshot(buckets, "buckets")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("texts"), F.min("body").alias("leader"), F.bit_xor(F.xxhash64("body")).alias("who")).where("texts > 1")
    shared = shared.groupBy("who", "texts", "leader").agg(F.min("bucket").alias("bucket")).select("bucket", "leader")  # bands with the same texts are one bucket
    members = snapshot(buckets.join(shared, "bucket"), "bucket-members")

    wanted = members.select("body").distinct()
    sources = signed.join(wanted, "body", "left_semi").groupBy("body").agg(F.min("source").alias("source"))
    sources = signed.join(sources, ["body", "source"]).groupBy("source").agg(F.min("id").alias("_id"))
    one_of_each = (rows.source == sources.source) & rows.id.eqNullSafe(sources._id)
    bags = snapshot(_bags(rows.join(sources, one_of_each, "left_semi")).dropDuplicates(["body"]), "shingles")

    stars = members.where("body != leader").select("body", "leader").distinct()
    led = bags.select(F.col("body").alias("leader"), F.col("bag").alias("leader_bag"))
    compared = snapshot(_compare_with_leaders(stars.join(bags, "body").join(led, "leader")), "likeness")

    judged = members.join(compared, ["body", "leader"])
    apart = judged.where(F.col("likeness") < similarity).groupBy("bucket").agg(F.max("likeness").alias("nearest"), F.count("*").alias("apart"))
    rest = judged.join(apart, "bucket").where(F.col("likeness") <= F.col("nearest") + (1 - similarity))
    rest = rest.select("bucket", "body", (F.col("likeness") >= similarity).alias("settled"))
    several = rest.groupBy("bucket").count().where("count > 1").select("bucket")
    rest = snapshot(rest.join(several, "bucket"), "open-buckets")
    links = compared.where(F.col("likeness") >= similarity).select(F.col("body").alias("a"), F.col("leader").alias("b"))
    links = links.union(_compare_blocks(rest.join(bags, "body"), similarity))

    groups = connected_groups(links).withColumnRenamed("key", "body")
    named = signed.select("id", "body").join(groups, "body", "left").select("id", F.coalesce("group", "body").alias("group"))
    sizes = named.groupBy("group").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return named.join(sizes, "group").select(F.col("id").alias(id_column), "group_id", "group_size")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row for each group of near copies, that of the smallest id; all columns are kept.

    Ids should be unique; rows that repeat the id that stays, stay too, and so do rows without an id.
    """
    groups = find_near_copies(docs, id_column, text_column, similarity)
    others = groups.where(F.col(id_column) != F.col("group_id")).select(id_column)
    return docs.join(others, id_column, "left_anti")

"""Document fingerprints from closed syncmers.

A closed syncmer is a stretch of ``SYNCMER`` characters whose smallest inner
substring of ``INNER`` characters lies at one of its two ends. Whether a
stretch is one depends on its own characters alone, so an unchanged passage has the same
syncmers in every document and they serve as anchors: a fingerprint lists their
hashes in the order of the text, and two fingerprints are matched by the anchors
that they share in the same order.

Every text is read as if padding stood before it, which sorts before all characters, and the more
of it the earlier. A stretch that begins in the padding thus has its smallest substring at
its first end and is a syncmer, so that the shortest texts have anchors too. One character of
padding follows the text and makes its last stretch a syncmer. Each anchor ends some characters
after the one before it, carries their number, and counts for so many.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text_arrays import Slices, batches_of, code_points, least_of, mix64, ragged

SYNCMER, INNER = 32, 8
#: Low bits of an anchor that hold its distance from the one before, at most ``SYNCMER - INNER + 1``.
GAP_BITS = 5


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """Each text's anchors in order: a hash of the syncmer and, in the last bits, its distance from the one before. An empty text has none."""
    points, bounds = code_points(texts)
    slices = Slices(points)
    inner = mix64(slices.every(INNER)) if len(points) >= INNER else np.empty(0, np.uint64)
    window = SYNCMER - INNER + 1
    least = least_of(inner, window)
    n = len(least)
    at = np.flatnonzero((least == inner[:n]) | (least == inner[window - 1 : window - 1 + n])) if n else np.empty(0, np.int64)
    at = at[at + SYNCMER <= bounds[np.searchsorted(bounds, at, "right")]]
    padded = np.minimum(np.diff(bounds), SYNCMER - 1)  # stretches that begin in the padding, by their ends
    last = bounds[1:][padded > 0]
    starts = np.concatenate([at, np.repeat(bounds[:-1], padded), last - padded[padded > 0]])
    ends, order = np.unique(np.concatenate([at + SYNCMER, ragged(bounds[:-1], padded) + 1, last]), return_index=True)
    starts = starts[order]
    gaps = np.diff(ends, prepend=0)
    first = np.searchsorted(ends, bounds[:-1], "right")
    anchors = (slices.hashes(starts, ends) >> np.uint64(32)).astype(np.uint32) >> GAP_BITS << GAP_BITS | gaps.astype(np.uint32)
    return np.split(anchors, first[1:])


def longest_rising(values: np.ndarray) -> np.ndarray:
    """Places of the longest rising run among the values, not necessarily neighbours."""
    ends: list[int] = []  # least end of the rising runs of each length
    places: list[int] = []
    before = []
    for i, value in enumerate(values.tolist()):
        k = bisect_left(ends, value)
        before.append(places[k - 1] if k else -1)
        ends[k : k + 1], places[k : k + 1] = [value], [i]
    run = places[-1:]
    while run and before[run[-1]] >= 0:
        run.append(before[run[-1]])
    return np.array(run[::-1], np.int64)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of the two texts whose anchors match in the same order, from 0 to 1; 1 for two empty ones."""
    if len(left) == len(right) and (left == right).all():
        return 1.0

    def numbered(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each anchor with how often it came before, so that the third of one text meets the third of the other."""
        anchors = anchors >> GAP_BITS
        order = np.argsort(anchors, kind="stable")
        ranked = anchors[order]
        place = np.arange(len(ranked))
        first = np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1]), place, 0)[: len(ranked)])
        return (ranked.astype(np.uint64) << np.uint64(32)) + (place - first).astype(np.uint64), order

    (a, at), (b, to) = numbered(left), numbered(right)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    own, partners = at[i], to[j]
    order = np.argsort(own)
    own, partners = own[order], partners[order]
    if (np.diff(partners) < 0).any():
        run = longest_rising(partners)
        own, partners = own[run], partners[run]
    sizes = [(f & ((1 << GAP_BITS) - 1)).astype(np.int64) for f in (left, right)]
    return 2.0 * float(np.minimum(sizes[0][own], sizes[1][partners]).sum()) / float(sizes[0].sum() + sizes[1].sum())


def with_next_document(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` cut into ranges of ids, each followed by the first document of the next range.

    Returns ``id``, ``text``, ``_range`` and ``_after``; ``_after`` marks the added
    document. Read in the order of ``_range``, ``_after``, ``id`` and ``text``, every document comes
    right before the next one of the whole table, without a global sort.
    The last range is followed by the first document of all.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    cuts = np.unique(rows.approxQuantile("id", np.linspace(0, 1, ranges + 1)[1:-1].tolist(), 0.2 / ranges))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, 1 + np.searchsorted(cuts, ids.fillna(0).to_numpy(), "left")).astype(np.int32))

    place = range_of("id")
    firsts = sorted(rows.select("id", place.alias("range")).groupBy("range").agg(F.min("id").alias("id")).collect())  # a row for each range
    before = [firsts[i - 1]["range"] for i in range(len(firsts))]
    follows = spark.createDataFrame([(r["id"], b) for r, b in zip(firsts, before, strict=True)], f"_id {rows.schema['id'].dataType.simpleString()}, _range int")
    seams = rows.join(F.broadcast(follows), F.col("id").eqNullSafe(F.col("_id"))).select("id", "text", "_range", F.lit(True).alias("_after"))
    return rows.select("id", "text", place.alias("_range"), F.lit(False).alias("_after")).union(seams)


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints every text and the text with its second half replaced by the next document's beginning.

    Documents follow each other by ascending id, then text; the first follows
    the last, and a single one follows itself. NULL ids come first and NULL
    texts count as empty. Returns the id column, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (eight hexadecimal digits for each anchor), ``near_edited`` and
    ``near_next``: how like the document's fingerprint is to that of its edited
    text and to the next document's.
    """
    rows = with_next_document(docs, id_column, text_column)
    order = ["_range", "_after", "id", "text"]
    sorted_rows = rows.repartition(F.col("_range")).sortWithinPartitions(*order).select("_range", "_after", "id", "text")
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[list, list, pa.Array, list] = ([], [], None, [])
        for batch in batches:
            spans, after, texts = last[0] + batch.column(0).to_pylist(), last[1] + batch.column(1).to_pylist(), last[3] + batch.column(3).to_pylist()
            ids = pa.concat_arrays([last[2], batch.column(2)]) if last[1] else batch.column(2)
            for part in batches_of(texts):
                stop = min(part.stop + 1, len(texts))
                own = texts[part.start : stop]
                marks = fingerprints(own)
                out = []
                for k in range(len(own) - 1):
                    i = part.start + k
                    if after[i] or spans[i] != spans[i + 1]:
                        continue
                    half = len(own[k]) // 2
                    out.append((i, k, own[k][: len(own[k]) - half] + own[k + 1][:half]))
                edited = fingerprints([o[2] for o in out]) if out else []
                columns = [
                    [len(own[k]) for _, k, _ in out],
                    [hashlib.sha256(t.encode(errors="surrogatepass")).hexdigest() for _, _, t in out],
                    [marks[k].astype(">u4").tobytes().hex() for _, k, _ in out],
                    [e.astype(">u4").tobytes().hex() for e in edited],
                    [likeness(marks[k], e) for (_, k, _), e in zip(out, edited, strict=True)],
                    [likeness(marks[k], marks[k + 1]) for _, k, _ in out],
                ]
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array([i for i, _, _ in out], pa.int64())), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names)
            last = (spans[-1:], after[-1:], ids[-1:], texts[-1:])

    kind = docs.schema[id_column].dataType.simpleString()
    found = sorted_rows.mapInArrow(compare, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return found.withColumnRenamed("id", id_column)

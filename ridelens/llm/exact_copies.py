"""Finding exact copies with an exchange of compressed fingerprints.

Every task keeps its documents and sends their sorted fingerprints, coded in a
few bytes each, to the tasks that own the fingerprints' ranges. The owners see
which fingerprints more than one document has and answer with a bitmap. Only
the texts behind a set bit are compared byte by byte. The list of these suspects is stored first, so
where it is small enough to broadcast, the texts of all other documents never leave the scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.storage import snapshot

FINGERPRINT_BITS = 48
#: Documents in one message block of a task; a task with more sends several.
BLOCK_ROWS = 500_000
#: Fingerprints that one owner compares, about.
OWNED = 5_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending integers as the gaps between them, in a Golomb code whose parameter is a power of two.

    A gap is a quotient in unary and a remainder in fixed width. All quotients
    come first and all remainders after, so both are read with array operations.
    """
    gaps = np.diff(values, prepend=0)
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    quotients = gaps >> width
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    head = np.array([len(gaps), width, len(unary)], "<u4")
    return head.tobytes() + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    count, width, length = np.frombuffer(code, "<u4", 3).tolist()
    split = 12 + -(-length // 8)
    unary = np.unpackbits(np.frombuffer(code[12:split], np.uint8), count=length)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(code[split:], np.uint8), count=count * width).reshape(count, width)
    return np.cumsum((quotients << width) + rest @ (1 << np.arange(width, dtype=np.int64)))


def _send(docs: DataFrame, owners: int) -> DataFrame:
    """For each task and owner: the sorted fingerprints in code, and the ids and digests of the documents in that order."""
    key = docs.schema[0].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Array] = []
        digests: list[bytes] = []
        sent = 0

        def block() -> pa.RecordBatch:
            nonlocal sent
            name = np.frombuffer(b"".join(d[:8] for d in digests), ">u8") >> (64 - FINGERPRINT_BITS)
            name = name.astype(np.int64)
            order = np.argsort(name, kind="stable")
            name, own = name[order], pa.concat_arrays(ids).take(pa.array(order))
            owner = name // (-(-(1 << FINGERPRINT_BITS) // owners))
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            bounds = np.append(cuts, len(name)).astype(np.int32)
            texts = b"".join([digests[i] for i in order.tolist()])
            rows = [golomb_encode(np.unique(name[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            parts = [texts[32 * a : 32 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            sender = (TaskContext.get().partitionId() << 20) + sent
            sent += 1
            ids.clear()
            digests.clear()
            columns = [pa.array(np.full(len(rows), sender)), pa.array(owner[cuts]), pa.array(rows, pa.binary()), pa.ListArray.from_arrays(pa.array(bounds), own), pa.array(parts, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["sender", "owner", "code", "ids", "digests"])

        for batch in batches:
            ids.append(batch.column(0))
            digests += [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in batch.column(1)]  # bytes.lower changes A-Z alone
            if len(digests) >= BLOCK_ROWS:
                yield block()
        if digests:
            yield block()

    return docs.mapInArrow(blocks, f"sender long, owner long, code binary, ids array<{key}>, digests binary")


def _answer(messages: DataFrame) -> DataFrame:
    """For each message a bitmap over its fingerprints: whether another message has the fingerprint too."""

    def compare(rows: pa.Table) -> pa.Table:
        sent = [golomb_decode(c) for c in rows["code"].to_pylist()]
        _, at, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        marks = np.split(count[at] > 1, np.cumsum([len(s) for s in sent])[:-1])
        return rows.drop_columns(["code"]).append_column("marks", pa.array([np.packbits(m).tobytes() for m in marks], pa.binary()))

    return messages.groupBy("owner").applyInArrow(compare, "sender long, owner long, marks binary")


def _receive(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per document: its id, its text's digest, and whether the text may have a copy."""
    key = blocks.schema["ids"].dataType.elementType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, ids, digests, marks in zip(*(batch.column(i) for i in range(4)), strict=True):
                data, n = digests.as_py(), len(ids)
                name = (np.frombuffer(data, ">u8")[::4] >> (64 - FINGERPRINT_BITS)).astype(np.int64)
                distinct, at, count = np.unique(name, return_inverse=True, return_counts=True)
                elsewhere = np.unpackbits(np.frombuffer(marks.as_py(), np.uint8), count=len(distinct)).astype(bool)
                digest = pa.array([data[32 * i : 32 * i + 32].hex() for i in range(n)])
                yield pa.RecordBatch.from_arrays([ids.values, digest, pa.array((elsewhere | (count > 1))[at])], ["id", "text_sha256", "suspect"])

    both = blocks.join(answers, ["sender", "owner"]).select("code", "ids", "digests", "marks")
    return both.mapInArrow(mark, f"id {key}, text_sha256 string, suspect boolean")


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owners: int | None = None) -> DataFrame:
    """Groups documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: the id column, ``keep_id`` (the largest id
    of the group, which stays), ``group_size``, ``kept`` and ``text_sha256`` (of
    the text with A-Z in lower case). NULL texts count as empty. Rows that repeat both id and
    text are counted singly and share ``kept``. A NULL id stays only if its
    group has no other. ``owners`` is the number of fingerprint ranges, by
    default the session's number of shuffle partitions, or more if those would hold over ``OWNED`` fingerprints each.
    """
    spark = docs.sparkSession
    owners = owners or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // OWNED))
    text = F.coalesce(F.col(text_column), F.lit(""))
    blocks = snapshot(_send(docs.select(F.col(id_column).alias("id"), text.cast("binary")), owners), "fingerprints")
    rows = snapshot(_receive(blocks, _answer(blocks.select("sender", "owner", "code"))), "marked-documents")

    suspects = snapshot(rows.where("suspect").select(F.col("id").alias("_id")).distinct(), "suspects")  # so that Spark knows its size
    texts = docs.select(F.col(id_column).alias("id"), F.translate(text, UPPER, LOWER).alias("text"))
    texts = texts.join(suspects, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    groups = texts.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each text, that of the largest id; all columns are kept.

    Of rows that repeat id and text, one stays.
    """
    found = snapshot(find_exact_copies(docs, id_column, text_column), "exact-copies")
    kept = found.where("kept").select(F.col(id_column).alias("_id"), F.col("text_sha256").alias("_digest"))
    same_id = F.col(id_column).eqNullSafe(F.col("_id"))
    if found.groupBy(id_column).count().where("count > 1").isEmpty():
        return docs.join(kept, same_id, "left_semi")
    digest = F.sha2(F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER), 256)
    rows = docs.withColumn("_own", digest).join(kept, same_id & (F.col("_own") == F.col("_digest")), "left_semi")
    return rows.dropDuplicates([id_column, "_own"]).drop("_own")

"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then packed by the
sum-of-squares rule. A task packs its pieces from the longest to the shortest:
of the open sequences that still have room, it fills one whose gap makes the
sum of the squared counts of open sequences per gap smallest, which keeps a
variety of gaps open for what is to come. It opens a new sequence only when no
open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.byte_bpe import batches_of, load_bpe
from ridelens.sources.storage import snapshot

SEQUENCE_TOKENS = 1024
#: Pieces packed together by one task. More pieces leave less room unused
#: (about 0.3 % at 2,500 pieces, 0.2 % at this number) and take memory in proportion.
PIECES_PER_GROUP = 20_000


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = SEQUENCE_TOKENS,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenises every document, ends it with ``end_id`` and cuts it if it is longer than ``max_tokens``.

    Returns one row per piece: the id column, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length``, ``ids_crc32`` and, if
    ``keep_ids``, ``token_ids`` (little-endian unsigned 32-bit). Of a cut
    document the first piece is the short one. A NULL or empty text is the end
    id alone.
    """
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    key = rows.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {key}, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer_path)
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_of(texts):
                ids, counts = bpe.encode_batch(texts[part])
                data, at = ids.astype("<u4").tobytes(), 0
                out: list[tuple] = []
                for i, n in enumerate(counts.tolist()):
                    own, at, n = data[at : at + 4 * n] + last, at + 4 * n, n + 1
                    begin, size = 0, (n - 1) % max_tokens + 1
                    for piece in range(-(-n // max_tokens)):
                        ids_of = own[4 * begin : 4 * (begin + size)]
                        out.append((i, piece, begin, size, zlib.crc32(ids_of), ids_of))
                        begin, size = begin + size, max_tokens
                columns = list(zip(*out, strict=True))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * keep_ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part].take(pa.array(columns[0])), *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=False))],
                    [id_column, "piece", "start", "length", "ids_crc32", *["token_ids"] * keep_ids],
                )

    return rows.mapInArrow(cut, schema)


def place_by_sum_of_squares(lengths: np.ndarray, max_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` go from long to short.

    Only sequences that the lengths need are opened, and within a gap the one
    opened last is filled first.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(max_tokens + 1)]
    count = np.zeros(max_tokens + 1, np.int64)
    opened = 0
    for i, n in enumerate(lengths.tolist()):
        gaps = count[n:max_tokens]
        growth = np.where(gaps > 0, count[: max_tokens - n] - gaps, len(lengths))
        gap = n + int(growth.argmin()) if gaps.any() else max_tokens
        if gap == max_tokens:
            sequence[i], opened = opened, opened + 1
        else:
            count[gap] -= 1
            sequence[i] = open_by_gap[gap].pop()
            offset[i] = max_tokens - gap
        if left := gap - n:
            count[left] += 1
            open_by_gap[left].append(int(sequence[i]))
    return sequence, offset


def pack_pieces(pieces: DataFrame, order: list[str], max_tokens: int = SEQUENCE_TOKENS, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds each piece, and from which place.

    ``order`` names columns that identify a piece. They deal the pieces into
    groups of about ``per_group``, each packed by one task, and settle ties, so
    a repeated task gives the same sequences. A sequence is filled from 0
    without gaps. An empty table gives no rows. Pass stored pieces: they are
    counted first.
    """
    groups = max(1, round(pieces.count() / per_group))
    dealt = pieces.drop("sequence_id", "offset").withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema if f.name != "_group")

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), *((c, "ascending") for c in order)])
        sequence, offset = place_by_sum_of_squares(rows["length"].to_numpy(), max_tokens)
        sequence += rows["_group"][0].as_py() << 32
        return rows.drop_columns("_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(pack, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Cuts, stores and packs all documents; see ``cut_into_pieces`` and ``pack_pieces``."""
    pieces = snapshot(cut_into_pieces(docs, tokenizer_path, end_id, max_tokens=max_tokens, keep_ids=keep_ids), "pieces")
    return pack_pieces(pieces, ["doc_id", "piece"], max_tokens)

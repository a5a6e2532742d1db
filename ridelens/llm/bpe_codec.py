"""Encoding whole documents into token ids and back.

``encode_documents`` and ``decode_documents`` run ``ByteBpe`` inside Spark
tasks, one Arrow batch at a time; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ridelens.llm.byte_bpe import batches_of, load_bpe

#: Code points encoded at a time. Encoding and decoding run side by side in a task, so both keep small.
ENCODE_CHARS = 1_000_000


def _with(df: DataFrame, name: str, kind) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind, False)])


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document: the id column and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, four bytes per
    token, the layout of token files. A NULL text counts as empty and has no
    tokens. Every input row gives one row; repeated rows stay repeated.
    """
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    keys = rows.select(id_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_of(texts, ENCODE_CHARS):
                ids, counts = bpe.encode_batch(texts[part])
                ends = np.cumsum(counts) * 4
                data = ids.astype("<u4").tobytes()
                out = [data[e - 4 * n : e] for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(out, pa.binary())], [id_column, "token_ids"])

    return rows.mapInArrow(encode, _with(keys, "token_ids", BinaryType()))


def decode_documents(encoded: DataFrame, tokenizer_path: str, ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with a column ``decoded_text``: the text its ids stand for, special tokens written out.

    Bytes that are not UTF-8 (ids cut in the middle of a character) become
    U+FFFD. NULL ids give an empty text. A column named ``decoded_text`` is
    replaced.
    """
    rows = encoded.drop("decoded_text")
    at = rows.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer_path)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(ids or b"", "<u4")).decode(errors="replace") for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded_text"])

    return rows.mapInArrow(decode, _with(rows, "decoded_text", StringType()))

"""The corpus jobs on stored tables: their columns, and token ids against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelens.llm import queries


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_packed_pieces_hold_the_tokenizers_ids(spark, tables):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    wanted = {}
    for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            wanted[r.doc_id, piece] = a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())
    rows = queries.packed_sequences(spark, tables).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == wanted
    places: dict = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for filled in places.values():
        ends = np.cumsum([n for _, n in sorted(filled)])
        assert [o for o, _ in sorted(filled)] == [0, *ends[:-1]] and ends[-1] <= 1024


COLUMNS = {
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
    "archived_pages": ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    "document_fingerprints": ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    "exact_copies": ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    "repeated_passages": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "bpe_round_trip": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "document_secrets": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_each_input_row(spark, tables, name):
    table = "pages" if name == "archived_pages" else "documents"
    found = getattr(queries, name)(spark, tables)
    assert found.columns[: len(COLUMNS[name])] == COLUMNS[name]
    key = found.columns[0]
    ids = spark.read.parquet(os.path.join(tables, f"{table}.parquet")).select(key)
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in ids.collect())

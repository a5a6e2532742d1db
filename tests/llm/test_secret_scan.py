"""Secrets by pattern and by randomness. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import string

import numpy as np

from llm.conftest import prose
from ridelens.llm.secret_scan import ALPHABETS, BASE64, CELLS, KINDS, SIZES, discoveries, distances, find_secrets


def made_up_key(alphabet: str, length: int, seed: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(alphabet) for _ in range(length))


def found_in(docs) -> dict:
    return {r.doc_id: [(s.start, KINDS[s.kind], s.end) for s in r.secrets] for r in find_secrets(docs).collect()}


def test_patterns(spark):
    hex_key = "0123456789abcdef" * 2
    texts = [
        "PassWord : 'abcdefgh'", "password=short", "secret: token: abcdefghij", f'api_key="{hex_key}"', "AKIA" + "B" * 12, "AKIA" + "B" * 11, hex_key[1:], "\U0001f600é token=12345678", None, "",
    ]
    found = found_in(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found == {
        0: [(0, "assign", 20)], 1: [], 2: [], 3: [(0, "assign", 41), (9, "hex", 41)], 4: [(0, "access", 16)], 5: [], 6: [], 7: [(3, "assign", 17)], 8: [], 9: [],
    }


def test_random_strings_stand_out_from_ordinary_ones(spark):
    alphabets = ["0123456789ABCDEF", string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/"]
    keys = [made_up_key(alphabets[i % 3], 48, i) for i in range(60)]
    plain = ["verylongwordswithoutanyspacesatall", "path/to/some/ordinary/folder/with/files", "TheNameOfAClassInSomeLongProgram", "1234567890" * 4, "a" * 40, "AbstractSingleton2ProxyFactoryBean"]
    rows = [(i, f"{prose(900, i)} {k} {plain[i % 6]} {prose(600, i + 99)}") for i, k in enumerate(keys)]
    found = found_in(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = [(i, text[s:e]) for i, text in rows for s, kind, e in found[i] if kind == "random"]
    caught = sum((i, k) in spans for i, k in enumerate(keys))
    assert caught >= 56
    assert len(spans) - caught <= 1


def test_distances_of_random_values_hardly_depend_on_length_or_encoding():
    random_values = np.random.default_rng(4)
    for size in SIZES.tolist():
        for length in (20, 40, 90):
            found = distances(random_values.integers(0, size, (4000, length)), size)
            assert 0.85 < np.mean(found < 6) < 0.95
    words = ALPHABETS[BASE64][np.frombuffer(b"thequickbrownfoxjumpsoverthelazydog", np.uint8)].astype(np.int64)
    assert distances(words[None], 64)[0] > 16


def test_short_strings_need_more_evidence():
    ordinary, tested = np.zeros((2, CELLS), np.int64), np.zeros((2, CELLS), np.int64)
    ordinary[0, :20] = 100  # ordinary strings of the first length often look random
    ordinary[:, -1] = 10_000
    tested[:, 3] = 50
    tested[:, -1] = 100
    assert {c // CELLS for c in discoveries(tested, ordinary)} == {1}
    assert not len(discoveries(np.zeros_like(tested), ordinary))


def test_odd_and_no_rows(odd_docs, no_docs):
    assert find_secrets(odd_docs).count() == odd_docs.count()
    assert find_secrets(no_docs).count() == 0

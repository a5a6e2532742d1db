"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id long, key string, group long"


def prose(words: int, seed: int) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "ten", "sur", "é"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    shared = prose(120, 1)
    texts = [
        None, "", " ", "a", "Ab", "aB", "é", "É", "x" * 900, prose(30, 2), prose(30, 2).upper(), prose(300, 3), prose(300, 3) + " end", prose(300, 3) + ".",
        prose(40, 4) + shared + prose(50, 5), shared + prose(9, 6), prose(20_000, 7), "\U0001f600 ok\n\n\tok", "<|endoftext|> it's\r\n", "日本語のテキスト",
    ]
    rows = [(i, t, "en", 5, "k", None) for i, t in enumerate(texts)]
    return [*rows, rows[11], (None, prose(30, 8), None, None, None, None), (-3, "b", "fr", 1, "", 2), (-3, "c", "fr", 1, "", 2)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs, ties, a repeated row, a repeated id and columns named like those that operators add."""
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ridelens.llm.spelling import group_spellings


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts: list[str | None], letters: int, ratio: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= 2}
    near = {w: [v for v in counts if v != w and is_near(v, w)] for w in counts}
    form = {}
    for w, words in near.items():
        best = min(words, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), counts.get(form.get(w), 0)) for w, n in counts.items())


def rows_of(df) -> list[tuple]:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def test_against_all_pairs(spark):
    # Words over three letters, made up for the test, so that neighbours, double letters and ties abound.
    pick = random.Random(5)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(2, 6))) for _ in range(60)]
    texts = [" ".join(pick.choices(words, weights=[3**-(i % 7) for i in range(60)], k=400)) for _ in range(5)]
    texts += ["Receive-RECEIVE receive " * 40, "recieve recieve recive recive receives", None, "", "x" * 5000, "x" * 5000]
    docs = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string")
    for letters, ratio in ((3, 2), (4, 10)):
        assert rows_of(group_spellings(docs, min_letters=letters, form_ratio=ratio)) == brute_force(texts, letters, ratio)


def test_forms_are_followed_to_the_last(spark):
    texts = ["abcdefgh " * 2, "abcdefgx " * 20, "abcdefyx " * 200, "abcdezyx " * 2000]
    found = {r.word: (r.form, r.root) for r in group_spellings(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found == {
        "abcdefgh": ("abcdefgx", "abcdezyx"), "abcdefgx": ("abcdefyx", "abcdezyx"), "abcdefyx": ("abcdezyx", "abcdezyx"), "abcdezyx": (None, "abcdezyx"),
    }


def test_odd_and_no_rows(odd_docs, no_docs):
    assert rows_of(group_spellings(odd_docs)) == brute_force([r.text for r in odd_docs.collect()], 7, 10)
    assert group_spellings(no_docs).count() == 0

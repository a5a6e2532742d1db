"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

from llm.conftest import prose
from ridelens.llm.components import connected_groups
from ridelens.llm.exact_copies import drop_exact_copies, find_exact_copies, golomb_decode, golomb_encode
from ridelens.llm.near_copies import _likeness, _numbered, bag_signatures, drop_near_copies, find_near_copies, shingles
from ridelens.llm.repeated_passages import cut_repeated_passages, repeated_word_passages


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_golomb_code_round_trip():
    random = np.random.default_rng(1)
    for n, top in ((0, 9), (1, 2**48), (5, 6), (3000, 4000), (3000, 2**47)):
        values = np.unique(random.integers(0, top, n))
        assert (golomb_decode(golomb_encode(values)) == values).all()


def test_exact_copies(spark, odd_docs, no_docs):
    rows = [(r.doc_id, (r.text or "").encode().lower()) for r in odd_docs.collect()]
    groups: dict[bytes, list] = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    wanted = [(i, keep[t], len(groups[t]), i == keep[t], hashlib.sha256(t).hexdigest()) for i, t in rows]
    assert ordered(find_exact_copies(odd_docs).collect()) == ordered(wanted)
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert ordered((r.text or "").encode().lower() for r in kept.collect()) == ordered(groups)
    assert find_exact_copies(no_docs).count() == drop_exact_copies(no_docs).count() == 0


def test_signatures_agree_as_often_as_the_weighted_similarity():
    random, errors = np.random.default_rng(2), []
    for _ in range(200):
        elements = random.integers(0, 2**63, 40, dtype=np.uint64)
        left, right = random.integers(0, 9, (2, 40))
        a, b = (np.sort(np.repeat(elements, n)) for n in (left, right))
        similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        assert abs(_likeness(_numbered(a), _numbered(b)) - similarity) < 1e-9
        one, two = bag_signatures([a, b])
        errors.append((one == two).mean() - similarity)
    assert abs(np.mean(errors)) < 0.012


def near_groups(texts: list[str]) -> list[int]:
    """Smallest place in each text's group, by comparing all pairs."""
    bags = [_numbered(b) for b in shingles(texts)]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if _likeness(bags[i], bags[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_copies(spark, odd_docs, no_docs):
    base = prose(200, 9).split()
    # A family of near copies, a chain that drifts away, and texts that share half of it.
    texts = [" ".join(base[:i] + ["odd"] + base[i:]) for i in range(0, 200, 10)]
    texts += [" ".join(base[i:] + prose(i, 10).split()) for i in range(0, 120, 12)]
    texts += [" ".join(base[:100]) + " " + prose(100, 20 + i) for i in range(15)] + ["", None, "Hi, you", "hi you!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.group_id, r.group_size) for r in find_near_copies(docs).collect()}
    wanted = near_groups([t or "" for t in texts])
    sizes = Counter(wanted)
    assert found == {i: (g, sizes[g]) for i, g in enumerate(wanted)}
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == sorted(sizes)
    assert find_near_copies(odd_docs).count() == odd_docs.count()
    assert drop_near_copies(odd_docs).columns == odd_docs.columns
    assert find_near_copies(no_docs).count() == drop_near_copies(no_docs).count() == 0


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    rows = connected_groups(spark.createDataFrame([*chain, *star, (7, 7), (2, 1)], "a long, b long")).collect()
    groups: dict[int, set[int]] = {}
    for r in rows:
        groups.setdefault(r.group, set()).add(r.key)
    assert sorted(map(min, groups.values())) == [0, 100]
    assert sorted(map(len, groups.values())) == [30, 41]


def test_repeated_passages(spark, odd_docs, no_docs):
    length = 400
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    count = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    wanted = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if count[text[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else None
        wanted.append((i, kept, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    found = [(r.doc_id, r.kept_text and bytes(r.kept_text) if r.n_removed == 0 else bytes(r.kept_text), r.n_removed, r.n_spans) for r in cut_repeated_passages(odd_docs).collect()]
    assert ordered(found) == ordered(wanted)
    assert any(w[2] for w in wanted)
    for r in cut_repeated_passages(odd_docs, whole_characters=True).where("kept_text IS NOT NULL").collect():
        bytes(r.kept_text).decode()
    assert cut_repeated_passages(no_docs).count() == 0


def test_repeated_passages_of_over_50_words(spark):
    import corpus_pipeline

    # Invented texts: 51 words of two or three letters are far shorter than 400 bytes.
    short = " ".join(f"{a}{b}é"[: 2 + (a == "c")] for a in "abcdefghi" for b in "klmnop")
    shared, fewer = " ".join(short.split()[:51]), " ".join(short[::-1].split()[:50])
    long_words = " ".join(w * 12 for w in prose(200, 40).split())[:450]
    texts = [f"{prose(30, 41)} ({shared}). {prose(30, 42)}", f"{shared}\n{prose(20, 43)}", f"{prose(9, 44)}: {fewer}", f"{fewer}; {prose(9, 45)}", f"Éa {long_words}", f"Ob {long_words}", "", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long").repartition(3)
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_shared_passages(spark, docs, "").collect()}
    wanted = [t and t.replace(shared, "") for t in texts]
    wanted[4:6] = ["Éa", "Ob"]
    assert len(shared.encode()) < 200 and len(long_words.split()) < 51
    assert found == {i: (t, len(t or "")) for i, t in enumerate(wanted)}


def test_clean_text_lacks_repeated_passages_of_bytes_and_of_words(spark, odd_docs):
    length, words = 400, 51
    # Invented texts: a short passage in other surroundings, an edited copy, and words that repeat themselves.
    short = " ".join(f"{a}{b}é"[: 2 + (a == "c")] for a in "abcdefghi" for b in "klmnop")
    more = [f"{prose(30, 51)} ({short}). {prose(30, 52)}", f"{short}\n{prose(20, 53)}", prose(300, 3).replace("ka", "KA", 1), "é b " * 40 + "end", "ab\n" * 52, "a " * 60, prose(90, 54) + "; " + prose(60, 54)]
    texts = [r.text for r in odd_docs.where("length(text) < 9000 OR text IS NULL").collect()] + more
    rows, places = [(t or "") for t in texts], []
    for i, text in enumerate(rows):
        size = np.append(0, np.cumsum([len(c.encode()) for c in text])).astype(int)
        spans = [m.span() for m in re.finditer(r"[^\W_]+", text)]
        places += [(i, size[a], size[b], text[a:b].encode()) for (a, _), (_, b) in zip(spans, spans[words - 1 :], strict=False)]
        data = text.encode()
        places += [(i, k, k + length, data[k : k + length]) for k in range(len(data) - length + 1)]
    count = Counter((p[3], p[2] - p[1] == length) for p in places)
    gone = [np.zeros(len(t.encode()), bool) for t in rows]
    for i, a, b, passage in places:
        if count[passage, b - a == length] > 1:
            gone[i][a:b] = True
    wanted = {}
    for i, text in enumerate(rows):
        size = np.append(0, np.cumsum([len(c.encode()) for c in text])).astype(int)
        wanted[i] = "".join(c for c, a, b in zip(text, size, size[1:], strict=False) if not gone[i][a:b].all())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in cut_repeated_passages(docs, clean_words=words).collect()}
    assert {i: (r.text or "") if r.clean_text is None else bytes(r.clean_text).decode() for i, r in found.items()} == wanted
    plain = {r.doc_id: (r.kept_text, r.n_removed, r.n_spans) for r in cut_repeated_passages(docs).collect()}
    assert {i: (r.kept_text, r.n_removed, r.n_spans) for i, r in found.items()} == plain
    assert any(plain[i][1] == 0 and wanted[i] != rows[i] for i in plain)


def test_repeated_word_passages_equal_brute_force(spark, odd_docs):
    words = 7
    rows = [(i, (r.text or "").encode()) for i, r in enumerate(odd_docs.collect())]
    rows.append((99, ("é b " * 30 + "ab\n" * 9).encode()))
    places = []
    for i, text in rows:
        spans = [(m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text.decode())]
        size = [len(text.decode()[:k].encode()) for k in range(len(text.decode()) + 1)] if len(text) < 9000 else None
        places += [(i, size[a], size[b], text[size[a] : size[b]]) for (a, _), (_, b) in zip(spans, spans[words - 1 :], strict=False)] if size else []
    count = Counter(p[3] for p in places)
    docs = spark.createDataFrame([(i, bytearray(t)) for i, t in rows if len(t) < 9000], "key long, text binary").repartition(3)
    found = ordered(repeated_word_passages(docs, words).collect())
    assert found == ordered(p[:3] for p in places if count[p[3]] > 1) and found

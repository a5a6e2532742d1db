"""Tokens, packing, fingerprints, archives, licences and the classifiers."""

from __future__ import annotations

import os
import tempfile
import textwrap
import zlib

import numpy as np
import pytest
from llm.conftest import odd_rows, prose
from tokenizers import Tokenizer

from ridelens.llm.bpe_codec import decode_documents, encode_documents
from ridelens.llm.language import fit_language, identify_language
from ridelens.llm.licences import find_licences, fit_licences
from ridelens.llm.packing import pack_documents
from ridelens.llm.quality import fit_quality, score_quality
from ridelens.llm.queries import END_OF_TEXT, tokenizer_path
from ridelens.llm.syncmers import GAP_BITS, INNER, SYNCMER, compare_with_edits, fingerprints, likeness, longest_rising
from ridelens.llm.text_arrays import Slices, code_points, mix64
from ridelens.llm.warc import MAGIC, archive_pages


def test_tokens_equal_the_library(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = encode_documents(odd_docs, tokenizer_path())
    found = sorted((str(r.doc_id), np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded_text) for r in decode_documents(encoded, tokenizer_path()).collect())
    wanted = []
    for i, text, *_ in odd_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted.append((str(i), ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert found == sorted(wanted)
    assert encode_documents(no_docs, tokenizer_path()).count() == 0


def test_long_words_made_to_look_alike(spark):
    # A word of 1,024 letters and its mirror, made so that sums of their letters' values times powers are equal.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = spark.createDataFrame([(0, texts[0]), (1, texts[1])], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encode_documents(docs, tokenizer_path()).collect()}
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_packing_is_whole_and_tight(odd_docs, no_docs):
    rows = pack_documents(odd_docs, tokenizer_path(), END_OF_TEXT, keep_ids=True).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        assert len(r.token_ids) == 4 * r.length and zlib.crc32(r.token_ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= sum(r.length for r in rows) // 1024 + 2
    assert {str(r.doc_id) for r in rows} == {str(r[0]) for r in odd_rows()}
    assert pack_documents(no_docs, tokenizer_path(), END_OF_TEXT).count() == 0


def test_fingerprints(odd_docs, no_docs):
    a, b = prose(200, 1), prose(200, 2)
    whole, half, other, moved = fingerprints([a, a[: len(a) // 2] + b[: len(a) // 2], b, "some words before " + a])
    assert likeness(whole, whole) == 1 and likeness(whole, other) == 0
    assert 0.4 < likeness(whole, half) < 0.6
    assert likeness(whole, moved) > 0.95
    assert likeness(*fingerprints(["", ""])) == 1 and likeness(*fingerprints(["", "x"])) == 0
    rows = compare_with_edits(odd_docs).collect()
    assert len(rows) == len(odd_rows()) and all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))
    assert compare_with_edits(no_docs).count() == 0


def test_fingerprints_of_short_texts(spark):
    a, b = prose(200, 1), prose(200, 2).upper()
    for n in (2, 3, 8, 31, 32, 62, 63, 109, 110, 150, 219, 220, 300):
        half = n // 2
        whole, edited, cut, other = fingerprints([a[:n], a[: n - half] + b[:half], a[: n - half], b[:n]])
        assert 0.3 < likeness(whole, edited) < 0.75, n
        assert likeness(whole, cut) > 0.4, n
        assert likeness(whole, other) < 0.1, n
    docs = spark.createDataFrame([(1, a[:40]), (2, b[:40])], "doc_id long, text string")
    assert [r.near_edited for r in compare_with_edits(docs).collect()] == [0.5, 0.5]


def test_anchors_are_the_closed_syncmers():
    texts = ["", "é", prose(3, 1), "", "a" * 100, prose(60, 2), prose(400, 3) * 2]
    for text, found in zip(texts, fingerprints(texts), strict=True):
        order = mix64(Slices(code_points([text])[0]).every(INNER)).tolist()
        wanted = set(range(1, min(len(text), SYNCMER - 1) + 1)) | ({len(text)} if text else set())
        for i in range(len(text) - SYNCMER + 1):
            inner = order[i : i + SYNCMER - INNER + 1]
            if min(inner) in (inner[0], inner[-1]):
                wanted.add(i + SYNCMER)
        assert np.cumsum(found & ((1 << GAP_BITS) - 1)).tolist() == sorted(wanted)
        assert (found == fingerprints([text])[0]).all()


def test_passages_that_change_places():
    assert longest_rising(np.array([5, 1, 2, 9, 3])).tolist() == [1, 2, 4]
    a, b = prose(100, 1), prose(200, 2)
    assert 0.6 < likeness(*fingerprints([a + b, b + a])) < 0.7


def test_archives_with_separators_inside_pages(spark):
    fake = MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:9>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    html = [None, "", "é", fake, fake * 3, MAGIC, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100, prose(3000, 3) + fake + prose(3000, 4)] * 2
    rows = [(i, None if i == 3 else f"http://a/{i}\r\nb", h, "c") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").repartition(3)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # splits that begin inside pages
    try:
        found = {r.record_id: (r.record_type, bytes(r.payload).decode(), r.refers_to) for r in archive_pages(pages, "2025-01-01T00:00:00Z").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    first: dict[str, int] = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    for i, h in enumerate(html):
        again = len((h or "").encode()) >= 100 and first[h] != i
        assert found[f"<urn:page:{i}>"] == (("revisit", "", f"<urn:page:{first[h]}>") if again else ("response", h or "", None))
    assert len(found) == len(html)
    assert archive_pages(pages.limit(0), "2025-01-01T00:00:00Z").count() == 0


def test_licences(spark, odd_docs, no_docs):
    notices = {1: "Released under the MIT License.", 2: "This work is licensed under a Creative Commons Attribution 4.0 International License.", 3: "licensed under the apache license, version 2.0"}
    others = {4: "A driver needs a license.", 5: prose(50, 5), 6: None, 7: "The public library is free."}
    docs = spark.createDataFrame([(i, f"{prose(20, i)}\n{t}\n" if t else t) for i, t in (notices | others).items()], "doc_id long, text string")
    model = fit_licences(docs)
    assert {r.doc_id: r.family for r in find_licences(docs, model).collect()} == {1: "mit", 2: "cc-by", 3: "apache-2.0"}
    assert find_licences(odd_docs, model).count() == 0
    assert find_licences(no_docs, fit_licences(no_docs)).count() == 0


def test_licences_are_fitted_on_every_line(spark):
    lines = [f"Boat {i} went under the bridge." for i in range(40)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert "under the" in fit_licences(docs.limit(0)).vectors.vocabulary
    assert "under the" not in fit_licences(docs).vectors.vocabulary  # too common here to tell anything


def test_licences_of_similar_wording(spark):
    stated = {
        "Licensed under the GNU Affero General Public License, version 3.": "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3.": "agpl",
        "Licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "Licensed under CC BY 4.0.": "cc-by",
        "This text is licensed under CC BY-ND 4.0.": "cc-by-nd",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
        "Released under the MIT License.": "mit",
        "Licensed under the ISC License.": "isc",
        "Released under the Eclipse Public License 2.0.": "epl",
        "Released under the Mozilla Public License 2.0.": "mpl-2.0",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Released under the BSD 3-Clause License.": "bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is dedicated to the public domain.": "public-domain",
        "Released under the Artistic License 2.0.": "unknown",
        "This data is made available under the Open Database License.": "unknown",
        "Not licensed under the MIT License.": None,
        "Drivers without a license are not allowed.": None,
    }
    docs = spark.createDataFrame([(i, f"{prose(20, i)}\n{t}") for i, t in enumerate(stated)], "doc_id long, text string")
    found = {r.doc_id: r.family for r in find_licences(docs, fit_licences(docs)).collect()}
    assert {t: found.get(i) for i, t in enumerate(stated)} == stated


def test_all_rights_reserved(spark):
    notices = {1: "All rights reserved.", 2: "Copyright (c) 2020 Some Press. All rights reserved.", 3: "ALL RIGHTS RESERVED"}
    others = {4: "All rights of way are marked.", 5: "Seats can be reserved."}
    texts = (notices | others) | {i: "All rights reserved." for i in range(10, 60)}
    docs = spark.createDataFrame([(i, f"{prose(20, i)}\n{t}") for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.family for r in find_licences(docs, fit_licences(docs)).collect()}
    assert found == dict.fromkeys(texts.keys() - others.keys(), "all-rights-reserved")


def test_wrapped_licences(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License."
    texts, wanted = [], set()
    for width in (30, 50, 72):
        for mark in ("", " * ", "# "):
            for family, notice in (("mit", mit), ("bsd", bsd), ("gpl", gpl)):
                wanted.add((len(texts), 2, family))
                texts.append(f"{prose(9, width)}\n\n" + "\n".join(mark + x for x in textwrap.wrap(notice, width)) + f"\n{prose(9, 1)}")
    wanted |= {(len(texts), 0, "mit"), (len(texts), 1, "apache-2.0"), (len(texts), 2, "bsd")}
    texts.append("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\n" + "\n".join(textwrap.wrap(bsd, 60)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_licences(docs, fit_licences(docs.limit(0))).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == sorted(wanted)


@pytest.fixture(scope="module")
def tables(spark) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_on_held_out_texts(spark, tables, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs.where("doc_id % 3 != 0"), labels)
    rows = score_quality(docs.where("doc_id % 3 = 0"), model).join(labels, "doc_id").select("quality", "quality_score").collect()
    assert np.mean([(r.quality_score >= 0.3) == (r.quality == 1) for r in rows]) > 0.95
    assert all(0 <= r.quality_score <= 1 for r in score_quality(odd_docs, model).collect())
    assert score_quality(odd_docs, fit_quality(no_docs, labels)).first().quality_score == pytest.approx(0.5)


def test_language_on_held_out_texts(spark, tables, odd_docs, no_docs):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_language(docs.where("doc_id % 3 != 0"))
    rows = identify_language(docs.where("doc_id % 3 = 0"), model).select("lang", "language.code").collect()
    assert np.mean([r.lang == r.code for r in rows]) > 0.97
    codes = {r.text: r.language.code for r in identify_language(odd_docs, model).collect()}
    assert codes[None] == codes[""] == codes[" "] == "und" != codes["Ab"]
    assert identify_language(odd_docs, fit_language(no_docs)).first().language.code == "und"


def test_pipeline_keeps_the_columns_of_documents(spark, tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.limit(60).unionAll(docs.limit(5)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    now = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder)
        assert now.columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0

"""Finding licence statements with a trained paragraph classifier.

A multinomial logistic regression on the word pairs of a paragraph names the
licence family, or none. It is fitted on reference notices and on all lines
of the corpus itself, which show what is no notice. Lines count by the word pairs
that they share with notices, so that the driver gets a table of counts whose size the notices bound.
A named paragraph counts only if it is also close to one of the family's notices and
has the same distinguishing words, such as "Affero" or "NoDerivatives". Other paragraphs that put
something under a licence are reported as of an unknown family.

Everything is Spark SQL: paragraphs without a telling word pair, which are
almost all, are dropped in the scan, and nothing but the bounded table of
notices is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How licences are usually stated, by family.
NOTICES = {
    "all-rights-reserved": (
        "All rights reserved.",
        "All rights are reserved.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means without the prior written permission of the publisher.",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Released under the Apache License 2.0.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-nc-nd": ("Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "cc-by-nc-sa": ("Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "epl": (
        "Released under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "isc": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3.", "Released under the GNU Lesser General Public License, version 2.1."),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ),
    "mpl-2.0": ("Released under the Mozilla Public License 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "public-domain": ("This work is dedicated to the public domain.", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    "unlicense": ("Released under the Unlicense.", "This is free and unencumbered software released into the public domain."),
}
#: Words that tell licences of otherwise equal wording apart, and one that turns a notice into its opposite.
DISTINGUISHING = (r"affero|agpl", r"lesser|lgpl", r"nc|non ?commercial", r"nd|no ?deriv(ative)?s", r"sa|share ?alike", r"not (licen[sc]ed|released|available|distributed)")
#: How a text is put under a licence, whichever it is.
GRANT = r"\b(licen[sc]ed|released|distributed|published|available|provided) under (\S+ ){0,9}?\S*licen[sc]e\b"
#: Prose about licences that grants none.
NO_NOTICES = (
    "A driver must carry a valid license at all times.",
    "The license fee is paid every year by the owner.",
    "Read the license of each package before you use it.",
    "He was released under the terms of an agreement with the public.",
)
UNKNOWN = "unknown"
#: What all corpus lines weigh together in the fit, and those with the same word pairs, where a notice weighs 1. There are far more lines than notices.
CORPUS_WEIGHT, KIND_WEIGHT = 2_000, 50
#: A word pair tells nothing if a larger share of the corpus lines has it.
COMMON_SHARE = 0.002
#: Share of a notice's word pairs that a paragraph must have.
CLOSE = 0.7


def _pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def paired(words: Column) -> Column:
        pairs = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b)))

    return F.transform(F.array(words), paired)[0]  # an array of one, so that the text is split once


def _plain(text: Column) -> Column:
    """The words of a text in lower case with single spaces between them."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def _marks(text: Column) -> Column:
    """Which of the ``DISTINGUISHING`` words a text has."""
    return F.transform(F.array(_plain(text)), lambda plain: F.array(*[plain.rlike(rf"\b({words})\b") for words in DISTINGUISHING]))[0]


def passages(docs: DataFrame, telling: list[str], notices: list[list[str]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``paragraph`` (its first line, from 0) and ``statement`` of every passage that may be a notice.

    Lines with a ``telling`` word pair are joined with those before them, up to a
    blank line, as long as that brings the passage closer to one of the
    ``notices`` (given by their word pairs) than its parts are. A notice that is
    wrapped over several lines is thus one passage, and two notices on neighbouring lines are two.
    """
    known = [[p for p in notice if p in set(telling)] for notice in notices]
    targets = F.array(*(F.array(*map(F.lit, pairs)) for pairs in known if pairs))
    word = r"[\p{L}\p{N}]+"

    def closeness(pairs: Column) -> Column:
        return F.array_max(F.transform(targets, lambda n: F.size(F.array_intersect(n, pairs)) / F.size(n)))

    def marked(line: Column, at: Column) -> Column:
        after = F.regexp_extract(F.coalesce(F.get("lines", at + 1), F.lit("")), word, 0)  # a pair may be split by the line's end
        return F.struct(at.alias("at"), F.array_intersect(_pairs(F.concat_ws(" ", line, after)), F.array(*map(F.lit, telling))).alias("pairs"))

    def add(state: Column, line: Column) -> Column:
        between = F.slice("lines", state["last"] + 2, F.greatest(line["at"] - state["last"] - 1, F.lit(0)))
        near = (state["last"] >= 0) & (line["at"] - state["last"] <= 3) & ~F.exists(between, lambda x: ~x.rlike(word))
        pairs = F.array_union(state["pairs"], line["pairs"])

        def choose(c: Column) -> Column:
            longer = F.struct(state["done"].alias("done"), state["first"].alias("first"), line["at"].alias("last"), pairs.alias("pairs"), c["joined"].alias("close"))
            done = F.concat(state["done"], F.array(F.struct(state["first"].alias("first"), state["last"].alias("last"))))
            fresh = F.struct(done.alias("done"), line["at"].alias("first"), line["at"].alias("last"), line["pairs"].alias("pairs"), c["alone"].alias("close"))
            return F.when((c["joined"] > state["close"]) & (c["joined"] > c["alone"]), longer).otherwise(fresh)

        compared = F.struct(F.when(near, closeness(pairs)).otherwise(F.lit(0.0)).alias("joined"), closeness(line["pairs"]).alias("alone"))
        return F.transform(F.array(compared), choose)[0]  # an array of one, so that closeness is computed once

    none = F.expr("CAST(struct(array(), -1, -1, array(), 0) AS STRUCT<done: ARRAY<STRUCT<first: INT, last: INT>>, first: INT, last: INT, pairs: ARRAY<STRING>, close: DOUBLE>)")
    lines = docs.select(F.col(id_column).alias("id"), F.split(text_column, r"\R").alias("lines"))
    some = lines.withColumn("marked", F.filter(F.transform("lines", marked), lambda x: F.size(x["pairs"]) > 0))  # filtering rows by it would compute it twice
    spans = F.aggregate("marked", none, add, lambda s: F.concat(s["done"], F.array(F.struct(s["first"].alias("first"), s["last"].alias("last")))))
    found = some.select("id", "lines", F.filter(spans, lambda x: x["first"] >= 0).alias("spans"))
    texts = F.transform("spans", lambda x: F.struct(x["first"].alias("paragraph"), F.array_join(F.slice("lines", x["first"] + 1, x["last"] - x["first"] + 1), "\n").alias("statement")))
    return found.select("id", F.inline(texts))


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, the telling word pairs, and the chance from which a family is named."""

    vectors: CountVectorizerModel
    regression: LogisticRegressionModel
    families: list[str]
    threshold: float


def notice_table(spark: SparkSession, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    rows = [(family, text) for family, texts in notices.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").withColumns({"pairs": _pairs(F.col("notice")), "marks": _marks(F.col("notice"))})


def count_kinds(docs: DataFrame, vocabulary: list[str], text_column: str = "text") -> DataFrame:
    """How many different lines of ``docs`` have which word pairs of the ``vocabulary``, as ``pairs, held, n``.

    ``held`` marks one half of the lines. Blank lines don't count, and lines are told apart by their hashes. Those with
    more than two of the pairs are counted together, with NULL ``pairs``.
    """
    lines = docs.select(F.explode(F.split(text_column, r"\R")).alias("line")).where("trim(line) != ''")
    shared = F.array_sort(F.filter(_pairs(F.col("line")), lambda p: p.isin(vocabulary)))
    few = F.transform(F.array(shared), lambda p: F.when(F.size(p) < 3, p))[0]  # an array of one, so that pairs are found once
    different = lines.select(F.xxhash64("line").alias("id"), few.alias("pairs")).distinct()
    return different.groupBy("pairs", (F.col("id") % 2 == 0).alias("held")).agg(F.count(F.lit(1)).alias("n"))


def fit_licences(docs: DataFrame, text_column: str = "text", notices: dict[str, tuple[str, ...]] = NOTICES) -> LicenceModel:
    """Fits the classifier on ``notices`` and on the lines of ``docs`` that share little with any of them.

    Half of the lines are held back. The threshold is the chance of a licence that one in a thousand of
    them exceeds, and a half at least. An empty table is valid.
    """
    spark = docs.sparkSession
    known = notice_table(spark, notices).collect()
    vocabulary = sorted({p for r in known for p in r.pairs})  # as many as the notices have
    kinds = count_kinds(docs, vocabulary, text_column).toPandas().dropna(subset="pairs")  # a row for each two word pairs at most
    kinds["pairs"] = kinds.pairs.map(tuple)
    notice_pairs = [set(r.pairs) for r in known]
    kinds = kinds[kinds.pairs.map(lambda p: all(len(n.intersection(p)) < CLOSE * len(n) for n in notice_pairs)).astype(bool)]  # the shortest notices have two pairs
    often = kinds.explode("pairs").groupby("pairs").n.sum()
    common = set(often[often > max(1.0, COMMON_SHARE * kinds.n.sum())].index)
    vectors = CountVectorizerModel.from_vocabulary([p for p in vocabulary if p not in common], inputCol="pairs", outputCol="features", binary=True)

    families = [UNKNOWN, *sorted(notices)]
    held = kinds.held.astype(bool)
    fitted = kinds[~held]
    scale = min(1.0, CORPUS_WEIGHT / max(1, fitted.n.sum()))
    rows = [(families.index(r.family) * 1.0, 1.0, r.pairs) for r in known]
    rows += [(0.0, 1.0, r.pairs) for r in spark.createDataFrame([(t,) for t in NO_NOTICES], "text string").select(_pairs(F.col("text")).alias("pairs")).collect()]
    rows += [(0.0, float(min(n * scale, KIND_WEIGHT)), list(pairs)) for pairs, n in zip(fitted.pairs, fitted.n, strict=True)]
    training = spark.createDataFrame(rows, "label double, weight double, pairs array<string>").coalesce(1)
    regression = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-3, maxIter=60, standardization=False).fit(vectors.transform(training))

    rest = [(list(pairs), int(n)) for pairs, n in zip(kinds.pairs[held], kinds.n[held], strict=True)]
    chance = 1 - vector_to_array("probability")[0]
    scored = regression.transform(vectors.transform(spark.createDataFrame(rest, "pairs array<string>, n long"))) if rest else None
    exceeded = scored.agg(F.percentile(chance, F.lit(0.999), F.col("n")).alias("p")).first().p if rest else 0.0
    return LicenceModel(vectors, regression, families, max(0.5, exceeded))


def find_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text", notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """A row for each licence statement in ``docs``: the id column, ``paragraph``, ``statement``, ``family``, ``probability`` and ``closeness``.

    ``paragraph`` is the number of the statement's first line; a statement wrapped over
    several lines has them all. ``closeness`` is the share of the best matching
    notice's word pairs that the paragraph has. ``family`` is ``unknown`` for a licence that no notice is
    close to; both figures are then those of the likeliest family. NULL and empty texts have no
    statements; repeated rows give repeated statements.
    """
    known = [r.pairs for r in notice_table(docs.sparkSession, notices).select("pairs").collect()]
    some = passages(docs, model.vectors.vocabulary, known, id_column, text_column).withColumn("pairs", _pairs(F.col("statement")))
    scored = model.regression.transform(model.vectors.transform(some)).withColumn("chances", vector_to_array("probability"))
    best = F.array_max(F.slice("chances", 2, len(model.families) - 1))
    family = F.array(*map(F.lit, model.families))[F.array_position(F.slice("chances", 2, len(model.families) - 1), best).cast("int")]
    rated = scored.select("id", "paragraph", "statement", "pairs", family.alias("family"), best.alias("probability"), (1 - F.col("chances")[0]).alias("licence"))

    table = notice_table(docs.sparkSession, notices).groupBy("family").agg(F.collect_list(F.struct("pairs", "marks")).alias("notices"))
    rated = rated.join(F.broadcast(table), "family").withColumn("marks", _marks(F.col("statement")))
    same = F.filter("notices", lambda n: n["marks"] == F.col("marks"))
    alike = F.coalesce(F.array_max(F.transform(same, lambda n: F.size(F.array_intersect(n["pairs"], F.col("pairs"))) / F.size(n["pairs"]))), F.lit(0.0))
    rated = rated.withColumn("closeness", alike)
    confirmed = (F.col("licence") >= model.threshold) & (F.col("closeness") >= CLOSE)
    granted = _plain(F.col("statement")).rlike(GRANT) & ~F.element_at("marks", -1)
    named = rated.withColumn("family", F.when(confirmed, F.col("family")).when(granted, UNKNOWN)).where("family IS NOT NULL")
    return named.select(F.col("id").alias(id_column), "paragraph", "statement", "family", "probability", "closeness")

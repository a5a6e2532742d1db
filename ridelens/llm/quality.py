"""Text quality by naive Bayes support vectors.

A text is described by which n-grams it holds. Each n-gram is scaled by the log
of the ratio of its shares among good and bad training texts, and a linear
model with hinge loss is fitted on the scaled indicators.

N-grams are three characters, case and punctuation included, so that they
carry over to words never seen; runs of one word repeated are n-grams of their own.
The model is fitted on a bounded sample of the labelled texts, ``MAX_FIT_ROWS``,
and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.linear_svm import fit_hinge, fit_probability, sigmoid
from ridelens.llm.text_arrays import Slices, batches_of, code_points, gram_buckets, words_of

GRAM_BITS = 15
GRAMS = 1 << GRAM_BITS
#: Lengths of runs of one repeated word that count as n-grams.
RUNS = (2, 3, 5, 9)
FEATURES = GRAMS + len(RUNS)
#: Labelled texts that the model is fitted on, about; drawn by their id if there are more.
MAX_FIT_ROWS = 16_000


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-grams, the bias, and the slope and shift that make a chance of the margin."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        margins = [self.weights[f].sum() / max(1.0, len(f)) ** 0.5 + self.bias for f in features]
        return sigmoid(np.array(margins) * self.slope + self.shift)


def indicators(texts: list[str]) -> list[np.ndarray]:
    """For each text the numbers of the n-grams that it holds, ascending."""
    points, bounds = code_points(texts)
    grams = gram_buckets(points, 3, GRAM_BITS)
    starts, ends, first = words_of(points, bounds)
    names = Slices(points).hashes(starts, ends)
    again = np.zeros(len(names), bool)
    again[1:] = names[1:] == names[:-1]
    again[first[:-1][first[:-1] < len(names)]] = False
    place = np.arange(len(names))
    run = place - np.maximum.accumulate(np.where(again, 0, place)) + 1
    seen, out = np.zeros(GRAMS, bool), []
    for a, b, v, w in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = grams[a : max(a, b - 2)]
        seen[own] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        longest = run[v:w].max() if w > v else 0
        out.append(np.append(found, [GRAMS + i for i, n in enumerate(RUNS) if longest >= n]).astype(np.uint16))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", max_fit_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Learns from the texts of ``docs`` whose id has a 0 or 1 in ``labels``.

    NULL labels and labels of unknown ids are left out, and NULL texts count as
    empty. An id labelled both ways counts as both; repeated texts of one id count once. If one class
    is missing, every text scores about the share of label 1 (a half without labels).
    """
    known = labels.select(F.col(id_column), F.col(label_column).cast("int").alias("_label")).where("_label IN (0, 1)").distinct()
    draw = F.pmod(F.xxhash64(id_column), F.lit(1 << 20))
    chosen = known.where(draw < int((1 << 20) * min(1.0, max_fit_rows / max(1, known.count()))))
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    rows = rows.join(F.broadcast(chosen), id_column).select(draw.alias("draw"), "_text", "_label")  # max_fit_rows ids at most, about

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_of(texts):
                found = [f.tobytes() for f in indicators(texts[part])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(found, pa.binary()), batch.column(2)[part]], ["draw", "grams", "label"])

    sample = rows.mapInArrow(describe, "draw long, grams binary, label int").distinct().toPandas().sort_values(["draw", "grams", "label"])
    found = [np.frombuffer(g, np.uint16) for g in sample.grams]
    good = sample.label.to_numpy() == 1
    texts = np.array([(~good).sum(), good.sum()])
    if not texts.all():
        share = min(max((texts[1] + 0.5) / (texts.sum() + 1), 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, FEATURES))
    for grams, label in zip(found, good.astype(int), strict=True):
        counts[label, grams] += 1
    shares = counts / (texts + 2)[:, None]
    ratio = np.log(shares[1] / shares[0])
    values = [ratio[f] / max(1.0, len(f)) ** 0.5 for f in found]
    good = sample.label.to_numpy() == 1
    held = np.arange(len(found)) % 4 == 0  # for the chances, so that they are not those of fitted texts
    weights = fit_hinge([(found[i], values[i]) for i in np.flatnonzero(~held)], good[~held], FEATURES)
    margins = np.array([weights[f] @ v + weights[-1] for f, v in zip(found, values, strict=True)])
    return QualityModel(weights[:-1] * ratio, float(weights[-1]), *fit_probability(margins[held], good[held]))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``: the chance, from 0 to 1, that a text is good.

    NULL texts score as empty ones. A column named ``quality_score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [model.score(indicators(texts[part])) for part in batches_of(texts)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn("quality_score", score(F.col(text_column)))

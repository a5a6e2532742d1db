"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines, one for each pair of classes,
on the shares of letter triples. Telling German from English takes other
triples than telling either from French, so a pair within a family has a
machine of its own that is fitted on those two languages alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.linear_svm import fit_hinge, sigmoid
from ridelens.llm.text_arrays import batches_of, code_points, gram_buckets, is_letter, ragged

#: Closely related languages by ISO 639-1 code; a language in none of them is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
}
GRAM_BITS = 15
BUCKETS = 1 << GRAM_BITS
#: Shares of triples are small numbers; this brings the rows to about unit length.
SCALE = 8.0
#: Texts of each language that the machines are fitted on, about; a fixed share of all if there are more.
MAX_FIT_ROWS = 1_500
UNKNOWN = "und"


class PairMachines:
    """One support vector machine for each pair of classes; the class with most wins is the answer."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], of: np.ndarray, classes: list[str]):
        self.classes = classes
        self.pairs = list(combinations(range(len(classes)), 2))
        self.weights = np.zeros((BUCKETS + 1, len(self.pairs)), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            own = np.flatnonzero((of == classes[a]) | (of == classes[b]))
            self.weights[:, k] = fit_hinge([rows[i] for i in own], of[own] == classes[a], BUCKETS, cost=10.0)

    def predict(self, grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the class of each text, and how sure the machines that it won are; ``grams`` holds the texts' triples in turn."""
        if not self.pairs:
            return np.zeros(len(sizes), np.int64), np.ones(len(sizes))
        margins = np.empty((len(sizes), len(self.pairs)))
        starts = np.cumsum(sizes) - sizes
        for k in range(len(self.pairs)):
            margins[:, k] = np.add.reduceat(self.weights[:, k][grams], starts, dtype=np.float64)
        margins = margins * (SCALE / sizes)[:, None] + self.weights[-1]
        votes = np.zeros((len(sizes), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += (margins[:, k] >= 0) + 1e-6 * np.tanh(margins[:, k])  # margins settle equal wins
            votes[:, b] += (margins[:, k] < 0) - 1e-6 * np.tanh(margins[:, k])
        best = votes.argmax(1)
        sure = np.ones(len(sizes))
        for k, (a, b) in enumerate(self.pairs):
            side = np.where(best == a, margins[:, k], np.where(best == b, -margins[:, k], np.inf))
            sure = np.minimum(sure, sigmoid(3.0 * side))
        return best, sure


@dataclass(frozen=True)
class LanguageModel:
    """Machines between the families, and those within each family."""

    between: PairMachines
    within: dict[str, PairMachines]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language and certainty of each text; ``und`` and 0 where it holds no letter."""
        language, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        grams, sizes = letter_triples(texts)
        full = np.flatnonzero(sizes)
        if not len(full) or not self.between.classes:
            return language, sure
        starts, sizes = (np.cumsum(sizes) - sizes)[full], sizes[full]
        family, first = self.between.predict(grams, sizes)
        for k, name in enumerate(self.between.classes):
            own = np.flatnonzero(family == k)
            if len(own):
                machines = self.within[name]
                best, second = machines.predict(grams[ragged(starts[own], sizes[own])] if machines.pairs else grams, sizes[own])
                language[full[own]] = np.array(machines.classes, object)[best]
                sure[full[own]] = np.minimum(first[own], second)
        return language, sure


def letter_triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all triples of a text that begin with a letter, case aside, and how many each text has.

    Whatever is not a letter counts as a space. The triples of a text's last letters run into spaces.
    """
    points, bounds = code_points([t.lower() + "  " for t in texts])
    letter = is_letter(points)
    grams = gram_buckets(np.where(letter, points, np.uint32(32)), 3, GRAM_BITS)
    total = np.append(0, np.cumsum(letter))
    return grams[letter], np.diff(total[bounds])


def fit_language(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", families: dict[str, tuple[str, ...]] = FAMILIES, max_fit_rows: int = MAX_FIT_ROWS) -> LanguageModel:
    """Learns the languages that occur in ``lang_column``; rows without a language or a letter are left out.
    Repeated texts of one id count once.

    An empty table gives a model that answers ``und`` to everything.
    """
    rows = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).alias("lang"), F.pmod(F.xxhash64(id_column), F.lit(1 << 20)).alias("draw"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # a row for each language
    if not counts:
        return LanguageModel(PairMachines([], np.empty(0, object), []), {})
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int((1 << 20) * min(1.0, max_fit_rows / n)))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in batches_of(texts):
                grams, sizes = letter_triples(texts[part])
                own = [np.unique(g, return_counts=True) for g in np.split(grams, np.cumsum(sizes)[:-1])]
                columns = [pa.array([x.astype(t).tobytes() for x in side], pa.binary()) for side, t in zip(zip(*own, strict=True), (np.uint16, np.uint32), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(1)[part], *columns], ["lang", "draw", "grams", "times"])

    drawn = rows.where(F.col("draw") < shares[F.col("lang")]).mapInArrow(describe, "lang string, draw long, grams binary, times binary")
    sample = drawn.where("length(grams) > 0").distinct().toPandas().sort_values(["draw", "grams"], kind="stable")
    features = []
    for grams, times in zip(sample.grams, sample.times, strict=True):
        n = np.frombuffer(times, np.uint32)
        features.append((np.frombuffer(grams, np.uint16), n * (SCALE / n.sum())))
    family = {lang: name for name, members in families.items() for lang in members}
    of = sample.lang.to_numpy(object)
    family_of = np.array([family.get(lang, lang) for lang in of], object)
    within = {}
    for name in sorted(set(family_of)):
        own = np.flatnonzero(family_of == name)
        within[name] = PairMachines([features[i] for i in own], of[own], sorted(set(of[own])))
    return LanguageModel(PairMachines(features, family_of, sorted(within)), within)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``language``, a struct of ``code`` and ``certainty`` (0 to 1).

    A text that is NULL or has no letter is ``und`` with certainty 0. A column
    named ``language`` is replaced.
    """

    @F.pandas_udf("code string, certainty double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [pd.DataFrame(dict(zip(("code", "certainty"), model.predict(texts[part]), strict=True))) for part in batches_of(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"code": [], "certainty": []})

    return docs.withColumn("language", predict(F.col(text_column)))

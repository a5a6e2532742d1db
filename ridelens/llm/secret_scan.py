"""Finding passwords, access keys and tokens in texts.

Labelled and well-known secrets are found by patterns. Others show only by being
random, so every long string of key characters goes through a battery of randomness tests
in the encoding that it seems to be written in: chi-squared for the even use of
the alphabet, the number of runs above and below its middle, and the correlation of
neighbours.

Short strings of ordinary text can pass such tests by chance. How often they do is
measured in the same pass over all texts: the characters of each encoding, read from the
ordinary words and cut into strings of several lengths, take the same tests. Findings are then
chosen by encoding and length so that the expected share of ordinary strings among
them stays below ``FALSE_DISCOVERIES``. The tests look at single characters and neighbours, so
a name of many short capitalised words with a number in it can still pass for random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text_arrays import batches_of, code_points
from ridelens.sources.storage import snapshot

#: Labels of secrets, as they are written before a colon or an equals sign.
ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: Part of any of these labels, in lower case.
LABEL_PARTS = ("passw", "secret", "token", "api")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
#: Kinds of findings in the order in which those that begin together are listed.
KINDS = ["assign", "access", "hex", "random"]

HEX_DIGITS, DIGITS_AND_CASE, BASE64 = range(3)
#: Characters of each encoding, and the least length of each class of strings.
SIZES, LENGTHS = np.array([16, 36, 64]), np.array([20, 28, 40, 64])
#: Distances from randomness are counted in steps of 1/STEPS up to FAR; random strings are farther once in a thousand times.
STEPS, FAR = 4, 16.25
CELLS = int(FAR * STEPS) + 1
FALSE_DISCOVERIES = 0.01


def _alphabets() -> np.ndarray:
    """Value of each ASCII character in the three encodings, -1 if it has none. Hexadecimal digits and the second encoding are of either case."""
    table = np.full((3, 128), -1, np.int8)
    for i, c in enumerate("0123456789abcdefghijklmnopqrstuvwxyz"):
        for x in (c, c.upper()):
            table[HEX_DIGITS, ord(x)] = i if i < 16 else -1
            table[DIGITS_AND_CASE, ord(x)] = i
    for i, c in enumerate("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"):
        table[BASE64, ord(c)] = i
    table[BASE64, [ord("-"), ord("_")]] = 62, 63
    return table


ALPHABETS = _alphabets()


def distances(values: np.ndarray, size: int) -> np.ndarray:
    """How far each row of values from 0 to ``size`` is from random: the sum of the squares of three test figures.

    Each figure is about normal for random values: excess of repeated characters by chi-squared,
    runs above or below the middle, and correlation of neighbours.
    """
    rows, n = values.shape
    counts = np.bincount((values + np.arange(rows)[:, None] * size).ravel(), minlength=rows * size).reshape(rows, size)
    chi = (counts.astype(float) ** 2).sum(1) * size / n - n
    uneven = np.maximum(0, (chi - (size - 1)) / np.sqrt(2 * (size - 1) * (n - 1) / n))
    high = values >= size // 2
    runs = ((high[:, 1:] != high[:, :-1]).sum(1) - (n - 1) / 2) / np.sqrt((n - 1) / 4)
    centred = values - (size - 1) / 2
    serial = (centred[:, 1:] * centred[:, :-1]).sum(1) / ((size**2 - 1) / 12) / np.sqrt(n - 1)
    return uneven**2 + runs**2 + serial**2


def encoding_of(token: str) -> int | None:
    """The smallest encoding that a string can be in.

    None for strings without a digit or without a letter: those are words, names and numbers, while a
    random string of 20 characters lacks either in at most three of a hundred cases.
    """
    if not any(c.isdigit() for c in token) or not any(c.isalpha() for c in token):
        return None
    points = np.frombuffer(token.encode(), np.uint8)
    if (ALPHABETS[HEX_DIGITS][points] >= 0).all() and (token.islower() or token.isupper()):
        return HEX_DIGITS
    return DIGITS_AND_CASE if token.isalnum() and (token.islower() or token.isupper()) else BASE64


def labelled(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the secrets that the patterns find, in the order of the text."""
    lower = text.lower()
    found = []
    if any(part in lower for part in LABEL_PARTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _cell(encoding: np.ndarray, length: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Number of the cell that counts strings of an encoding, class of length and distance; the last distance stands for all beyond."""
    steps = np.minimum(distance * STEPS, CELLS - 1).astype(np.int64)
    return (encoding * len(LENGTHS) + np.searchsorted(LENGTHS, length, "right") - 1) * CELLS + steps


def _ordinary(points: np.ndarray) -> np.ndarray:
    """Cells of strings made of ordinary text: the characters of each encoding, cut into strings of each length in turn."""
    cells = np.zeros(3 * len(LENGTHS) * CELLS, np.int64)
    small = points[points < 128]
    for encoding, size in enumerate(SIZES.tolist()):
        values = ALPHABETS[encoding][small]
        values = values[values >= 0].astype(np.int64)
        turns = len(values) // int(LENGTHS.sum())
        begin = 0
        for length in LENGTHS.tolist():
            strings = values[begin : begin + turns * length].reshape(turns, length)
            begin += turns * length
            if turns:
                cells += np.bincount(_cell(encoding, length, distances(strings, size)), minlength=len(cells))
    return cells


def _scan(docs: DataFrame) -> DataFrame:
    """Per document its labelled secrets and its other long strings with their cells; per batch, with a NULL ``labelled``, the cells of ordinary text."""
    key = docs.schema[0].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("kind", pa.int8()), ("end", pa.int32())])
    string = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cell", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_of(texts):
                own = texts[part]
                points, bounds = code_points(own)
                secrets = [labelled(t) for t in own]
                ascii_points = np.where(points < 128, points, 0)
                inside = np.zeros(len(points) + 2, np.int8)
                inside[1:-1] = (ALPHABETS[BASE64][ascii_points] >= 0) & (points < 128)
                cuts = np.unique(bounds[1:-1])
                edge = np.diff(inside)
                starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                across = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)] if len(points) else cuts
                starts, ends = np.union1d(starts, across), np.union1d(ends, across)
                long = ends - starts >= LENGTHS[0]
                starts, ends = starts[long], ends[long]
                plain = np.ones(len(points), bool)
                others: list[list[dict]] = [[] for _ in own]
                for a, b, k in zip(starts.tolist(), ends.tolist(), (np.searchsorted(bounds, starts, "right") - 1).tolist(), strict=True):
                    plain[a:b] = False
                    a, b = a - int(bounds[k]), b - int(bounds[k])
                    encoding = encoding_of(own[k][a:b])
                    if encoding is None or any(s < b and a < e for s, _, e in secrets[k]):
                        continue
                    values = ALPHABETS[encoding][np.frombuffer(own[k][a:b].encode(), np.uint8)].astype(np.int64)
                    distance = distances(values[None, :], int(SIZES[encoding]))
                    others[k].append({"start": a, "end": b, "cell": int(_cell(encoding, b - a, distance)[0])})
                for k, spans in enumerate(secrets):
                    for s, _, e in spans:
                        plain[bounds[k] + s : bounds[k] + e] = False
                ids = pa.concat_arrays([batch.column(0)[part], pa.nulls(1, batch.column(0).type)])
                spans = pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in found] for found in secrets] + [None], pa.list_(span))
                cells = pa.array([None] * len(own) + [_ordinary(points[plain]).tolist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, spans, pa.array([*others, None], pa.list_(string)), cells], ["id", "labelled", "others", "ordinary"])

    kinds = "labelled array<struct<start int, kind tinyint, end int>>, others array<struct<start int, end int, cell int>>, ordinary array<long>"
    return docs.mapInArrow(scan, f"id {key}, {kinds}")


def discoveries(tested: np.ndarray, ordinary: np.ndarray, share: float = FALSE_DISCOVERIES) -> np.ndarray:
    """Cells whose strings count as findings, from the numbers of tested and of ordinary strings in each cell.

    A string's chance of being ordinary is how often ordinary strings of its encoding and length are
    at least as close to random. The Benjamini-Hochberg rule picks the greatest chance
    up to which no more than ``share`` of the findings are expected to be ordinary. Strings
    too far from random for any random one are never findings.
    """
    tested, ordinary = (a.reshape(-1, CELLS) for a in (tested, ordinary))
    chance = (1 + np.cumsum(ordinary, 1)) / (1 + ordinary.sum(1, keepdims=True))
    order = np.argsort(chance, None, kind="stable")
    ranked = chance.ravel()[order]
    found = np.cumsum(tested.ravel()[order])
    holds = (found > 0) & (ranked * tested.sum() <= share * found)
    bound = ranked[holds].max() if holds.any() else 0.0
    chosen = chance <= bound
    chosen[:, -1] = False
    return np.flatnonzero(chosen)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", share: float = FALSE_DISCOVERIES) -> DataFrame:
    """All secrets of every document: the id column and ``secrets``, an array of ``start``, ``kind`` and ``end``.

    ``start`` and ``end`` count code points from 0, the end excluded. ``kind`` is a place in ``KINDS``;
    spans are in the order of start and kind. Spans of different patterns may overlap, those found by their
    randomness overlap no other. A NULL or empty text has none; every row gives one row.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = snapshot(_scan(rows), "secrets")
    n_cells = 3 * len(LENGTHS) * CELLS

    def counts(cells: DataFrame) -> np.ndarray:
        """Sums per cell, of which there are ``n_cells``."""
        total = np.zeros(n_cells, np.int64)
        for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
            total[cell] = n
        return total

    tested = counts(found.select(F.explode("others.cell").alias("cell"), F.lit(1).alias("n")))
    ordinary = counts(found.select(F.posexplode("ordinary").alias("cell", "n")).where("n > 0"))
    chosen = F.array(*[F.lit(int(c)) for c in discoveries(tested, ordinary, share)]).cast("array<int>")
    random = F.transform(
        F.filter("others", lambda s: F.array_contains(chosen, s["cell"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).cast("tinyint").alias("kind"), s["end"].alias("end")),
    )
    return found.where("labelled IS NOT NULL").select(F.col("id").alias(id_column), F.array_sort(F.concat("labelled", random)).alias("secrets"))

"""Array operations over a batch of texts laid end to end.

The corpus operators look at every word or character of every text. Doing so
with numpy over the joined batch costs a few nanoseconds a character, where a
Python loop over words would cost a hundred times as much.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from ridelens.llm.byte_bpe import BATCH_CHARS, batches_of, ragged

__all__ = ["BATCH_CHARS", "Slices", "batches_of", "code_points", "gram_buckets", "least_of", "mix64", "ragged", "words_of"]

#: Odd, so that its powers can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of the 64-bit numbers over all bits; one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=1)
def _salt() -> np.ndarray:
    """A fixed random 64-bit number for each 16-bit value."""
    return np.random.default_rng(11).integers(0, 2**64, 1 << 16, dtype=np.uint64)


class Slices:
    """Hashes of any slices of one sequence, each in constant time.

    Equal slices have equal hashes wherever they lie; different ones collide
    with a chance of about 2**-63. From 1,024 values on there are slices of two values,
    made for it, that collide for certain.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(_powers[0]) <= n:
            room = 1 << n.bit_length()
            for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
                grown = np.full(room, base, np.uint64)
                grown[0] = 1
                _powers[i] = np.multiply.accumulate(grown)
        small = values.dtype.itemsize <= 2
        salted = _salt()[values if small else values & 0xFFFF]
        if not small:
            salted += (values >> 16).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        salted *= _powers[0][:n]
        self._total = np.zeros(n + 1, np.uint64)
        np.cumsum(salted, out=self._total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._total[ends] - self._total[starts]) * _powers[1][starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all slices of the given length, by their start."""
        n = max(0, len(self._total) - length)
        return (self._total[length:] - self._total[:n]) * _powers[1][:n]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points, one text after the other, and the bounds of the texts (one more than there are)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


@lru_cache(maxsize=2)
def _word_table(kind: str) -> np.ndarray:
    test = {"alnum": str.isalnum, "alpha": str.isalpha}[kind]
    return np.fromiter((test(chr(i)) for i in range(0x110000)), bool, 0x110000)


def is_letter(points: np.ndarray) -> np.ndarray:
    return _word_table("alpha")[points]


def words_of(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of letters and digits, and the number of the first word of each text.

    The third array has one entry more than there are texts. Words never cross texts.
    """
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = _word_table("alnum")[points]
    change = np.diff(inside)
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(points))]
    cuts = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)])
    starts = np.flatnonzero(change == 1)
    ends = np.flatnonzero(change == -1)
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, bounds)


def gram_buckets(points: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket from 0 to 2**bits for the ``n`` characters that begin at each place; the last ``n - 1`` places wrap round."""
    total = np.zeros(len(points), np.uint32)
    for k in range(n):
        total *= np.uint32(0x01000193)
        total += np.roll(points, -k) if k else points
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA6B)
    return total >> np.uint32(32 - bits)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by the first of them."""
    have = 1
    while have < width:  # spans that double until they are wide enough
        step = min(have, width - have)
        values = np.minimum(values[: max(0, len(values) - step)], values[step:])
        have += step
    return values

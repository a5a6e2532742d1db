"""Byte-level BPE over whole batches of text, by a pair occurrence index.

A batch is cut into words (the tokenizer's letters, numbers, punctuation and
white-space runs) with array operations, and each distinct word is encoded
once. The distinct words of a batch lie in one array of symbols. An index maps
each mergeable pair to all its positions there; the pairs are then merged in
ascending rank, every occurrence at once, and only the lists of the pairs
beside a merge change.

The ids equal those of the ``tokenizers`` library for the same file with
``add_special_tokens=False``: special tokens written out in a text count as
those tokens, and white space is kept.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from tokenizers import pre_tokenizers

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = 0, 1, 2, 3, 255
NO_PAIR = np.int32(2**31 - 1)
#: Odd, so that its powers can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bytes from which a word is named by a digest rather than a sum.
LONG_WORD = 256
#: Words remembered between batches before the memory is started afresh.
MAX_KNOWN_WORDS = 300_000
#: Code points handled at a time; a longer text is a batch of its own.
BATCH_CHARS = 3_000_000


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves, the rest follow from U+0100.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the slices ``starts[i] : starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class ByteBpe:
    """Encodes and decodes with one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        symbols = _byte_symbols()
        self._of_byte = np.array([vocab[s] for s in symbols], np.int32)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, self._merged = (
            np.array([vocab[x] for x in column], np.int64)
            for column in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        key = left * self.size + right
        order = np.argsort(key, kind="stable")
        self._pair_keys, self._pair_ranks = key[order], order.astype(np.int32)
        self._same = left == right

        byte_of = {s: b for b, s in enumerate(symbols)}
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self._piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self._piece_starts = np.cumsum(self._piece_lengths) - self._piece_lengths
        self._piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        self._salt = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._up, self._down = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)
        self._known_starts = self._known_lengths = np.empty(0, np.int64)
        self._pool = np.empty(0, np.int32)

    # -- words ---------------------------------------------------------------

    def _class_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other, as the tokenizer itself splits the character."""
        classes = self._classes[points]
        if (new := classes == UNKNOWN).any():
            for p in np.unique(points[new]):
                joins = [len(self._splitter.pre_tokenize_str(before + chr(p))) == 1 for before in "a1!"]
                self._classes[p] = [*joins, True].index(True) + 1 if any(joins) else SPACE
            classes = self._classes[points]
        return classes

    def _words(self, points: np.ndarray, edges: np.ndarray, specials: np.ndarray, special_ends: np.ndarray) -> np.ndarray:
        """First code point of every word; ``edges`` are where texts begin, ``specials`` where special tokens do."""
        n = len(points)
        kind = self._class_of(points)
        edge = np.zeros(n + 1, bool)
        edge[edges] = edge[specials] = edge[special_ends] = True
        start = edge[:n].copy()
        start[1:] |= kind[1:] != kind[:-1]
        # The last white space before a word stands alone, or opens the word if it is a plain space.
        word = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:n]) + 1
        start[word - 1] = True
        start[word] = points[word - 1] != 32
        # 's 't 'm 'd 're 've 'll are words of their own where a word begins with the apostrophe.
        quote = np.flatnonzero((points == 39) & start)
        after = [np.where((quote + k < n) & ~edge[np.minimum(quote + 1, n)], points[np.minimum(quote + k, n - 1)], 0) for k in (1, 2)]
        after[1] = np.where(edge[np.minimum(quote + 2, n)], 0, after[1])
        one = np.isin(after[0], [ord(c) for c in "stmd"])
        two = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (after[0] == ord(a)) & (after[1] == ord(b))
        for at, length in ((quote[one], 2), (quote[two], 3)):
            start[at + 1] = False
            end = at + length
            start[end[end < n]] = True
        if len(specials):
            start[ragged(specials, special_ends - specials)] = False
            start[specials] = True
            start[special_ends[special_ends < n]] = True
        return np.flatnonzero(start)

    # -- merging -------------------------------------------------------------

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == key, self._pair_ranks[at], NO_PAIR)

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words whose bytes lie one after the other in ``data``, and how many each has."""
        n = len(data)
        symbol = self._of_byte[data]
        after = np.arange(1, n + 2, dtype=np.int64)  # one spare place at the end takes what leaves a word
        before = np.arange(-1, n, dtype=np.int64)
        ends = np.cumsum(lengths)
        after[ends - 1] = n
        before[(ends - lengths)] = n
        symbol = np.append(symbol, 0)
        rank = np.full(n + 1, NO_PAIR, np.int32)
        inside = np.flatnonzero(after[:n] < n)
        rank[inside] = self._ranks(symbol[inside], symbol[inside + 1])

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            ranks = rank[at]
            at, ranks = at[keep := ranks != NO_PAIR], ranks[keep]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for r, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:], strict=False):
                if r in index:
                    index[r].append(at[a:b])
                else:
                    index[r] = [at[a:b]]
                    heapq.heappush(active, r)

        enter(inside)
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[rank[at] == r]
            if self._same[r] and len(at) > 1:  # of a run such as "aaa", every other pair from the left
                chained = np.append(False, after[at[:-1]] == at[1:])
                place = np.arange(len(at))
                first = np.maximum.accumulate(np.where(chained, 0, place))
                at = at[(place - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            nxt = after[gone]
            symbol[at] = self._merged[r]
            rank[gone] = NO_PAIR
            symbol[gone] = -1
            after[at] = nxt
            before[nxt] = at
            prev = before[at]
            prev = prev[prev < n]
            changed = np.concatenate([at, prev])
            follow = after[changed]
            rank[changed] = np.where(follow < n, self._ranks(symbol[changed], symbol[follow]), NO_PAIR)
            enter(changed)
        left = symbol[:n] >= 0
        return symbol[:n][left], np.add.reduceat(left, ends - lengths, dtype=np.int64) if len(lengths) else lengths

    # -- whole texts ---------------------------------------------------------

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and the number of each text's ids."""
        joined = "".join(texts)
        sizes = np.array([len(t) for t in texts], np.int64)
        text_starts = np.cumsum(sizes) - sizes
        if not joined:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        found = []
        if any(s in joined for s in self.special):
            found = [(a + m.start(), a + m.end(), self.special[m[0]]) for a, t in zip(text_starts.tolist(), texts, strict=True) for m in self._special_pattern.finditer(t)]
        specials, special_ends, special_ids = (np.array([f[k] for f in found], np.int64) for k in range(3))

        words = self._words(points, text_starts, specials, special_ends)
        starts = words
        if len(data) != len(points):
            width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
            starts = (np.cumsum(width, dtype=np.int64) - width)[words]
        ends = np.append(starts[1:], len(data))
        code, uniques, first = self._distinct(data, starts, ends)
        slot = self._lookup(uniques, data, starts[first], ends[first] - starts[first])

        lengths, begins = self._known_lengths[slot][code], self._known_starts[slot][code]
        pool = self._pool
        if len(specials):
            at = np.searchsorted(words, specials)
            lengths[at], begins[at] = 1, len(pool) + np.arange(len(at))
            pool = np.append(pool, special_ids.astype(np.int32))
        ids = pool[ragged(begins, lengths)]
        total = np.append(0, np.cumsum(lengths))
        cut = total[np.searchsorted(words, np.append(text_starts, len(points)))]
        return ids, np.diff(cut)

    def _distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each word's spelling, a 64-bit name for each spelling, and where it first occurs."""
        if len(self._up) <= len(data):
            room = 1 << len(data).bit_length()
            self._up, self._down = _powers(BASE, room), _powers(pow(BASE, -1, 2**64), room)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._salt[data] * self._up[: len(data)], out=total[1:])
        name = (total[ends] - total[starts]) * self._down[starts]
        # Long words of a certain pattern share such a sum, so they get a digest instead.
        for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
            name[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
        code, uniques = pd.factorize(name)
        first = np.empty(len(uniques), np.int64)
        first[code[::-1]] = np.arange(len(code) - 1, -1, -1)
        return code, uniques, first

    def _lookup(self, names: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places of the words among the known ones, after encoding those that are new."""
        if len(self._known) > MAX_KNOWN_WORDS:
            self._forget()
        new = np.ones(len(names), bool)
        if len(self._known):
            at = np.minimum(np.searchsorted(self._known, names), len(self._known) - 1)
            new = self._known[at] != names
        if new.any():
            ids, counts = self._merge(data[ragged(starts[new], lengths[new])], lengths[new])
            known = np.append(self._known, names[new])
            order = np.argsort(known)
            self._known = known[order]
            self._known_starts = np.append(self._known_starts, len(self._pool) + np.cumsum(counts) - counts)[order]
            self._known_lengths = np.append(self._known_lengths, counts)[order]
            self._pool = np.append(self._pool, ids)
        return np.searchsorted(self._known, names)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes that the ids stand for, special tokens written out."""
        return self._piece_bytes[ragged(self._piece_starts[ids], self._piece_lengths[ids])].tobytes()


def batches_of(texts: list[str], limit: int = BATCH_CHARS):
    """Slices of the list whose texts have about ``limit`` code points together."""
    begin = size = 0
    for i, t in enumerate(texts):
        if i > begin and size + len(t) > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(t)
    if begin < len(texts):
        yield slice(begin, len(texts))


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The vocabulary in ``path``, read once in each worker process."""
    return ByteBpe(path)

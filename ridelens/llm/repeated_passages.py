"""Removing long passages that occur more than once, by prefix-free parsing.

Texts are cut into phrases where a rolling hash of a few bytes is smallest
among its neighbours. The cuts depend on nearby bytes alone, so equal passages have equal
phrases inside, and most of the text is settled by phrases instead of bytes:

1. A passage can only repeat if all phrases inside it are repeated.
2. Of the passages left, those are repeated whose phrases and all surrounding
   bytes that they may reach into are found elsewhere.
3. What remains lies at the edges of repeats and is settled byte by byte.

Passages are compared by 64-bit hashes of their whole content. Counting is all
done by keys that Spark combines before a shuffle, so a passage that a third of
all documents share costs no task more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ridelens.llm.text_arrays import BATCH_CHARS, Slices, code_points, least_of, mix64, ragged, words_of
from ridelens.sources.storage import passing_snapshot, snapshot

#: Bytes that must repeat.
PASSAGE_BYTES = 400
#: Bytes of the rolling hash, and how far around a cut it has to be the smallest.
TRIGGER, REACH = 8, 24
RANGES = "array<struct<start int, count int>>"
#: Bytes that may stand between two words: all but the letters and digits of ASCII.
GAPS = np.array([not (i < 0x80 and chr(i).isalnum()) for i in range(256)])


class ParsedBatch:
    """Texts laid end to end, with the cuts between their phrases."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.sizes = length, np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.begins = self.ends - self.sizes
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.data, self.slices = data, Slices(data)
        cuts = np.empty(0, np.int64)
        if len(data) > 2 * REACH + TRIGGER:
            value = (mix64(self.slices.every(TRIGGER)) >> np.uint64(32)).astype(np.uint32)
            least = least_of(value, REACH)
            middle = value[REACH : len(value) - REACH]
            cuts = REACH + np.flatnonzero((middle < least[: len(middle)]) & (middle <= least[REACH + 1 : REACH + 1 + len(middle)]))
        self.text_of = np.searchsorted(self.ends, cuts, "right")
        whole = (cuts - REACH >= self.begins[self.text_of]) & (cuts + REACH + TRIGGER <= self.ends[self.text_of]) if len(cuts) else np.empty(0, bool)
        self.cuts, self.text_of = cuts[whole], self.text_of[whole]

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place in it and hash of every stretch between two cuts."""
        inner = np.flatnonzero(self.text_of[1:] == self.text_of[:-1])
        text = self.text_of[inner]
        return text, self.cuts[inner] - self.begins[text], self.slices.hashes(self.cuts[inner], self.cuts[inner + 1])

    def lone(self, found: list[np.ndarray]) -> np.ndarray:
        """Which cuts begin a phrase that is not repeated; ``found`` has each text's places of repeated ones."""
        bounds = np.searchsorted(self.text_of, np.arange(len(found) + 1))
        known = np.concatenate([np.isin(self.cuts[a:b] - begin, f) for a, b, begin, f in zip(bounds, bounds[1:], self.begins, found, strict=False)])
        return ~known & (self.text_of == np.append(self.text_of[1:], -1))

    def room_for(self, words: int, lone: np.ndarray) -> np.ndarray:
        """Texts that may have so many words without a whole ``lone`` phrase and its surroundings between them."""
        at = np.flatnonzero(lone)
        low = np.sort(np.append(self.begins, self.cuts[at] - REACH + 1))
        high = np.sort(np.append(self.ends, self.cuts[at + 1] + REACH + TRIGGER - 1))
        gaps = np.append(0, np.cumsum(GAPS[self.data]))
        return np.unique(np.searchsorted(self.ends, low[gaps[high] - gaps[low] >= words - 1], "right"))

    def bare_passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place and hash of every passage that has no whole phrase inside, as in a run of one letter."""
        n = len(self.sizes)
        low, high = self.begins + REACH - 1, self.ends - REACH - TRIGGER + 1
        marks = np.concatenate([low, low, self.cuts, high])
        text = np.concatenate([np.arange(n), np.arange(n), self.text_of, np.arange(n)])
        kind = np.repeat([0, 1, 2], [2 * n, len(self.cuts), n])
        order = np.lexsort([marks, kind, text])
        marks, text = marks[order], text[order]
        same = text[2:] == text[:-2]
        text = text[:-2][same]
        first = np.maximum(marks[:-2][same] - REACH + 1, self.begins[text])
        stop = np.minimum(marks[2:][same] - (self.length - REACH - TRIGGER), self.ends[text] - self.length + 1)
        some = np.flatnonzero(stop > first)
        if not len(some):
            return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
        at = ragged(first[some], (stop - first)[some])
        text = np.repeat(text[some], (stop - first)[some])
        at, once = np.unique(at, return_index=True)
        text = text[once]
        return text, at - self.begins[text], self.slices.hashes(at, at + self.length)

    def runs(self, k: int, repeated: np.ndarray) -> dict[str, np.ndarray]:
        """Passages of text ``k`` whose inner phrases are all repeated, those with the same inner phrases as one.

        ``inner`` names the inner phrases, ``around`` all bytes that one of the passages reaches.
        ``repeated`` has the places of the repeated phrases.
        """
        begin, end, length = self.begins[k], self.ends[k], self.length
        a, b = np.searchsorted(self.text_of, [k, k + 1])
        cuts = self.cuts[a:b]
        lone = np.append(0, np.cumsum(~np.isin(cuts - begin, repeated)))
        at = np.arange(begin, end - length + 1)
        first = np.searchsorted(cuts, at + REACH)
        last = np.searchsorted(cuts, at + (length - REACH - TRIGGER), "right") - 1
        heads = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))) if len(at) else at
        counts = np.diff(np.append(heads, len(at)))
        i, j = first[heads], last[heads]
        good = np.flatnonzero(i < j)
        good = good[lone[j[good]] == lone[i[good]]]
        starts, stops = cuts[i[good]], cuts[j[good]]
        spare = length - (stops - starts) - REACH
        left, right = np.maximum(begin, starts - (spare - TRIGGER)), np.minimum(end, stops + spare)
        around = mix64(self.slices.hashes(left, right) + (starts - left).astype(np.uint64))
        return {"inner": self.slices.hashes(starts, stops).view(np.int64), "around": around.view(np.int64), "start": (at[heads[good]] - begin).astype(np.int32), "count": counts[good].astype(np.int32)}


class WordPassages:
    """Every passage of ``words`` words in some UTF-8 texts, from the first letter to the last.

    ``text`` has the number of each passage's text, ``least`` the least hash of
    the shorter word runs inside, which equal passages have in common.
    """

    def __init__(self, texts: list[bytes], words: int):
        points, bounds = code_points([t.decode(errors="surrogateescape") for t in texts])
        self.starts, self.ends, firsts = words_of(points, bounds)
        self.words, self.slices = words, Slices(points)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        n = max(0, len(text) - words + 1)
        self.reach = words - (words + 1) // 2 + 1
        self.inside = text[:n] == text[words - 1 :] if n else np.empty(0, bool)
        self.text_of, self.text = text, text[:n]
        sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        sizes[points >> 11 == 0xD800 >> 11] = 1  # a byte that is not UTF-8
        self.offsets = np.append(0, np.cumsum(sizes))
        self.begins, self.firsts = self.offsets[bounds], firsts

    @cached_property
    def runs(self) -> np.ndarray:
        n = len(self.inside)
        return self.slices.hashes(self.starts[: n + self.reach - 1], self.ends[self.words - self.reach :]) if n else np.empty(0, np.uint64)

    @cached_property
    def least(self) -> np.ndarray:
        return least_of(self.runs, self.reach)

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of the word runs that are the least of a passage, about one in thirteen words for 51."""
        if not self.inside.any():
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        edge = np.zeros(self.reach - 1, np.uint64)
        most = ~least_of(~np.concatenate([edge, np.where(self.inside, self.least, np.uint64(0)), edge]), self.reach)
        at = np.flatnonzero(most == self.runs)
        return self.text_of[at], self.runs[at]

    def passages(self, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, hash, start and stop (in bytes) of the passages whose least word run is among the ``marks`` of their text."""
        cuts = np.searchsorted(self.text, np.arange(1, len(marks)))
        known = np.concatenate([np.isin(part, m) for part, m in zip(np.split(self.least, cuts), marks, strict=True)])
        at = np.flatnonzero(known & self.inside)
        text, start, stop = self.text[at], self.starts[at], self.ends[at + self.words - 1]
        return text, self.slices.hashes(start, stop), self.offsets[start] - self.begins[text], self.offsets[stop] - self.begins[text]

    def groups(self, parsed: ParsedBatch, which: np.ndarray, lone: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Text and description of neighbouring passages whose least word run is the same one, if no phrase inside is ``lone``.

        ``inner`` names that run, ``around`` all that the passages cover, from ``start`` to ``stop`` in bytes;
        ``first`` and ``count`` number the passages. ``which`` has the numbers of the texts in ``parsed``.
        """
        n = len(self.inside)
        shift = parsed.begins[which[self.text]] - self.begins[self.text]
        start, stop = self.offsets[self.starts[:n]] + shift, self.offsets[self.ends[self.words - 1 :][:n]] + shift
        lone = np.append(0, np.cumsum(lone))
        i, j = np.searchsorted(parsed.cuts, start + REACH), np.searchsorted(parsed.cuts, stop - REACH - TRIGGER, "right") - 1
        at = np.flatnonzero(self.inside & ((i >= j) | (lone[i] == lone[j])))
        # The place of the least run, from the left and from the right: where they differ, it is there twice and the passage stays alone.
        low = np.uint64((1 << 24) - 1)
        place, high = np.arange(len(self.runs), dtype=np.uint64) & low, self.runs & ~low
        left, right = least_of(high | place, self.reach)[at] & low, low - (least_of(high | (low - place), self.reach)[at] & low)
        joined = (np.diff(at) == 1) & (left[1:] == left[:-1]) & (left == right)[1:] & (left == right)[:-1]
        heads = np.flatnonzero(np.append(True, ~joined))[: len(at)]
        count = np.diff(np.append(heads, len(at)))
        head, last = at[heads], at[heads] + count - 1
        text, run = which[self.text[head]], head + ((left[heads] - head.astype(np.uint64)) & low).astype(np.int64)
        around = self.slices.hashes(self.starts[head], self.ends[last + self.words - 1])
        places = {"start": start[head] - parsed.begins[text], "stop": stop[last] - parsed.begins[text], "first": head - self.firsts[self.text[head]], "count": count}
        return text, {"inner": self.runs[run].view(np.int64), "around": around.view(np.int64)} | {k: v.astype(np.int32) for k, v in places.items()}


def first_two(text: np.ndarray, place: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of passages that are the same in one text, the first two; they tell as much as all of them."""
    order = np.lexsort([place, name, text])
    text, place, name = text[order], place[order], name[order]
    some = np.ones(len(text), bool)
    some[2:] = (text[2:] != text[:-2]) | (name[2:] != name[:-2])
    return text[some], place[some], name[some]


def _alike(parsed: ParsedBatch, found: list[np.ndarray]) -> list[np.ndarray]:
    """Places of each text's bare passages that are the same as one found to repeat (given as ``~place``)."""
    text, place, name = parsed.bare_passages()
    cuts = np.searchsorted(text, np.arange(1, len(found)))
    own = zip(np.split(place, cuts), np.split(name, cuts), found, strict=True)
    return [p[np.isin(n, n[np.isin(p, ~f[f < 0])])].astype(np.int32) for p, n, f in own]


def _parts(texts: list[bytes]) -> Iterator[slice]:
    begin = size = 0
    for i, t in enumerate(texts):
        if i > begin and size + len(t) > BATCH_CHARS:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(t)
    if begin < len(texts):
        yield slice(begin, len(texts))


def _lists(rows: list[dict[str, np.ndarray]]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(next(iter(r.values()))) for r in rows)]).astype(np.int32)
    names = list(rows[0])
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(np.concatenate([r[n] for r in rows])) for n in names], names))


def _shared(rows: DataFrame, weight: str = "1") -> DataFrame:
    """The stored ``rows`` whose ``hash`` more than one has."""
    often = rows.groupBy("hash").agg(F.expr(f"sum({weight})").alias("n")).where("n > 1").select("hash")
    return rows.join(snapshot(often, "repeated-hashes"), "hash", "left_semi")  # stored, so that Spark may split a frequent hash


def _judge(runs: DataFrame, purpose: str) -> DataFrame:
    """The ``runs`` that are repeated as a whole (``times``) or may share some passages with others (``mixed``), with one ``speaker`` for equal ones."""
    alike = runs.groupBy("inner", "around").agg(F.count("*").alias("times"), F.min("key").alias("speaker"))
    mixed = alike.groupBy("inner").agg((F.min("around") != F.max("around")).alias("mixed"))
    return snapshot(runs.join(alike.join(mixed, "inner").where("times > 1 OR mixed"), ["inner", "around"]), purpose)


def _open_runs(judged: DataFrame, first: str) -> DataFrame:
    """For each speaker the runs whose passages have to be compared one by one."""
    run = F.struct(first, "count", F.least("times", F.lit(2)).cast("int").alias("times"))
    return judged.where("mixed AND key = speaker").groupBy("key").agg(F.collect_list(run).alias("open"))


def _repeated_words(suspects: DataFrame, words: int) -> DataFrame:
    """``key``, ``start`` and ``stop`` of stretches made of repeated passages of ``words`` words, from the groups in ``worded``."""
    judged = _judge(suspects.select("key", F.inline("worded")), "judged-words")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                first, count, times = (own.values.field(i).to_numpy() for i in range(3))
                at, passages = ragged(first.astype(np.int64), count.astype(np.int64)), WordPassages([text], words)
                start, stop = passages.starts[at], passages.ends[at + words - 1]
                places = [passages.offsets[x].astype(np.int32) for x in (start, stop)]
                columns = passages.slices.hashes(start, stop).view(np.int64), np.full(len(at), key), *places, np.repeat(times, count)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "key", "start", "stop", "times"])

    texts = suspects.select("key", "text").join(_open_runs(judged, "first"), "key")
    spelled = snapshot(texts.mapInArrow(spell, "hash long, key long, start int, stop int, times int"), "word-edges")
    return judged.where("times > 1").select("key", "start", "stop").union(_shared(spelled, "times").where("times = 1").select("key", "start", "stop"))


def repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, words: int | None = None) -> DataFrame:
    """Where ``docs`` (``key`` and binary ``text``) has passages of ``length`` bytes that also start elsewhere.

    Returns for each ``key`` that has some their places, as ``ranges`` of starts. With ``words``,
    ``worded`` has the ``start`` and ``stop`` of what repeated passages of so many words cover. Rows with
    equal keys must have equal texts.
    """
    if length < 2 * REACH + TRIGGER + 1:
        raise ValueError(f"passages must have more than {2 * REACH + TRIGGER} bytes")
    long_enough = docs.where(F.octet_length("text") >= (min(length, 2 * words - 1) if words else length))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in _parts(texts):
                parsed = ParsedBatch(texts[part], length)
                (t1, p1, h1), (t2, p2, h2) = parsed.phrases(), first_two(*parsed.bare_passages())
                columns = np.append(h1, h2).view(np.int64), keys[part][np.append(t1, t2)], np.append(p1, ~p2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "key", "place"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in _parts(texts):
                parsed = ParsedBatch(texts[part], length)
                found = [np.sort(p.values.to_numpy()) for p in batch.column(2)[part]]
                bare = _alike(parsed, found)
                runs = [parsed.runs(k, p) for k, p in enumerate(found)]
                some = np.array([bool(len(b) + len(r["start"])) for b, r in zip(bare, runs, strict=True)])
                columns = [batch.column(0)[part], batch.column(1)[part], _lists([{"start": b, "count": np.ones(len(b), np.int32)} for b in bare]), _lists(runs)]
                if words:
                    lone = parsed.lone(found)
                    which = parsed.room_for(words, lone)
                    text, groups = WordPassages([texts[part][k] for k in which], words).groups(parsed, which, lone)
                    ends = np.searchsorted(text, np.arange(len(found) + 1))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays([pa.array(g) for g in groups.values()], list(groups))))
                    some |= np.diff(ends) > 0
                yield pa.RecordBatch.from_arrays(columns, ["key", "text", "bare", "runs", "worded"][: len(columns)]).filter(pa.array(some))

    schema = f"key long, text binary, bare {RANGES}, runs array<struct<inner long, around long, start int, count int>>"
    if words:  # a passage of few letters may have no phrase inside, so texts without repeated phrases are read too
        schema += ", worded array<struct<inner long, around long, start int, stop int, first int, count int>>"
    with passing_snapshot(long_enough.mapInArrow(parse, "hash long, key long, place int"), "phrases") as phrases:
        places = _shared(phrases).groupBy("key").agg(F.collect_list("place").alias("places"))
        known = long_enough.join(places, "key", "left" if words else "inner").select("key", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
        suspects = snapshot(known.mapInArrow(find, schema), "suspects")

    judged = _judge(suspects.select("key", F.inline("runs")), "judged")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                start, count, times = (own.values.field(i).to_numpy() for i in range(3))
                at = ragged(start.astype(np.int64), count.astype(np.int64))
                hashes = Slices(np.frombuffer(text.as_buffer(), np.uint8)).hashes(at, at + length).view(np.int64)
                columns = hashes, np.full(len(at), key), at.astype(np.int32), np.repeat(times, count)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "key", "place", "times"])

    texts = suspects.select("key", "text")
    spelled = snapshot(texts.join(_open_runs(judged, "start"), "key").mapInArrow(spell, "hash long, key long, place int, times int"), "edges")
    ranges = [
        suspects.select("key", F.inline("bare")),
        judged.where("times > 1").select("key", "start", "count"),
        _shared(spelled, "times").where("times = 1").select("key", F.col("place").alias("start"), F.lit(1).alias("count")),
    ]
    union = ranges[0].union(ranges[1]).union(ranges[2])
    if not words:
        return union.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))
    worded = _repeated_words(suspects, words).select("key", F.lit(None).alias("range"), F.struct("start", "stop").alias("stretch"))
    both = union.select("key", F.struct("start", "count").alias("range"), F.lit(None).alias("stretch")).union(worded)
    return both.groupBy("key").agg(F.collect_list("range").alias("ranges"), F.collect_list("stretch").alias("worded"))


def repeated_word_passages(docs: DataFrame, words: int) -> DataFrame:
    """``key``, ``start`` and ``stop`` (in bytes) of each passage of ``words`` words in ``docs`` that also starts elsewhere.

    ``docs`` has ``key`` and binary ``text``. Passages are compared only where
    a shorter word run inside, picked by its hash, is repeated too.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in _parts(texts):
                text, name = WordPassages(texts[part], words).marks()
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(keys[part][text])], ["hash", "key"])

    marks = snapshot(docs.mapInArrow(mark, "hash long, key long"), "word-runs")
    known = _shared(marks).groupBy("key").agg(F.collect_set("hash").alias("marks"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in _parts(texts):
                own = [m.values.to_numpy().view(np.uint64) for m in batch.column(2)[part]]
                text, name, start, stop = WordPassages(texts[part], words).passages(own)
                columns = name.view(np.int64), keys[part][text], start.astype(np.int32), stop.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "key", "start", "stop"])

    suspects = docs.join(known, "key").select("key", "text", "marks")
    return _shared(snapshot(suspects.mapInArrow(find, "hash long, key long, start int, stop int"), "word-passages")).select("key", "start", "stop")


def _covered(size: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie between a start and its stop."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, stop, -1)
    return np.cumsum(depth[:-1]) > 0


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` without the characters of which it has only a part."""
    head = (data & 0xC0) != 0x80
    head[:1] = True
    heads = np.flatnonzero(head)
    return np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.append(heads, len(data))))


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = PASSAGE_BYTES, whole_characters: bool = False, words: int | None = None, clean_words: int | None = None) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_removed`` and ``n_spans``: its UTF-8 text without repeated passages.

    Removes every byte covered by a string of ``length`` bytes that also starts
    elsewhere, in the same text or another; with ``words``, also every passage of so many
    words that does, however short. ``kept_text`` is binary, as a cut may
    fall inside a character (with ``whole_characters``, those stay whole), and NULL where nothing is removed; ``n_spans`` counts
    the removed stretches. With ``clean_words``, ``clean_text`` is the text without these and without
    repeated passages of so many words, in whole characters and NULL as before; the other columns stay as they are. NULL texts count as empty. Rows that repeat both id and text are
    copies of each other. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.drop("kept_text", "n_removed", "n_spans", *["clean_text"] * bool(clean_words)).withColumn("_key", F.xxhash64(F.col(id_column), F.col(text_column)))
    keyed = rows.select(F.col("_key").alias("key"), text.alias("text"))
    ranges = repeated_passages(keyed, length, clean_words)
    if words:
        # A range covers start to start + count + length - 1, so the count of a shorter passage is negative.
        worded = repeated_word_passages(keyed, words).select("key", "start", (F.col("stop") - F.col("start") - (length - 1)).alias("count"))
        both = ranges.select("key", F.inline("ranges")).union(worded)
        ranges = both.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))
    found = {"ranges": "_ranges"} | ({"worded": "_worded"} if clean_words else {})
    marked = rows.join(ranges.select(F.col("key").alias("_key"), *[F.col(c).alias(a) for c, a in found.items()]), "_key", "left").select(*rows.drop("_key").columns, *found.values())
    at, given = marked.columns.index(text_column), len(marked.columns) - len(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept: list[bytes | None] = []
            clean: list[bytes | None] = []
            removed, spans = [], []
            for i, (text, own) in enumerate(zip(batch.column(at), batch.column(given), strict=True)):
                if not own.is_valid:
                    kept.append(None)
                    clean.append(None)
                    removed.append(0)
                    spans.append(0)
                    continue
                data = np.frombuffer(text.as_buffer(), np.uint8)
                start, count = (own.values.field(i).to_numpy() for i in range(2))
                gone = _covered(len(data), start, start + count + length - 1)
                if clean_words:
                    start, stop = (batch.column(given + 1)[i].values.field(k).to_numpy() for k in range(2))
                    clean.append(data[~_whole_characters(data, gone | _covered(len(data), start, stop))].tobytes())
                if whole_characters:
                    gone = _whole_characters(data, gone)
                kept.append(data[~gone].tobytes() if gone.any() else None)
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            columns = [*batch.columns[:given], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            if clean_words:
                columns.append(pa.array(clean, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    added = [StructField("kept_text", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]
    schema = StructType([*marked.drop(*found.values()).schema.fields, *added, *[StructField("clean_text", BinaryType())] * bool(clean_words)])
    names = schema.names
    return marked.mapInArrow(cut, schema)

"""Spelling variants: words of a corpus and the common words they differ from by one letter.

Every word ends in a terminator and is written in all its rotations, as in a
permuterm index. In the rotation that begins after an edited letter, that letter comes
last. So words that differ by one replaced letter share the rotation's beginning,
and a word that lacks the letter is that beginning. Sorted, such rotations lie next to
each other. A scan of each group then gives every word its number of neighbours
and its most frequent one, without writing out pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.sources.storage import snapshot

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of Latin letters; the range has the accented ones, and the signs for times and divided by.
WORD = "[A-Za-zÀ-ÿ]+"
#: Ends every word; it sorts before all letters.
TERMINATOR = "$"
MIN_LETTERS, MIN_COUNT = 7, 2
#: A variant's form is so many times as frequent.
FORM_RATIO = 10


def count_words(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each word of enough letters occurs, with A-Z in lower case. NULL texts have no words."""
    words = docs.select(F.explode(F.regexp_extract_all(F.translate(text_column, UPPER, LOWER), F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of every word, one row each: ``shared``, what neighbours have in common, and ``whole``.

    Where ``whole`` is false, the rotation's last letter is left out of ``shared``: it is the one that
    neighbours replace or lack. ``first`` tells whether a word that lacks it is to be counted
    here. Without one letter of a double letter a word is the same whichever goes, so only the first one counts.
    """
    n, at = F.length("word"), F.col("at")
    places = words.select("word", "n", F.posexplode(F.sequence(F.lit(0), n)).alias("at", "_"))
    after = F.concat(F.expr("substr(word, at + 1)"), F.lit(TERMINATOR))
    whole = F.struct(F.concat(after, F.expr("substr(word, 1, at)")).alias("shared"), F.lit(True).alias("whole"), F.lit(True).alias("first"))
    letter, previous = F.expr("substr(word, at, 1)"), F.expr("substr(word, at - 1, 1)")
    open_end = F.struct(
        F.concat(after, F.expr("substr(word, 1, at - 1)")).alias("shared"), F.lit(False).alias("whole"), ((at == 1) | (letter != previous)).alias("first")
    )
    both = F.when(at > 0, F.array(whole, open_end)).otherwise(F.array(whole))
    return places.select("word", "n", F.inline(both))


def near_words(words: DataFrame) -> DataFrame:
    """For every word with a neighbour: ``n_near``, their number, and ``nearest``, the most frequent one (``less``, minus its count, and ``word``).

    Two words are neighbours if they differ by exactly one inserted, deleted or
    replaced letter. A group of rotations has at most one word for each letter of the alphabet
    and one that lacks the letter, so no group grows with the corpus.
    """
    me = F.struct((-F.col("n")).alias("less"), "word")
    group = Window.partitionBy("shared")
    everyone = group.orderBy("less", "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rotations(words).withColumn("less", -F.col("n"))
    open_end, first = ~F.col("whole"), ~F.col("whole") & F.col("first")

    def best(who, place: int):
        """The most frequent, or second most frequent, of those in the group."""
        return F.nth_value(F.when(who, me), place, ignoreNulls=True).over(everyone)

    scanned = rows.select(
        "word", "whole", "first",
        F.count_if(open_end).over(group).alias("n_open"),
        F.count_if(first).over(group).alias("n_first"),
        F.count_if("whole").over(group).alias("n_whole"),
        best(open_end, 1).alias("open_1"), best(open_end, 2).alias("open_2"), best(first, 1).alias("first_1"), best(F.col("whole"), 1).alias("whole_1"),
    )
    replaced = F.when(F.col("open_1.word") == F.col("word"), F.col("open_2")).otherwise(F.col("open_1"))
    longer_or_shorter = F.when(F.col("first"), F.col("whole_1"))
    near = F.when(F.col("whole"), F.col("first_1")).otherwise(F.least(replaced, longer_or_shorter))
    n_near = F.when(F.col("whole"), F.col("n_first")).otherwise(F.col("n_open") - 1 + F.when(F.col("first"), F.col("n_whole")).otherwise(0))
    found = scanned.select("word", n_near.alias("n_near"), near.alias("near")).where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("nearest"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms (``word``, ``form``) lead from each word.

    Every round follows twice as many steps as the one before. Forms grow more frequent by a
    ratio at each step, so there are few rounds and no circles.
    """
    found = snapshot(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = snapshot(found.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        found = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return found


def group_spellings(
    docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """Every word of the corpus with the more common word that it probably stands for.

    Returns ``word``; ``form``, its most frequent neighbour (of equals the first in code-point order) if that
    is ``form_ratio`` times as frequent, else NULL; ``root``, where the forms lead, or the word itself; ``n``,
    its occurrences; ``n_near``, its neighbours; and ``form_n``, the form's
    occurrences. Words of fewer than ``min_letters`` letters or ``min_count`` occurrences are left out.
    """
    words = snapshot(count_words(docs, text_column, min_letters, min_count), "words")
    joined = words.join(near_words(words), "word", "left")
    form_n = -F.col("nearest.less")
    is_form = form_n >= F.col("n") * form_ratio
    found = joined.select(
        "word", F.when(is_form, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, form_n).alias("form_n")
    )
    found = snapshot(found, "spellings")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Drivers who are probably registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.config import DEFAULT_SETTINGS, RideSettings
from ridelens.functions.text import strip_titles, trim_unicode
from ridelens.sources.storage import snapshot

MAX_EDITS = 2


def _part_bounds(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the i-th of ``MAX_EDITS + 1`` even parts of a text; later parts take the rest."""
    parts = MAX_EDITS + 1
    size, longer = F.floor(length / parts).cast("int"), length % parts
    extra = F.greatest(longer - (parts - i), F.lit(0))
    return (size * i + extra).cast("int"), (size + (F.lit(i) >= parts - longer).cast("int")).cast("int")


def _keys(parts: list[Column]) -> Column:
    return F.inline(F.array(*parts))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of one ``block`` that at most ``MAX_EDITS`` edits turn into each other, as ``block, name, other, distance``.

    A name cut into one part more than there may be edits keeps one part unedited, so the other name holds that
    part at about the same place. Only names that share such a part are compared. For each part there is a
    short range of places: edits before it can't move it farther than there are parts before it, nor those after it.

    The parts of all names take many times the room of the names, which Spark's estimate of their size leaves out.
    They are therefore joined by sorting and never gathered on the driver.
    """
    length = F.length("name")
    own = []
    for i in range(MAX_EDITS + 1):
        start, size = _part_bounds(length, i)
        own.append(F.struct(length.alias("size"), F.lit(i).alias("part"), F.substring("name", start + 1, size).alias("piece")))
    searched = []
    for shorter in range(MAX_EDITS + 1):
        for i in range(MAX_EDITS + 1):
            start, size = _part_bounds(length - shorter, i)
            for move in range(max(-i, shorter - (MAX_EDITS - i)), min(i, shorter + MAX_EDITS - i) + 1):
                piece = F.when((length > shorter) & (start + move >= 0), F.substring("name", start + move + 1, size))
                searched.append(F.struct((length - shorter).alias("size"), F.lit(i).alias("part"), piece.alias("piece")))
    short = names.select("block", "name", _keys(own))
    long = names.select("block", F.col("name").alias("other"), _keys(searched)).where("piece IS NOT NULL")
    pairs = short.join(long.hint("merge"), ["block", "size", "part", "piece"]).where((F.length("name") < F.length("other")) | (F.col("name") < F.col("other")))
    found = pairs.select("block", "name", "other").distinct().withColumn("distance", F.levenshtein("name", "other", MAX_EDITS))
    return found.where("distance >= 0")


def driver_matches(drivers: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pairs of driver ids with the same age and city and nearly the same name, and the least number of edits between the names.

    Titles, case and repeated white space in names don't count, nor do case and surrounding white space of cities. Records
    without age, city or name match nothing. An id listed more than once matches by any of its records.
    """
    name = F.lower(F.regexp_replace(strip_titles("name", settings.name_titles), r"(?U)\s+", " "))
    block = F.struct("age", F.lower(trim_unicode("city")).alias("city"))
    complete = drivers.where("driver_id IS NOT NULL AND age IS NOT NULL AND city IS NOT NULL")
    people = snapshot(complete.select("driver_id", block.alias("block"), name.alias("name")).where("name != ''").distinct(), "people")
    names = people.select("block", "name").distinct()
    equal = names.select("block", "name", F.col("name").alias("other"), F.lit(0).alias("distance"))
    left = people.select("block", "name", F.col("driver_id").alias("a"))
    right = people.select("block", F.col("name").alias("other"), F.col("driver_id").alias("b"))
    alike = similar_names(names).union(equal)
    # Sorted, since stored names are compressed and may look small enough to gather. Equal names give a pair once.
    pairs = alike.join(left.hint("merge"), ["block", "name"]).join(right.hint("merge"), ["block", "other"]).where("a < b OR (a != b AND distance > 0)")
    ids = F.least("a", "b").alias("driver_id_a"), F.greatest("a", "b").alias("driver_id_b")
    return pairs.groupBy(*ids).agg(F.min("distance").alias("name_distance"))

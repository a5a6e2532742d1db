"""Bringing a stored wide table up to date with new exports of rides and drivers.

The stored table has one row per ride. Rides that a later export holds again are replaced whole,
new ones are added, and every ride gets its driver's current attributes, old rides too. The result is the same as from a
build from scratch, and merging the same exports again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.config import DEFAULT_SETTINGS, RideSettings
from ridelens.plans.driver_history import ATTRIBUTES
from ridelens.plans.enrich import clean_rides, join_drivers


def with_drivers(cleaned: DataFrame, history: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The wide rows of cleaned rides with the current attributes of their drivers; unknown and NULL driver ids leave them NULL."""
    current = history.where("is_current").select("driver_id", *ATTRIBUTES)
    return join_drivers(cleaned, current, settings)


def first_wide_table(rides: DataFrame, history: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The wide table of ``rides``, which hold each ride once."""
    return with_drivers(clean_rides(rides, settings).drop("received_at"), history, settings)


def last_lines(exported: DataFrame) -> DataFrame:
    """Each ride as its last line has it, by ``file_name`` and ``line_no``, which are dropped. Lines without a ride id are left out."""
    others = [c for c in exported.columns if c not in ("ride_id", "file_name", "line_no")]
    last = exported.where("ride_id IS NOT NULL").groupBy("ride_id").agg(F.max_by(F.struct(*others), F.struct("file_name", "line_no")).alias("last"))
    return last.select("ride_id", "last.*")


def merge_exports(stored: DataFrame, exported: DataFrame, history: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``stored`` wide table after the ``exported`` ride lines, with the drivers' current attributes from ``history``."""
    new = clean_rides(last_lines(exported), settings)
    kept = stored.withColumnRenamed("city_ride", "city").select(new.columns).join(new.select("ride_id"), "ride_id", "left_anti")
    return with_drivers(kept.unionByName(new), history, settings).select(stored.columns)

"""The star schema, loaded month by month with keys that later loads never change.

Keys that rank all members (see ``ridelens.plans.star``) shift when a new member appears. Here every
dimension is a stored table that only grows: a load looks up its members, and those not yet there get the
numbers after the largest key. Facts are stored per load, so a load that is repeated
replaces its own rows and adds no members.
"""

from __future__ import annotations

import datetime
import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.config import DEFAULT_SETTINGS, RideSettings
from ridelens.operators.relational import with_dense_key
from ridelens.plans import star
from ridelens.plans.enrich import build_driver_side, build_ride_side
from ridelens.sources.storage import snapshot

# Per dimension: its key, how the plans that rank all members build it, and the order in which new members are numbered.
DIMENSIONS = {
    "city": ("location_id", star.dim_city, ["state", "city_name"]),
    "date": ("date_id", star.dim_date, ["full_date"]),
    "discount": ("discount_id", star.dim_discount, ["discount_name", "discount_percentage"]),
    "ride_category": ("category_id", star.dim_ride_category, ["category_name"]),
}


def received_months(rides: DataFrame) -> list[datetime.date]:
    """First days of the UTC months in which rides were received, earliest first."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / 86400).cast("int"))
    return sorted(r[0] for r in rides.where("received_at IS NOT NULL").select(F.trunc(day, "month")).distinct().collect())


def received_in(rides: DataFrame, month: datetime.date) -> DataFrame:
    """The rides received in the UTC month that begins on ``month``; the filter reaches the scan."""

    def moment(day: datetime.date):
        return F.timestamp_seconds(F.lit((day - datetime.date(1970, 1, 1)).days * 86400))

    after = (month.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
    return rides.where((F.col("received_at") >= moment(month)) & (F.col("received_at") < moment(after)))


def _new_rows(found: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``found`` that ``stored`` lacks, NULL being a value."""
    same = reduce(lambda a, b: a & b, [found[c].eqNullSafe(stored[c]) for c in columns])
    return found.join(stored, same, "left_anti")


def _extend(found: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Adds the rows of ``found`` that the table at ``path`` lacks and returns the table. One that doesn't exist begins empty."""
    spark = found.sparkSession
    found.limit(0).write.mode("ignore").parquet(path)
    new = snapshot(_new_rows(found, spark.read.parquet(path), columns), "new-rows")
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _extend_dimension(name: str, members: DataFrame, w: DataFrame, load: datetime.date, root: str) -> DataFrame:
    """Adds a load's new members to a stored dimension, numbered on from its largest key in the order of that dimension."""
    key, build, order = DIMENSIONS[name]
    spark, path = w.sparkSession, os.path.join(root, f"dim_{name}")
    found = build(w, members).withColumn("first_load", F.lit(load))
    found.limit(0).write.mode("ignore").parquet(path)
    stored = spark.read.parquet(path)
    new = _new_rows(found, stored, [c for c in found.columns if c not in (key, "first_load")]).drop(key)
    largest = stored.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    numbered = with_dense_key(new, order, key).withColumn(key, F.col(key) + largest)
    numbered = snapshot(numbered, "new-members")
    if not numbered.isEmpty():
        numbered.coalesce(1).write.mode("append").parquet(path)  # one file, so that it appears whole or not at all
    return spark.read.parquet(path)


def load_star(rides: DataFrame, drivers: DataFrame, load: datetime.date, root: str, settings: RideSettings = DEFAULT_SETTINGS) -> None:
    """Loads ``rides`` into the star schema stored in the folder ``root`` as the load named ``load``."""
    w = snapshot(star.ride_part(build_ride_side(rides, drivers, settings)), "load-rides")
    drivers_on_rides = snapshot(build_driver_side(rides, drivers, settings), "load-drivers")
    members = snapshot(star.side_members(drivers_on_rides, w), "load-members")
    dims = {name: _extend_dimension(name, members, w, load, root) for name in DIMENSIONS}

    people = star.dim_driver(drivers_on_rides, dims["city"])
    _extend(people, os.path.join(root, "dim_driver"), people.columns)

    facts = star.fact_ride(w, dims["city"], dims["discount"], dims["ride_category"], dims["date"])
    run = time.time_ns()
    facts.write.parquet(os.path.join(root, "fact_ride", f"run={run}"))
    w.sparkSession.createDataFrame([(load, run)], "load date, run long").coalesce(1).write.mode("append").parquet(os.path.join(root, "loads"))


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored dimensions and the facts of every load's last finished run."""
    runs = spark.read.parquet(os.path.join(root, "loads")).groupBy("load").agg(F.max("run").alias("run")).collect()  # a row for each load
    tables = {f"dim_{name}": spark.read.parquet(os.path.join(root, f"dim_{name}")) for name in [*DIMENSIONS, "driver"]}
    return tables | {"fact_ride": spark.read.parquet(*[os.path.join(root, "fact_ride", f"run={r['run']}") for r in runs])}


def member_list(tables: dict[str, DataFrame]) -> DataFrame:
    """Every member of the four keyed dimensions: its key, its name, the state of cities, and the load that brought it."""
    names = {"city": "city_name", "date": "full_date", "discount": "discount_name", "ride_category": "category_name"}
    parts = [
        tables[f"dim_{d}"].select(
            F.lit(d).alias("dimension"), F.col(DIMENSIONS[d][0]).alias("member_id"), F.col(name).cast("string").alias("name"),
            (F.col("state") if d == "city" else F.lit(None).cast("string")).alias("state"), "first_load",
        )
        for d, name in names.items()
    ]
    return reduce(DataFrame.unionByName, parts)

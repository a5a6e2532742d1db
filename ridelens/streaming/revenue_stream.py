"""Net revenue per ride day, kept current as ride records land.

Records can land a month after their ride, so no day is ever closed. Each
micro-batch is summed per day like any batch job, added to the stored totals,
and written as their next version: one row per ride day, so a version stays as small as
the calendar. Readers take the newest version. A batch that is repeated after a
failure starts from the version before it, so nothing is counted twice.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.config import DEFAULT_SETTINGS, RideSettings
from ridelens.operators.aggregates import MONEY_SUM_TYPE
from ridelens.plans.enrich import build_ride_side

VERSION = ["batch_id", "written_at"]


def _newest(versions: DataFrame) -> DataFrame:
    newest = versions.select(F.max(F.struct(*VERSION))).scalar()
    return versions.where(F.struct(*VERSION) == newest).drop(*VERSION)


def add_to_totals(rides: DataFrame, drivers: DataFrame, table_dir: str, batch_id: int, settings: RideSettings = DEFAULT_SETTINGS) -> None:
    """Adds the net fares of ``rides`` to the totals stored before batch
    ``batch_id`` and stores the result as that batch's version. Undated rides
    are left out and unknown fares skipped. Batch 0 starts from nothing."""
    fare = F.col("net_fare_usd").cast(MONEY_SUM_TYPE).alias("revenue")
    totals = build_ride_side(rides, drivers, settings).where(F.col("date").isNotNull()).select("date", fare)
    if batch_id > 0:
        earlier = rides.sparkSession.read.parquet(table_dir).where(F.col("batch_id") < batch_id)
        totals = totals.unionByName(_newest(earlier))
    version = os.path.join(table_dir, f"batch_id={batch_id}", f"written_at={time.time_ns()}")
    totals.groupBy("date").agg(F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue")).coalesce(1).write.parquet(version)


def run_daily_revenue(
    ride_stream: DataFrame,
    drivers: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    settings: RideSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Processes every ride available now, updates the day totals in
    ``table_dir`` and returns the finished query. Run again with the same
    ``checkpoint_dir`` to continue."""
    query = (
        ride_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda rides, batch_id: add_to_totals(rides, drivers, table_dir, batch_id, settings))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_daily_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current net revenue of every ride day."""
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    return _newest(spark.read.parquet(table_dir)).select("date", revenue.alias("revenue_per_day"))

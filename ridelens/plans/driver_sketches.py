"""How many drivers were active per day, week and month, from small stored summaries of the days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**PRECISION counters to a sketch: a standard error below 1 %, and 16 KB for a busy day.
PRECISION = 14


def daily_driver_sketches(w: DataFrame) -> DataFrame:
    """One row per ride date: ``date``, ``drivers`` (a sketch of its distinct drivers) and ``n_rides``.

    Undated rides and those without a driver are left out. Store the result: sketches of several days
    merge into that of their union, so longer periods need no second look at the rides.
    """
    known = w.where("date IS NOT NULL AND driver_id IS NOT NULL")
    return known.groupBy("date").agg(F.hll_sketch_agg("driver_id", PRECISION).alias("drivers"), F.count("*").alias("n_rides"))


def drivers_by_period(days: DataFrame) -> DataFrame:
    """Estimated distinct drivers and exact number of rides of every day, week (from Monday), month and of the whole time.

    ``days`` holds daily summaries; ``first_day`` is the period's first calendar day, and for the whole time the earliest date.
    """
    starts = {"day": F.col("date"), "week": F.trunc("date", "week"), "month": F.trunc("date", "month"), "all": F.lit(None).cast("date")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("first_day")) for name, start in starts.items()])
    merged = days.select("*", F.inline(periods)).groupBy("period", "first_day").agg(
        F.min("date").alias("earliest"), F.hll_sketch_estimate(F.hll_union_agg("drivers")).cast("double").alias("n_drivers_approx"), F.sum("n_rides").alias("n_rides")
    )
    return merged.select("period", F.coalesce("first_day", "earliest").alias("first_day"), "n_drivers_approx", "n_rides")

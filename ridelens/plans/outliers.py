"""Rides whose fare is far from what such rides usually cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.plans.profiling import exact_quantiles
from ridelens.sources.storage import snapshot

#: Makes the median deviation of normally distributed values equal their standard deviation.
NORMAL_SPREAD = 1.4826
FAR = 3.0


def _medians(counts: DataFrame) -> DataFrame:
    """``i`` and the exact median of ``v`` per ``i``, from how often (``n``) each value occurs; values are sorted in ranges, not per group."""
    ranged = snapshot(counts.repartitionByRange("i", "v").withColumn("part", F.spark_partition_id()), "fare-counts")
    return exact_quantiles(ranged, [0.5]).select("i", F.col("q")[0].alias("median"))


def fare_outliers(w: DataFrame, far: float = FAR) -> DataFrame:
    """Rides whose net fare differs from the median of their category by more than ``far`` times the usual spread.

    The spread is the median absolute deviation, scaled to match a standard deviation. Unlike the
    standard deviation it isn't widened by the very fares that are sought. ``score`` counts
    spreads; it is NULL where the spread is 0 and any other fare than the median qualifies.
    """
    category: Column = F.coalesce(F.concat(F.lit("="), "ride_category"), F.lit(""))
    rides = w.where("net_fare_usd IS NOT NULL").select("ride_id", "driver_id", "city_ride", "date", "ride_category", "net_fare_usd", category.alias("i"))
    counts = snapshot(rides.groupBy("i", F.col("net_fare_usd").alias("v")).agg(F.count("*").alias("n")), "fares")
    medians = snapshot(_medians(counts), "fare-medians")
    off = F.abs(F.col("v") - F.col("median"))
    deviations = counts.join(medians, "i").groupBy("i", off.alias("v")).agg(F.sum("n").alias("n"))
    spreads = _medians(deviations).select("i", (F.col("median") * NORMAL_SPREAD).alias("spread"))
    usual = snapshot(medians.join(spreads, "i"), "usual-fares")  # a row for each category
    distance = F.col("net_fare_usd") - F.col("median")
    found = rides.join(usual, "i").where(F.abs(distance) > far * F.col("spread"))
    score = F.when(F.col("spread") > 0, distance / F.col("spread"))
    return found.select("ride_id", "driver_id", "city_ride", "date", "ride_category", "net_fare_usd", F.col("median").alias("median_fare"), score.alias("score"))


# DuckDB statement of the report, over a relation ``wide``.
FARE_OUTLIERS_SQL = """
WITH m AS (SELECT *, median(net_fare_usd) OVER (PARTITION BY ride_category) AS median_fare FROM wide WHERE net_fare_usd IS NOT NULL),
s AS (SELECT *, 1.4826 * median(abs(net_fare_usd - median_fare)) OVER (PARTITION BY ride_category) AS spread FROM m)
SELECT ride_id, driver_id, city_ride, date, ride_category, net_fare_usd, median_fare,
       CASE WHEN spread > 0 THEN (net_fare_usd - median_fare) / spread END AS score
FROM s WHERE abs(net_fare_usd - median_fare) > 3 * spread
"""

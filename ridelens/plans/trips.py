"""Duration, distance and fare reports over the wide ride table ``w``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.relational import rows_at_max, rows_at_min


def avg_duration(w: DataFrame) -> DataFrame:
    """Mean ride duration in minutes."""
    return w.agg(F.avg("duration_min").alias("avg_duration"))


def shortest_rides(w: DataFrame) -> DataFrame:
    """Every wide row tied at the shortest known duration."""
    return rows_at_min(w, "duration_min")


def longest_rides(w: DataFrame) -> DataFrame:
    """Every wide row tied at the longest known duration."""
    return rows_at_max(w, "duration_min")


def _count_by_test(w: DataFrame, test) -> DataFrame:
    return w.groupBy(test.alias("matches")).agg(F.count(F.lit(1)).alias("n"))


def rides_at_duration(w: DataFrame, minutes: float = 2.0) -> DataFrame:
    """Rides whose duration equals ``minutes``: true, false and unknown counts."""
    return _count_by_test(w, F.col("duration_min") == F.lit(float(minutes)))


def rides_within_duration(w: DataFrame, minutes: float = 5.0) -> DataFrame:
    """Rides lasting at most ``minutes``: true, false and unknown counts."""
    return _count_by_test(w, F.col("duration_min") <= F.lit(float(minutes)))


def _ratio_stats(w: DataFrame, num: str, den: str, suffix: str) -> DataFrame:
    ratio = F.try_divide(F.col(num), F.col(den))
    return w.select(ratio.alias("__ratio")).agg(
        F.min("__ratio").alias(f"min_{suffix}"),
        F.max("__ratio").alias(f"max_{suffix}"),
        F.avg("__ratio").alias(f"mean_{suffix}"),
    )


def fare_per_minute(w: DataFrame, fare: str = "gross_fare_usd") -> DataFrame:
    """Least, greatest and mean fare per minute over rides (a mean of ratios)."""
    return _ratio_stats(w, fare, "duration_min", "fare_per_min")


def fare_per_km(w: DataFrame, fare: str = "gross_fare_usd") -> DataFrame:
    """Least, greatest and mean fare per kilometre over rides (a mean of ratios)."""
    return _ratio_stats(w, fare, "distance_km", "fare_per_km")


def _spread(c: str, label: str) -> list:
    return [F.var_samp(c).alias(f"variance_{label}"), F.stddev_samp(c).alias(f"sd_{label}")]


def long_range_fare_spread(w: DataFrame) -> DataFrame:
    """Sample variance and standard deviation of net fares of long-range rides."""
    return w.where(F.col("ride_category") == F.lit("long_range")).agg(*_spread("net_fare_usd", "net_fare"))


def fare_spread_by_category(w: DataFrame) -> DataFrame:
    """Sample variance and standard deviation of net fares per ride category."""
    return w.groupBy("ride_category").agg(*_spread("net_fare_usd", "net_fare"))


def distance_spread_by_category(w: DataFrame) -> DataFrame:
    """Sample variance and standard deviation of distances per ride category."""
    return w.groupBy("ride_category").agg(*_spread("distance_km", "distance_km"))


def duration_by_city(w: DataFrame) -> DataFrame:
    """Mean duration per ride city, longest first."""
    return (
        w.groupBy("city_ride")
        .agg(F.avg("duration_min").alias("avg_duration"))
        .orderBy(F.col("avg_duration").desc_nulls_last(), F.col("city_ride").asc_nulls_last())
    )


def distance_by_city(w: DataFrame) -> DataFrame:
    """Mean distance per ride city."""
    return w.groupBy("city_ride").agg(F.avg("distance_km").alias("avg_distance"))


def avg_distance(w: DataFrame) -> DataFrame:
    """Overall mean distance."""
    return w.agg(F.avg("distance_km").alias("avg_distance"))


def max_distance(w: DataFrame) -> DataFrame:
    """Longest distance."""
    return w.agg(F.max("distance_km").alias("max_distance"))


# DuckDB statements of the reports above, over a relation ``wide``.
AVG_DURATION_SQL = "SELECT avg(duration_min) AS avg_duration FROM wide"
SHORTEST_RIDES_SQL = "SELECT * FROM wide WHERE duration_min = (SELECT min(duration_min) FROM wide)"
LONGEST_RIDES_SQL = "SELECT * FROM wide WHERE duration_min = (SELECT max(duration_min) FROM wide)"
RIDES_AT_DURATION_SQL = "SELECT duration_min = 2 AS matches, count(*) AS n FROM wide GROUP BY 1"
RIDES_WITHIN_DURATION_SQL = "SELECT duration_min <= 5 AS matches, count(*) AS n FROM wide GROUP BY 1"
FARE_PER_MINUTE_SQL = """
SELECT min(r) AS min_fare_per_min, max(r) AS max_fare_per_min, avg(r) AS mean_fare_per_min
FROM (SELECT CASE WHEN duration_min <> 0 THEN gross_fare_usd / duration_min END AS r FROM wide) AS t
"""
FARE_PER_KM_SQL = """
SELECT min(r) AS min_fare_per_km, max(r) AS max_fare_per_km, avg(r) AS mean_fare_per_km
FROM (SELECT CASE WHEN distance_km <> 0 THEN gross_fare_usd / distance_km END AS r FROM wide) AS t
"""
LONG_RANGE_FARE_SPREAD_SQL = """
SELECT var_samp(net_fare_usd) AS variance_net_fare, stddev_samp(net_fare_usd) AS sd_net_fare
FROM wide WHERE ride_category = 'long_range'
"""
FARE_SPREAD_BY_CATEGORY_SQL = """
SELECT ride_category, var_samp(net_fare_usd) AS variance_net_fare, stddev_samp(net_fare_usd) AS sd_net_fare
FROM wide GROUP BY ride_category
"""
DISTANCE_SPREAD_BY_CATEGORY_SQL = """
SELECT ride_category, var_samp(distance_km) AS variance_distance_km, stddev_samp(distance_km) AS sd_distance_km
FROM wide GROUP BY ride_category
"""
DURATION_BY_CITY_SQL = "SELECT city_ride, avg(duration_min) AS avg_duration FROM wide GROUP BY city_ride"
DISTANCE_BY_CITY_SQL = "SELECT city_ride, avg(distance_km) AS avg_distance FROM wide GROUP BY city_ride"
AVG_DISTANCE_SQL = "SELECT avg(distance_km) AS avg_distance FROM wide"
MAX_DISTANCE_SQL = "SELECT max(distance_km) AS max_distance FROM wide"

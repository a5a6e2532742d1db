"""Relationship summaries: binned scatter tables and a least-squares trend.

Each binned table is one partial-then-final aggregate over grid cells, so the
work grows with the rides but the output only with the occupied cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.bins import scatter_bins


def fare_vs_duration_by_category(w: DataFrame) -> DataFrame:
    """Net fare against duration in 10 x 10 cells, per ride category."""
    return scatter_bins(w, "duration_min", "net_fare_usd", 10, 10, by="ride_category")


def fare_vs_duration_by_city(w: DataFrame) -> DataFrame:
    """Net fare against duration in 10 x 10 cells, per ride city."""
    return scatter_bins(w, "duration_min", "net_fare_usd", 10, 10, by="city_ride")


def fare_vs_duration_by_weekend(w: DataFrame) -> DataFrame:
    """Net fare against duration in 10 x 10 cells, weekend versus weekday."""
    return scatter_bins(w, "duration_min", "net_fare_usd", 10, 10, by="is_weekend")


def fare_vs_distance(w: DataFrame, fare: str = "gross_fare_usd") -> DataFrame:
    """Fare against distance in 5 km x 10 USD cells."""
    return scatter_bins(w, "distance_km", fare, 5, 10)


def fare_vs_duration_sized(w: DataFrame, fare: str = "gross_fare_usd") -> DataFrame:
    """Fare against duration in 10 x 10 cells, with the mean distance per cell."""
    return scatter_bins(w, "duration_min", fare, 10, 10, size="distance_km")


def fare_vs_speed_duration(w: DataFrame, fare: str = "gross_fare_usd") -> DataFrame:
    """Fare against speed times duration (sixty times the distance) in 300 x 10 cells."""
    x = F.col("average_speed_kmh") * F.col("duration_min")
    return scatter_bins(w, x, fare, 300, 10)


def speed_vs_duration(w: DataFrame) -> DataFrame:
    """Average speed against duration in 10 x 10 cells, per ride category."""
    return scatter_bins(w, "duration_min", "average_speed_kmh", 10, 10, by="ride_category")


def rating_vs_experience(w: DataFrame) -> DataFrame:
    """Rating against driver experience in 1 year x 0.5 cells."""
    return scatter_bins(w, "experience_years", "rating", 1, 0.5)


def rating_vs_age(w: DataFrame) -> DataFrame:
    """Rating against driver age in 5 year x 0.5 cells."""
    return scatter_bins(w, "age_years", "rating", 5, 0.5)


def fare_duration_trend(w: DataFrame, fare: str = "gross_fare_usd") -> DataFrame:
    """Ordinary least-squares line ``fare = intercept + slope * duration``.

    Both coefficients are NULL for fewer than two rows or a constant duration;
    constancy is tested with min = max, since a merged variance can be a tiny
    non-zero number.
    """
    pairs = w.select(F.col("duration_min").alias("x"), F.col(fare).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    stats = pairs.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("__lo"),
        F.max("x").alias("__hi"),
    )
    defined = (F.col("n") >= 2) & (F.col("__lo") < F.col("__hi"))
    return stats.select(
        F.when(defined, F.col("slope")).alias("slope"),
        F.when(defined, F.col("intercept")).alias("intercept"),
        "n",
    )


# DuckDB statements of the summaries above, over a relation ``wide``.
def _bins_sql(x: str, y: str, xw: float, yw: float, by: str | None = None, size: str | None = None) -> str:
    keys = f"{by}, " if by else ""
    extra = f", avg({size}) AS mean_size" if size else ""
    return f"""
SELECT {keys}CAST(floor(x / {xw}) AS BIGINT) AS x_bin, CAST(floor(y / {yw}) AS BIGINT) AS y_bin,
       count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y{extra}
FROM (SELECT {keys}CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y{', ' + size if size else ''} FROM wide) AS t
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY {keys}x_bin, y_bin
"""


FARE_VS_DURATION_BY_CATEGORY_SQL = _bins_sql("duration_min", "net_fare_usd", 10.0, 10.0, by="ride_category")
FARE_VS_DURATION_BY_CITY_SQL = _bins_sql("duration_min", "net_fare_usd", 10.0, 10.0, by="city_ride")
FARE_VS_DURATION_BY_WEEKEND_SQL = _bins_sql("duration_min", "net_fare_usd", 10.0, 10.0, by="is_weekend")
FARE_VS_DISTANCE_SQL = _bins_sql("distance_km", "gross_fare_usd", 5.0, 10.0)
FARE_VS_DURATION_SIZED_SQL = _bins_sql("duration_min", "gross_fare_usd", 10.0, 10.0, size="distance_km")
FARE_VS_SPEED_DURATION_SQL = _bins_sql("average_speed_kmh * duration_min", "gross_fare_usd", 300.0, 10.0)
SPEED_VS_DURATION_SQL = _bins_sql("duration_min", "average_speed_kmh", 10.0, 10.0, by="ride_category")
RATING_VS_EXPERIENCE_SQL = _bins_sql("experience_years", "rating", 1.0, 0.5)
RATING_VS_AGE_SQL = _bins_sql("age_years", "rating", 5.0, 0.5)
FARE_DURATION_TREND_SQL = """
SELECT CASE WHEN n >= 2 AND lo < hi THEN slope END AS slope,
       CASE WHEN n >= 2 AND lo < hi THEN intercept END AS intercept, n
FROM (SELECT regr_slope(gross_fare_usd, duration_min) AS slope,
             regr_intercept(gross_fare_usd, duration_min) AS intercept,
             count(*) AS n, min(duration_min) AS lo, max(duration_min) AS hi
      FROM wide WHERE duration_min IS NOT NULL AND gross_fare_usd IS NOT NULL) AS t
"""

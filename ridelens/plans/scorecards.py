"""Combined and approximate reports over the wide ride table ``w``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.aggregates import money_total

# Relative standard deviation of the distinct-driver sketch (HyperLogLog++).
DRIVER_SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def city_scorecard(w: DataFrame) -> DataFrame:
    """One row per ride city with volume, revenue, duration, distance, rating
    and discount figures, from a single aggregation."""
    per_city = w.groupBy("city_ride").agg(
        F.count(F.lit(1)).alias("n_rides"),
        money_total("net_fare_usd").alias("net_revenue"),
        F.avg("duration_min").alias("avg_duration"),
        F.avg("distance_km").alias("avg_distance"),
        F.avg("rating").alias("avg_rating"),
        F.median("rating").alias("median_rating"),
        F.avg("discount_percentage").alias("mean_discount"),
        F.count_if(F.col("discount_percentage") > F.lit(0.0)).alias("__discounted"),
    )
    return per_city.select(
        "city_ride", "n_rides", "net_revenue", "avg_duration", "avg_distance", "avg_rating",
        "median_rating", "mean_discount",
        (F.col("__discounted").cast("double") * F.lit(100.0) / F.col("n_rides").cast("double"))
        .alias("pct_discounted_rides"),
    )


def approx_rating_quartiles_by_city(w: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate rating quartiles per ride city from a mergeable sketch,
    with the exact number of ratings; cities without ratings are left out."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    per_city = (
        w.where(F.col("rating").isNotNull())
        .groupBy("city_ride")
        .agg(
            F.percentile_approx("rating", probs, accuracy).alias("__q"),
            F.count(F.lit(1)).alias("n_rated"),
        )
    )
    return per_city.select(
        "city_ride",
        F.col("__q")[0].alias("q25"),
        F.col("__q")[1].alias("q50"),
        F.col("__q")[2].alias("q75"),
        "n_rated",
    )


def approx_drivers_per_day(w: DataFrame, rsd: float = DRIVER_SKETCH_RSD) -> DataFrame:
    """Estimated distinct drivers per ride date, with the exact ride count.

    The sketch is merged map-side, so a day's rides are never shuffled.
    """
    return (
        w.where(F.col("date").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("date")
        .agg(
            F.approx_count_distinct("driver_id", rsd).alias("n_drivers_approx"),
            F.count(F.lit(1)).alias("n_rides"),
        )
    )


# DuckDB statement of the city scorecard, over a relation ``wide``. The sketch
# reports have no exact statement.
CITY_SCORECARD_SQL = """
SELECT city_ride, count(*) AS n_rides,
       coalesce(CAST(sum(CAST(net_fare_usd AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS net_revenue,
       avg(duration_min) AS avg_duration, avg(distance_km) AS avg_distance, avg(rating) AS avg_rating,
       quantile_cont(rating, 0.5) AS median_rating, avg(discount_percentage) AS mean_discount,
       100.0 * count_if(discount_percentage > 0) / count(*) AS pct_discounted_rides
FROM wide GROUP BY city_ride
"""

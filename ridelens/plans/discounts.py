"""Discount reports over the wide ride table ``w``.

``discount_percentage`` is a fraction from 0 to 1 despite its name, while
``pct_discounted_rides`` runs from 0 to 100; both names are kept as the
business uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.aggregates import strict_count_where


def discount_redemption(w: DataFrame) -> DataFrame:
    """Rides without an effective discount and the shares without and with one.

    Codes worth 0 (such as VIP or FREE100) count as no discount. The share is
    taken over rides with a known id and is NULL if any id is missing.
    """
    totals = w.agg(
        F.count_if(F.col("discount_percentage") == F.lit(0.0)).alias("no_discount_code"),
        strict_count_where(F.col("ride_id").cast("string") != F.lit("")).alias("__with_id"),
    )
    share = F.try_divide(F.col("no_discount_code").cast("double"), F.col("__with_id").cast("double"))
    return totals.select(
        "no_discount_code",
        share.alias("percentage_no_discount_code"),
        (F.lit(1.0) - share).alias("percentage_discount_code"),
    )


def rating_by_discount(w: DataFrame) -> DataFrame:
    """Mean and exact median rating and ride count per discount level."""
    return w.groupBy("discount_percentage").agg(
        F.avg("rating").alias("avg_rating"),
        F.median("rating").alias("median_rating"),
        F.count(F.lit(1)).alias("n_rides"),
    )


def gross_fare_by_discount(w: DataFrame) -> DataFrame:
    """Mean gross fare and ride count per discount level."""
    return w.groupBy("discount_percentage").agg(
        F.avg("gross_fare_usd").alias("avg_gross_fare"),
        F.count(F.lit(1)).alias("n_rides"),
    )


def mean_discount_by_city(w: DataFrame) -> DataFrame:
    """Mean discount fraction per ride city, zeros included, with all its rides
    counted in ``n_discounts``."""
    return w.groupBy("city_ride").agg(
        F.avg("discount_percentage").alias("discount_percentage"),
        F.count(F.lit(1)).alias("n_discounts"),
    )


def discount_usage_by_city(w: DataFrame) -> DataFrame:
    """Share (0 to 100) of each city's rides with a positive discount."""
    counts = w.groupBy("city_ride").agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.count_if(F.col("discount_percentage") > F.lit(0.0)).alias("discounted_rides"),
    )
    return counts.withColumn(
        "pct_discounted_rides",
        F.col("discounted_rides").cast("double") / F.col("total_rides").cast("double") * F.lit(100.0),
    )


def discount_effect_by_city(w: DataFrame) -> DataFrame:
    """Ride counts and mean gross and net fares per ride city, for rides with
    and without an effective discount; codes worth 0 count as none."""
    discounted = F.coalesce(F.col("discount_percentage") > 0, F.lit(False))
    groups = {"discounted": discounted, "undiscounted": ~discounted}
    fares = {"gross": "gross_fare_usd", "net": "net_fare_usd"}
    return w.groupBy("city_ride").agg(
        *[F.count_if(rows).alias(f"{name}_rides") for name, rows in groups.items()],
        *[
            F.avg(F.when(rows, F.col(column))).alias(f"avg_{fare}_{name}")
            for name, rows in groups.items()
            for fare, column in fares.items()
        ],
    )


# DuckDB statements of the reports above, over a relation ``wide``.
DISCOUNT_REDEMPTION_SQL = """
SELECT no_discount_code, share AS percentage_no_discount_code, 1.0 - share AS percentage_discount_code
FROM (
  SELECT no_discount_code,
         CASE WHEN with_id IS NULL OR with_id = 0 THEN NULL ELSE no_discount_code / with_id END AS share
  FROM (SELECT CAST(count_if(discount_percentage = 0) AS BIGINT) AS no_discount_code,
               CASE WHEN count(ride_id) = count(*) THEN count(ride_id) END AS with_id
        FROM wide) AS totals
) AS shares
"""
RATING_BY_DISCOUNT_SQL = """
SELECT discount_percentage, avg(rating) AS avg_rating, quantile_cont(rating, 0.5) AS median_rating,
       count(*) AS n_rides
FROM wide GROUP BY discount_percentage
"""
GROSS_FARE_BY_DISCOUNT_SQL = """
SELECT discount_percentage, avg(gross_fare_usd) AS avg_gross_fare, count(*) AS n_rides
FROM wide GROUP BY discount_percentage
"""
MEAN_DISCOUNT_BY_CITY_SQL = """
SELECT city_ride, avg(discount_percentage) AS discount_percentage, count(*) AS n_discounts
FROM wide GROUP BY city_ride
"""
DISCOUNT_USAGE_BY_CITY_SQL = """
SELECT city_ride, count(*) AS total_rides,
       CAST(count_if(discount_percentage > 0) AS BIGINT) AS discounted_rides,
       100.0 * count_if(discount_percentage > 0) / count(*) AS pct_discounted_rides
FROM wide GROUP BY city_ride
"""

DISCOUNT_EFFECT_BY_CITY_SQL = """
SELECT city_ride,
       count(*) FILTER (discount_percentage > 0) AS discounted_rides,
       count(*) FILTER (discount_percentage = 0) AS undiscounted_rides,
       avg(gross_fare_usd) FILTER (discount_percentage > 0) AS avg_gross_discounted,
       avg(net_fare_usd) FILTER (discount_percentage > 0) AS avg_net_discounted,
       avg(gross_fare_usd) FILTER (discount_percentage = 0) AS avg_gross_undiscounted,
       avg(net_fare_usd) FILTER (discount_percentage = 0) AS avg_net_undiscounted
FROM wide GROUP BY city_ride
"""

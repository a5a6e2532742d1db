"""Customer rating reports over the wide ride table ``w``.

Medians are exact. Spark keeps one counter per distinct rating in each
partial aggregate, and ratings take few distinct values, so the exact median
stays cheap even for a city that holds a third of all rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.rides import local_ride


def rated_rides(w: DataFrame) -> DataFrame:
    """Rides that carry a rating."""
    return w.agg(F.count("rating").alias("n_rated"))


def _mean_rating_by(w: DataFrame, key: str) -> DataFrame:
    return (
        w.groupBy(key)
        .agg(F.avg("rating").alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col(key).asc_nulls_last())
    )


def rating_by_weekend(w: DataFrame) -> DataFrame:
    """Mean rating on weekend versus weekday rides, best first."""
    return _mean_rating_by(w, "is_weekend")


def rating_by_week(w: DataFrame) -> DataFrame:
    """Mean rating per ISO week number, the year ignored, best first."""
    return _mean_rating_by(w, "week")


def rating_by_city(w: DataFrame) -> DataFrame:
    """Mean and exact median rating per ride city, best mean first."""
    return (
        w.groupBy("city_ride")
        .agg(F.avg("rating").alias("avg_rating"), F.median("rating").alias("median_rating"))
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("city_ride").asc_nulls_last())
    )


def rating_by_locality(w: DataFrame) -> DataFrame:
    """Ratings of rides in the driver's home city versus elsewhere.

    ``n_rides`` counts unrated rides too.
    """
    return (
        w.withColumn("local_ride", local_ride("city_ride", "city_driver"))
        .groupBy("local_ride")
        .agg(
            F.avg("rating").alias("avg_rating"),
            F.median("rating").alias("median_rating"),
            F.count(F.lit(1)).alias("n_rides"),
        )
    )


def rating_by_experience_level(w: DataFrame) -> DataFrame:
    """Mean and exact median rating per driver experience level; rides whose
    driver's experience is unknown form a group of their own."""
    return w.groupBy("experience_level").agg(
        F.avg("rating").alias("avg_rating"), F.median("rating").alias("median_rating")
    )


# DuckDB statements of the reports above, over a relation ``wide``.
RATED_RIDES_SQL = "SELECT count(rating) AS n_rated FROM wide"
RATING_BY_WEEKEND_SQL = "SELECT is_weekend, avg(rating) AS avg_rating FROM wide GROUP BY is_weekend"
RATING_BY_WEEK_SQL = "SELECT week, avg(rating) AS avg_rating FROM wide GROUP BY week"
RATING_BY_CITY_SQL = """
SELECT city_ride, avg(rating) AS avg_rating, quantile_cont(rating, 0.5) AS median_rating
FROM wide GROUP BY city_ride
"""
RATING_BY_LOCALITY_SQL = """
SELECT local_ride, avg(rating) AS avg_rating, quantile_cont(rating, 0.5) AS median_rating, count(*) AS n_rides
FROM (SELECT CASE WHEN city_ride = city_driver THEN 'local'
                  WHEN city_ride <> city_driver THEN 'non_local' END AS local_ride, rating
      FROM wide) AS t
GROUP BY local_ride
"""

RATING_BY_EXPERIENCE_LEVEL_SQL = """
SELECT experience_level, avg(rating) AS avg_rating, quantile_cont(rating, 0.5) AS median_rating
FROM wide GROUP BY experience_level
"""

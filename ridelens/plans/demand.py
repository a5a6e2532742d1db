"""When rides are wanted: starts per city, weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.storage import snapshot

# Names of the weekdays, in the order of Spark's ``weekday`` numbers.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def hourly_demand(rides: DataFrame, starts: DataFrame) -> DataFrame:
    """Rides per city, weekday and hour (UTC), and their mean per such weekday.

    ``starts`` gives each ride's ``started_at``. Rides without one are left out,
    and a ride delivered again counts once per city. Every city has all 168
    hours of the week. The mean is taken over the dates of that weekday between the
    first and the last start, and is NULL if there are none.
    """
    seconds = F.unix_seconds(F.col("started_at").cast("timestamp"))
    known = starts.where(F.col("started_at").isNotNull()).select(
        "ride_id",
        F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).alias("day"),
        F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int").alias("hour"),
    )
    per_hour = (
        rides.select("ride_id", F.col("city").alias("city_ride"))
        .distinct()
        .join(known, "ride_id")
        .groupBy("city_ride", "day", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per city and hour with rides; the period and the cities follow from it.
    per_hour = snapshot(per_hour, "hourly-demand")
    counted = per_hour.select("city_ride", F.weekday("day").alias("weekday"), "hour", "n")
    week = F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot")
    empty = per_hour.select("city_ride").distinct().select("city_ride", week).select(
        "city_ride", F.expr("CAST(slot DIV 24 AS INT)").alias("weekday"), (F.col("slot") % 24).alias("hour"), F.lit(0).alias("n")
    )
    period = per_hour.select(F.sequence(F.min("day"), F.max("day"))).scalar()
    slots = counted.unionByName(empty).groupBy("city_ride", "weekday", "hour").agg(F.sum("n").alias("n_rides"))
    n_dates = F.size(F.filter("period", lambda day: F.weekday(day) == F.col("weekday")))
    return slots.withColumn("period", period).select(
        "city_ride",
        F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday") + 1).alias("day_of_week"),
        "hour",
        "n_rides",
        F.try_divide(F.col("n_rides").cast("double"), n_dates.cast("double")).alias("avg_rides"),
    )


# DuckDB statement of the report, over the views ``rides`` and ``ride_starts``.
HOURLY_DEMAND_SQL = """
WITH started AS (
  SELECT DISTINCT r.ride_id, r.city, s.started_at::TIMESTAMP AS t
  FROM rides r JOIN ride_starts s USING (ride_id) WHERE s.started_at IS NOT NULL
), days AS (
  SELECT unnest(generate_series(min(t)::DATE::TIMESTAMP, max(t)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM started
), grid AS (
  SELECT c.city, w.w, h.h FROM (SELECT DISTINCT city FROM started) c, range(1, 8) w(w), range(24) h(h)
)
SELECT g.city AS city_ride,
       ['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'][g.w] AS day_of_week,
       CAST(g.h AS INTEGER) AS hour, count(s.ride_id) AS n_rides,
       count(s.ride_id) / nullif((SELECT count(*) FROM days WHERE isodow(d) = g.w), 0) AS avg_rides
FROM grid g
LEFT JOIN started s ON s.city IS NOT DISTINCT FROM g.city AND isodow(s.t) = g.w AND hour(s.t) = g.h
GROUP BY g.city, g.w, g.h
"""

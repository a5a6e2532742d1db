"""Volume and revenue reports over the wide ride table ``w``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.aggregates import MONEY_SUM_TYPE, money_total, n_distinct
from ridelens.sources.storage import snapshot


def driver_count(w: DataFrame) -> DataFrame:
    """Distinct drivers on rides; a missing driver id counts as one value."""
    return w.agg(n_distinct("driver_id").alias("n_drivers"))


def ride_count(w: DataFrame) -> DataFrame:
    """Distinct ride ids: repeated and re-sent rides count once."""
    return w.agg(n_distinct("ride_id").alias("n_rides"))


def rides_per_city(w: DataFrame) -> DataFrame:
    """Ride rows per ride city as typed, busiest first."""
    return (
        w.groupBy("city_ride")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("city_ride").asc_nulls_last())
    )


def total_net_revenue(w: DataFrame) -> DataFrame:
    """Total net fares; unknown as soon as one ride's net fare is unknown."""
    return w.agg(money_total("net_fare_usd", strict=True).alias("total_revenue"))


def weekly_avg_rides(w: DataFrame) -> DataFrame:
    """Mean rides per active day per calendar year and ISO week.

    Undated rides form one day of their own, reported with a NULL year and week.
    """
    per_day = w.groupBy("year", "week", "date").agg(F.count(F.lit(1)).alias("rides_per_day"))
    return per_day.groupBy("year", "week").agg(F.avg("rides_per_day").alias("avg_rides_per_day"))


def daily_revenue(w: DataFrame) -> DataFrame:
    """Net revenue per ride date; undated rides are left out, unknown fares skipped."""
    return (
        w.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(money_total("net_fare_usd").alias("revenue_per_day"))
    )


def weekly_avg_revenue(w: DataFrame) -> DataFrame:
    """Mean daily net revenue per calendar year and ISO week.

    The year is the calendar year of the day, the week its ISO week, so
    2024-12-30 falls in (2024, 1). Works on any frame with ``date`` and
    ``net_fare_usd``, including enriched rides without drivers.
    """
    days = daily_revenue(w)
    return (
        days.select(
            F.year("date").alias("year"), F.weekofyear("date").alias("week"), "revenue_per_day"
        )
        .groupBy("year", "week")
        .agg(F.avg("revenue_per_day").alias("avg_revenue_per_day"))
    )


def revenue_by_category_week(w: DataFrame) -> DataFrame:
    """Net revenue per calendar year, ISO week and ride category, in total and
    per day with rides; undated rides are left out, unknown fares skipped.

    Days are summed first, so the days of a week need no distinct count.
    """
    days = (
        w.where(F.col("date").isNotNull())
        .groupBy("date", "ride_category")
        .agg(F.sum(F.col("net_fare_usd").cast(MONEY_SUM_TYPE)).alias("revenue"))
    )
    weeks = days.groupBy(F.year("date").alias("year"), F.weekofyear("date").alias("week"), "ride_category").agg(
        money_total("revenue").alias("net_revenue"), F.count(F.lit(1)).alias("n_days")
    )
    return weeks.select(
        "year", "week", "ride_category", "net_revenue", (F.col("net_revenue") / F.col("n_days")).alias("avg_revenue_per_day")
    )


def rolling_city_revenue(w: DataFrame, days: int = 28) -> DataFrame:
    """Net revenue per ride city and calendar day, and that of the ``days`` days up to it.

    Every city has a row for each day between the first and the last ride date of all cities, with 0 where
    it had no rides. Undated rides are left out, unknown fares skipped; NULL is a city.
    """
    fare = F.coalesce(F.sum(F.col("net_fare_usd").cast(MONEY_SUM_TYPE)), F.lit(0)).cast(MONEY_SUM_TYPE)
    dated = w.where("date IS NOT NULL").groupBy("city_ride", "date").agg(fare.alias("revenue"), F.count("*").alias("n"))
    per_day = snapshot(dated, "city-days")
    period = per_day.select(F.sequence(F.min("date"), F.max("date"))).scalar()
    empty = per_day.select("city_ride").distinct().select("city_ride", F.explode(period).alias("date"), F.lit(0).cast(MONEY_SUM_TYPE).alias("revenue"), F.lit(0).cast("long").alias("n"))
    every_day = per_day.union(empty).groupBy("city_ride", "date").agg(F.sum("revenue").alias("revenue"), F.sum("n").alias("n"))
    last = Window.partitionBy("city_ride").orderBy("date").rowsBetween(1 - days, 0)
    return every_day.select(
        "city_ride", "date", F.col("revenue").cast("double").alias("net_revenue"),
        F.sum("revenue").over(last).cast("double").alias(f"net_revenue_{days}d"), F.sum("n").over(last).alias(f"n_rides_{days}d"),
    )


# DuckDB statements of the reports above, over a relation ``wide`` (the wide
# table); tests run them next to the Spark plans.
MONEY_SUM_SQL = "coalesce(CAST(sum(CAST({c} AS DECIMAL(38,10))) AS DOUBLE), 0.0)"

DRIVER_COUNT_SQL = """
SELECT CAST(count(DISTINCT driver_id) + CASE WHEN count(*) > count(driver_id) THEN 1 ELSE 0 END AS BIGINT)
       AS n_drivers
FROM wide
"""

RIDE_COUNT_SQL = """
SELECT CAST(count(DISTINCT ride_id) + CASE WHEN count(*) > count(ride_id) THEN 1 ELSE 0 END AS BIGINT)
       AS n_rides
FROM wide
"""

RIDES_PER_CITY_SQL = "SELECT city_ride, count(*) AS n FROM wide GROUP BY city_ride"

TOTAL_NET_REVENUE_SQL = f"""
SELECT CASE WHEN count(net_fare_usd) = count(*) THEN {MONEY_SUM_SQL.format(c='net_fare_usd')} END
       AS total_revenue
FROM wide
"""

WEEKLY_AVG_RIDES_SQL = """
SELECT year, week, avg(n) AS avg_rides_per_day
FROM (SELECT year, week, date, count(*) AS n FROM wide GROUP BY year, week, date) AS days
GROUP BY year, week
"""

DAILY_REVENUE_SQL = f"""
SELECT date, {MONEY_SUM_SQL.format(c='net_fare_usd')} AS revenue_per_day
FROM wide WHERE date IS NOT NULL GROUP BY date
"""

WEEKLY_AVG_REVENUE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       avg(revenue_per_day) AS avg_revenue_per_day
FROM ({DAILY_REVENUE_SQL}) AS days
GROUP BY 1, 2
"""

REVENUE_BY_CATEGORY_WEEK_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week, ride_category,
       {MONEY_SUM_SQL.format(c='net_fare_usd')} AS net_revenue,
       {MONEY_SUM_SQL.format(c='net_fare_usd')} / count(DISTINCT date) AS avg_revenue_per_day
FROM wide WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

ROLLING_CITY_REVENUE_SQL = f"""
WITH grid AS (
  SELECT c.city_ride, d.d::DATE AS date
  FROM (SELECT DISTINCT city_ride FROM wide WHERE date IS NOT NULL) c,
       (SELECT unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM wide) d
), days AS (
  SELECT g.city_ride, g.date, coalesce(sum(CAST(w.net_fare_usd AS DECIMAL(38,10))), 0) AS revenue, count(w.date) AS n
  FROM grid g LEFT JOIN wide w ON w.city_ride IS NOT DISTINCT FROM g.city_ride AND w.date = g.date GROUP BY g.city_ride, g.date
)
SELECT a.city_ride, a.date, CAST(a.revenue AS DOUBLE) AS net_revenue, CAST(sum(b.revenue) AS DOUBLE) AS net_revenue_28d,
       CAST(sum(b.n) AS BIGINT) AS n_rides_28d
FROM days a JOIN days b ON b.city_ride IS NOT DISTINCT FROM a.city_ride AND b.date BETWEEN a.date - 27 AND a.date
GROUP BY a.city_ride, a.date, a.revenue
"""

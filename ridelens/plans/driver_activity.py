"""Driver activity reports over the wide ride table ``w``.

Groups keyed by ``driver_id`` are aggregated partially on every map task
before the shuffle, so the driver that holds a large share of the rides
sends one partial row per task, not its rides. Distinct counts are planned
by Spark as a first aggregate on (driver, value), which spreads a busy
driver over its distinct values before the per-driver step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.aggregates import all_true, n_distinct
from ridelens.operators.relational import lowercase_columns
from ridelens.sources.storage import snapshot


def drivers_by_status(drivers: DataFrame) -> DataFrame:
    """Raw driver records per employment status label, most first.

    Drivers without rides and repeated driver records count too.
    """
    return (
        lowercase_columns(drivers)
        .groupBy("active_status")
        .agg(F.count(F.lit(1)).alias("n_drivers"))
        .orderBy(F.col("n_drivers").desc(), F.col("active_status").asc_nulls_last())
    )


def rides_per_driver(w: DataFrame) -> DataFrame:
    """Ride rows per driver id (a missing id is a group)."""
    return w.groupBy("driver_id").agg(F.count(F.lit(1)).alias("rides_per_driver"))


def _stats(df: DataFrame, c: str, label: str) -> DataFrame:
    return df.agg(
        F.avg(c).alias(f"avg_{label}"), F.min(c).alias(f"min_{label}"), F.max(c).alias(f"max_{label}")
    )


def rides_per_driver_stats(w: DataFrame) -> DataFrame:
    """Mean, least and greatest rides per driver."""
    return _stats(rides_per_driver(w), "rides_per_driver", "rides_per_driver")


def rides_per_driver_day(w: DataFrame) -> DataFrame:
    """Ride rows per driver and ride date."""
    return w.groupBy("driver_id", "date").agg(F.count(F.lit(1)).alias("rides_per_day"))


def rides_per_driver_day_stats(w: DataFrame) -> DataFrame:
    """Mean, least and greatest rides per driver-day."""
    return _stats(rides_per_driver_day(w), "rides_per_day", "rides_per_day")


def active_days_per_driver(w: DataFrame) -> DataFrame:
    """Distinct ride dates per driver; an unknown date counts as one date."""
    return w.groupBy("driver_id").agg(n_distinct("date").alias("active_days"))


def active_days_stats(w: DataFrame) -> DataFrame:
    """Mean, least and greatest active days per driver."""
    return _stats(active_days_per_driver(w), "active_days", "active_days")


def only_local_drivers(w: DataFrame) -> DataFrame:
    """Drivers whose every ride is in their home city (exact text).

    One ride with an unknown ride or home city rules the driver out.
    """
    per_driver = w.groupBy("driver_id").agg(all_true(F.col("city_ride") == F.col("city_driver")).alias("ok"))
    return per_driver.agg(F.count_if("ok").alias("n_only_local"))


def never_local_drivers(w: DataFrame) -> DataFrame:
    """Drivers none of whose rides is in their home city (exact text).

    One ride with an unknown ride or home city rules the driver out.
    """
    per_driver = w.groupBy("driver_id").agg(all_true(F.col("city_ride") != F.col("city_driver")).alias("ok"))
    return per_driver.agg(F.count_if("ok").alias("n_never_local"))


def cities_per_driver_distribution(w: DataFrame) -> DataFrame:
    """How many drivers served each number of distinct ride cities."""
    per_driver = w.groupBy("driver_id").agg(n_distinct("city_ride").alias("n_cities"))
    return per_driver.groupBy("n_cities").agg(F.count(F.lit(1)).alias("n"))


def multi_city_days(w: DataFrame) -> DataFrame:
    """Driver-days with more than one distinct ride city (unknown is a city)."""
    return (
        w.groupBy("driver_id", "date")
        .agg(n_distinct("city_ride").alias("n_cities"))
        .where(F.col("n_cities") > 1)
    )


def multi_city_drivers(w: DataFrame) -> DataFrame:
    """Drivers with at least one multi-city day."""
    return multi_city_days(w).agg(n_distinct("driver_id").alias("n_drivers"))


def multi_city_day_lists(w: DataFrame) -> DataFrame:
    """The known cities of each multi-city day, sorted by code point and joined
    with ', '. A day in Miami and an unknown city qualifies and lists Miami."""
    return (
        w.groupBy("driver_id", "date")
        .agg(
            n_distinct("city_ride").alias("n_cities"),
            F.array_join(F.array_sort(F.collect_set("city_ride")), ", ").alias("cities"),
        )
        .where(F.col("n_cities") > 1)
    )


def multi_ride_drivers(w: DataFrame) -> DataFrame:
    """Drivers with at least two rides on some day; never below
    ``multi_city_drivers``, which makes it a control figure."""
    busy = rides_per_driver_day(w).where(F.col("rides_per_day") >= 2)
    return busy.agg(n_distinct("driver_id").alias("n_drivers"))


def driver_activity_summary(w: DataFrame) -> DataFrame:
    """One activity profile per driver.

    ``n_rides``, ``active_days`` (an unknown date is a date),
    ``max_rides_per_day``, ``n_cities`` (an unknown city is a city) and
    ``multi_city_days``. Built from a first aggregate per driver-day, which
    carries the day's set of cities, so the rides are shuffled once.
    """
    days = w.groupBy("driver_id", "date").agg(
        F.count(F.lit(1)).alias("rides"),
        n_distinct("city_ride").alias("day_cities"),
        F.collect_set("city_ride").alias("known_cities"),
        F.max(F.col("city_ride").isNull().cast("int")).alias("unknown_city"),
    )
    per_driver = days.groupBy("driver_id").agg(
        F.sum("rides").alias("n_rides"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("rides").alias("max_rides_per_day"),
        F.size(F.array_distinct(F.flatten(F.collect_list("known_cities")))).alias("__known"),
        F.max("unknown_city").alias("__unknown"),
        F.count_if(F.col("day_cities") > 1).alias("multi_city_days"),
    )
    return per_driver.select(
        "driver_id",
        F.col("n_rides").cast("long").alias("n_rides"),
        "active_days",
        "max_rides_per_day",
        (F.col("__known") + F.col("__unknown")).cast("long").alias("n_cities"),
        "multi_city_days",
    )


def driver_home_share(w: DataFrame) -> DataFrame:
    """Drivers per band of the share of their rides taken in their home city.

    Band 0 holds shares of exactly 0 and band 11 those of exactly 1. Bands 1
    to 10 hold the tenths between, each from its lower edge up to the next. One
    ride with an unknown ride or home city makes a driver's band NULL.
    """
    at_home = F.col("city_ride") == F.col("city_driver")
    per_driver = w.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"), F.count(at_home).alias("known"), F.count_if(at_home).alias("home")
    )
    band = (
        F.when(F.col("known") < F.col("rides"), F.lit(None))
        .when(F.col("home") == 0, 0)
        .when(F.col("home") == F.col("rides"), 11)
        .otherwise(F.expr("home * 10 div rides + 1"))
    )
    bands = per_driver.groupBy(band.cast("int").alias("band")).agg(F.count(F.lit(1)).alias("n_drivers"))
    # At most 13 bands reach the window.
    share = F.lit(100.0) * F.col("n_drivers") / F.sum("n_drivers").over(Window.partitionBy())
    return bands.select("band", "n_drivers", share.alias("pct_drivers"))


def driver_retention(rides: DataFrame) -> DataFrame:
    """How many drivers of each starting week are active in each later week.

    Weeks are named by their Monday, and weeks without an active driver are
    listed up to the last week with rides. Reads ``driver_id`` and ``date``.
    """
    weeks = (
        rides.where(F.col("driver_id").isNotNull() & F.col("date").isNotNull())
        .select("driver_id", F.trunc("date", "week").alias("week"))
        .distinct()
    )
    started = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("driver_id")))
    since = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    active = snapshot(started.groupBy("cohort_week", since).agg(F.count(F.lit(1)).alias("n_active")), "retention")

    last_week = active.select(F.max(F.expr("date_add(cohort_week, 7 * weeks_since)"))).scalar()
    until = (F.date_diff(last_week, F.col("cohort_week")) / 7).cast("int")
    cohorts = active.where(F.col("weeks_since") == 0).select(
        "cohort_week", F.explode(F.sequence(F.lit(0), until)).alias("weeks_since"), F.col("n_active").alias("n_drivers")
    )
    n_active = F.coalesce("n_active", F.lit(0))
    return cohorts.join(active, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "n_drivers", n_active.alias("n_active"),
        (n_active / F.col("n_drivers")).alias("share_active"),
    )


# DuckDB statements of the reports above, over a relation ``wide`` (and the
# raw ``drivers`` for the status count).
def _n_distinct_sql(c: str) -> str:
    return f"(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END)"


DRIVERS_BY_STATUS_SQL = "SELECT active_status, count(*) AS n_drivers FROM drivers GROUP BY active_status"
RIDES_PER_DRIVER_SQL = "SELECT driver_id, count(*) AS rides_per_driver FROM wide GROUP BY driver_id"
RIDES_PER_DRIVER_STATS_SQL = f"""
SELECT avg(rides_per_driver) AS avg_rides_per_driver, min(rides_per_driver) AS min_rides_per_driver,
       max(rides_per_driver) AS max_rides_per_driver
FROM ({RIDES_PER_DRIVER_SQL}) AS t
"""
RIDES_PER_DRIVER_DAY_SQL = "SELECT driver_id, date, count(*) AS rides_per_day FROM wide GROUP BY driver_id, date"
RIDES_PER_DRIVER_DAY_STATS_SQL = f"""
SELECT avg(rides_per_day) AS avg_rides_per_day, min(rides_per_day) AS min_rides_per_day,
       max(rides_per_day) AS max_rides_per_day
FROM ({RIDES_PER_DRIVER_DAY_SQL}) AS t
"""
ACTIVE_DAYS_PER_DRIVER_SQL = f"""
SELECT driver_id, CAST({_n_distinct_sql('date')} AS BIGINT) AS active_days FROM wide GROUP BY driver_id
"""
ACTIVE_DAYS_STATS_SQL = f"""
SELECT avg(active_days) AS avg_active_days, min(active_days) AS min_active_days,
       max(active_days) AS max_active_days
FROM ({ACTIVE_DAYS_PER_DRIVER_SQL}) AS t
"""
ONLY_LOCAL_DRIVERS_SQL = """
SELECT count(*) AS n_only_local
FROM (SELECT driver_id FROM wide GROUP BY driver_id
      HAVING bool_and(coalesce(city_ride = city_driver, false))) AS t
"""
NEVER_LOCAL_DRIVERS_SQL = """
SELECT count(*) AS n_never_local
FROM (SELECT driver_id FROM wide GROUP BY driver_id
      HAVING bool_and(coalesce(city_ride <> city_driver, false))) AS t
"""
CITIES_PER_DRIVER_DISTRIBUTION_SQL = f"""
SELECT n_cities, count(*) AS n
FROM (SELECT driver_id, CAST({_n_distinct_sql('city_ride')} AS BIGINT) AS n_cities
      FROM wide GROUP BY driver_id) AS t
GROUP BY n_cities
"""
MULTI_CITY_DAYS_SQL = f"""
SELECT driver_id, date, CAST({_n_distinct_sql('city_ride')} AS BIGINT) AS n_cities
FROM wide GROUP BY driver_id, date
HAVING {_n_distinct_sql('city_ride')} > 1
"""
MULTI_CITY_DRIVERS_SQL = f"""
SELECT CAST({_n_distinct_sql('driver_id')} AS BIGINT) AS n_drivers FROM ({MULTI_CITY_DAYS_SQL}) AS t
"""
MULTI_CITY_DAY_LISTS_SQL = f"""
SELECT driver_id, date, CAST({_n_distinct_sql('city_ride')} AS BIGINT) AS n_cities,
       string_agg(DISTINCT city_ride, ', ' ORDER BY city_ride) AS cities
FROM wide GROUP BY driver_id, date
HAVING {_n_distinct_sql('city_ride')} > 1
"""
MULTI_RIDE_DRIVERS_SQL = f"""
SELECT CAST({_n_distinct_sql('driver_id')} AS BIGINT) AS n_drivers
FROM ({RIDES_PER_DRIVER_DAY_SQL}) AS t WHERE rides_per_day >= 2
"""
DRIVER_ACTIVITY_SUMMARY_SQL = f"""
SELECT a.driver_id, a.n_rides, a.active_days, b.max_rides_per_day, a.n_cities, b.multi_city_days
FROM (SELECT driver_id, count(*) AS n_rides,
             CAST({_n_distinct_sql('date')} AS BIGINT) AS active_days,
             CAST({_n_distinct_sql('city_ride')} AS BIGINT) AS n_cities
      FROM wide GROUP BY driver_id) AS a
JOIN (SELECT driver_id, max(n) AS max_rides_per_day, CAST(count_if(nc > 1) AS BIGINT) AS multi_city_days
      FROM (SELECT driver_id, date, count(*) AS n, {_n_distinct_sql('city_ride')} AS nc
            FROM wide GROUP BY driver_id, date) AS days
      GROUP BY driver_id) AS b
ON a.driver_id IS NOT DISTINCT FROM b.driver_id
"""

DRIVER_HOME_SHARE_SQL = """
WITH shares AS (
  SELECT count(*) AS n, count(city_ride = city_driver) AS known, count_if(city_ride = city_driver) AS home
  FROM wide GROUP BY driver_id
)
SELECT CAST(CASE WHEN known < n THEN NULL WHEN home = 0 THEN 0 WHEN home = n THEN 11
                 ELSE home * 10 // n + 1 END AS INTEGER) AS band,
       count(*) AS n_drivers, 100.0 * count(*) / (SELECT count(*) FROM shares) AS pct_drivers
FROM shares GROUP BY 1
"""

DRIVER_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT driver_id, CAST(date_trunc('week', date) AS DATE) AS week
  FROM wide WHERE driver_id IS NOT NULL AND date IS NOT NULL
), firsts AS (SELECT driver_id, min(week) AS cohort_week FROM weeks GROUP BY driver_id),
sizes AS (SELECT cohort_week, count(*) AS n_drivers FROM firsts GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, n_drivers, CAST(unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM weeks)) // 7 + 1)) AS INTEGER) AS weeks_since
  FROM sizes
)
SELECT g.cohort_week, g.weeks_since, g.n_drivers, count(k.driver_id) AS n_active,
       count(k.driver_id) / g.n_drivers AS share_active
FROM grid g
LEFT JOIN (SELECT w.driver_id, f.cohort_week, date_diff('day', f.cohort_week, w.week) // 7 AS s
           FROM weeks w JOIN firsts f USING (driver_id)) k
  ON k.cohort_week = g.cohort_week AND k.s = g.weeks_since
GROUP BY 1, 2, 3
"""

"""The wide ride table: cleaned rides joined to their drivers.

One lazy plan: scan and clean rides, join the drivers on ``driver_id`` (NULL
matching NULL), derive the ride and driver columns. What follows from other columns is
derived after the join, so that a shuffle for it doesn't carry it. Every step is a
built-in Column expression, so the whole projection runs inside whole-stage
code generation, and column pruning drops whatever a report does not read.

Column order follows the order of derivation: ride columns as given (renamed
in place), the derived ride columns, the driver columns as given (renamed in
place), then the derived driver columns. Input columns that are not known are
passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens import functions as RF
from ridelens.config import DEFAULT_SETTINGS, RideSettings
from ridelens.functions.columns import typed_null
from ridelens.operators.relational import as_lookup, left_join_suffixed, lowercase_columns
from ridelens.sources.storage import snapshot

RIDE_RENAMES = {"promo_code": "discount_name", "fare": "gross_fare_usd"}
DRIVER_RENAMES = {"age": "age_years", "active_status": "employment_status"}

# SQL types of the wide table's columns, in order, for inputs shaped like the feeds.
WIDE_COLUMN_TYPES = [
    ("ride_id", "bigint"), ("driver_id", "bigint"), ("city_ride", "string"), ("date", "date"),
    ("distance_km", "double"), ("duration_min", "double"), ("gross_fare_usd", "double"),
    ("rating", "double"), ("discount_name", "string"), ("received_at", "timestamp"),
    ("average_speed_kmh", "double"), ("ride_category", "string"), ("discount_percentage", "double"),
    ("net_fare_usd", "double"), ("year", "int"), ("quarter", "int"), ("month", "int"),
    ("month_name", "string"), ("week", "int"), ("day", "int"), ("day_of_week", "string"),
    ("is_weekend", "boolean"), ("start_date", "date"), ("end_date", "date"), ("name", "string"),
    ("age_years", "int"), ("city_driver", "string"), ("experience_years", "int"),
    ("employment_status", "string"), ("average_rating", "double"), ("experience_level", "string"),
    ("state_driver_home_city", "string"), ("state_ride", "string"),
]


def _replace_in_place(df: DataFrame, replacements: dict[str, Column], renames: dict[str, str]) -> list[Column]:
    """Every column of ``df`` in order, replaced or renamed where asked."""
    out = []
    for c in df.columns:
        expr = replacements.get(c, F.col(c))
        out.append(expr.alias(renames.get(c, c)))
    return out


def clean_rides(rides: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rides with parsed dates and filled discount names, under the wide table's column names."""
    rides = lowercase_columns(rides)
    cleaned = {"date": RF.parse_mdy("date"), "promo_code": RF.fill_discount_name("promo_code", settings.no_discount_label)}
    return rides.select(*_replace_in_place(rides, cleaned, RIDE_RENAMES))


def ride_attributes(settings: RideSettings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """What follows from the columns of cleaned rides: speed, category, discount, net fare,
    calendar attributes and the campaign dates."""
    label = settings.no_discount_label
    fraction = RF.discount_fraction("discount_name", label)
    return {
        "average_speed_kmh": RF.average_speed("distance_km", "duration_min"),
        "ride_category": RF.ride_category("distance_km", settings.short_limit_km, settings.long_limit_km),
        "discount_percentage": fraction,
        "net_fare_usd": RF.net_fare("gross_fare_usd", fraction),
        **RF.calendar_columns("date"),
        "start_date": RF.discount_start("discount_name", label, settings.campaign_start),
        "end_date": RF.discount_end(),
    }


def enrich_rides(rides: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned rides with all that follows from them. Needs no driver data."""
    cleaned = clean_rides(rides, settings)
    return cleaned.select(*cleaned.columns, *[expr.alias(name) for name, expr in ride_attributes(settings).items()])


def enrich_drivers(joined: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Driver-side derivations on the joined table: name without titles,
    experience level, the states of home and ride city, and the renames."""
    name = RF.strip_titles("name", settings.name_titles)
    base = joined.select(*_replace_in_place(joined, {"name": name}, DRIVER_RENAMES))
    derived = {
        "experience_level": RF.experience_level(
            "experience_years", settings.junior_max_years, settings.mid_max_years
        ),
        "state_driver_home_city": RF.city_to_state("city_driver", settings.city_states),
        "state_ride": RF.city_to_state("city_ride", settings.city_states),
    }
    return base.select(*base.columns, *[expr.alias(n) for n, expr in derived.items()])


def join_drivers(cleaned: DataFrame, drivers: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned rides with their driver records and all derived columns.

    A name that rides, with what follows from them, share with drivers gets a suffix on both sides.
    """
    rides = {c: F.col(c) for c in cleaned.columns} | ride_attributes(settings)
    shared = (set(rides) & set(drivers.columns)) - {"driver_id"}
    named = drivers.withColumnsRenamed({c: f"{c}_driver" for c in shared})
    joined = left_join_suffixed(cleaned, as_lookup(named), "driver_id")
    ride_side = [expr.alias(f"{c}_ride" if c in shared else c) for c, expr in rides.items()]
    return enrich_drivers(joined.select(*ride_side, *[c for c in named.columns if c != "driver_id"]), settings)


def build_wide(
    rides: DataFrame, drivers: DataFrame, settings: RideSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The wide ride table: one row per ride and matching driver record.

    Rides without a driver keep NULL driver fields; a driver id listed twice
    repeats its rides, exactly as an equi-join does.
    """
    return join_drivers(clean_rides(rides, settings), lowercase_columns(drivers), settings)


def repeated_driver_ids(drivers: DataFrame) -> DataFrame:
    """The ids listed more than once in ``drivers``, one row per listing, as ``listed_id``.

    Ids are unique but for a few repeated records, so this is a small part of
    the table. It is stored, which lets Spark choose the join by its real size.
    """
    per_id = lowercase_columns(drivers).groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))
    listings = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))
    repeated = per_id.where(F.col("n") > 1).select(F.col("driver_id").alias("listed_id"), listings)
    return snapshot(repeated.select("listed_id"), "repeated-drivers")


def build_ride_side(
    rides: DataFrame, drivers: DataFrame, settings: RideSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The rows of ``build_wide`` with the columns that come from rides alone.

    Drivers matter here only where an id is listed more than once and so
    repeats its rides. Joining just those ids spares the shuffle of all rides
    on ``driver_id`` that a large driver table needs.
    """
    repeated = repeated_driver_ids(drivers)
    enriched = enrich_rides(rides, settings)
    joined = enriched.join(repeated, enriched["driver_id"].eqNullSafe(repeated["listed_id"]), "left")
    ride_side = joined.drop("listed_id").withColumnRenamed("city", "city_ride")
    return ride_side.withColumn("state_ride", RF.city_to_state("city_ride", settings.city_states))


def build_driver_side(
    rides: DataFrame, drivers: DataFrame, settings: RideSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The distinct rows of ``build_wide`` in the columns that come from drivers.

    Drivers are looked up once for every id on rides, not for every ride.
    """
    ids = lowercase_columns(rides).select("driver_id").distinct()
    listed = lowercase_columns(drivers).withColumnRenamed("city", "city_driver")
    joined = left_join_suffixed(ids, as_lookup(listed), "driver_id").withColumn("city_ride", typed_null("string"))
    return enrich_drivers(joined, settings).drop("city_ride", "state_ride").distinct()


# Unicode white space (the White_Space property), as a regular-expression class.
_WS = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_MDY_SQL = r"^([a-z]+|[0-9]{1,2})[-/., ]+([0-9]{1,2})[-/., ]+([0-9]{4}|[0-9]{2})$"

# Enriched rides (no driver join) in DuckDB SQL over the view ``rides``: an
# independent statement of the ride derivations, used to test the Spark plan.
ENRICHED_RIDES_SQL = f"""
WITH r0 AS (
  SELECT r.*, lower(regexp_replace(r.date, '^{_WS}+|{_WS}+$', '', 'g')) AS __t
  FROM rides r
), r1 AS (
  SELECT *,
    regexp_extract(__t, '{_MDY_SQL}', 1) AS __mp,
    regexp_extract(__t, '{_MDY_SQL}', 2) AS __dp,
    regexp_extract(__t, '{_MDY_SQL}', 3) AS __yp,
    regexp_matches(__t, '{_MDY_SQL}') AS __ok
  FROM r0
), r2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(__mp, '[0-9]+') THEN TRY_CAST(__mp AS INTEGER)
         ELSE CASE __mp
           WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
           WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
           WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12
           WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6
           WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'sept' THEN 9 WHEN 'oct' THEN 10
           WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END END AS __m,
    CASE WHEN length(__yp) = 2 THEN 2000 + TRY_CAST(__yp AS INTEGER) ELSE TRY_CAST(__yp AS INTEGER) END AS __y
  FROM r1
), r3 AS (
  SELECT *,
    CASE WHEN __ok AND __m IS NOT NULL
      THEN TRY_CAST(printf('%04d-%02d-%02d', __y, __m, TRY_CAST(__dp AS INTEGER)) AS DATE) END AS __date,
    CASE WHEN promo_code IS NULL OR regexp_full_match(promo_code, '{_WS}*') THEN 'NO DISCOUNT'
         ELSE promo_code END AS __dn
  FROM r2
), r4 AS (
  SELECT *, regexp_extract(__dn, '([0-9]{{1,2}})$', 1) AS __digits FROM r3
), rides_wide AS (
  SELECT
    ride_id, driver_id, city AS city_ride, __date AS date, distance_km, duration_min,
    fare AS gross_fare_usd, rating, __dn AS discount_name, received_at,
    CASE WHEN duration_min <> 0 THEN distance_km / (duration_min / 60.0) END AS average_speed_kmh,
    CASE WHEN distance_km < 17.1 THEN 'short_range'
         WHEN distance_km >= 17.1 AND distance_km <= 33.4 THEN 'mid_range'
         WHEN distance_km > 33.4 THEN 'long_range' END AS ride_category,
    CASE WHEN __dn = 'NO DISCOUNT' OR __digits = '' THEN 0.0
         ELSE CAST(__digits AS DOUBLE) / 100.0 END AS discount_percentage,
    fare * (1.0 - CASE WHEN __dn = 'NO DISCOUNT' OR __digits = '' THEN 0.0
                       ELSE CAST(__digits AS DOUBLE) / 100.0 END) AS net_fare_usd,
    CAST(year(__date) AS INTEGER) AS year, CAST(quarter(__date) AS INTEGER) AS quarter,
    CAST(month(__date) AS INTEGER) AS month, lower(monthname(__date)) AS month_name,
    CAST(week(__date) AS INTEGER) AS week, CAST(day(__date) AS INTEGER) AS day,
    lower(dayname(__date)) AS day_of_week,
    coalesce(dayofweek(__date) IN (0, 6), false) AS is_weekend,
    CASE WHEN __dn <> 'NO DISCOUNT' THEN DATE '2024-10-31' END AS start_date,
    CAST(NULL AS DATE) AS end_date
  FROM r4
)
SELECT * FROM rides_wide
"""

# The wide ride table in DuckDB SQL over views ``rides`` and ``drivers``.
WIDE_TABLE_SQL = f"""
WITH rides_wide AS ({ENRICHED_RIDES_SQL})
SELECT
  w.*,
  regexp_replace(regexp_replace(d.name, '{_WS}+(MD|PhD)$', ''), '^{_WS}+|{_WS}+$', '', 'g') AS name,
  d.age AS age_years, d.city AS city_driver, d.experience_years,
  d.active_status AS employment_status, d.average_rating,
  CASE WHEN d.experience_years <= 2 THEN 'junior' WHEN d.experience_years <= 5 THEN 'mid'
       WHEN d.experience_years > 5 THEN 'senior' END AS experience_level,
  CASE lower(d.city) WHEN 'chicago' THEN 'illinois' WHEN 'miami' THEN 'florida'
       WHEN 'new york' THEN 'new york' WHEN 'los angeles' THEN 'california'
       WHEN 'san francisco' THEN 'california' END AS state_driver_home_city,
  CASE lower(w.city_ride) WHEN 'chicago' THEN 'illinois' WHEN 'miami' THEN 'florida'
       WHEN 'new york' THEN 'new york' WHEN 'los angeles' THEN 'california'
       WHEN 'san francisco' THEN 'california' END AS state_ride
FROM rides_wide w
LEFT JOIN drivers d ON w.driver_id IS NOT DISTINCT FROM d.driver_id
"""


def over_wide_table(report_sql: str) -> str:
    """DuckDB SQL that runs ``report_sql`` over a relation ``wide`` defined by
    ``WIDE_TABLE_SQL``."""
    return f"WITH wide AS ({WIDE_TABLE_SQL}) SELECT * FROM ({report_sql}) AS report"


def over_enriched_rides(report_sql: str) -> str:
    """DuckDB SQL that runs ``report_sql`` over a relation ``wide`` holding the
    enriched rides without drivers (``ENRICHED_RIDES_SQL``)."""
    return f"WITH wide AS ({ENRICHED_RIDES_SQL}) SELECT * FROM ({report_sql}) AS report"

"""Runnable jobs: each reads the ride tables from a folder and returns a result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``rides.parquet``, ``drivers.parquet``, ``ride_starts.parquet`` and ``landing_lines.parquet``, builds
the wide ride table lazily and applies one report. The rows of the result are computed when
the caller writes or collects it. Jobs may store small tables that their plan needs, such as repeated
driver ids, when they are called. The DataFrame-level functions in
``ridelens.plans`` take the wide table directly, for callers that store it
once and run many reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.plans import (
    demand,
    discounts,
    driver_activity,
    outliers,
    profiling,
    rating_factors,
    ratings,
    relationships,
    revisions,
    ride_sequences,
    scorecards,
    star,
    star_loads,
    tariffs,
    thresholds,
    trips,
    volume,
    wide_refresh,
)
from ridelens.plans import driver_matches as matching
from ridelens.plans import driver_sketches as sketches
from ridelens.plans.driver_history import extend_history
from ridelens.plans.enrich import build_driver_side, build_ride_side, build_wide, enrich_rides
from ridelens.sources import csv_export, landing
from ridelens.sources.storage import new_work_dir, publish_table, snapshot
from ridelens.sources.tables import read_drivers, read_landing_lines, read_rides, read_table

# Catalog table that holds the wide table built from the landing files.
LANDING_WIDE_TABLE = "ride_wide_landing"
# Catalog table that holds the wide table with one row per ride, brought up to date by new exports.
CURRENT_WIDE_TABLE = "ride_wide_current"
# Catalog table that holds every version of the drivers' attributes.
DRIVER_VERSIONS_TABLE = "driver_versions"


def wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide ride table over the rides and drivers tables."""
    return build_wide(read_rides(spark, tables_dir), read_drivers(spark, tables_dir))


def ride_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table's rows with the columns of rides only, for reports that read nothing of the drivers."""
    return build_ride_side(read_rides(spark, tables_dir), read_drivers(spark, tables_dir))


def driver_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table's distinct rows in the columns of drivers only."""
    return build_driver_side(read_rides(spark, tables_dir), read_drivers(spark, tables_dir))


def enrich_rides_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans rides, joins their drivers and derives the wide table's columns."""
    return wide_table(spark, tables_dir)


def entry_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily net revenue per calendar year and ISO week, from rides alone."""
    return volume.weekly_avg_revenue(enrich_rides(read_rides(spark, tables_dir)))


# Volume and revenue


def driver_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drivers on rides."""
    return volume.driver_count(wide_table(spark, tables_dir))


def ride_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ride ids."""
    return volume.ride_count(wide_table(spark, tables_dir))


def rides_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per ride city, busiest first."""
    return volume.rides_per_city(ride_side(spark, tables_dir))


def total_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total net revenue, unknown if any net fare is unknown."""
    return volume.total_net_revenue(ride_side(spark, tables_dir))


def weekly_avg_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rides per active day per calendar year and ISO week."""
    return volume.weekly_avg_rides(ride_side(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per ride date."""
    return volume.daily_revenue(ride_side(spark, tables_dir))


def revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride day's net revenue as it was known on each later day."""
    return revisions.revenue_revisions(read_rides(spark, tables_dir))


def rolling_city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue of the last 28 days per city and day."""
    return volume.rolling_city_revenue(ride_side(spark, tables_dir))


def weekly_avg_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily net revenue per calendar year and ISO week."""
    return volume.weekly_avg_revenue(ride_side(spark, tables_dir))


def revenue_by_category_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per ride category and week."""
    return volume.revenue_by_category_week(ride_side(spark, tables_dir))


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per city, weekday and hour of day."""
    return demand.hourly_demand(read_rides(spark, tables_dir), read_table(spark, tables_dir, "ride_starts"))


# Duration, distance and fares


def avg_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ride duration."""
    return trips.avg_duration(ride_side(spark, tables_dir))


def shortest_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows tied at the shortest duration."""
    return trips.shortest_rides(wide_table(spark, tables_dir))


def longest_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows tied at the longest duration."""
    return trips.longest_rides(wide_table(spark, tables_dir))


def rides_at_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides lasting exactly two minutes, other durations, unknown."""
    return trips.rides_at_duration(ride_side(spark, tables_dir), 2.0)


def rides_within_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides lasting at most five minutes, longer, unknown."""
    return trips.rides_within_duration(ride_side(spark, tables_dir), 5.0)


def fare_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least, greatest and mean gross fare per minute."""
    return trips.fare_per_minute(ride_side(spark, tables_dir), "gross_fare_usd")


def fare_per_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least, greatest and mean gross fare per kilometre."""
    return trips.fare_per_km(ride_side(spark, tables_dir))


def fare_tariff_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a start, a kilometre and a minute cost in every city."""
    return tariffs.fare_tariff_by_city(ride_side(spark, tables_dir))


def long_range_fare_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare spread of long-range rides."""
    return trips.long_range_fare_spread(ride_side(spark, tables_dir))


def fare_spread_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare spread per ride category."""
    return trips.fare_spread_by_category(ride_side(spark, tables_dir))


def distance_spread_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance spread per ride category."""
    return trips.distance_spread_by_category(ride_side(spark, tables_dir))


def duration_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration per ride city, longest first."""
    return trips.duration_by_city(ride_side(spark, tables_dir))


def distance_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance per ride city."""
    return trips.distance_by_city(ride_side(spark, tables_dir))


def avg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall mean distance."""
    return trips.avg_distance(ride_side(spark, tables_dir))


def max_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest distance."""
    return trips.max_distance(wide_table(spark, tables_dir))


# Ratings


def rated_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides with a rating."""
    return ratings.rated_rides(ride_side(spark, tables_dir))


def rating_by_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating on weekends versus weekdays."""
    return ratings.rating_by_weekend(ride_side(spark, tables_dir))


def rating_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per ISO week number."""
    return ratings.rating_by_week(ride_side(spark, tables_dir))


def rating_factor_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which properties of rides and drivers make a difference to ratings."""
    return rating_factors.rating_factor_tests(wide_table(spark, tables_dir))


def rating_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median rating per ride city."""
    return ratings.rating_by_city(ride_side(spark, tables_dir))


def rating_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings at home versus away."""
    return ratings.rating_by_locality(wide_table(spark, tables_dir))


def rating_by_experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median rating per driver experience level."""
    return ratings.rating_by_experience_level(wide_table(spark, tables_dir))


# Discounts


def discount_redemption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides without an effective discount and the shares."""
    return discounts.discount_redemption(ride_side(spark, tables_dir))


def rating_by_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating per discount level."""
    return discounts.rating_by_discount(ride_side(spark, tables_dir))


def gross_fare_by_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gross fare per discount level."""
    return discounts.gross_fare_by_discount(ride_side(spark, tables_dir))


def mean_discount_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean discount fraction per ride city."""
    return discounts.mean_discount_by_city(ride_side(spark, tables_dir))


def discount_usage_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each city's rides with a positive discount."""
    return discounts.discount_usage_by_city(ride_side(spark, tables_dir))


def discount_effect_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares with and without a discount per ride city."""
    return discounts.discount_effect_by_city(ride_side(spark, tables_dir))


# Drivers


def drivers_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw driver records per status label."""
    return driver_activity.drivers_by_status(read_drivers(spark, tables_dir))


def rides_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per driver."""
    return driver_activity.rides_per_driver(ride_side(spark, tables_dir))


def rides_per_driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, least and greatest rides per driver."""
    return driver_activity.rides_per_driver_stats(ride_side(spark, tables_dir))


def rides_per_driver_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per driver and day."""
    return driver_activity.rides_per_driver_day(ride_side(spark, tables_dir))


def rides_per_driver_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, least and greatest rides per driver-day."""
    return driver_activity.rides_per_driver_day_stats(ride_side(spark, tables_dir))


def active_days_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ride dates per driver."""
    return driver_activity.active_days_per_driver(wide_table(spark, tables_dir))


def active_days_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, least and greatest active days per driver."""
    return driver_activity.active_days_stats(wide_table(spark, tables_dir))


def only_local_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers who only drive in their home city."""
    return driver_activity.only_local_drivers(wide_table(spark, tables_dir))


def never_local_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers who never drive in their home city."""
    return driver_activity.never_local_drivers(wide_table(spark, tables_dir))


def cities_per_driver_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers per number of cities served."""
    return driver_activity.cities_per_driver_distribution(wide_table(spark, tables_dir))


def multi_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver-days in more than one city."""
    return driver_activity.multi_city_days(wide_table(spark, tables_dir))


def multi_city_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with a multi-city day."""
    return driver_activity.multi_city_drivers(wide_table(spark, tables_dir))


def multi_city_day_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cities of each multi-city day."""
    return driver_activity.multi_city_day_lists(wide_table(spark, tables_dir))


def multi_ride_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with two or more rides on some day."""
    return driver_activity.multi_ride_drivers(ride_side(spark, tables_dir))


def driver_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity profile per driver."""
    return driver_activity.driver_activity_summary(ride_side(spark, tables_dir))


# Thresholds and combined reports


def driver_home_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers by the share of their rides in their home city."""
    return driver_activity.driver_home_share(wide_table(spark, tables_dir))


def driver_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers still active in the weeks after their first ride."""
    return driver_activity.driver_retention(enrich_rides(read_rides(spark, tables_dir)))


def experience_terciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experience terciles over rides."""
    return thresholds.experience_terciles(wide_table(spark, tables_dir))


def distance_terciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance terciles and maximum."""
    return thresholds.distance_terciles(ride_side(spark, tables_dir))


def city_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All city figures in one row per ride city."""
    return scorecards.city_scorecard(ride_side(spark, tables_dir))


def approx_rating_quartiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched rating quartiles per ride city."""
    return scorecards.approx_rating_quartiles_by_city(ride_side(spark, tables_dir))


def approx_drivers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct drivers per ride date."""
    return scorecards.approx_drivers_per_day(ride_side(spark, tables_dir))


# Relationship summaries


def fare_vs_duration_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned net fare against duration per category."""
    return relationships.fare_vs_duration_by_category(ride_side(spark, tables_dir))


def fare_vs_duration_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned net fare against duration per city."""
    return relationships.fare_vs_duration_by_city(ride_side(spark, tables_dir))


def fare_vs_duration_by_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned net fare against duration, weekend versus weekday."""
    return relationships.fare_vs_duration_by_weekend(ride_side(spark, tables_dir))


def fare_vs_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned gross fare against distance."""
    return relationships.fare_vs_distance(ride_side(spark, tables_dir))


def fare_vs_duration_sized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned gross fare against duration with mean distance."""
    return relationships.fare_vs_duration_sized(ride_side(spark, tables_dir))


def fare_duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of gross fare on duration."""
    return relationships.fare_duration_trend(ride_side(spark, tables_dir))


def fare_vs_speed_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned gross fare against speed times duration."""
    return relationships.fare_vs_speed_duration(ride_side(spark, tables_dir))


def speed_vs_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned speed against duration per category."""
    return relationships.speed_vs_duration(ride_side(spark, tables_dir))


def rating_vs_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned rating against experience."""
    return relationships.rating_vs_experience(wide_table(spark, tables_dir))


def rating_vs_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned rating against age."""
    return relationships.rating_vs_age(wide_table(spark, tables_dir))


# Profiles


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the wide table with type and missing count."""
    return profiling.profile_overview(wide_table(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every numeric column of the wide table."""
    return profiling.profile_numeric(wide_table(spark, tables_dir))


def profile_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every text column of the wide table."""
    return profiling.profile_strings(wide_table(spark, tables_dir))


def profile_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every date column of the wide table."""
    return profiling.profile_dates(ride_side(spark, tables_dir))


def profile_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every boolean column of the wide table."""
    return profiling.profile_booleans(ride_side(spark, tables_dir))


def profile_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-bin histograms of every numeric column of the wide table."""
    return profiling.profile_histograms(wide_table(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of the wide table's numeric columns."""
    return profiling.correlation_matrix(wide_table(spark, tables_dir))


# Star schema


def dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City dimension."""
    return star.dim_city(wide_table(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension."""
    return star.dim_date(wide_table(spark, tables_dir))


def dim_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount dimension."""
    return star.dim_discount(wide_table(spark, tables_dir))


def dim_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver dimension."""
    return star.dim_driver(wide_table(spark, tables_dir))


def dim_ride_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride category dimension."""
    return star.dim_ride_category(wide_table(spark, tables_dir))


def fact_ride(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride fact."""
    rides = ride_side(spark, tables_dir)
    dims = star.build_dimensions(wide_table(spark, tables_dir), rides)
    return star.fact_ride(rides, dims["dim_city"], dims["dim_discount"], dims["dim_ride_category"], dims["dim_date"])


def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the star schema views from one snapshot; returns their sizes."""
    return star.publish_star_schema(driver_side(spark, tables_dir), ride_side(spark, tables_dir))


def star_revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by state, month and category from the star schema, with subtotals."""
    return star.revenue_cube(star.build_star_schema(driver_side(spark, tables_dir), ride_side(spark, tables_dir)))


def fact_ride_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and revenue without a fact row, by cause and city."""
    return star.fact_ride_losses(ride_side(spark, tables_dir))


def star_monthly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the star schema month by month as rides were received, with lasting keys; returns the members of its dimensions."""
    rides, drivers, root = read_rides(spark, tables_dir), read_drivers(spark, tables_dir), new_work_dir(spark, "star")
    for month in star_loads.received_months(rides):
        star_loads.load_star(star_loads.received_in(rides, month), drivers, month, root)
    return star_loads.member_list(star_loads.read_star(spark, root))


# Single rides and drivers


def overlapping_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that their driver can't have driven, as another one was under way."""
    return ride_sequences.overlapping_rides(read_rides(spark, tables_dir), read_table(spark, tables_dir, "ride_starts"))


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's rides as working shifts."""
    return ride_sequences.driver_shifts(read_rides(spark, tables_dir), read_table(spark, tables_dir, "ride_starts"))


def city_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How drivers move from city to city."""
    return ride_sequences.city_transitions(read_rides(spark, tables_dir), read_table(spark, tables_dir, "ride_starts"))


def fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides with an unusual net fare for their category."""
    return outliers.fare_outliers(ride_side(spark, tables_dir))


def driver_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ids that are probably the same person."""
    return matching.driver_matches(read_drivers(spark, tables_dir))


def driver_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active drivers per day, week and month, from stored summaries of the days."""
    return sketches.drivers_by_period(snapshot(sketches.daily_driver_sketches(ride_side(spark, tables_dir)), "driver-sketches"))


# Landing files and exports


def read_rides_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rides from the landing CSV files."""
    return landing.read_rides_csv(read_landing_lines(spark, tables_dir))


def read_drivers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drivers from the landing CSV files."""
    return landing.read_drivers_csv(read_landing_lines(spark, tables_dir))


def landing_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything in the landing CSV files that can't be read cleanly."""
    return landing.landing_problems(read_landing_lines(spark, tables_dir))


def _listed_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drivers table as the first load of the driver history."""
    return read_drivers(spark, tables_dir).withColumn("loaded_from", F.lit("drivers"))


def _exported_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drivers in the landing files, each file being a load."""
    lines = read_landing_lines(spark, tables_dir)
    newer = landing.read_landing_csv(lines, landing.DRIVER_FILES, landing.DRIVER_FIELDS, keep=["file_name"])
    return newer.withColumnRenamed("file_name", "loaded_from")


def driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the versions of every driver as the catalog table
    ``driver_versions``: first from the drivers table, then from the landing files."""
    stored = publish_table(extend_history(_listed_drivers(spark, tables_dir)), DRIVER_VERSIONS_TABLE)
    return publish_table(extend_history(_exported_drivers(spark, tables_dir), stored), DRIVER_VERSIONS_TABLE)


def refresh_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the wide table of the latest rides as the catalog table ``ride_wide_current``, then merges the landing files into it."""
    history = snapshot(extend_history(_listed_drivers(spark, tables_dir)), "driver-versions")
    rides = ride_sequences.latest_versions(read_rides(spark, tables_dir))
    stored = publish_table(wide_refresh.first_wide_table(rides, history), CURRENT_WIDE_TABLE)
    history = snapshot(extend_history(_exported_drivers(spark, tables_dir), history), "driver-versions")
    exported = landing.read_landing_csv(read_landing_lines(spark, tables_dir), landing.RIDE_FILES, landing.RIDE_FIELDS, keep=["file_name", "line_no"])
    return publish_table(wide_refresh.merge_exports(stored, exported, history), CURRENT_WIDE_TABLE)


def landing_to_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the wide table from the landing files and stores it as the
    catalog table ``ride_wide_landing``, replacing its earlier contents."""
    lines = read_landing_lines(spark, tables_dir)
    wide = build_wide(landing.read_rides_csv(lines), landing.read_drivers_csv(lines))
    return publish_table(wide, LANDING_WIDE_TABLE)


def export_wide_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the wide table to a new CSV folder and reads it back as text."""
    wide = wide_table(spark, tables_dir)
    path = csv_export.write_wide_csv(wide, new_work_dir(spark, "wide-csv"))
    return csv_export.read_csv_as_text(spark, path, wide.columns)

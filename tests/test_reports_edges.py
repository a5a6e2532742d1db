"""Reports on hand-written wide rows whose answers follow from the definitions."""

from __future__ import annotations

import datetime
import math

import pytest

from ridelens.plans import demand, discounts, driver_activity, ratings, thresholds, trips, volume
from ridelens.plans.enrich import build_ride_side, build_wide
from wide_rows import wide_frame

D1 = datetime.date(2024, 11, 5)
D2 = datetime.date(2024, 11, 6)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_ride_count_counts_a_missing_id_once(spark):
    w = wide_frame(spark, [{"ride_id": 1}, {"ride_id": 1}, {"ride_id": None}])
    assert one(volume.ride_count(w))["n_rides"] == 2


def test_strict_total_and_lenient_daily_revenue(spark):
    w = wide_frame(spark, [{"date": D1, "net_fare_usd": 10.0}, {"date": D1, "net_fare_usd": None}])
    assert one(volume.total_net_revenue(w))["total_revenue"] is None
    assert [tuple(r) for r in volume.daily_revenue(w).collect()] == [(D1, 10.0)]
    only_null = wide_frame(spark, [{"date": D2, "net_fare_usd": None}])
    assert [tuple(r) for r in volume.daily_revenue(only_null).collect()] == [(D2, 0.0)]
    assert one(volume.total_net_revenue(wide_frame(spark, [])))["total_revenue"] == 0.0


def test_money_sum_is_exact_in_cents(spark):
    w = wide_frame(spark, [{"date": D1, "net_fare_usd": 0.1}] * 10)
    assert one(volume.total_net_revenue(w))["total_revenue"] == 1.0


def test_weekly_avg_rides_keeps_undated_rides_as_one_group(spark):
    w = wide_frame(
        spark,
        [
            {"date": D1, "year": 2024, "week": 45},
            {"date": D1, "year": 2024, "week": 45},
            {"date": D2, "year": 2024, "week": 45},
            {"date": None},
        ],
    )
    got = sorted((r["year"] or 0, r["week"] or 0, r["avg_rides_per_day"]) for r in volume.weekly_avg_rides(w).collect())
    assert got == [(0, 0, 1.0), (2024, 45, 1.5)]


def test_weekly_avg_revenue_pairs_calendar_year_with_iso_week(spark):
    w = wide_frame(
        spark,
        [
            {"date": datetime.date(2024, 12, 30), "net_fare_usd": 10.0},
            {"date": datetime.date(2024, 1, 1), "net_fare_usd": 30.0},
        ],
    )
    got = [tuple(r) for r in volume.weekly_avg_revenue(w).collect()]
    assert got == [(2024, 1, 20.0)]


def test_ties_at_the_extremes_keep_whole_rows(spark):
    w = wide_frame(
        spark,
        [{"ride_id": 1, "duration_min": 2.0}, {"ride_id": 2, "duration_min": 2.0},
         {"ride_id": 3, "duration_min": 9.0}, {"ride_id": 4, "duration_min": None}],
    )
    assert sorted(r["ride_id"] for r in trips.shortest_rides(w).collect()) == [1, 2]
    assert [r["ride_id"] for r in trips.longest_rides(w).collect()] == [3]
    assert trips.shortest_rides(w).columns == w.columns
    assert trips.shortest_rides(wide_frame(spark, [{"ride_id": 1}])).count() == 0


def test_duration_counts_have_three_outcomes(spark):
    w = wide_frame(spark, [{"duration_min": 2.0}, {"duration_min": 7.0}, {"duration_min": None}])
    got = {r["matches"]: r["n"] for r in trips.rides_at_duration(w).collect()}
    assert got == {True: 1, False: 1, None: 1}


def test_fare_per_km_is_a_mean_of_ratios(spark):
    w = wide_frame(
        spark,
        [{"gross_fare_usd": 10.0, "distance_km": 1.0}, {"gross_fare_usd": 10.0, "distance_km": 5.0},
         {"gross_fare_usd": 10.0, "distance_km": 0.0}],
    )
    assert tuple(one(trips.fare_per_km(w))) == (2.0, 10.0, 6.0)


def test_sample_variance_needs_two_values(spark):
    w = wide_frame(
        spark,
        [{"ride_category": "long_range", "net_fare_usd": 1.0}, {"ride_category": "long_range", "net_fare_usd": 3.0},
         {"ride_category": "short_range", "net_fare_usd": 5.0}],
    )
    assert tuple(one(trips.long_range_fare_spread(w))) == (2.0, math.sqrt(2.0))
    by_cat = {r["ride_category"]: r["variance_net_fare"] for r in trips.fare_spread_by_category(w).collect()}
    assert by_cat == {"long_range": 2.0, "short_range": None}


def test_discount_redemption_with_a_missing_ride_id(spark):
    w = wide_frame(spark, [{"ride_id": 1, "discount_percentage": 0.0}, {"ride_id": None, "discount_percentage": 0.1}])
    row = one(discounts.discount_redemption(w))
    assert row["no_discount_code"] == 1
    assert row["percentage_no_discount_code"] is None and row["percentage_discount_code"] is None
    w2 = wide_frame(spark, [{"ride_id": 1, "discount_percentage": 0.0}, {"ride_id": 2, "discount_percentage": 0.1}])
    assert tuple(one(discounts.discount_redemption(w2))) == (1, 0.5, 0.5)


def test_locality_is_strict(spark):
    w = wide_frame(
        spark,
        [
            {"driver_id": 1, "city_ride": "Miami", "city_driver": "Miami"},
            {"driver_id": 1, "city_ride": None, "city_driver": "Miami"},
            {"driver_id": 2, "city_ride": "Miami", "city_driver": "Miami"},
            {"driver_id": 3, "city_ride": "Chicago", "city_driver": "Miami"},
            {"driver_id": 4, "city_ride": "MIAMI", "city_driver": "Miami"},
        ],
    )
    assert one(driver_activity.only_local_drivers(w))["n_only_local"] == 1
    assert one(driver_activity.never_local_drivers(w))["n_never_local"] == 2


def test_multi_city_days_count_an_unknown_city(spark):
    w = wide_frame(
        spark,
        [
            {"driver_id": 1, "date": D1, "city_ride": "Miami"},
            {"driver_id": 1, "date": D1, "city_ride": "Chicago"},
            {"driver_id": 1, "date": D1, "city_ride": "Miami"},
            {"driver_id": 2, "date": D1, "city_ride": "Miami"},
            {"driver_id": 2, "date": D1, "city_ride": None},
            {"driver_id": 3, "date": D2, "city_ride": "Miami"},
            {"driver_id": 3, "date": D2, "city_ride": "Miami"},
        ],
    )
    lists = {r["driver_id"]: (r["n_cities"], r["cities"]) for r in driver_activity.multi_city_day_lists(w).collect()}
    assert lists == {1: (2, "Chicago, Miami"), 2: (2, "Miami")}
    assert one(driver_activity.multi_city_drivers(w))["n_drivers"] == 2
    assert one(driver_activity.multi_ride_drivers(w))["n_drivers"] == 3
    summary = {r["driver_id"]: tuple(r)[1:] for r in driver_activity.driver_activity_summary(w).collect()}
    assert summary == {1: (3, 1, 3, 2, 1), 2: (2, 1, 2, 2, 1), 3: (2, 1, 2, 1, 0)}


def test_null_driver_and_date_are_groups(spark):
    w = wide_frame(spark, [{"driver_id": None, "date": None}, {"driver_id": None, "date": D1}, {"driver_id": 5, "date": D1}])
    assert {r["driver_id"]: r["active_days"] for r in driver_activity.active_days_per_driver(w).collect()} == {None: 2, 5: 1}
    assert one(volume.driver_count(w))["n_drivers"] == 2


def test_exact_median_and_terciles_interpolate(spark):
    values = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0]
    w = wide_frame(spark, [{"distance_km": v, "experience_years": int(v), "city_ride": "X", "rating": v} for v in values])
    row = one(thresholds.distance_terciles(w))
    assert row["p33"] == pytest.approx(10 / 3) and row["p67"] == pytest.approx(32 / 3) and row["p100"] == 32.0
    from ridelens.plans import ratings

    assert one(ratings.rating_by_city(w))["median_rating"] == 6.0
    assert one(thresholds.experience_terciles(wide_frame(spark, [])))["p33"] is None


def test_ride_side_repeats_rides_of_drivers_listed_again(spark):
    rides = spark.createDataFrame(
        [(1, 7, "Miami", "11/5/2024"), (2, 8, "Chicago", "11/5/2024"), (3, None, None, None), (4, 9, "", "tbd")],
        "ride_id long, driver_id long, city string, date string",
    ).selectExpr("*", "3D AS distance_km", "2D AS duration_min", "5D AS fare", "'SAVE20' AS promo_code")
    drivers = spark.createDataFrame(
        [(7, "a"), (7, "b"), (7, "b"), (8, "c"), (None, "d"), (None, "e"), (6, "f"), (6, "f")], "driver_id long, name string"
    ).selectExpr("*", "'Miami' AS city", "30 AS age", "4 AS experience_years", "'Active' AS active_status")
    side, wide = build_ride_side(rides, drivers), build_wide(rides, drivers)
    assert sorted(r.ride_id for r in side.collect()) == [1, 1, 1, 2, 3, 3, 4]
    assert sorted(map(str, side.collect())) == sorted(map(str, wide.select(side.columns).collect()))


def test_rides_are_not_shuffled_to_repeat_them(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rides = spark.range(1000).selectExpr(
        "id AS ride_id", "id AS driver_id", "'Miami' AS city", "'11/5/2024' AS date", "3D AS distance_km", "2D AS duration_min", "5D AS fare", "'' AS promo_code"
    )
    drivers = spark.range(100_000).selectExpr("greatest(id, 1) AS driver_id", "'Miami' AS city")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")  # less than all drivers, more than the repeated ones
    try:
        side = build_ride_side(rides, drivers)
        plan = side._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert side.count() == 1001


def test_home_share_bands(spark):
    def rides(driver: int, home: int, away: int, unknown: int = 0) -> list[dict]:
        cities = ["Miami"] * home + ["Chicago"] * away + [None] * unknown
        return [{"driver_id": driver, "city_driver": "Miami", "city_ride": c} for c in cities]

    rows = rides(1, 0, 2) + rides(2, 3, 0) + rides(3, 3, 7) + rides(4, 1, 99) + rides(5, 5, 0, 1)
    found = {r["band"]: (r["n_drivers"], r["pct_drivers"]) for r in driver_activity.driver_home_share(wide_frame(spark, rows)).collect()}
    assert found == dict.fromkeys([0, 11, 4, 1, None], (1, 20.0))


def test_retention_lists_weeks_without_rides(spark):
    day = datetime.date(2024, 12, 30)  # a Monday
    later = day + datetime.timedelta(days=20)
    rows = [{"driver_id": d, "date": on} for d, on in [(1, day), (1, day), (2, day), (1, later), (3, later), (None, day), (4, None)]]
    found = sorted(tuple(r) for r in driver_activity.driver_retention(wide_frame(spark, rows)).collect())
    last = day + datetime.timedelta(days=14)
    assert found == [(day, 0, 2, 2, 1.0), (day, 1, 2, 0, 0.0), (day, 2, 2, 1, 0.5), (last, 0, 1, 1, 1.0)]


def test_hourly_demand_counts_rides_once_and_empty_hours(spark):
    rides = spark.createDataFrame([(1, "Miami"), (1, "Miami"), (2, None), (3, "Chicago"), (4, "Chicago")], "ride_id long, city string")
    starts = spark.createDataFrame(
        [(1, "2025-01-06 08:30:00Z"), (2, "2025-01-13 23:59:59Z"), (3, None)], "ride_id long, t string"
    ).selectExpr("ride_id", "CAST(t AS timestamp) AS started_at")
    rows = demand.hourly_demand(rides, starts).collect()
    assert len(rows) == 2 * 168
    assert sorted((str(r.city_ride), r.day_of_week, r.hour, r.n_rides, r.avg_rides) for r in rows if r.n_rides) == [
        ("Miami", "monday", 8, 1, 0.5), ("None", "monday", 23, 1, 0.5)
    ]


def test_experience_and_discount_groups(spark):
    w = wide_frame(
        spark,
        [
            {"experience_level": "mid", "rating": 4.0, "city_ride": "Miami", "discount_percentage": 0.5, "gross_fare_usd": 10.0, "net_fare_usd": 5.0},
            {"experience_level": "mid", "rating": 1.0, "city_ride": "Miami", "discount_percentage": 0.0, "gross_fare_usd": 8.0, "net_fare_usd": 8.0},
            {"experience_level": None, "rating": None, "city_ride": None, "discount_percentage": 0.0},
        ],
    )
    assert {tuple(r) for r in ratings.rating_by_experience_level(w).collect()} == {("mid", 2.5, 2.5), (None, None, None)}
    assert {tuple(r) for r in discounts.discount_effect_by_city(w).collect()} == {
        ("Miami", 1, 1, 10.0, 5.0, 8.0, 8.0), (None, 0, 1, None, None, None, None)
    }

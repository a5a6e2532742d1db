"""Figures that change as rides land, tariffs, and the stored wide table. All rides here are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from ridelens.plans import wide_refresh
from ridelens.plans.driver_history import extend_history
from ridelens.plans.revisions import revenue_revisions
from ridelens.plans.tariffs import fare_tariff_by_city
from wide_rows import wide_frame

RIDE = "ride_id long, driver_id long, city string, date string, distance_km double, duration_min double, fare double, rating double, promo_code string"


def test_revisions_follow_every_version_of_a_ride(spark):
    def landed(i: int, date: str | None, fare: float | None, day: int, hour: int = 12) -> tuple:
        return i, 1, "Miami", date, 1.0, 1.0, fare, None, None, datetime.datetime(2024, 12, day, hour, tzinfo=datetime.timezone.utc)

    rows = [
        landed(1, "12/1/2024", 10.0, 1), landed(1, "12/1/2024", 10.0, 1), landed(2, "12/1/2024", None, 1),
        landed(1, "12/1/2024", 12.5, 3, 1), landed(1, "12/2/2024", 13.0, 3, 2),  # replaced on the day it landed, and moved to another date
        landed(2, None, 4.0, 4), landed(3, "tbd", 4.0, 5),
    ]
    found = {(r.date.day, r.known_on.day): (r.n_rides, r.net_revenue) for r in revenue_revisions(spark.createDataFrame(rows, RIDE + ", received_at timestamp")).collect()}
    assert found == {
        (1, 1): (2, 10.0), (1, 2): (2, 10.0), (1, 3): (1, 0.0), (1, 4): (0, 0.0), (1, 5): (0, 0.0), (2, 3): (1, 13.0), (2, 4): (1, 13.0), (2, 5): (1, 13.0),
    }


def test_tariffs(spark):
    def rides(city: str | None, *points: tuple) -> list[dict]:
        return [{"city_ride": city, "distance_km": k, "duration_min": m, "gross_fare_usd": f} for k, m, f in points]

    exact = [(k, m, 3 + 2 * k + 0.5 * m) for k, m in ((1.0, 9.0), (2.0, 4.0), (7.0, 5.0), (3.5, 8.0))]
    w = wide_frame(spark, [
        *rides("A", *exact, (None, 5.0, 1.0)), *rides(None, *exact[:2]), *rides("double", *((k, 2 * k, k) for k in (0.1, 0.7, 1.3, 2.9))), *rides("flat", *((k, m, 7.0) for k, m, _ in exact)),
    ])
    found = {r.city_ride: tuple(r)[1:] for r in fare_tariff_by_city(w).collect()}
    assert found["A"] == (4, pytest.approx(3), pytest.approx(2), pytest.approx(0.5), pytest.approx(1))
    assert found[None] == (2, None, None, None, None) and found["double"] == (4, None, None, None, None)
    assert found["flat"] == (4, pytest.approx(7), pytest.approx(0), pytest.approx(0), None)


def test_wide_table_takes_in_exports_once(spark):
    def drivers(source: str, *rows: tuple):
        return spark.createDataFrame([(i, n, 30, "Miami", 3, "Active", source) for i, n in rows], "driver_id long, name string, age int, city string, experience_years int, active_status string, loaded_from string")

    rides = spark.createDataFrame([(i, d, "Miami", "12/1/2024", 5.0, 10.0, 8.0, 4.0, None, None) for i, d in ((1, 1), (2, 2), (3, None))], RIDE + ", received_at timestamp")
    history = extend_history(drivers("a", (1, "Ann"), (2, "Bo MD")))
    stored = wide_refresh.first_wide_table(rides, history)
    assert sorted((r.ride_id, r.name, r.city_ride) for r in stored.collect()) == [(1, "Ann", "Miami"), (2, "Bo", "Miami"), (3, None, "Miami")]

    lines = [(2, 2, "Oslo", None, None, None, None, None, None, "f2", 2), (2, 2, "Rome", "12/9/2024", 1.0, 1.0, 1.0, 1.0, None, "f1", 9), (4, 1, "Chicago", None, None, None, 2.0, None, "X50", "f1", 3), (None, 1, "x", None, None, None, None, None, None, "f1", 4)]
    exported = spark.createDataFrame(lines, RIDE + ", file_name string, line_no int")
    history = extend_history(drivers("b", (1, "Anna")), history)
    merged = wide_refresh.merge_exports(stored, exported, history)
    wanted = [(1, "Anna", "Miami", 8.0, "florida"), (2, "Bo", "Oslo", None, None), (3, None, "Miami", 8.0, "florida"), (4, "Anna", "Chicago", 1.0, "illinois")]
    for table in (merged, wide_refresh.merge_exports(merged, exported, history)):
        assert table.columns == stored.columns
        assert sorted((r.ride_id, r.name, r.city_ride, r.net_fare_usd, r.state_ride) for r in table.collect()) == wanted

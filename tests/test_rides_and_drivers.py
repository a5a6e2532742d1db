"""Reports on single rides and drivers, with small rows worked out by hand. All rides and drivers are made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.plans import driver_sketches, outliers, ride_sequences, star_loads, volume
from ridelens.plans.driver_matches import driver_matches
from ridelens.streaming.latest_rides import create_table, merge_rides, read_latest_rides
from wide_rows import wide_frame

RIDES = "ride_id long, driver_id long, city string, date string, distance_km double, duration_min double, fare double, rating double, promo_code string, received_at timestamp"


def at(day: int, hour: int, minute: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 12, day, hour, minute, tzinfo=datetime.timezone.utc)


def driven(spark, *rows: tuple):
    """Rides and their starts from ``ride_id, driver_id, city, duration_min, started_at``."""
    rides = [(i, d, c, "12/1/2024", 1.0, m, 1.0, None, None, at(20, 0)) for i, d, c, m, _ in rows]
    return spark.createDataFrame(rides, RIDES), spark.createDataFrame([(r[0], r[4]) for r in rows], "ride_id long, started_at timestamp")


def utc(t: datetime.datetime) -> datetime.datetime:
    return t.replace(tzinfo=datetime.timezone.utc) if t.tzinfo is None else t


def test_latest_version_of_a_ride(spark):
    def ride(i: int, fare: float | None, hour: int, city: str | None = "Miami") -> tuple:
        return i, 1, city, None, None, None, fare, None, None, at(1, hour)

    rows = [ride(1, 9.0, 1), ride(1, None, 2), ride(2, 5.0, 3), ride(2, 7.0, 3), ride(2, 8.0, 3, None), ride(2, 7.0, 3)]
    found = ride_sequences.latest_versions(spark.createDataFrame(rows, RIDES))
    assert found.columns[0] == "ride_id" and found.columns[-1] == "received_at"
    assert sorted((r.ride_id, r.city, r.fare) for r in found.collect()) == [(1, "Miami", None), (2, "Miami", 7.0)]


@pytest.mark.parametrize("slot_minutes", [7, 60, 10_000])
def test_overlaps_equal_a_comparison_of_all_pairs(spark, slot_minutes):
    pick = random.Random(slot_minutes)
    rows = [(i, pick.choice([1, 1, 1, 2, None]), "x", pick.choice([0.0, 5.0, 30.0, 90.0, 2000.0, None, -3.0]), at(1, pick.randint(0, 23), 5 * pick.randint(0, 11))) for i in range(150)]
    rides, starts = driven(spark, *rows)
    timed = [(i, d, b, b + datetime.timedelta(minutes=m)) for i, d, _, m, b in rows if d and m and m > 0]
    wanted = {}
    for (i, d, b, e), (j, other, s, t) in itertools.permutations(timed, 2):
        if d == other and s < e and b < t:
            wanted[i] = wanted.get(i, 0) + 1
    found = ride_sequences.overlapping_rides(rides, starts, slot_minutes).collect()
    assert {r.ride_id: r.n_overlaps for r in found} == wanted
    ends = {i: (b, e) for i, _, b, e in timed}
    assert all((utc(r.started_at), utc(r.ended_at)) == ends[r.ride_id] for r in found)


def test_rides_that_touch_do_not_overlap(spark):
    assert ride_sequences.overlapping_rides(*driven(spark, (1, 1, "x", 60.0, at(1, 5)), (2, 1, "x", 60.0, at(1, 6)))).count() == 0


def test_shifts_cross_midnight_and_end_after_four_hours(spark):
    rides, starts = driven(
        spark,
        (1, 1, "x", 300.0, at(1, 20)), (2, 1, "x", 10.0, at(1, 21)), (3, 1, "x", None, at(2, 4, 59)),  # less than 4 hours after the end at 1:00
        (4, 1, "x", -5.0, at(2, 8, 59)),  # 4 hours after a ride of unknown length
        (5, 2, "x", 1.0, at(1, 20)), (6, None, "x", 1.0, at(1, 20)), (7, 1, "x", 1.0, None),
    )
    found = sorted((r.driver_id, utc(r.started_at), utc(r.ended_at), r.n_rides, r.ride_min) for r in ride_sequences.driver_shifts(rides, starts).collect())
    assert found == [(1, at(1, 20), at(2, 4, 59), 3, 310.0), (1, at(2, 8, 59), at(2, 8, 59), 1, 0.0), (2, at(1, 20), at(1, 20, 1), 1, 1.0)]


def test_moves_between_cities(spark):
    rides, starts = driven(
        spark,
        (2, 1, "B", 1.0, at(1, 9)), (1, 1, "A", 1.0, at(1, 9)), (3, 1, None, 1.0, at(5, 9)), (4, 1, "A", 1.0, at(5, 10)),  # equal starts go by ride id
        (5, 2, "A", 1.0, at(1, 1)), (6, 2, "B", 1.0, at(9, 1)), (7, 2, "B", 1.0, at(9, 2)), (8, 3, "A", 1.0, at(1, 1)),
    )
    found = {(r.city_from, r.city_to): (r.n_moves, r.n_drivers, r.share_from) for r in ride_sequences.city_transitions(rides, starts).collect()}
    assert found == {("A", "B"): (2, 2, 1.0), ("B", None): (1, 1, 0.5), (None, "A"): (1, 1, 1.0), ("B", "B"): (1, 1, 0.5)}


def test_rolling_revenue_of_empty_days(spark):
    def day(n: int) -> datetime.date:
        return datetime.date(2024, 12, 1) + datetime.timedelta(days=n)

    w = wide_frame(spark, [{"date": day(0), "city_ride": "A", "net_fare_usd": 0.1}, {"date": day(0), "city_ride": "A", "net_fare_usd": 0.2}, {"date": day(30), "city_ride": None}, {"net_fare_usd": 9.0}])
    found = {(r.city_ride, r.date): tuple(r)[2:] for r in volume.rolling_city_revenue(w).collect()}
    assert len(found) == 2 * 31
    assert found["A", day(0)] == found["A", day(0)] == (0.3, 0.3, 2)
    assert found["A", day(27)] == (0.0, 0.3, 2) and found["A", day(28)] == (0.0, 0.0, 0)
    assert found[None, day(0)] == (0.0, 0.0, 0) and found[None, day(30)] == (0.0, 0.0, 1)
    assert volume.rolling_city_revenue(wide_frame(spark, [{"net_fare_usd": 9.0}])).count() == 0


def test_fare_outliers(spark):
    fares = {"short_range": [10.0, 11.0, 12.0, 13.0, 90.0, None], "mid_range": [5.0, 5.0, 5.0, 5.0, 6.0], None: [1.0, 2.0]}
    w = wide_frame(spark, [{"ride_category": c, "net_fare_usd": f, "ride_id": i} for c, own in fares.items() for i, f in enumerate(own)])
    found = {(r.ride_category, r.ride_id): (r.net_fare_usd, r.median_fare, r.score) for r in outliers.fare_outliers(w).collect()}
    assert found == {("short_range", 4): (90.0, 12.0, pytest.approx(78 / 1.4826)), ("mid_range", 4): (6.0, 5.0, None)}


def test_sketches_of_days_merge(spark):
    rows = [{"date": datetime.date(2024, 12, d), "driver_id": i} for d, ids in ((1, range(100)), (2, range(50, 250)), (9, range(10))) for i in ids]
    days = driver_sketches.daily_driver_sketches(wide_frame(spark, [*rows, *rows[:50], {"driver_id": 7}, {"date": datetime.date(2024, 12, 3)}]))
    found = {(r.period, r.first_day.day): (r.n_drivers_approx, r.n_rides) for r in driver_sketches.drivers_by_period(days).collect()}
    assert found[("all", 1)] == found[("month", 1)] == (pytest.approx(250, rel=0.05), 360)
    assert found[("day", 1)] == (pytest.approx(100, rel=0.05), 150) and found[("week", 25)] == found[("day", 1)]
    assert found[("week", 2)] == (pytest.approx(200, rel=0.05), 200) and len(found) == 8


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


DRIVERS = "driver_id long, name string, age int, city string"


def test_driver_matches_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    names = ["".join(pick.choice("abé") for _ in range(pick.randint(1, 9))) for _ in range(150)]
    rows = [(i // 2, n, 30, "Miami") for i, n in enumerate(names)]
    wanted: dict = {}
    for (i, a, *_), (j, b, *_) in itertools.combinations(rows, 2):
        if i != j and edits(a, b) <= 2:
            wanted[i, j] = min(edits(a, b), wanted.get((i, j), 2))
    found = driver_matches(spark.createDataFrame([*rows, *rows[:9]], DRIVERS))
    assert {(r.driver_id_a, r.driver_id_b): r.name_distance for r in found.collect()} == wanted


def test_driver_matches_gather_no_names_on_the_driver(spark, capsys):
    driver_matches(spark.createDataFrame([(1, "Ann Lee", 30, "Miami"), (2, "Ann Lea", 30, "Miami")], DRIVERS)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_what_counts_in_driver_matches(spark):
    people = [
        (1, "Ann  Lee MD", 30, " Miami"), (2, "ann\tlee", 30, "MIAMI"), (3, "Ann Lee", 31, "Miami"), (4, "Ann Lee", 30, None), (5, None, 30, "Miami"), (6, " ", 30, "Miami"), (7, "Ánn Lees", 30, "miami"),
    ]
    found = sorted(map(tuple, driver_matches(spark.createDataFrame(people, DRIVERS)).collect()))
    assert found == [(1, 2, 0), (1, 7, 2), (2, 7, 2)]


def test_stored_rides_take_corrections_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rides")

    def batch(*rides: tuple):
        return spark.createDataFrame([(i, 1, "Miami", None, None, None, fare, None, None, at(day, 0)) for i, fare, day in rides], RIDES)

    def stored() -> dict:
        rows = read_latest_rides(spark, table, batch((0, 0.0, 1)).schema).collect()
        assert len({r.ride_id for r in rows}) == len(rows)
        return {r.ride_id: r.fare for r in rows}

    create_table(spark, table, parts=3)
    assert stored() == {}
    first = batch(*[(i, 1.0, 5) for i in range(20)], (3, 2.0, 6))
    merge_rides(first, table)
    before = {i: 1.0 for i in range(20)} | {3: 2.0}
    assert stored() == before
    n_files = sum(len(files) for _, _, files in os.walk(table))
    merge_rides(batch(), table)
    assert sum(len(files) for _, _, files in os.walk(table)) == n_files
    later = batch((3, 9.0, 4), (4, 7.0, 7), (99, 5.0, 1))
    for again in (later, later, first):
        merge_rides(again, table)
        assert stored() == before | {4: 7.0, 99: 5.0}
    create_table(spark, table, parts=5)
    assert len(stored()) == 21


def test_star_keys_outlast_later_loads(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    drivers = spark.createDataFrame([(1, "Ann", 30, "Miami", 3, "Active"), (2, "Bo", 40, None, 9, "Active")], "driver_id long, name string, age int, city string, experience_years int, active_status string")

    def rides(*rows: tuple):
        return spark.createDataFrame([(i, d, c, day, km, 10.0, 5.0, None, code, at(1, 0)) for i, d, c, day, km, code in rows], RIDES)

    loads = {
        datetime.date(2024, 11, 1): rides((1, 1, "Miami", "11/5/2024", 5.0, None), (2, 2, "Chicago", "tbd", 20.0, "X10")),
        datetime.date(2024, 12, 1): rides((3, 1, "Boston", "11/2/2024", 50.0, "A5"), (4, 1, "Miami", "11/5/2024", 5.0, "X10")),
    }

    def state() -> tuple:
        tables = star_loads.read_star(spark, root)
        members = sorted((r.dimension, r.member_id, r.name, r.state, r.first_load.month) for r in star_loads.member_list(tables).collect())
        return members, sorted(tuple(r)[:6] for r in tables["fact_ride"].collect()), sorted((r.driver_id, r.location_id) for r in tables["dim_driver"].collect())

    for load, rows in loads.items():
        star_loads.load_star(rows, drivers, load, root)
    members, facts, people = wanted = state()
    assert [m for m in members if m[0] == "city"] == [
        ("city", 1, "Miami", "florida", 11), ("city", 2, "Chicago", "illinois", 11), ("city", 3, None, None, 11), ("city", 4, "Boston", None, 12),
    ]
    assert [m[1:3] + m[4:] for m in members if m[0] == "date"] == [(1, "2024-11-05", 11), (2, None, 11), (3, "2024-11-02", 12)]
    assert [m[1:3] for m in members if m[0] == "discount"] == [(1, "NO DISCOUNT"), (2, "X10"), (3, "A5")]
    assert [m[1:3] for m in members if m[0] == "ride_category"] == [(1, "mid_range"), (2, "short_range"), (3, "long_range")]
    assert facts == [(1, 1, 1, 1, 2, 1), (4, 1, 1, 2, 2, 1)] and people == [(1, 1)]
    for load, rows in loads.items():
        star_loads.load_star(rows, drivers, load, root)
        assert state() == wanted


def test_months_of_receipt(spark):
    rides = spark.createDataFrame([(i, t) for i, t in enumerate([at(31, 23, 59), at(1, 0), datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc), None])], "ride_id long, received_at timestamp")
    months = star_loads.received_months(rides)
    assert months == [datetime.date(2024, 12, 1), datetime.date(2025, 1, 1)]
    assert [sorted(r.ride_id for r in star_loads.received_in(rides, m).collect()) for m in months] == [[0, 1], [2]]

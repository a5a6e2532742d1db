"""Dimensions worked out by hand, the published views, and the wide table stored and exported."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.plans import scorecards
from ridelens.sources.csv_export import read_csv_as_text, write_wide_csv
from wide_rows import wide_frame

NOV_30, DEC_1 = datetime.date(2024, 11, 30), datetime.date(2024, 12, 1)
START = datetime.date(2024, 10, 31)


def calendar(day: datetime.date, name: str, weekday: str) -> dict:
    year, week, _ = day.isocalendar()
    return {"date": day, "year": day.year, "quarter": 4, "month": day.month, "month_name": name, "week": week, "day": day.day, "day_of_week": weekday, "is_weekend": True}


def ride(i: int, city: str, day: datetime.date) -> dict:
    state = {"Miami": "florida", "Chicago": "illinois"}.get(city)
    home = {"driver_id": 7, "name": "Ann", "city_driver": "Miami", "state_driver_home_city": "florida"}
    return {"ride_id": i, "city_ride": city, "state_ride": state, "date": day, "ride_category": "short_range", "discount_name": "NO DISCOUNT", "discount_percentage": 0.0, **home}


def test_csv_export_reads_back(spark):
    moment = datetime.datetime(2024, 12, 1, 10, 30, 0, 123456, tzinfo=datetime.timezone.utc)
    texts = ['say "hi", twice', "two\nlines", "", " padded\t", "\\", 'ends with "', "é,;|", None]
    w = wide_frame(spark, [{"ride_id": i, "city_ride": t, "date": DEC_1, "received_at": moment, "gross_fare_usd": 0.1, "is_weekend": True} for i, t in enumerate(texts)])
    path = write_wide_csv(w, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export")
    rows = {int(r.ride_id): r for r in read_csv_as_text(spark, path, w.columns).collect()}
    assert {i: r.city_ride for i, r in rows.items()} == dict(enumerate(texts))
    one = rows[0]
    assert (one.date, one.gross_fare_usd, one.is_weekend, one.driver_id) == ("2024-12-01", "0.1", "true", None)
    assert datetime.datetime.fromisoformat(one.received_at) == moment
    assert all(f.endswith(".csv.gz") for f in spark.read.text(path).inputFiles())
    files = "\n".join(r.value for r in spark.read.text(path).collect())
    assert files.startswith("ride_id,driver_id,city_ride") and ",NA," in files


def test_approximate_reports_are_close_to_exact_ones(spark):
    rows = [{"city_ride": c, "rating": r / 100, "driver_id": r % 200, "date": DEC_1 if r % 2 else NOV_30} for c in ("A", None) for r in range(100, 500)]
    w = wide_frame(spark, [*rows, {"city_ride": "B"}])
    quartiles = {r[0]: tuple(r)[1:] for r in scorecards.approx_rating_quartiles_by_city(w).collect()}
    for city in ("A", None):
        assert all(abs(a - b) < 0.05 for a, b in zip(quartiles[city], (2.0, 3.0, 4.0), strict=False))
    drivers = {r[0]: r[1] for r in scorecards.approx_drivers_per_day(w).collect()}
    assert all(abs(drivers[day] / 100 - 1) < 0.05 for day in (DEC_1, NOV_30))


def test_wide_table_from_landing_files(spark, data_root):
    tables = f"{data_root}/sf0.001"
    stored = jobs.landing_to_wide_table(spark, tables)
    rides = jobs.read_rides_csv(spark, tables)
    listed = jobs.read_drivers_csv(spark, tables).groupBy("driver_id").count()
    wanted = rides.join(listed, rides["driver_id"].eqNullSafe(listed["driver_id"]), "left").agg(F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert stored.count() == spark.table(jobs.LANDING_WIDE_TABLE).count() == wanted > 0
    assert {"city_ride", "net_fare_usd", "state_ride", "experience_level"} <= set(stored.columns)
    assert stored.where("date IS NOT NULL AND year != year(date)").isEmpty()

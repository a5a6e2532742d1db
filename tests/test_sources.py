"""Landing files, published tables and late stream files, with small rows made up for the tests."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ridelens.plans.driver_history import extend_history
from ridelens.sources.landing import landing_problems, read_drivers_csv, read_rides_csv
from ridelens.sources.storage import publish_table
from ridelens.streaming.enrich_stream import ride_file_stream
from ridelens.streaming.revenue_stream import add_to_totals, current_daily_revenue


def landing(spark, name: str, *lines: str):
    rows = [(i, name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_driver_lines(spark):
    lines = landing(
        spark,
        "drivers_export_000001.csv",
        "Name,DRIVER_ID,Age,City,Experience_Years,Active_Status",
        '"Doe, J",1,40,Miami,NA,Active',
        '"Ann ""Al"" Lee",2,,"",3,Active',
        "Cut,3",
        "  ",
        '"Unclosed, 4,5',
        ",6,50,,,",
    )
    rows = {r.driver_id: (r.name, r.age, r.city, r.experience_years) for r in read_drivers_csv(lines).collect()}
    assert rows == {
        1: ("Doe, J", 40, "Miami", None),
        2: ('Ann "Al" Lee', None, None, 3),
        3: ("Cut", None, None, None),
        None: ('"Unclosed, 4,5', None, None, None),
        6: (None, 50, None, None),
    }


def test_ride_line_cut_inside_a_quoted_field(spark):
    lines = landing(spark, "rides_export_000001.csv", "Ride_ID,Driver_ID,City,Fare", '12,7,"New York, N', '13,8,"A, B",2.5')
    rows = sorted((r.ride_id, r.driver_id, r.city, r.fare) for r in read_rides_csv(lines).collect())
    assert rows == [(12, 7, '"New York, N', None), (13, 8, "A, B", 2.5)]


def test_publish_replaces_rows_and_columns(spark):
    name = f"published_{time.time_ns()}"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_table(spark.createDataFrame([(1,), (2,)], "a int"), name, root)
    publish_table(spark.createDataFrame([(3,)], "a int"), name, root)
    assert spark.table(name).collect() == [(3,)]
    found = publish_table(spark.createDataFrame([(4, "x")], "a int, b string"), name, root)
    assert found.columns == ["a", "b"]
    assert spark.table(name).collect() == [(4, "x")]


def test_publish_keeps_off_managed_tables(spark):
    name = f"managed_{time.time_ns()}"
    spark.createDataFrame([(1,)], "a int").write.saveAsTable(name)
    with pytest.raises(ValueError, match="own files"):
        publish_table(spark.createDataFrame([(2,)], "a int"), name, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert spark.table(name).collect() == [(1,)]


def test_stream_reads_files_much_older_than_the_newest(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, state = (os.path.join(root, d) for d in ("in", "out", "state"))

    def land(value: int, days_old: int) -> None:
        before = set(os.listdir(source)) if os.path.exists(source) else set()
        spark.createDataFrame([(value,)], "ride_id long").coalesce(1).write.mode("append").parquet(source)
        for f in set(os.listdir(source)) - before:
            os.utime(os.path.join(source, f), (time.time() - 86400 * days_old,) * 2)

    def run() -> list[int]:
        stream = ride_file_stream(spark, source, spark.createDataFrame([], "ride_id long").schema)
        stream.writeStream.format("parquet").option("checkpointLocation", state).trigger(availableNow=True).start(out).awaitTermination()
        return sorted(r.ride_id for r in spark.read.parquet(out).collect())

    land(1, 0)
    assert run() == [1]
    land(2, 40)
    assert run() == [1, 2]


def test_revenue_of_a_repeated_batch_counts_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "revenue")
    schema = "ride_id long, driver_id long, city string, date string, distance_km double, duration_min double, fare double, rating double, promo_code string, received_at timestamp"
    drivers = spark.createDataFrame([(1, "Miami"), (2, "Miami"), (2, "Miami")], "driver_id long, city string")

    def land(batch_id: int, *rides: tuple) -> dict:
        rows = [(i, driver, "Miami", date, 1.0, 1.0, fare, None, None, None) for i, (driver, date, fare) in enumerate(rides)]
        add_to_totals(spark.createDataFrame(rows, schema), drivers, table, batch_id)
        return {str(r.date): r.revenue_per_day for r in current_daily_revenue(spark, table).collect()}

    assert land(0, (1, "11/5/2024", 10.0), (2, "11/6/2024", 1.5), (1, "tbd", 9.0)) == {"2024-11-05": 10.0, "2024-11-06": 3.0}
    later = [(None, "11/5/2024", 2.0), (1, "11/7/2024", None)]
    wanted = {"2024-11-05": 12.0, "2024-11-06": 3.0, "2024-11-07": 0.0}
    assert land(1, *later) == wanted
    assert land(1, *later) == wanted


def test_landing_problems(spark):
    rides = landing(
        spark, "rides_export_000001.csv", "Date,RIDE_ID,Notes,Fare",
        "11/5/2024,1,,2.5", " ", '2/30/2025,x,"open, 3', "NA,2,,1,5", ',"", ,1e',
    )
    drivers = landing(spark, "drivers_export_000001.csv", "Driver_ID,Age", "1,2.5", "2").withColumn("line_id", F.col("line_id") + 100)
    found = {(r.line_id, r.problem, r.column_name, r.value) for r in landing_problems(rides.union(drivers)).collect()}
    assert found == {
        (2, "blank_line", None, None),
        (3, "bad_date", "date", "2/30/2025"), (3, "bad_number", "ride_id", "x"), (3, "open_quote", None, None), (3, "missing_fields", None, None),
        (4, "extra_fields", None, None),
        (5, "bad_number", "fare", "1e"),
        (101, "bad_number", "age", "2.5"), (102, "missing_fields", None, None),
    }


def test_driver_history_keeps_changes_only(spark):
    def load(*rows: tuple):
        return spark.createDataFrame(
            [(i, name, age, "Miami", None, "Active", source) for i, name, age, source in rows],
            "driver_id long, name string, age int, city string, experience_years int, active_status string, loaded_from string",
        )

    def versions(history) -> list[tuple]:
        return sorted((r.driver_id, r.version, r.name, r.age, r.loaded_from, r.is_current) for r in history.collect())

    base = load((1, " Ann ", 30, "drivers"), (1, "Ann", None, "drivers"), (2, "NA", 40, "drivers"), (None, "x", 1, "drivers"))
    newer = load((1, "Ann", 30, "e1"), (1, "Ann", 31, "e2"), (1, "Ann", 30, "e3"), (2, "", 40, "e2"), (3, "Cy", 5, "e2"))
    first = extend_history(base)
    assert versions(first) == [(1, 1, "Ann", 30, "drivers", True), (2, 1, None, 40, "drivers", True)]
    wanted = [
        (1, 1, "Ann", 30, "drivers", False), (1, 2, "Ann", 31, "e2", False), (1, 3, "Ann", 30, "e3", True),
        (2, 1, None, 40, "drivers", True), (3, 1, "Cy", 5, "e2", True),
    ]
    assert versions(extend_history(newer, first)) == wanted
    assert versions(extend_history(base.union(newer))) == wanted
    assert versions(extend_history(newer.where("loaded_from = 'e3'"), extend_history(newer, first))) == wanted

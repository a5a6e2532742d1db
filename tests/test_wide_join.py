"""How the wide table is joined when there are too many drivers to gather."""

from __future__ import annotations

import pytest

from ridelens.operators import relational
from ridelens.plans.enrich import build_wide

RIDES = "ride_id long, driver_id long, city string, date string, distance_km double, duration_min double, fare double, rating double, promo_code string, received_at timestamp"
DRIVERS = "driver_id long, name string, age int, city string, experience_years int, active_status string, average_rating double"


@pytest.fixture
def wide(spark, monkeypatch):
    monkeypatch.setattr(relational, "MANY_ROWS", 1)
    rides = spark.createDataFrame([(i, 1, "Miami", "12/1/2024", 1.0 * i, 2.0, 3.0, 4.0, None, None) for i in range(3)], RIDES)
    return build_wide(rides, spark.createDataFrame([(1, "Ann Lee", 30, "Miami", 2, "Active", 4.5)], DRIVERS))


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_derived_columns_are_not_shuffled(wide, capsys):
    above, below = plan_of(wide, capsys).split("Join ", 1)
    assert "date_format" in above and "date_format" not in below
    assert {r.month_name for r in wide.collect()} == {"december"}

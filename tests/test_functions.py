"""Column expressions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ridelens import functions as RF
from ridelens.config import DEFAULT_SETTINGS


def _one_column(spark, values, spark_type, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {spark_type}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_mdy_accepts_the_feed_formats(spark):
    good = ["11/5/2024", "11-05-2024", "11/5/24", "November 5 2024", "Nov 5, 2024", "11.05.2024", "NOV 05 24", " 11/5/2024 "]
    assert _one_column(spark, good, "string", RF.parse_mdy) == [datetime.date(2024, 11, 5)] * len(good)


def test_parse_mdy_rejects_impossible_and_junk_dates(spark):
    bad = ["2/30/2024", "13/40/2024", "0/0/0000", "NA", "", "tbd", None, "11/31/2024", "Smarch 5 2024"]
    assert _one_column(spark, bad, "string", RF.parse_mdy) == [None] * len(bad)


def test_parse_mdy_two_digit_year_is_this_century(spark):
    assert _one_column(spark, ["1/10/25", "2/29/24"], "string", RF.parse_mdy) == [
        datetime.date(2025, 1, 10),
        datetime.date(2024, 2, 29),
    ]


def test_city_to_state_is_case_insensitive_but_untrimmed(spark):
    cities = ["MIAMI", "San Francisco", " Miami", "Seattle", "", None, "new york", "Los Angeles"]
    states = _one_column(spark, cities, "string", lambda c: RF.city_to_state(c, DEFAULT_SETTINGS.city_states))
    assert states == ["florida", "california", None, None, None, None, "new york", "california"]


def test_average_speed_guards_zero_and_missing_duration(spark):
    df = spark.createDataFrame([(30.0, 30.0), (30.0, 0.0), (30.0, None)], "km double, minutes double")
    got = [r[0] for r in df.select(RF.average_speed("km", "minutes")).collect()]
    assert got == [60.0, None, None]


def test_ride_category_limits_are_inclusive_for_mid(spark):
    values = [17.09, 17.1, 33.4, 33.41, None]
    got = _one_column(spark, values, "double", lambda c: RF.ride_category(c, 17.1, 33.4))
    assert got == ["short_range", "mid_range", "mid_range", "long_range", None]


def test_discount_name_and_fraction(spark):
    codes = [None, "", "\t", " ", "HELLO5", "X125", "FREE100", "VIP", "10OFF", " RIDE10 ", "CITY20"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    label = DEFAULT_SETTINGS.no_discount_label
    named = df.select(RF.fill_discount_name("code", label).alias("name"))
    rows = named.select("name", RF.discount_fraction("name", label).alias("f")).collect()
    assert [r["name"] for r in rows[:4]] == [label] * 4
    assert [r["f"] for r in rows] == [0.0, 0.0, 0.0, 0.0, 0.05, 0.25, 0.0, 0.0, 0.0, 0.0, 0.2]
    assert rows[9]["name"] == " RIDE10 "


def test_net_fare_and_campaign_dates(spark):
    label = DEFAULT_SETTINGS.no_discount_label
    df = spark.createDataFrame([(50.0, "CITY20"), (50.0, "VIP"), (50.0, label)], "fare double, name string")
    fraction = RF.discount_fraction("name", label)
    rows = df.select(
        RF.net_fare("fare", fraction).alias("net"),
        RF.discount_start("name", label, DEFAULT_SETTINGS.campaign_start).alias("start"),
        RF.discount_end().alias("end"),
    ).collect()
    assert [r["net"] for r in rows] == [40.0, 50.0, 50.0]
    assert [r["start"] for r in rows] == [datetime.date(2024, 10, 31)] * 2 + [None]
    assert [r["end"] for r in rows] == [None] * 3


def test_calendar_of_a_year_end_day_and_of_no_day(spark):
    df = spark.createDataFrame([(datetime.date(2024, 12, 30),), (None,)], "d date")
    rows = df.select(*[e.alias(n) for n, e in RF.calendar_columns("d").items()]).collect()
    assert rows[0].asDict() == {
        "year": 2024, "quarter": 4, "month": 12, "month_name": "december", "week": 1,
        "day": 30, "day_of_week": "monday", "is_weekend": False,
    }
    assert rows[1].asDict() == {
        "year": None, "quarter": None, "month": None, "month_name": None, "week": None,
        "day": None, "day_of_week": None, "is_weekend": False,
    }


def test_weekend_days(spark):
    df = spark.createDataFrame([(datetime.date(2024, 11, 2),), (datetime.date(2024, 11, 3),)], "d date")
    assert [r[0] for r in df.select(RF.is_weekend("d")).collect()] == [True, True]


def test_strip_titles(spark):
    names = ["Sam Roe MD", "Sam Roe MD PhD", "Sam Roe MD ", "Sam Roe md", "Sam Roe\tMD", "Sam Roe DDS", None, "MD"]
    got = _one_column(spark, names, "string", lambda c: RF.strip_titles(c, ("MD", "PhD")))
    assert got == ["Sam Roe", "Sam Roe MD", "Sam Roe MD", "Sam Roe md", "Sam Roe", "Sam Roe DDS", None, "MD"]


def test_experience_level(spark):
    got = _one_column(spark, [0, 2, 3, 5, 6, None], "int", lambda c: RF.experience_level(c, 2, 5))
    assert got == ["junior", "junior", "mid", "mid", "senior", None]


def test_local_ride(spark):
    df = spark.createDataFrame(
        [("Miami", "Miami"), ("MIAMI", "Miami"), (None, "Miami"), ("Miami", None)], "a string, b string"
    )
    assert [r[0] for r in df.select(RF.local_ride("a", "b")).collect()] == ["local", "non_local", None, None]


def test_blank_detection_covers_unicode_space(spark):
    values = [None, "", " ", "\t", " ", "x", " x "]
    assert _one_column(spark, values, "string", RF.is_blank) == [True, True, True, True, True, False, False]


def test_parse_mdy_accepts_four_letter_september(spark):
    assert _one_column(spark, ["Sept 5, 2024", "sep 5 24", "September 5, 2024"], "string", RF.parse_mdy) == [datetime.date(2024, 9, 5)] * 3


def test_parse_mdy_casts_dates_in_digits(spark, capsys):
    texts = ["\u00a011/5/2024\t", " 11-05-24\n", "2024-11-05", ":11/5/2024", "11/5/202", "maymay 5 2024"]
    first = datetime.date(2024, 11, 5)
    assert _one_column(spark, texts, "string", RF.parse_mdy) == [first, first, None, None, None, None]
    spark.createDataFrame([(t,) for t in texts], "d string").select(RF.parse_mdy("d")).explain()
    plan = capsys.readouterr().out
    assert 0 <= plan.find("as date)") < plan.find("[yyyy-MMM-d]")

"""The F distribution against closed forms, and the factor tests on rows worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridelens.functions.statistics import f_tail
from ridelens.plans.rating_factors import FACTORS, rating_factor_tests
from wide_rows import wide_frame


def even_tail(f: float, d1: int, d2: int) -> float:
    """The chance for an even ``d1``: a finite sum of positive terms."""
    ratio = d1 * f / d2
    part, total = 1.0, 0.0
    for i in range(d1 // 2):
        total += part
        part *= (d2 / 2 + i) / (i + 1) * ratio / (1 + ratio)
    return math.exp(-d2 / 2 * math.log1p(ratio)) * total


def integrated_tail(f: float, d1: int, d2: int, steps: int = 200_000) -> float:
    """The chance by Simpson's rule over the beta density, with a substitution that smooths its ends."""
    a, b = d2 / 2, d1 / 2
    norm = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    end = math.asin(math.sqrt(d2 / (d2 + d1 * f)))

    def density(t: float) -> float:
        s, c = math.sin(t), math.cos(t)
        return 2 * math.exp(norm) * s ** (d2 - 1) * c ** (d1 - 1) if s > 0 else float(d2 == 1) * 2 * math.exp(norm)

    h = end / steps
    return h / 3 * (density(0.0) + density(end) + sum((4 if i % 2 else 2) * density(i * h) for i in range(1, steps)))


def test_f_tail(spark):
    cases = [(f, d1, d2, even_tail(f, d1, d2)) for d1 in (2, 4, 10, 60) for d2 in (1, 7, 100, 400_000, 10**9) for f in (0.01, 0.7, 1.0, 1.3, 5.0)]
    cases += [(f, 1, 1, 1 - 2 / math.pi * math.atan(math.sqrt(f))) for f in (0.2, 1.0, 9.0)]
    cases += [(f, d1, d2, integrated_tail(f, d1, d2)) for f, d1, d2 in ((0.5, 3, 5), (1.1, 55, 90), (2.5, 1, 30), (4.0, 7, 3))]
    cases.append((0.0, 3, 9, 1.0))
    rows = spark.createDataFrame(cases, "f double, d1 long, d2 long, wanted double")
    for r in rows.withColumn("p", f_tail(F.col("f"), F.col("d1"), F.col("d2"))).collect():
        assert r.p == pytest.approx(r.wanted, rel=1e-9 if r.d2 < 10**9 else 1e-7, abs=1e-15), r


def test_factor_tests_by_hand(spark):
    rides = [
        {"rating": r, "city_ride": c, "city_driver": "Miami", "is_weekend": False, "week": 1, "age_years": a}
        for r, c, a in ((1.0, "Miami", 30), (3.0, "Miami", 31), (4.0, "Rome", 30), (4.0, "Rome", 31), (5.0, None, None), (None, "Oslo", 50))
    ]
    found = {r.factor: r for r in rating_factor_tests(wide_frame(spark, rides)).collect()}
    assert set(found) == set(FACTORS)
    # Miami has 1 and 3, Rome 4 and 4: the means 2 and 4 lie 1 from the mean of all, and 2 of 6 squares are left within.
    city = found["city_ride"]
    assert (city.n_rides, city.n_groups, city.explained_share, city.f_value) == (4, 2, pytest.approx(4 / 6), pytest.approx(4.0))
    assert city.p_value == pytest.approx(1 - math.sqrt(4 / 6), rel=1e-9)  # one and two degrees of freedom
    assert (found["local_ride"].n_rides, found["local_ride"].f_value) == (4, pytest.approx(4.0))
    assert (found["is_weekend"].n_groups, found["is_weekend"].explained_share, found["is_weekend"].f_value) == (1, 0.0, None)
    assert tuple(found["experience_years"])[1:] == (0, 0, None, None, None)


def test_factors_without_variation(spark):
    def factor(ratings: list[tuple]):
        rows = [{"rating": r, "week": w} for r, w in ratings]
        return next(tuple(r) for r in rating_factor_tests(wide_frame(spark, rows)).collect() if r.factor == "week")

    assert factor([(4.1, 1), (4.1, 1), (4.1, 2)]) == ("week", 3, 2, None, None, None)
    assert factor([(4.1, 1), (4.1, 1), (3.3, 2)]) == ("week", 3, 2, 1.0, None, None)
    assert factor([]) == ("week", 0, 0, None, None, None)

"""Ride and driver attributes as Column expressions (no Python UDFs)."""

from __future__ import annotations

import datetime
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import ColumnOrName, as_column, typed_null
from ridelens.functions.text import is_blank, trailing_digits


def average_speed(km: ColumnOrName, minutes: ColumnOrName) -> Column:
    """km / (minutes / 60); NULL when either is NULL or the duration is 0."""
    return F.try_divide(as_column(km), as_column(minutes) / F.lit(60.0))


def ride_category(km: ColumnOrName, short_limit: float, long_limit: float) -> Column:
    """short_range below ``short_limit``, mid_range up to ``long_limit`` inclusive,
    long_range above it; NULL distance stays NULL."""
    d = as_column(km)
    return (
        F.when(d < F.lit(short_limit), "short_range")
        .when((d >= F.lit(short_limit)) & (d <= F.lit(long_limit)), "mid_range")
        .when(d > F.lit(long_limit), "long_range")
    )


def fill_discount_name(code: ColumnOrName, label: str) -> Column:
    """NULL or blank codes become ``label``; other codes are kept exactly."""
    c = as_column(code)
    return F.when(is_blank(c), F.lit(label)).otherwise(c)


def discount_fraction(name: ColumnOrName, label: str) -> Column:
    """The final one or two digits of the code over 100; 0 without digits.

    A code ending in 100 is worth 0 and ``X125`` is worth 0.25, because only
    the last two digits are read.
    """
    n = as_column(name)
    digits = trailing_digits(n)
    return F.when((n == F.lit(label)) | digits.isNull(), F.lit(0.0)).otherwise(
        digits.cast("double") / F.lit(100.0)
    )


def net_fare(gross: ColumnOrName, fraction: ColumnOrName) -> Column:
    """Gross fare less the discount, unrounded."""
    return as_column(gross) * (F.lit(1.0) - as_column(fraction))


def discount_start(name: ColumnOrName, label: str, start: datetime.date) -> Column:
    """Campaign start for any code (even one worth 0); NULL without a code."""
    return F.when(as_column(name) != F.lit(label), F.lit(start))


def discount_end() -> Column:
    """No campaign has ended, so the end date is always NULL."""
    return typed_null("date")


def experience_level(years: ColumnOrName, junior_max: int, mid_max: int) -> Column:
    """junior up to ``junior_max`` years, mid up to ``mid_max``, senior above."""
    y = as_column(years)
    return (
        F.when(y <= F.lit(junior_max), "junior")
        .when(y <= F.lit(mid_max), "mid")
        .when(y > F.lit(mid_max), "senior")
    )


def city_to_state(city: ColumnOrName, city_states: Mapping[str, str]) -> Column:
    """State of a served city, matched on the lower-cased, untrimmed name.

    ``MIAMI`` gives florida; `` Miami``, unknown cities, blanks and NULL give NULL.
    """
    pairs = []
    for name, state in city_states.items():
        pairs += [F.lit(name), F.lit(state)]
    return F.try_element_at(F.create_map(*pairs), F.lower(as_column(city)))


def local_ride(city_ride: ColumnOrName, city_driver: ColumnOrName) -> Column:
    """local when the ride city equals the home city as exact text, non_local
    when both are known and differ, NULL when either is unknown."""
    a, b = as_column(city_ride), as_column(city_driver)
    return F.when(a == b, "local").when(a != b, "non_local")

"""Column expressions: text cleaning, date parsing and ride attributes."""

from ridelens.functions.columns import as_column, typed_null
from ridelens.functions.dates import calendar_columns, is_weekend, parse_mdy
from ridelens.functions.rides import (
    average_speed,
    city_to_state,
    discount_end,
    discount_fraction,
    discount_start,
    experience_level,
    fill_discount_name,
    local_ride,
    net_fare,
    ride_category,
)
from ridelens.functions.text import (
    is_blank,
    is_whitespace_only,
    strip_titles,
    trailing_digits,
    trim_unicode,
)

__all__ = [
    "as_column",
    "average_speed",
    "calendar_columns",
    "city_to_state",
    "discount_end",
    "discount_fraction",
    "discount_start",
    "experience_level",
    "fill_discount_name",
    "is_blank",
    "is_weekend",
    "is_whitespace_only",
    "local_ride",
    "net_fare",
    "parse_mdy",
    "ride_category",
    "strip_titles",
    "trailing_digits",
    "trim_unicode",
    "typed_null",
]

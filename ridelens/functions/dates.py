"""Parsing of month-day-year text and the calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import ColumnOrName, as_column
from ridelens.functions.text import WHITE_SPACE, trim_unicode

# Month, day and year in digits, split by any run of / - . , or space. The year has four digits or two, which are read as 20xx.
# The text comes after a colon: text that doesn't match keeps it and so is never taken for a date.
_MONTH_DAY = rf"^:[{WHITE_SPACE}]*([0-9]{{1,2}})[-/., ]+([0-9]{{1,2}})[-/., ]+"
_LONG_YEAR = rf"{_MONTH_DAY}([0-9]{{4}})[{WHITE_SPACE}]*$"
_SHORT_YEAR = rf"{_MONTH_DAY}([0-9]{{2}})[{WHITE_SPACE}]*$"
# The same with an English month name, in lower case.
_NAMED = r"^([a-z]+)[-/., ]+([0-9]{1,2})[-/., ]+([0-9]{4}|[0-9]{2})$"
# One format for all of these in year-month-day order, of which exactly one part applies.
NAMED_FORMAT = "[yyyy-MMM-d][yyyy-MMMM-d][yy-MMM-d][yy-MMMM-d]"


def parse_mdy(c: ColumnOrName) -> Column:
    """Turns month-day-year text into a date; anything else becomes NULL.

    Accepts ``11/5/2024``, ``11-05-2024``, ``11.05.2024``, ``11/5/24``,
    ``November 5 2024``, ``Nov 5, 2024`` and ``Sept 5, 2024``. Two-digit years are read as 20xx.
    Impossible dates such as ``2/30/2025`` or ``13/40/2024`` give NULL.

    Dates in digits are reordered by one regular expression and cast, which is much
    faster than a date format. Only what that leaves is tried as a date with a month name.
    """
    marked = F.concat(F.lit(":"), as_column(c))
    text = F.lower(trim_unicode(as_column(c)))
    ymd = F.replace(F.regexp_replace(text, _NAMED, "$3-$1-$2"), F.lit("-sept-"), F.lit("-sep-"))
    return F.coalesce(
        F.regexp_replace(marked, _LONG_YEAR, "$3-$1-$2").try_cast("date"),
        F.regexp_replace(marked, _SHORT_YEAR, "20$3-$1-$2").try_cast("date"),
        F.when(text.rlike(_NAMED), F.try_to_date(ymd, NAMED_FORMAT)),
    )


def month_name(d: ColumnOrName) -> Column:
    """Full English month name in lower case."""
    return F.lower(F.date_format(as_column(d), "MMMM"))


def weekday_name(d: ColumnOrName) -> Column:
    """Full English weekday name in lower case."""
    return F.lower(F.date_format(as_column(d), "EEEE"))


def is_weekend(d: ColumnOrName) -> Column:
    """Saturday or Sunday; false (not NULL) for a missing date."""
    return F.coalesce(F.dayofweek(as_column(d)).isin(1, 7), F.lit(False))


def calendar_columns(d: ColumnOrName) -> dict[str, Column]:
    """Calendar attributes of a date, in the order the wide table lists them.

    ``week`` is the ISO 8601 week while ``year`` is the calendar year, so
    2024-12-30 belongs to (2024, 1).
    """
    col = as_column(d)
    return {
        "year": F.year(col),
        "quarter": F.quarter(col),
        "month": F.month(col),
        "month_name": month_name(col),
        "week": F.weekofyear(col),
        "day": F.dayofmonth(col),
        "day_of_week": weekday_name(col),
        "is_weekend": is_weekend(col),
    }

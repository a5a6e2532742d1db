"""Typed rows from raw CSV exports that land as a table of text lines.

Each export file arrives as rows ``(line_id, file_name, line_no, line)``.
Line 1 of a file is its header; the header decides which field holds which
column, so files may order their columns freely, vary the header case and
carry extra columns. Everything is Column expressions: a quote-aware split,
field cleaning, a join of each data line to its file's header, and a
by-name lookup. A file's header row is tiny, so Spark broadcasts the headers
when they are small and shuffles them otherwise; the data lines of one large
file are never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import parse_mdy
from ridelens.functions.text import trim_unicode

# Columns of the ride and driver exports, with the type each is read as.
RIDE_FIELDS = {
    "ride_id": "bigint",
    "driver_id": "bigint",
    "city": "string",
    "date": "string",
    "distance_km": "double",
    "duration_min": "double",
    "fare": "double",
    "rating": "double",
    "promo_code": "string",
}
DRIVER_FIELDS = {
    "driver_id": "bigint",
    "name": "string",
    "age": "int",
    "city": "string",
    "experience_years": "int",
    "active_status": "string",
}
RIDE_FILES = r"^rides_export_.*\.csv$"
DRIVER_FILES = r"^drivers_export_.*\.csv$"

# A comma and the field after it. Commas between double quotes belong to the
# field; a quote that is never closed reaches to the end of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_field(raw: Column) -> Column:
    """Unquotes one CSV field and trims it; empty and NA become NULL.

    Surrounding white space goes first, then the enclosing quotes (a doubled
    quote inside stands for one quote), then white space inside the quotes.
    """
    t = trim_unicode(raw)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - F.lit(2)), '""', '"')
    value = trim_unicode(F.when(quoted, inner).otherwise(t))
    return F.when((value == F.lit("")) | (value == F.lit("NA")), F.lit(None).cast("string")).otherwise(value)


def split_fields(line: Column) -> Column:
    """The cleaned fields of one CSV line, as an array of text."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), clean_field)


def typed_value(text: Column, spark_type: str) -> Column:
    """Casts cleaned text by the column's type; text that is not such a number is NULL."""
    if spark_type in ("bigint", "int"):
        return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast(spark_type))
    if spark_type == "double":
        return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return text


def _lines_with_header(lines: DataFrame, file_pattern: str) -> DataFrame:
    """The lines after the header in the matching files, with their cleaned
    ``fields`` and the lower-cased names of their file's ``header``."""
    files = lines.where(F.col("file_name").rlike(file_pattern))
    headers = files.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda h: F.lower(h)).alias("header")
    )
    data = files.where(F.col("line_no") > 1).withColumn("fields", split_fields(F.col("line")))
    return data.join(headers, "file_name")


def _field(name: str) -> Column:
    """The cleaned text of column ``name``; NULL if the header or the line lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def _is_blank(line: Column) -> Column:
    return trim_unicode(line) == F.lit("")


def read_landing_csv(lines: DataFrame, file_pattern: str, fields: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Reads the files whose name matches ``file_pattern`` into typed rows.

    Columns are bound by lower-cased header name, never by position; unknown
    columns are ignored and a missing column or a short line gives NULL.
    Blank lines give no row; every other data line gives one, repeats kept.
    The columns of ``lines`` named in ``keep`` follow the fields.
    """
    bound = _lines_with_header(lines.where((F.col("line_no") == 1) | ~_is_blank(F.col("line"))), file_pattern)
    return bound.select(*[typed_value(_field(name), t).alias(name) for name, t in fields.items()], *keep)


def landing_problems(lines: DataFrame) -> DataFrame:
    """One row for everything in the ride and driver files that can't be read cleanly.

    Whole lines: ``blank_line``, ``open_quote``, ``missing_fields`` and
    ``extra_fields``. Single fields, with their column and text:
    ``bad_number`` and ``bad_date``. A line may have several problems.
    """
    rides = _problems_in(lines, RIDE_FILES, RIDE_FIELDS, dates=["date"])
    return rides.unionByName(_problems_in(lines, DRIVER_FILES, DRIVER_FIELDS, dates=[]))


def _problems_in(lines: DataFrame, file_pattern: str, fields: dict[str, str], dates: list[str]) -> DataFrame:
    line = F.col("line")

    def problem(name: str, found: Column, column: str | None = None) -> Column:
        value = F.lit(None).cast("string") if column is None else _field(column)
        where = F.lit(column).cast("string").alias("column_name")
        return F.when(found, F.struct(F.lit(name).alias("problem"), where, value.alias("value")))

    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    n_fields, n_columns = F.size("fields"), F.size("header")
    checks = [
        problem("open_quote", quotes % 2 == 1),
        problem("missing_fields", n_fields < n_columns),
        problem("extra_fields", n_fields > n_columns),
    ]
    for name, spark_type in fields.items():
        if spark_type != "string":
            checks.append(problem("bad_number", _field(name).isNotNull() & typed_value(_field(name), spark_type).isNull(), name))
    checks += [problem("bad_date", _field(name).isNotNull() & parse_mdy(_field(name)).isNull(), name) for name in dates]
    found = F.when(_is_blank(line), F.array(problem("blank_line", F.lit(True)))).otherwise(F.array_compact(F.array(*checks)))
    return _lines_with_header(lines, file_pattern).select("line_id", "file_name", "line_no", F.inline(found))


def read_rides_csv(lines: DataFrame) -> DataFrame:
    """Typed ride rows from every ``rides_export_*.csv`` file in the landing lines."""
    return read_landing_csv(lines, RIDE_FILES, RIDE_FIELDS)


def read_drivers_csv(lines: DataFrame) -> DataFrame:
    """Typed driver rows from every ``drivers_export_*.csv`` file in the landing lines."""
    return read_landing_csv(lines, DRIVER_FILES, DRIVER_FIELDS)

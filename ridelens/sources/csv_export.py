"""CSV export of the wide table, and reading such an export back.

Spark writes one file per task, each with its own header, in parallel; the
table is never gathered into one file. Text keeps its spaces (Spark trims on
write unless told otherwise), missing values are written ``NA``, and
timestamps keep their microseconds so that they read back to the same value. Files are compressed with gzip,
which readers of CSV undo by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

NULL_TOKEN = "NA"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_WRITE_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def write_wide_csv(wide: DataFrame, path: str) -> str:
    """Writes ``wide`` as a folder of headed CSV files at ``path`` (which must
    not exist yet) and returns the path."""
    wide.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads an export back with every field as text and ``NA`` as NULL."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            nullValue=NULL_TOKEN,
            emptyValue="",
            escape='"',
            multiLine="true",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            enforceSchema="false",
        )
        .csv(path)
    )

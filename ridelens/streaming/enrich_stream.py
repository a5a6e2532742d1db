"""Continuous enrichment: ride records are enriched as they land.

Ride files arriving in a folder are read with Structured Streaming, joined to
the static driver table with the same expressions as the batch job, and
appended to a Parquet folder. The file sink's commit log and the query's
checkpoint give exactly-once output: a query restarted from its checkpoint
picks up at the first unprocessed file, and a batch interrupted half way is
written again without leaving duplicates visible to readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelens.config import DEFAULT_SETTINGS, RideSettings
from ridelens.plans.enrich import build_wide


def ride_file_stream(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int = 1000, max_file_age: str = "3650d"
) -> DataFrame:
    """Ride records as they land as Parquet files in ``source_dir``, oldest
    file first.

    A file more than ``max_file_age`` older than the newest one is never read.
    Spark's own default of seven days would silently skip delayed files.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .parquet(source_dir)
    )


def enrich_ride_stream(
    ride_stream: DataFrame, drivers: DataFrame, settings: RideSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The wide-table rows of a stream of rides: a stream-static left join."""
    return build_wide(ride_stream, drivers, settings)


def run_enrichment(
    ride_stream: DataFrame,
    drivers: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    settings: RideSettings = DEFAULT_SETTINGS,
    query_name: str | None = None,
) -> StreamingQuery:
    """Processes every ride available now, appends the enriched rows to
    ``table_dir`` and returns the finished query.

    Run it again with the same ``checkpoint_dir`` to continue where the last
    run stopped.
    """
    writer = (
        enrich_ride_stream(ride_stream, drivers, settings)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start(table_dir)
    query.awaitTermination()
    return query


def read_enriched(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored wide rows; only files committed by the stream are read."""
    return spark.read.parquet(table_dir)

"""One current record per ride, kept as rides arrive.

The stored table is split into parts by a hash of the ride id. A batch rewrites only the
parts that its rides belong to: it merges them with what is stored, keeps each ride's latest
version, and writes the result beside the old files. A small list of versions then
points readers to the new files, all at once. Merging the same rides again changes nothing, so a batch
that is repeated after a failure does no harm, and a late correction wins however late it comes.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelens.plans.ride_sequences import latest_versions
from ridelens.sources.storage import snapshot

#: Parts of a new table. One task rewrites a part, so choose about one for every few million rides.
PARTS = 32


def _current_versions(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """The newest version of every part; 0 for a part without rides."""
    listed = spark.read.parquet(os.path.join(table_dir, "versions"))
    return {r["part"]: r["version"] for r in listed.groupBy("part").agg(F.max("version").alias("version")).collect()}


def _list_versions(spark: SparkSession, table_dir: str, versions: dict[int, int], mode: str) -> None:
    rows = spark.createDataFrame(list(versions.items()), "part int, version long")
    rows.coalesce(1).write.mode(mode).parquet(os.path.join(table_dir, "versions"))


def _read_parts(spark: SparkSession, table_dir: str, versions: dict[int, int], schema: StructType) -> DataFrame:
    paths = [os.path.join(table_dir, "data", f"version={v}", f"part={p}") for p, v in versions.items() if v]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def create_table(spark: SparkSession, table_dir: str, parts: int = PARTS) -> None:
    """Prepares an empty table; one that exists is left as it is."""
    _list_versions(spark, table_dir, dict.fromkeys(range(parts), 0), "ignore")


def merge_rides(rides: DataFrame, table_dir: str) -> None:
    """Brings the stored table up to date with newly arrived ``rides``."""
    spark = rides.sparkSession
    versions = _current_versions(spark, table_dir)
    part = F.pmod(F.xxhash64("ride_id"), F.lit(len(versions))).cast("int")
    arrived = snapshot(latest_versions(rides).withColumn("part", part), "arrived-rides")
    touched = [r["part"] for r in arrived.select("part").distinct().collect()]
    if not touched:
        return
    stored = _read_parts(spark, table_dir, {p: versions[p] for p in touched}, rides.schema).withColumn("part", part)
    merged = latest_versions(stored.unionByName(arrived).repartition(len(touched), "part"), "part")
    version = time.time_ns()
    merged.write.partitionBy("part").parquet(os.path.join(table_dir, "data", f"version={version}"))
    _list_versions(spark, table_dir, dict.fromkeys(touched, version), "append")


def run_latest_rides(ride_stream: DataFrame, table_dir: str, checkpoint_dir: str, parts: int = PARTS) -> StreamingQuery:
    """Merges every ride available now into the table and returns the finished query.

    Run it again with the same ``checkpoint_dir`` to continue where the last run stopped.
    """
    create_table(ride_stream.sparkSession, table_dir, parts)
    query = (
        ride_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda rides, _: merge_rides(rides, table_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_latest_rides(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The stored rides, one row each, as of the last finished batch."""
    return _read_parts(spark, table_dir, _current_versions(spark, table_dir), schema)

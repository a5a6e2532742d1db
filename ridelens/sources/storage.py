"""Where jobs keep what they store: the cluster's shared checkpoint folder.

Stored tables, CSV exports, streaming checkpoints and lineage checkpoints all
go under the folder the session names in ``spark.checkpoint.dir``, which on a
cluster is shared storage that survives the loss of an executor. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored results and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context). A local session without one gets a new temporary folder,
    registered as its checkpoint folder; a cluster session without one is an
    error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise ValueError(f"set {CHECKPOINT_SETTING} to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="ridelens-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def snapshot(df: DataFrame, purpose: str = "snapshot") -> DataFrame:
    """Writes ``df`` once as Parquet under the shared root and reads it back.

    The result has no lineage to recompute: later reads see exactly these
    rows, a lost executor is recovered from the files, and readers still get
    column pruning and filter pushdown from the Parquet scan.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


@contextmanager
def passing_snapshot(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``snapshot``, for rows that are read within the ``with`` block only: their new folder is removed after it."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    try:
        df.write.parquet(path, compression="zstd")
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Stores ``df`` as the current contents of catalog table ``name``.

    Each call writes a new snapshot folder under the shared root and then
    points the table at it, so readers switch from one whole snapshot to the
    next and a rerun replaces the table's rows rather than adding to them.
    A table whose columns differ from the new ones is declared anew.
    Earlier snapshots are left in place for the storage's retention policy.
    A table that keeps its own files is an error, since replacing it would delete them.
    Returns the table as stored.
    """
    spark = df.sparkSession
    base = root or shared_root(spark)
    location = os.path.join(base, "tables", name, f"snapshot-{uuid.uuid4().hex}")
    quoted = "`" + name.replace("`", "``") + "`"
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"table {name} keeps its own files; publish under another name")
    df.write.parquet(location, compression="zstd")
    if exists and [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in df.schema]:
        spark.sql(f"DROP TABLE {quoted}")  # leaves the files
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{location}'")
    return spark.table(name)

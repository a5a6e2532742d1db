"""Versions of every driver's attributes, kept as newer driver exports arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.text import trim_unicode

ATTRIBUTES = {"name": "string", "age": "int", "city": "string", "experience_years": "int", "active_status": "string"}


def _known_text(c: str) -> Column:
    """Trimmed text; empty text and NA are NULL."""
    text = trim_unicode(F.col(c))
    return F.when(~text.isin("", "NA"), text)


def extend_history(records: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Adds driver records to the stored ``history`` of versions.

    ``records`` are driver rows with the load they came in, ``loaded_from``;
    loads follow one another in the order of that name. A load gives a driver one state, the
    greatest of its rows (NULL lowest). A state that differs from the driver's current
    one becomes the next version, any other changes nothing. Rows without a driver id are
    left out. A driver has at most one row per load in the window, however often a load repeats them.
    """
    values = [(_known_text(c) if t == "string" else F.col(c).cast(t)).alias(c) for c, t in ATTRIBUTES.items()]
    states = (
        records.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", "loaded_from")
        .agg(F.max(F.struct(*values)).alias("state"))
        .withColumn("version", F.lit(None).cast("int"))
    )
    if history is not None:
        current = history.where("is_current").select("driver_id", "loaded_from", F.struct(*ATTRIBUTES).alias("state"), "version")
        states = states.unionByName(current)
    # The stored state comes first: it is the only one that has a version.
    loads = Window.partitionBy("driver_id").orderBy(F.col("version").asc_nulls_last(), "loaded_from")
    is_first = F.row_number().over(loads) == 1
    is_new = F.col("version").isNull() & (is_first | ~F.col("state").eqNullSafe(F.lag("state").over(loads)))
    numbered = states.withColumn("is_new", is_new).withColumn(
        "number", F.coalesce(F.first("version").over(loads), F.lit(0)) + F.sum(F.col("is_new").cast("int")).over(loads)
    )
    columns = ["driver_id", "version", *ATTRIBUTES, "loaded_from"]
    versions = numbered.where("is_new").select("driver_id", F.col("number").cast("int").alias("version"), "state.*", "loaded_from")
    if history is not None:
        versions = history.select(*columns).unionByName(versions)
    newest = F.max("version").over(Window.partitionBy("driver_id"))
    return versions.select(*columns, (F.col("version") == newest).alias("is_current"))

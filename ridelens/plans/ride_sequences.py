"""What a driver's rides show in the order in which they were driven.

All reports here use one row per ride, its latest version, and the time at which it
began. One driver may hold a large part of all rides, so no window spans all rides of a driver:
rides are compared within short slots of time, and only totals of slots, whose number
the calendar bounds, are put in a driver's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.sources.storage import snapshot

MINUTE = 60_000_000  # microseconds
SHIFT_GAP_MINUTES = 240


def latest_versions(rides: DataFrame, *also: str) -> DataFrame:
    """One row per ``ride_id``: the one received last. Columns named in ``also``, which follow from the id, are grouped by too.

    If different rows of a ride were received at the same time, the greatest stays,
    comparing the other columns in their order, NULL lowest. The result does not
    depend on the order or grouping in which rows are compared.
    """
    keys = [*also, "ride_id"]
    others = [c for c in rides.columns if c not in (*keys, "received_at")]
    newest = rides.groupBy(*keys).agg(F.max(F.struct("received_at", *others)).alias("newest"))
    return newest.select([F.col(c) if c in keys else F.col(f"newest.{c}").alias(c) for c in rides.columns])


def timed_rides(rides: DataFrame, starts: DataFrame) -> DataFrame:
    """The latest version of every ride with a driver and a known start, with ``begin`` in microseconds."""
    known = starts.where(F.col("started_at").isNotNull()).select("ride_id", F.unix_micros(F.col("started_at").cast("timestamp")).alias("begin"))
    return latest_versions(rides).where(F.col("driver_id").isNotNull()).join(known, "ride_id")


def _after(begin: Column, minutes: Column) -> Column:
    return begin + F.round(minutes * MINUTE).cast("long")


def overlapping_rides(rides: DataFrame, starts: DataFrame, slot_minutes: int = 60) -> DataFrame:
    """Rides that can't all be true, because their driver had another one at the same time.

    ``n_overlaps`` counts the others. They are those that began before this ride's end, less
    those that had ended by its start. Both counts are running totals over the driver's
    starts and ends. Rides without a positive duration are left out.
    """
    driven = timed_rides(rides, starts).where("duration_min > 0").select("ride_id", "driver_id", "begin", _after(F.col("begin"), F.col("duration_min")).alias("end"))
    driven = snapshot(driven, "timed-rides")
    moments = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("begins")), F.struct(F.col("end").alias("at"), F.lit(0).alias("begins")))
    events = driven.select("ride_id", "driver_id", F.inline(moments)).withColumn("slot", F.floor(F.col("at") / (slot_minutes * MINUTE)))

    per_slot = events.groupBy("driver_id", "slot").agg(F.sum("begins").alias("begun"), F.sum(1 - F.col("begins")).alias("ended"))
    slots = Window.partitionBy("driver_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slot.select("driver_id", "slot", *[F.coalesce(F.sum(c).over(slots), F.lit(0)).alias(c) for c in ("begun", "ended")])

    # At the same moment ends come first, as a ride that starts when another ends does not overlap it.
    inside = Window.partitionBy("driver_id", "slot").orderBy("at", "begins").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumns({"begun_here": F.sum("begins").over(inside), "ended_here": F.sum(1 - F.col("begins")).over(inside)})
    begins = F.col("begins") == 1
    counted = running.join(before, ["driver_id", "slot"]).withColumn(
        "others", F.when(begins, -F.col("ended") - F.col("ended_here")).otherwise(F.col("begun") + F.col("begun_here"))
    )
    found = counted.groupBy("ride_id", "driver_id").agg(F.min("at").alias("begin"), F.max("at").alias("end"), (F.sum("others") - 1).alias("n_overlaps"))
    return found.where("n_overlaps > 0").select(
        "ride_id", "driver_id", F.timestamp_micros("begin").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "n_overlaps"
    )


def driver_shifts(rides: DataFrame, starts: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Every driver's rides split into shifts wherever at least ``gap_minutes`` pass without a ride.

    Returns ``driver_id``, ``started_at``, ``ended_at`` (the latest end), ``n_rides`` and ``ride_min``, the sum
    of the rides' minutes. Unknown and negative durations count as 0. Rides that begin within one slot
    as long as the gap are always of one shift, so they are summed first.
    """
    gap = gap_minutes * MINUTE
    minutes = F.greatest(F.coalesce("duration_min", F.lit(0.0)), F.lit(0.0))
    timed = timed_rides(rides, starts).select("driver_id", "begin", minutes.alias("minutes")).withColumn("end", _after(F.col("begin"), F.col("minutes")))
    sums = [F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("minutes").alias("minutes")]
    slots = timed.groupBy("driver_id", F.floor(F.col("begin") / gap).alias("slot")).agg(*sums, F.count("*").alias("n_rides"))
    in_order = Window.partitionBy("driver_id").orderBy("slot")
    last_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.withColumn("opens", F.coalesce(F.col("begin") - last_end >= gap, F.lit(True)))
    shifts = slots.withColumn("shift", F.sum(F.col("opens").cast("int")).over(in_order)).groupBy("driver_id", "shift").agg(*sums, F.sum("n_rides").alias("n_rides"))
    return shifts.select("driver_id", F.timestamp_micros("begin").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "n_rides", F.col("minutes").alias("ride_min"))


def city_transitions(rides: DataFrame, starts: DataFrame, slot_minutes: int = 24 * 60) -> DataFrame:
    """How often drivers went from one city to another (or the same) between two successive rides.

    Rides follow each other by start, then ``ride_id``. Cities are compared as exact text, and NULL is one of them.
    ``share_from`` is the share of all moves from ``city_from``.
    """
    timed = timed_rides(rides, starts).select("driver_id", F.struct("begin", "ride_id").alias("place"), F.struct("city").alias("stop"))
    timed = snapshot(timed.withColumn("slot", F.floor(F.col("place.begin") / (slot_minutes * MINUTE))), "ride-stops")
    inside = Window.partitionBy("driver_id", "slot").orderBy("place")
    within = timed.select("driver_id", "stop", F.lead("stop").over(inside).alias("next"))
    slots = timed.groupBy("driver_id", "slot").agg(F.max_by("stop", "place").alias("stop"), F.min_by("stop", "place").alias("first"))
    between = slots.select("driver_id", "stop", F.lead("first").over(Window.partitionBy("driver_id").orderBy("slot")).alias("next"))
    moves = within.union(between).where(F.col("next").isNotNull())
    per_driver = moves.groupBy(F.col("stop.city").alias("city_from"), F.col("next.city").alias("city_to"), "driver_id").agg(F.count("*").alias("n"))
    pairs = per_driver.groupBy("city_from", "city_to").agg(F.sum("n").alias("n_moves"), F.count("*").alias("n_drivers"))
    return pairs.withColumn("share_from", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("city_from")))


# DuckDB statements of the reports, over the views ``rides`` and ``ride_starts``.
# The greatest of equally late versions has the greatest of each column in turn, NULL lowest.
LATEST_RIDES_SQL = """
SELECT * FROM rides
QUALIFY row_number() OVER (
  PARTITION BY ride_id
  ORDER BY received_at DESC NULLS LAST, driver_id DESC NULLS LAST, city DESC NULLS LAST, date DESC NULLS LAST, distance_km DESC NULLS LAST,
           duration_min DESC NULLS LAST, fare DESC NULLS LAST, rating DESC NULLS LAST, promo_code DESC NULLS LAST
) = 1
"""

_TIMED_SQL = f"""
SELECT r.ride_id, r.driver_id, r.city, r.duration_min, s.started_at::TIMESTAMP AS b
FROM ({LATEST_RIDES_SQL}) r JOIN ride_starts s USING (ride_id)
WHERE r.driver_id IS NOT NULL AND s.started_at IS NOT NULL
"""

OVERLAPPING_RIDES_SQL = f"""
WITH t AS (SELECT *, b + to_microseconds(CAST(duration_min * 60000000 AS BIGINT)) AS e FROM ({_TIMED_SQL}) WHERE duration_min > 0)
SELECT a.ride_id, a.driver_id, a.b AS started_at, a.e AS ended_at, count(*) AS n_overlaps
FROM t a JOIN t o ON a.driver_id = o.driver_id AND a.ride_id <> o.ride_id AND o.b < a.e AND a.b < o.e
GROUP BY ALL
"""

DRIVER_SHIFTS_SQL = f"""
WITH t AS (SELECT *, greatest(coalesce(duration_min, 0), 0) AS m FROM ({_TIMED_SQL})),
ends AS (SELECT *, b + to_microseconds(CAST(m * 60000000 AS BIGINT)) AS e FROM t),
gaps AS (
  SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY b, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_e FROM ends
), numbered AS (
  SELECT *, sum(CASE WHEN last_e IS NULL OR b - last_e >= INTERVAL 4 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY b, ride_id) AS shift
  FROM gaps
)
SELECT driver_id, min(b) AS started_at, max(e) AS ended_at, count(*) AS n_rides, sum(m) AS ride_min FROM numbered GROUP BY driver_id, shift
"""

CITY_TRANSITIONS_SQL = f"""
WITH steps AS (
  SELECT driver_id, city AS city_from, lead(city) OVER w AS city_to, lead(ride_id) OVER w AS next_id
  FROM ({_TIMED_SQL}) WINDOW w AS (PARTITION BY driver_id ORDER BY b, ride_id)
)
SELECT city_from, city_to, count(*) AS n_moves, count(DISTINCT driver_id) AS n_drivers,
       count(*) / sum(count(*)) OVER (PARTITION BY city_from) AS share_from
FROM steps WHERE next_id IS NOT NULL GROUP BY city_from, city_to
"""

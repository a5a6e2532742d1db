"""How revenue figures changed after their day, as late rides and corrections landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.config import DEFAULT_SETTINGS, RideSettings
from ridelens.functions.dates import parse_mdy
from ridelens.operators.aggregates import MONEY_SUM_TYPE
from ridelens.plans.enrich import ENRICHED_RIDES_SQL, enrich_rides
from ridelens.plans.ride_sequences import latest_versions
from ridelens.sources.storage import snapshot


def revenue_revisions(rides: DataFrame, settings: RideSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For every ride date, its rides and net revenue as known at the end of each UTC day since its first ride landed.

    A day's knowledge counts every ride once, by the latest version received until then. So each version adds to
    its date on the day when it lands, and takes away what the version before it had added. Running totals of these
    changes, whose number the calendar bounds, give every day's figures. Unknown fares are skipped.
    """
    landed = F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / 86400).cast("int")
    dated = rides.where("received_at IS NOT NULL").withColumn("landed", landed)
    ride_dates = snapshot(dated.groupBy("date", "landed").count(), "landed-dates").select(parse_mdy("date").alias("date"), "landed")
    last = ride_dates.select(F.max("landed")).scalar()
    days = ride_dates.where("date IS NOT NULL").groupBy("date").agg(F.min("landed").alias("first")).select("date", F.explode(F.sequence("first", last)).alias("day"))

    versions = enrich_rides(latest_versions(dated, "landed"), settings)
    value = F.struct("date", F.coalesce("net_fare_usd", F.lit(0)).cast(MONEY_SUM_TYPE).alias("fare"))
    of_ride = Window.partitionBy("ride_id").orderBy("landed")
    values = versions.select("landed", value.alias("new"), F.lag(value).over(of_ride).alias("old"))
    signed = [F.struct(F.lit(n).alias("n"), F.col(f"{c}.date").alias("date"), (F.col(f"{c}.fare") * n).cast(MONEY_SUM_TYPE).alias("fare")) for c, n in (("new", 1), ("old", -1))]
    changes = values.select("landed", F.inline(F.array(*signed))).where("date IS NOT NULL").groupBy("date", F.col("landed").alias("day"))
    changes = changes.agg(F.sum("n").alias("n"), F.sum("fare").alias("fare"))

    until = Window.partitionBy("date").orderBy("day")
    totals = days.join(changes, ["date", "day"], "left")
    return totals.select(
        "date", F.date_from_unix_date("day").alias("known_on"), F.coalesce(F.sum("n").over(until), F.lit(0)).alias("n_rides"),
        F.coalesce(F.sum("fare").over(until), F.lit(0)).cast("double").alias("net_revenue"),
    )


# DuckDB statement of the report, over the view ``rides``: every day looks at all rides received by then.
REVENUE_REVISIONS_SQL = f"""
WITH e AS (SELECT w.*, r.city, r.date AS date_text, r.fare, r.promo_code, w.received_at::TIMESTAMP::DATE AS landed
           FROM (SELECT *, row_number() OVER () AS k FROM ({ENRICHED_RIDES_SQL})) w JOIN (SELECT *, row_number() OVER () AS k FROM rides) r USING (k)),
days AS (SELECT DISTINCT d::DATE AS known_on FROM (SELECT unnest(generate_series(min(landed)::TIMESTAMP, max(landed)::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM e)),
known AS (
  SELECT k.known_on, e.* FROM days k JOIN e ON e.landed <= k.known_on
  QUALIFY row_number() OVER (
    PARTITION BY k.known_on, e.ride_id
    ORDER BY e.received_at DESC, e.driver_id DESC NULLS LAST, e.city DESC NULLS LAST, e.date_text DESC NULLS LAST, e.distance_km DESC NULLS LAST,
             e.duration_min DESC NULLS LAST, e.fare DESC NULLS LAST, e.rating DESC NULLS LAST, e.promo_code DESC NULLS LAST
  ) = 1
), firsts AS (SELECT date, min(landed) AS first FROM e WHERE date IS NOT NULL GROUP BY date)
SELECT f.date, d.known_on, count(k.ride_id) AS n_rides, coalesce(CAST(sum(CAST(k.net_fare_usd AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS net_revenue
FROM firsts f JOIN days d ON d.known_on >= f.first LEFT JOIN known k ON k.date = f.date AND k.known_on = d.known_on
GROUP BY f.date, d.known_on
"""

"""What a ride's start, each kilometre and each minute cost: a least-squares fit per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distance and duration count as one and the same if less than this share of their variation is their own.
_OWN_SHARE = 1e-11


def fare_tariff_by_city(w: DataFrame) -> DataFrame:
    """Per ride city the ``base_fare``, ``per_km`` and ``per_minute`` that fit its gross fares best, and ``r_squared``.

    Rides with an unknown fare, distance or duration are left out. All four figures are NULL where several fits are equally
    good: with fewer than three rides, or if distance or duration is constant or follows from the other.
    ``r_squared`` is also NULL if all fares are equal. The fit follows from variances and covariances,
    which are merged before the shuffle.
    """
    km, minutes, fare = (F.col(c) for c in ("distance_km", "duration_min", "gross_fare_usd"))
    known = w.where(km.isNotNull() & minutes.isNotNull() & fare.isNotNull())
    moments = known.groupBy("city_ride").agg(
        F.count("*").alias("n_rides"), F.avg(km).alias("km"), F.avg(minutes).alias("minutes"), F.avg(fare).alias("fare"),
        F.var_pop(km).alias("kk"), F.var_pop(minutes).alias("mm"), F.var_pop(fare).alias("ff"),
        F.covar_pop(km, minutes).alias("km_minutes"), F.covar_pop(km, fare).alias("km_fare"), F.covar_pop(minutes, fare).alias("minutes_fare"),
        ((F.min(km) < F.max(km)) & (F.min(minutes) < F.max(minutes))).alias("vary"), (F.min(fare) < F.max(fare)).alias("fares_vary"),
    )
    common = F.col("kk") * F.col("mm")
    own = common - F.col("km_minutes") * F.col("km_minutes")
    unique = F.col("vary") & (own > _OWN_SHARE * common)
    per_km = F.when(unique, (F.col("mm") * F.col("km_fare") - F.col("km_minutes") * F.col("minutes_fare")) / own)
    per_minute = F.when(unique, (F.col("kk") * F.col("minutes_fare") - F.col("km_minutes") * F.col("km_fare")) / own)
    fitted = moments.withColumns({"per_km": per_km, "per_minute": per_minute})
    explained = F.col("per_km") * F.col("km_fare") + F.col("per_minute") * F.col("minutes_fare")
    share = F.when(unique & F.col("fares_vary"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), explained / F.col("ff"))))
    base = F.col("fare") - F.col("per_km") * F.col("km") - F.col("per_minute") * F.col("minutes")
    return fitted.select("city_ride", "n_rides", base.alias("base_fare"), "per_km", "per_minute", share.alias("r_squared"))

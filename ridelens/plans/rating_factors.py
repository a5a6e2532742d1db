"""Which properties of rides and drivers make a difference to ratings: one-way analysis of variance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.rides import local_ride
from ridelens.functions.statistics import f_tail

FACTORS = ["experience_years", "age_years", "is_weekend", "week", "city_ride", "discount_percentage", "local_ride"]


def rating_factor_tests(w: DataFrame) -> DataFrame:
    """One row per factor: the share of the ratings' variation that it explains, and the F test of that share.

    Rides without a rating or without the factor are left out. Rides of equal factor value form a
    group. ``explained_share`` is NULL if all ratings are equal; ``f_value`` and ``p_value`` also if there are
    fewer than two groups or no variation within them. The rides are read once and summed per group before any
    shuffle.
    """
    values = w.withColumn("local_ride", local_ride("city_ride", "city_driver"))
    pairs = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("value")) for c in FACTORS])
    per_value = values.where("rating IS NOT NULL").select("rating", F.inline(pairs)).where("value IS NOT NULL").groupBy("factor", "value")
    groups = per_value.agg(F.count("*").alias("n"), F.avg("rating").alias("mean"), F.var_pop("rating").alias("variance"), F.min("rating").alias("least"), F.max("rating").alias("most"))

    factor = Window.partitionBy("factor")
    mean = F.sum(F.col("n") * F.col("mean")).over(factor) / F.sum("n").over(factor)
    # Equal ratings are told by their extremes, as their computed variance can be a little above 0.
    within = F.when(F.col("least") == F.col("most"), 0.0).otherwise(F.col("n") * F.col("variance"))
    sums = groups.withColumn("off", F.col("mean") - mean).groupBy("factor").agg(
        F.sum("n").alias("n_rides"), F.count("*").alias("n_groups"), F.sum(F.col("n") * F.col("off") * F.col("off")).alias("ssb"), F.sum(within).alias("ssw"),
        (F.min("least") < F.max("most")).alias("varies"),
    )
    share = F.when(F.col("varies"), F.col("ssb") / (F.col("ssb") + F.col("ssw")))
    between_df, rest_df = F.col("n_groups") - 1, F.col("n_rides") - F.col("n_groups")
    testable = F.col("varies") & (between_df > 0) & (F.col("ssw") > 0)
    f_value = F.when(testable, (F.col("ssb") / between_df) / (F.col("ssw") / rest_df))
    names = w.sparkSession.createDataFrame([(c,) for c in FACTORS], "factor string")
    tested = names.join(sums, "factor", "left").withColumns({"explained_share": share, "f_value": f_value})
    return tested.select(
        "factor",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rides", "n_groups")],
        "explained_share",
        "f_value",
        F.when(F.col("f_value").isNotNull(), f_tail(F.col("f_value"), between_df, rest_df)).alias("p_value"),
    )

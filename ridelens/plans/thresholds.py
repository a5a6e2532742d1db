"""Exact quantiles that motivate the fixed category limits.

``percentile`` interpolates linearly between order statistics (type 7 of
Hyndman and Fan). Its buffer holds one counter per distinct value, and
distances (one decimal) and experience years take few distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quantiles(w: DataFrame, c: str, probs: dict[str, float]) -> DataFrame:
    values = F.percentile(F.col(c), F.array(*[F.lit(p) for p in probs.values()]))
    row = w.agg(values.alias("__q"))
    return row.select(*[F.col("__q")[i].alias(name) for i, name in enumerate(probs)])


def experience_terciles(w: DataFrame) -> DataFrame:
    """Experience at 1/3 and 2/3, taken over rides so busy drivers weigh more."""
    return _quantiles(w, "experience_years", {"p33": 1 / 3, "p67": 2 / 3})


def distance_terciles(w: DataFrame) -> DataFrame:
    """Distance at 1/3, 2/3 and the maximum."""
    return _quantiles(w, "distance_km", {"p33": 1 / 3, "p67": 2 / 3, "p100": 1.0})


# DuckDB statements of the quantiles above, over a relation ``wide``.
EXPERIENCE_TERCILES_SQL = """
SELECT quantile_cont(experience_years, 1.0 / 3) AS p33, quantile_cont(experience_years, 2.0 / 3) AS p67
FROM wide
"""
DISTANCE_TERCILES_SQL = """
SELECT quantile_cont(distance_km, 1.0 / 3) AS p33, quantile_cont(distance_km, 2.0 / 3) AS p67,
       quantile_cont(distance_km, 1.0) AS p100
FROM wide
"""

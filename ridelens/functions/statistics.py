"""Probability distributions as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms by which gamma functions are shifted to where Stirling's series is exact to 12 digits.
_SHIFT = 10


def _stirling_rest(z: Column) -> Column:
    """What Stirling's formula for the logarithm of the gamma function lacks, for z of 10 or more."""
    return 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5)) - 1 / (1680 * F.pow(z, 7))


def _log_gamma(z: Column) -> Column:
    shifted = z + _SHIFT
    product = sum((F.ln(z + k) for k in range(1, _SHIFT)), F.ln(z))
    return (shifted - 0.5) * F.ln(shifted) - shifted + 0.5 * math.log(2 * math.pi) + _stirling_rest(shifted) - product


def _log_gamma_growth(a: Column, b: Column) -> Column:
    """log(gamma(a + b) / gamma(a)), which stays exact where both are huge and b is not."""
    z = a + _SHIFT
    product = sum((F.log1p(b / (a + k)) for k in range(1, _SHIFT)), F.log1p(b / a))
    return (z - 0.5) * F.log1p(b / z) + b * F.ln(z + b) - b + _stirling_rest(z + b) - _stirling_rest(z) - product


def _beta_fraction(x: Column, a: Column, b: Column) -> Column:
    """The continued fraction of the incomplete beta function, from its far end to its beginning."""
    depth = (F.lit(100) + 5 * F.ceil(F.sqrt(F.greatest(a, b)))).cast("int")

    def step(t: Column, k: Column) -> Column:
        m = F.floor(k / 2).cast("double")
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return 1 + F.when(k % 2 == 0, even).otherwise(odd) / t

    return 1 / F.aggregate(F.sequence(2 * depth, F.lit(1), F.lit(-1)), F.lit(1.0), step)


def f_tail(f: Column, groups_df: Column, rest_df: Column) -> Column:
    """Probability that an F-distributed variable with these degrees of freedom exceeds ``f``.

    It is the incomplete beta function, for which the fraction is taken on the side where it converges fast.
    Nine digits are right with up to some millions of degrees of freedom, seven with a thousand million.
    """
    a, b = rest_df.cast("double") / 2, groups_df.cast("double") / 2
    ratio = b * f / a
    x, y = 1 / (1 + ratio), ratio / (1 + ratio)
    front = F.exp(-(a + b) * F.log1p(ratio) + b * F.ln(ratio) + _log_gamma_growth(a, b) - _log_gamma(b))
    upper = front * _beta_fraction(x, a, b) / a
    lower = 1 - front * _beta_fraction(y, b, a) / b
    return F.when(f == 0, 1.0).when(x < (a + 1) / (a + b + 2), upper).otherwise(lower)

"""The standard normal distribution as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun, formula 26.2.17; error below 7.5e-8
CDF_STEP = 0.2316419
CDF = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
# Acklam's rational approximation of the inverse; relative error below 1.2e-9
CENTRE_TOP = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
CENTRE_BOTTOM = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01, 1.0)
TAIL_TOP = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
TAIL_BOTTOM = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00, 1.0)
TAIL = 0.02425


def polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    """Value of the polynomial whose highest coefficient comes first."""
    return reduce(lambda total, c: total * x + c, coefficients[1:], F.lit(coefficients[0]))


def normal_cdf(x: Column) -> Column:
    t = 1.0 / (1.0 + CDF_STEP * F.abs(x))
    tail = 0.3989422804014327 * F.exp(-x * x / 2) * t * polynomial(CDF[::-1], t)
    return F.when(x >= 0, 1 - tail).otherwise(tail)


def normal_quantile(p: Column) -> Column:
    """Value below which a standard normal variable lies with probability ``p``, for p between 0 and 1."""
    centred, near = p - 0.5, F.least(p, 1 - p)
    square, root = centred * centred, F.sqrt(-2 * F.ln(near))
    centre = centred * polynomial(CENTRE_TOP, square) / polynomial(CENTRE_BOTTOM, square)
    tail = polynomial(TAIL_TOP, root) / polynomial(TAIL_BOTTOM, root)
    return F.when(near >= TAIL, centre).when(p < 0.5, tail).otherwise(-tail)

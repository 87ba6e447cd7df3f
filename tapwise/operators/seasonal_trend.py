"""Seasonal-trend decomposition by local regression (STL), for all series at once.

On evenly spaced months without reweighting, every smoothing step is a weighted sum whose weights depend
only on the length of the series. So the whole procedure is one matrix per length: it is computed once
for each length that occurs, and each series is multiplied with it. The number of lengths is
bounded by the time span.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.operators.arrays import dot

INNER_ROUNDS = 5
SEASONAL_SPAN = 7


def local_line(n: int, span: int, at: np.ndarray) -> np.ndarray:
    """Weights by which ``n`` even points give the local line at places ``at``, which may lie outside.

    A line is fitted to the ``span`` nearest points with tricube weights; a span longer than the series widens the weights.
    """
    places, out = np.arange(n), np.zeros((len(at), n))
    for row, x in zip(out, at):
        first = int(np.clip(x - span // 2, 0, max(n - span, 0)))
        near = places[first:first + span]
        reach = max(x - near[0], near[-1] - x) + max(span - n, 0) // 2
        distance = np.abs(near - x) / max(reach, 1)
        weights = np.where(distance < 0.999, (1 - np.minimum(distance, 1) ** 3) ** 3, 0.0)
        weights /= weights.sum()
        offset = near - weights @ near
        spread = weights @ offset**2
        if np.sqrt(spread) > 0.001 * (n - 1):
            weights = weights * (1 + (x - weights @ near) * offset / spread)
        row[near] = weights
    return out


def moving_average(n: int, span: int) -> np.ndarray:
    return sum(np.eye(n - span + 1, n, j) for j in range(span)) / span


def odd_at_least(x: float) -> int:
    return int(np.ceil(x)) // 2 * 2 + 1


def decomposition_weights(n: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Matrices that turn a series of ``n`` values into its trend and its seasonal part."""
    trend_span, low_span = odd_at_least(1.5 * period / (1 - 1.5 / SEASONAL_SPAN)), odd_at_least(period)
    cycles = np.zeros((n + 2 * period, n))
    for phase in range(period):
        own = np.arange(phase, n, period)
        smooth = local_line(len(own), SEASONAL_SPAN, np.arange(-1, len(own) + 1))
        cycles[np.ix_(np.arange(phase, n + 2 * period, period), own)] = smooth
    low = moving_average(n + 2, 3) @ moving_average(n + period + 1, period) @ moving_average(n + 2 * period, period)
    seasonal_of = cycles[period:period + n] - local_line(n, low_span, np.arange(n)) @ low @ cycles
    smooth, trend = local_line(n, trend_span, np.arange(n)), np.zeros((n, n))
    for _ in range(INNER_ROUNDS):
        season = seasonal_of @ (np.eye(n) - trend)
        trend = smooth @ (np.eye(n) - season)
    return trend, season


def with_seasonal_trend(series: DataFrame, value: str, period: int = 12) -> DataFrame:
    """Adds arrays ``trend`` and ``seasonal`` to rows that hold a series each; series under two periods are left out."""
    sizes = series.select(F.size(value).alias("n")).distinct().filter(F.col("n") >= 2 * period).collect()
    rows = [(r.n, *(m.tolist() for m in decomposition_weights(r.n, period))) for r in sizes]
    weights = series.sparkSession.createDataFrame(rows, "__n int, __trend array<array<double>>, __season array<array<double>>")
    times = lambda matrix: F.transform(matrix, lambda row: dot(row, F.col(value)))
    joined = series.join(F.broadcast(weights), F.size(value) == F.col("__n"))
    return joined.select(*series.columns, times("__trend").alias("trend"), times("__season").alias("seasonal"))

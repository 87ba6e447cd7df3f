"""Per-series window operators: interpolation, rolling statistics, differencing, positions.

Every window is partitioned by the series keys and ordered by time, so a series is one
bounded group (its length is set by the time span, not by the data volume).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def with_position(df: DataFrame, keys: Sequence[str], order: str, name: str = "pos") -> DataFrame:
    """0-based row position within each series."""
    return df.withColumn(name, F.row_number().over(series_window(keys, order)) - 1)


def interpolate(df: DataFrame, keys: Sequence[str], order: str, value: str, pos: str | None = None,
                out: str | None = None) -> DataFrame:
    """Linear interpolation of nulls by position between the nearest non-null neighbours.

    Trailing nulls repeat the last non-null value; leading nulls stay null. ``pos`` is the
    position used for the interpolation weights (row position when omitted).
    """
    out = out or value
    # Looking ahead is looking back in reversed order: a running frame costs linear time, one that
    # reaches to the end of the series quadratic.
    back = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    df2 = df if pos else with_position(df, keys, order, "__pos")
    p = F.col(pos or "__pos")
    v = F.col(value)
    present_pos = F.when(v.isNotNull(), p)
    df2 = (
        df2.withColumn("__pv", F.last(v, ignorenulls=True).over(back))
        .withColumn("__pp", F.last(present_pos, ignorenulls=True).over(back))
        .withColumn("__nv", F.last(v, ignorenulls=True).over(ahead))
        .withColumn("__np", F.last(present_pos, ignorenulls=True).over(ahead))
    )
    filled = (
        F.when(v.isNotNull(), v)
        .when(F.col("__pv").isNull(), F.lit(None))
        .when(F.col("__nv").isNull(), F.col("__pv"))
        .otherwise(F.col("__pv") + (F.col("__nv") - F.col("__pv")) * (p - F.col("__pp")) / (F.col("__np") - F.col("__pp")))
    )
    df2 = df2.withColumn(out, filled).drop("__pv", "__pp", "__nv", "__np")
    return df2 if pos else df2.drop("__pos")


def rolling(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int) -> tuple[Column, Column]:
    """Trailing ``n``-row mean (at least one row) and sample std (null with one row)."""
    w = series_window(keys, order).rowsBetween(1 - n, 0)
    return F.avg(value).over(w), F.stddev_samp(value).over(w)


def difference(df: DataFrame, keys: Sequence[str], order: str, value: str, lag: int = 1, out: str = "diff") -> DataFrame:
    """value - value ``lag`` rows earlier; the first ``lag`` rows of each series are dropped."""
    prev = F.lag(value, lag).over(series_window(keys, order))
    return df.withColumn("__prev", prev).filter(F.col("__prev").isNotNull()).withColumn(
        out, F.col(value) - F.col("__prev")
    ).drop("__prev")


def undifference(df: DataFrame, keys: Sequence[str], order: str, diff: str, start: str, out: str = "level") -> DataFrame:
    """First level plus the running sum of differences (inverse of ``difference``)."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.col(start) + F.sum(diff).over(w))

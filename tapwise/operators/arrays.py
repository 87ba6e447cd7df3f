"""Expressions on array columns, for series and matrices that fit one row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def delayed(values: Column, lag: int) -> Column:
    """The series ``lag`` steps later, zeros in front."""
    return F.concat(F.array_repeat(F.lit(0.0), lag), F.slice(values, F.lit(1), F.greatest(F.size(values) - lag, F.lit(0))))


def recursion(values: Column, step: Callable[[Column, Column], Column], start: Column | None = None) -> Column:
    """Array in which each next element is ``step(elements so far, value)``; ``start`` holds elements in front."""
    return F.aggregate(values, F.array().cast("array<double>") if start is None else start, lambda done, x: F.array_append(done, step(done, x)))


def back(done: Column, lag: int) -> Column:
    """Element ``lag`` places before the next one; 0 before the first."""
    return F.coalesce(F.get(done, F.size(done) - lag), F.lit(0.0))


def differenced(values: Column, lag: int) -> Column:
    """Each value minus the one ``lag`` places earlier; the first ``lag`` values have none."""
    later = F.slice(values, F.lit(lag + 1), F.greatest(F.size(values) - lag, F.lit(0)))
    return F.transform(later, lambda x, i: x - F.get(values, i))


def cumulated(differences: Column, lag: int, first: Column) -> Column:
    """Undoes ``differenced``: the series behind its ``first`` (at least ``lag``) values, these included."""
    return recursion(differences, lambda done, x: x + back(done, lag), first)


def as_series(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """One row per key with its ``order`` column and its values as arrays, in order; for series of bounded length."""
    pairs = F.array_sort(F.collect_list(F.struct(order, F.col(value).cast("double").alias(value))))
    rows = df.groupBy(*keys).agg(pairs.alias("__pairs"))
    return rows.select(*keys, F.col(f"__pairs.{order}").alias(order), F.col(f"__pairs.{value}").alias(value))

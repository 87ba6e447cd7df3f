"""Relational building blocks shared by the jobs: lookups, first values, membership tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    Give it stored lookup tables only: the count would run everything behind a derived frame. Above ``max_rows`` the frame is returned
    unchanged and Spark plans a shuffle join instead, so a lookup that grows never
    overloads executors.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Enrich fact rows from a unique-key dimension (dictionary lookup semantics)."""
    return fact.join(bounded_broadcast(dim), on=on, how=how)


def keep_values(col: str, values: Sequence, negate: bool = False) -> Column:
    """Membership test; the negated form keeps nulls, as a not-in-list filter does."""
    member = F.col(col).isin(list(values))
    if negate:
        return ~F.coalesce(member, F.lit(False))
    return F.coalesce(member, F.lit(False))


def fill_invalid(col: str | Column, value: float = 0.0) -> Column:
    """Null, NaN and infinite values become ``value``."""
    c = F.col(col) if isinstance(col, str) else col
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(value)).otherwise(c)


def finite_or_null(col: str | Column) -> Column:
    """NaN and infinities become NULL, so comparisons behave as on missing values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def nulls_last_key(cols: Sequence[str]) -> list[Column]:
    """Struct fields that sort the given columns ascending with nulls last."""
    fields: list[Column] = []
    for c in cols:
        fields.append(F.col(c).isNull())
        fields.append(F.col(c))
    return fields


def first_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, each column's first non-null value in the given order, chosen independently.

    Implemented as ``min`` over a struct (order fields, value) that is null where the value
    is null. ``min`` is combined map-side, so a key holding a large share of the rows is
    reduced before the shuffle.
    """
    key_fields = nulls_last_key(order)
    aggs = []
    for c in cols:
        packed = F.when(F.col(c).isNotNull(), F.struct(*key_fields, F.col(c).alias("v")))
        aggs.append(F.min(packed)["v"].alias(c))
    return df.groupBy(*keys).agg(*aggs)


def unmatched(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key finds no dimension row (null keys never match)."""
    dim_key = dim_key or fact_key
    right = dim.select(F.col(dim_key).alias("__k")).distinct()
    return fact.join(bounded_broadcast(right), F.col(fact_key) == F.col("__k"), "left_anti")


def duplicated_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Keys occurring in more than one row: (lookup, key as text, rows)."""
    return (
        df.groupBy(F.col(key).cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(name).alias("lookup"), "key", "rows")
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (a null group stays one group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])

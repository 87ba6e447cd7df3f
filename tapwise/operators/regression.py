"""Least squares for many groups at once, from sums of products.

A group's rows are reduced to the matrix of sums over all pairs of its columns, combined map-side, so
a group of any size costs one small matrix. Sweeping the matrix by a column turns that column into
a regressor: after sweeping all regressors it holds their inverse, the coefficients and the
residual sum of squares. Models that share rows are fitted from one matrix by sweeping different columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwise.operators.arrays import dot, let

# A regressor counts as determined by the others if less than this share of its squares is left.
DEPENDENT = 1e-10


def product_sums(columns: Sequence[Column]) -> Column:
    """Aggregate: symmetric matrix of the sums of products of all pairs of columns."""
    sums = {(i, j): F.sum(a * b) for i, a in enumerate(columns) for j, b in enumerate(columns[: i + 1])}
    return F.array(*[F.array(*[sums[max(i, j), min(i, j)] for j in range(len(columns))]) for i in range(len(columns))])


def array_products(columns: Column) -> Column:
    """``product_sums`` of columns that are given as an array of arrays."""
    return let(columns, lambda rows: F.transform(rows, lambda a: F.transform(rows, lambda b: dot(a, b))))


def sweep(matrix: Column, pivots: Column) -> Column:
    """The matrix swept by the columns at these places; all null if they depend on each other."""

    def once(squares: Column, m: Column, k: Column) -> Column:
        pivot = lambda row: F.when(F.get(row, k) > DEPENDENT * F.get(squares, k), F.get(row, k))

        def rows(row: Column, d: Column) -> Column:
            own = F.transform(row, lambda x, j: F.when(j == k, 1.0 / d).otherwise(x / d))
            other = lambda r: F.transform(r, lambda x, j: F.when(j == k, -F.get(r, k) / d).otherwise(x - F.get(r, k) * F.get(row, j) / d))
            return F.transform(m, lambda r, i: F.when(i == k, own).otherwise(other(r)))

        return let(F.get(m, k), lambda row: let(pivot(row), lambda d: rows(row, d)))

    def every(start: Column) -> Column:
        return let(F.transform(start, lambda row, i: F.get(row, i)), lambda squares: F.aggregate(pivots, start, lambda m, k: once(squares, m, k)))

    return let(matrix, every)


def least_squares(df: DataFrame, keys: Sequence[str], target: Column, terms: Mapping[str, Column]) -> DataFrame:
    """One row per group and term: keys, term, coef, std_err and n.

    Estimates and standard errors are null if a group has no more rows than terms, or if
    its terms depend on each other.
    """
    k = len(terms)
    # Named first, so that each term is computed once per row and not once per product.
    named = df.select(*keys, *[term.alias(f"__t{i}") for i, term in enumerate([*terms.values(), target])])
    sums = named.groupBy(*keys).agg(product_sums([F.col(f"__t{i}") for i in range(k + 1)]).alias("__m"), F.count(F.lit(1)).alias("n"))
    solved = sums.withColumn("__m", sweep(F.col("__m"), F.sequence(F.lit(0), F.lit(k - 1))))
    row = lambda i: F.get("__m", F.lit(i))
    variance = F.greatest(F.get(row(k), F.lit(k)), F.lit(0.0)) / F.nullif(F.col("n") - k, F.lit(0))
    enough = F.col("n") > k
    rows = [
        F.struct(F.lit(name).alias("term"), F.when(enough, F.get(row(i), F.lit(k))).alias("coef"),
                 F.when(enough, F.sqrt(variance * F.get(row(i), F.lit(i)))).alias("std_err"))
        for i, name in enumerate(terms)
    ]
    return solved.select(*keys, "n", F.explode(F.array(*rows)).alias("__r")).select(*keys, "__r.*", "n")

"""Seasonal moving-average models for many series at once.

A differenced series is modelled as ``(1 + a1 B + .. )(1 + s B**period)`` applied to independent shocks, B being the
step back. Each series is one row with its values as an array. The shocks follow by recursion along the
array, those before the first month being 0, and the coefficients by least squares on how the shocks
change with them (Gauss-Newton). A step that does not lower the sum of squares is shortened, and
one that leaves the invertible models is refused.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapwise.operators.arrays import back, delayed, dot, let, recursion
from tapwise.operators.regression import array_products, sweep

ROUNDS = 30
SHORTER = (0.5, 0.2, 0.05)
SETTLED = 1e-7  # share of the sum of squares that a further round must gain
BARRIER = 0.99  # largest reflection coefficient of a model


class SeasonalMovingAverage:
    """``order`` coefficients at steps 1, 2, .. and, if ``seasonal``, one at ``period``."""

    def __init__(self, order: int = 3, seasonal: bool = True, period: int = 12) -> None:
        self.order, self.seasonal, self.period = order, seasonal, period
        self.size = order + seasonal
        self.names = [f"ma{i}" for i in range(1, order + 1)] + [f"ma_seasonal{period}"] * seasonal

    def lags(self, coefs: Column) -> list[tuple[int, Column]]:
        """Steps back and their weights when both factors are multiplied out."""
        near = [(i + 1, F.get(coefs, F.lit(i))) for i in range(self.order)]
        if not self.seasonal:
            return near
        season = F.get(coefs, F.lit(self.order))
        return near + [(self.period, season)] + [(self.period + i, c * season) for i, c in near]

    def without_near(self, values: Column, coefs: Column) -> Column:
        """The series with the weights of the last months undone."""
        if not self.order:
            return values
        return recursion(values, lambda done, x: x - reduce(add, [F.get(coefs, F.lit(i)) * back(done, i + 1) for i in range(self.order)]))

    def without_season(self, values: Column, coefs: Column) -> Column:
        """The series with the weight of the month a period ago undone."""
        if not self.seasonal:
            return values
        return recursion(values, lambda done, x: x - F.get(coefs, F.lit(self.order)) * back(done, self.period))

    def shocks(self, values: Column, coefs: Column) -> Column:
        """The shocks behind a series."""
        return self.without_season(self.without_near(values, coefs), coefs)

    def invertible(self, coefs: Column) -> Column:
        own, fits = [F.get(coefs, F.lit(i)) for i in range(self.order)], F.lit(True)
        if self.seasonal:
            fits = F.abs(F.get(coefs, F.lit(self.order))) <= BARRIER
        while own:
            last, rest = own[-1], own[:-1]
            fits = fits & (F.abs(last) <= BARRIER)
            left = F.greatest(1 - last * last, F.lit(1 - BARRIER**2))
            own = [(c - last * r) / left for c, r in zip(rest, reversed(rest))]
        return fits

    def squares(self, values: Column, coefs: Column) -> Column:
        return F.when(self.invertible(coefs), let(self.shocks(values, coefs), lambda e: dot(e, e))).otherwise(F.lit(float("inf")))

    def normal_equations(self, values: Column, coefs: Column) -> Column:
        """Sums of products of the shocks and their derivatives, swept: inverse matrix, next step and sum of squares."""

        def matrix(e: Column) -> Column:
            near = let(self.without_near(e, coefs), lambda u: F.array(*[delayed(u, i + 1) for i in range(self.order)]))
            far = F.array(delayed(self.without_season(e, coefs), self.period))
            slopes = [near] * (self.order > 0) + [far] * self.seasonal
            return sweep(array_products(F.concat(*slopes, F.array(e))), F.sequence(F.lit(0), F.lit(self.size - 1)))

        return let(self.shocks(values, coefs), matrix)

    def fit(self, values: Column) -> Column:
        """Struct of ``squares`` (sum over the shocks), the ``coefs`` that make it least, and whether the search ``settled``."""
        found = lambda coefs, settled: F.struct(self.squares(values, coefs).alias("squares"), coefs.alias("coefs"), settled.alias("settled"))

        def improve(best: Column, _: Column) -> Column:
            moved = lambda step, part: F.zip_with(best["coefs"], step, lambda c, s: c + part * F.coalesce(s, F.lit(0.0)))

            def better_by(step: Column) -> Column:
                shorter = F.transform(F.array(*map(F.lit, SHORTER)), lambda part: found(moved(step, part), F.lit(False)))
                either = lambda whole: F.when(whole["squares"] < best["squares"], whole).otherwise(F.array_min(F.concat(F.array(best), shorter)))
                return let(found(moved(step, F.lit(1.0)), F.lit(False)), either)

            swept = self.normal_equations(values, best["coefs"])
            better = let(F.transform(F.slice(swept, 1, self.size), lambda row: F.get(row, F.lit(self.size))), better_by)
            settled = lambda new: F.struct(new["squares"], new["coefs"], (new["squares"] >= best["squares"] * (1 - SETTLED)).alias("settled"))
            return F.when(best["settled"], best).otherwise(let(better, settled))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), found(F.array_repeat(F.lit(0.0), self.size), F.lit(False)), improve)

    def std_errors(self, values: Column, coefs: Column, variance: Column) -> Column:
        rows = F.slice(self.normal_equations(values, coefs), 1, self.size)
        return F.transform(rows, lambda row, i: F.sqrt(variance * F.get(row, i)))

    def expected(self, shocks: Column, coefs: Column, steps: int) -> Column:
        """Expected values of the next ``steps`` months, whose own shocks are unknown."""
        at = lambda h, lag: F.coalesce(F.get(shocks, F.size(shocks) + h - lag), F.lit(0.0))
        return F.array(*[reduce(add, [c * at(h, lag) for lag, c in self.lags(coefs) if lag > h], F.lit(0.0)) for h in range(steps)])

    def responses(self, coefs: Column, steps: int) -> Column:
        """What a shock adds to the series in its own month and in the ``steps - 1`` months after it."""
        lags = self.lags(coefs)
        return F.array(*[reduce(add, [c for lag, c in lags if lag == h], F.lit(1.0 if h == 0 else 0.0)) for h in range(steps)])

"""Mixed models: common effects, and levels and slopes that vary between groups.

Fitted by restricted maximum likelihood with rounds of expectation and maximisation. All a round needs from a
group are the sums of products of its columns, taken once. These matrices stay distributed, one row per
group; in each round every task adds up the contributions of its groups and sends back one small
sum, from which the driver updates the common coefficients and the variances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.operators.regression import product_sums
from tapwise.session import checkpointed

ROUNDS, TOLERANCE = 200, 1e-3
PANEL_ROUNDS = 40  # a region has fewer years than responses, so its variances settle slowly
COLUMNS = "term string, coef double, std_err double, spread double, residual_spread double, rounds int, converged boolean"


class State(NamedTuple):
    """Coefficients with their covariance, covariance of the group effects, and residual variance."""

    coefs: np.ndarray
    covariance: np.ndarray
    effects: np.ndarray
    residual: float


class Products:
    """Sums of products of one group: fixed columns ``x``, varying columns ``z`` among them, and the target ``y``."""

    def __init__(self, matrix: np.ndarray, varying: list[int], state: State) -> None:
        self.xx, self.xy, self.yy = matrix[:-1, :-1], matrix[:-1, -1], matrix[-1, -1]
        self.zx, self.zz, self.zy = self.xx[varying], self.xx[np.ix_(varying, varying)], self.xy[varying]
        self.state = state
        # Covariance of the group's effects once its data are known
        self.known = np.linalg.solve(np.eye(len(varying)) + state.effects @ self.zz / state.residual, state.effects)
        self.pull = self.known @ self.zx / state.residual

    def equations(self) -> np.ndarray:
        """The group's share of the weighted normal equations of the coefficients, right side last."""
        left = self.xx - self.zx.T @ self.pull
        right = self.xy - self.pull.T @ self.zy
        return np.column_stack([left, right]) / self.state.residual

    def moments(self) -> np.ndarray:
        """Expected squares of the group's effects, and in the last place of its residuals."""
        coefs, covariance = self.state.coefs, self.state.covariance
        off = self.zy - self.zx @ coefs
        own = self.known @ off / self.state.residual
        effects = np.outer(own, own) + self.known + self.pull @ covariance @ self.pull.T
        left = self.xx - self.zx.T @ self.pull - self.pull.T @ self.zx + self.pull.T @ self.zz @ self.pull
        squares = self.yy - 2 * coefs @ self.xy + coefs @ self.xx @ coefs - 2 * own @ off + own @ self.zz @ own
        return np.append(effects.ravel(), squares + np.trace(self.zz @ self.known) + np.trace(covariance @ left))


def summed(groups: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of a small array over all groups; each task sends one."""

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            for m in frame["m"]:
                own = part(np.stack(m)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"s": [total.tolist()]})

    return np.sum([row.s for row in groups.select("m").mapInPandas(task, "s array<double>").collect()], axis=0)


def fit_mixed_model(
    rows: DataFrame, target: str, fixed: Sequence[str], varying: Sequence[str], group: str, rounds: int = ROUNDS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Common coefficient of every term, and how far (``spread``, a standard deviation) it varies between groups.

    An intercept is added to both kinds of terms. Rows with a null in any column are left out. ``converged`` tells
    whether the last round changed every variance by less than ``tolerance`` of the largest.
    """
    spark, names = rows.sparkSession, ["intercept", *fixed]
    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in (*fixed, target)]]
    groups = checkpointed(rows.na.drop(subset=[*fixed, target]).groupBy(group).agg(product_sums(columns).alias("m")))
    count, n, squares, total = groups.agg(
        F.count(F.lit(1)), F.sum(F.col("m")[0][0]), F.sum(F.col("m")[len(names)][len(names)]), F.sum(F.col("m")[0][len(names)])
    ).first()
    if not count:
        return spark.createDataFrame([], COLUMNS)
    at, k = [0, *[names.index(c) for c in varying]], len(names)
    variance = max(squares / n - (total / n) ** 2, 1e-300)
    state, converged, done = State(np.zeros(k), np.zeros((k, k)), np.eye(len(at)) * variance / len(at), variance), False, 0
    while done < rounds and not converged:
        done += 1
        equations = summed(groups, lambda m: Products(m, at, state).equations()).reshape(k, k + 1)
        covariance = np.linalg.pinv(equations[:, :k], rcond=1e-12, hermitian=True)
        state = state._replace(coefs=covariance @ equations[:, k], covariance=covariance)
        moments = summed(groups, lambda m: Products(m, at, state).moments())
        after = state._replace(effects=moments[:-1].reshape(len(at), -1) / count, residual=max(moments[-1] / n, variance * 1e-12))
        change = np.abs(np.append(np.diag(after.effects - state.effects), after.residual - state.residual)).max()
        converged = bool(change < tolerance * max(np.diag(after.effects).max(), after.residual))
        state = after
    spread = dict(zip(at, np.sqrt(np.diag(state.effects)).tolist()))
    out = [
        (name, float(state.coefs[i]), float(np.sqrt(max(state.covariance[i, i], 0))), spread.get(i), float(np.sqrt(state.residual)), done, converged)
        for i, name in enumerate(names)
    ]
    return spark.createDataFrame(out, COLUMNS)


def panel_mixed_model(model) -> DataFrame:
    """Mixed model of each class of a ``panel.PanelModel``: a common trend and features, with regional levels and responses."""
    from tapwise.plans.panel import CLASS_FEATURES, regressor_names

    parts = []
    for cls in CLASS_FEATURES:
        rows = model.fit_rows(cls).withColumn("time", F.col("year") - model.fit_years[0])
        terms = regressor_names(cls)
        fit = fit_mixed_model(rows, "y", ["time", *terms], [t for t in terms if t.endswith("_within")], "region", PANEL_ROUNDS)
        parts.append(fit.select(F.lit(cls).alias("obj_class"), "*"))
    return parts[0].unionByName(parts[1])

import numpy as np
import pytest

from tapwise.plans.mixed import fit_mixed_model


def test_planted_slopes_and_spreads_are_recovered(spark):
    rng, rows = np.random.default_rng(9), []
    for g in range(400):
        level, slope = 10 + 3 * rng.standard_normal(), 2 + 1.5 * rng.standard_normal()
        for _ in range(8):
            a, b = rng.standard_normal(2)
            rows.append((g, float(a), float(b), float(level + slope * a - b + rng.standard_normal())))
    rows.append((5, None, 1.0, 1e9))
    got = {r.term: r for r in fit_mixed_model(spark.createDataFrame(rows, "g int, a double, b double, y double"), "y", ["a", "b"], ["a"], "g").collect()}
    assert all(r.converged for r in got.values()) and got["a"].rounds < 100
    for term, coef, spread in (("intercept", 10, 3), ("a", 2, 1.5), ("b", -1, None)):
        assert abs(got[term].coef - coef) < 4 * got[term].std_err
        assert got[term].spread == (None if spread is None else pytest.approx(spread, rel=0.12))
    assert got["a"].residual_spread == pytest.approx(1, rel=0.05)


def test_balanced_groups_equal_the_closed_form(spark):
    rng = np.random.default_rng(10)
    y = rng.standard_normal((30, 5)) + 2 * rng.standard_normal((30, 1))
    rows = [(g, float(v)) for g in range(30) for v in y[g]]
    got = fit_mixed_model(spark.createDataFrame(rows, "g int, y double"), "y", [], [], "g", tolerance=1e-7).first()
    within = y.var(axis=1, ddof=1).mean()
    assert got.coef == pytest.approx(y.mean()) and got.residual_spread**2 == pytest.approx(within, rel=1e-3)
    assert got.spread**2 == pytest.approx(y.mean(axis=1).var(ddof=1) - within / 5, rel=1e-3)


def test_no_rows(spark):
    assert fit_mixed_model(spark.createDataFrame([], "g int, a double, y double"), "y", ["a"], ["a"], "g").count() == 0

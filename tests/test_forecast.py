"""Seasonal models, decomposition and tests on series with planted properties."""

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapwise.functions.normal import normal_cdf, normal_quantile
from tapwise.operators.arrays import cumulated, differenced
from tapwise.operators.moving_average import SeasonalMovingAverage
from tapwise.operators.seasonal_trend import decomposition_weights
from tapwise.plans import forecast as FC


def month_ends(n: int, first_year: int = 2010) -> list[dt.date]:
    starts = [dt.date(first_year + i // 12, i % 12 + 1, 1) for i in range(n + 1)]
    return [d - dt.timedelta(days=1) for d in starts[1:]]


def monthly(spark, series: list[np.ndarray]):
    rows = [(z, m, float(v)) for z, values in enumerate(series) for m, v in zip(month_ends(len(values)), values)]
    return spark.createDataFrame(rows, "zone_id long, month_end date, demand double").repartition(8)


def shaped(shocks: np.ndarray, near: list[float], season: float) -> np.ndarray:
    """Shocks carried on with planted weights."""
    out = np.convolve(shocks, [1, *near])[: len(shocks)]
    return out + season * np.concatenate([np.zeros(12), out[:-12]])


def test_planted_coefficients_are_recovered_without_python_workers(spark):
    rng, model = np.random.default_rng(1), SeasonalMovingAverage()
    planted = np.array([0.4, 0.3, 0.2, -0.5])
    rows = [(z, shaped(rng.standard_normal(260) * 3, [0.4, 0.3, 0.2], -0.5)[20:].tolist()) for z in range(40)]
    fitted = spark.createDataFrame(rows, "z int, w array<double>").repartition(8).withColumn("fit", model.fit(F.col("w")))
    assert "Python" not in fitted._jdf.queryExecution().executedPlan().toString()
    got = np.array([r.fit.coefs for r in fitted.collect() if r.fit.settled])
    assert len(got) == 40 and np.abs(got.mean(axis=0) - planted).max() < 0.05


def test_decomposition_finds_a_planted_trend_and_season(spark):
    i = np.arange(108)
    season = np.tile([3, 1, -4, 1, 5, -9, 2, 6, -5, 3, -5, 2.0], 9)
    trend, seasonal = decomposition_weights(108, 12)
    assert np.allclose(trend @ (50 + 2 * i + season), 50 + 2 * i) and np.allclose(seasonal @ (50 + 2 * i + season), season)
    noisy = 1000 + 5 * i + 10 * season + np.random.default_rng(2).standard_normal(108)
    rows = FC.zone_stl_decompose(monthly(spark, [noisy, noisy[:30], noisy[:20]])).orderBy("zone_id", "month_end").collect()
    assert [r.zone_id for r in rows] == [0] * 108 + [1] * 30
    assert all(math.isclose(r.trend + r.seasonal + r.resid, r.demand) for r in rows)
    assert max(abs(r.seasonal - 10 * s) for r, s in zip(rows, season)) < 4


def test_transforms_are_undone(spark):
    rows = spark.createDataFrame([([float(x * x % 17) for x in range(40)],)], "y array<double>")
    back = rows.select("y", cumulated(differenced(F.col("y"), 12), 12, F.slice("y", 1, 12)).alias("again")).first()
    assert np.allclose(back.y, back.again)


def test_forecast_bounds_hold_and_beat_last_year(spark):
    rng, series = np.random.default_rng(3), []
    for _ in range(60):
        w = shaped(rng.standard_normal(140) * 10, [0.3, 0.2, 0.1], -0.6)[12:]
        y = np.zeros(128)
        y[:12] = 200 * np.sin(np.arange(12))
        for t in range(12, 128):
            y[t] = y[t - 12] + 40 + w[t]
        series.append(5000 + y)
    rows = FC.seasonal_forecast(monthly(spark, series)).collect()
    assert len(rows) == 60 * 20 and {r.month_end for r in rows} == set(month_ends(128)[108:])
    inside = np.mean([r.lower <= r.actual <= r.upper for r in rows])
    error = np.mean([(r.forecast - r.actual) ** 2 for r in rows])
    last_year = np.mean([(series[r.zone_id][107 + r.step - 12 * math.ceil(r.step / 12)] - r.actual) ** 2 for r in rows])
    assert inside > 0.85 and error < last_year
    changes = FC.zone_forecast_intervals(monthly(spark, series[:2])).collect()
    assert len(changes) == 40 and all(r.lower < r.forecast < r.upper for r in changes)


def test_bounds_hold_95_percent_of_simulated_futures(spark):
    rng, rows, futures = np.random.default_rng(8), [], []
    for z in range(400):
        e = rng.standard_normal(160) * 4
        w, x = shaped(e, [0.4, 0.3, 0.2], -0.5)[20:], np.zeros(140)
        for t in range(13, 140):
            x[t] = x[t - 1] + x[t - 12] - x[t - 13] + w[t]
        known = x[:120]
        rows.append((z, month_ends(120), [0.0] * 120, known.tolist(), np.diff(known).tolist(), [0.4, 0.3, 0.2, -0.5], e[20:140].tolist(), 16.0))
        futures.append(x[120:])
    models = spark.createDataFrame(
        rows, "zone_id long, month_end array<date>, trend array<double>, detrended array<double>, changes array<double>, coefs array<double>, shocks array<double>, variance double"
    )
    got = FC.forecasts(models, 20, levels=True).collect()
    for steps in ((1, 3), (10, 20)):
        inside = np.mean([r.lower <= futures[r.zone_id][r.step - 1] <= r.upper for r in got if steps[0] <= r.step <= steps[1]])
        assert 0.93 < inside < 0.97


def test_planted_orders_are_chosen_in_most_series(spark):
    rng, rows = np.random.default_rng(4), []
    for z in range(60):
        e, w = rng.standard_normal(500), np.zeros(500)
        for t in range(2, 500):
            w[t] = 0.5 * w[t - 1] - 0.4 * w[t - 2] + e[t] if z % 2 else e[t] + 0.8 * e[t - 1]
        rows.append((z, w[100:].tolist()))
    frame = spark.createDataFrame(rows, "zone_id long, w array<double>").repartition(8)
    chosen = {r.zone_id: (r.ar, r.ma, r.seasonal_ar, r.seasonal_ma) for r in FC.order_candidates(frame, 3, "bic", True).collect()}
    assert sum(o == ((2, 0, 0, 0) if z % 2 else (0, 1, 0, 0)) for z, o in chosen.items()) > 40
    every = FC.order_candidates(frame.filter("zone_id < 3"), 2, "aic", False).collect()
    assert len(every) == 3 * 36


def by_hand(y: np.ndarray) -> tuple[float, int]:
    """Statistic and number of lags from separate regressions."""
    d = np.diff(y)
    most = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 3)

    def regress(lags: int, skip: int):
        x = np.column_stack([np.ones(len(d) - skip), y[skip:-1], *[d[skip - i: len(d) - i] for i in range(1, lags + 1)]])
        coef, *_ = np.linalg.lstsq(x, d[skip:], rcond=None)
        return x, coef, ((d[skip:] - x @ coef) ** 2).sum()

    rows = len(d) - most
    lags = min(range(most + 1), key=lambda k: rows * math.log(regress(k, most)[2] / rows) + 2 * (k + 2))
    x, coef, left = regress(lags, lags)
    return coef[1] / math.sqrt(left / (len(x) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1]), lags


def test_unit_root_test_keeps_walks_and_rejects_stationary_series(spark):
    rng, rows = np.random.default_rng(5), []
    for z in range(120):
        e = rng.standard_normal(128)
        y = np.cumsum(e) if z % 2 else e
        rows.append((z, (100 + y).tolist()))
    frame = spark.createDataFrame(rows, "zone_id long, y array<double>").repartition(8)
    got = {r.zone_id: r for r in FC.unit_root_statistics(frame).collect()}
    for z in range(0, 120, 7):
        statistic, lags = by_hand(np.array(rows[z][1]))
        assert got[z].lags == lags and math.isclose(got[z].statistic, statistic, rel_tol=1e-6)
    rejected = lambda odd: np.mean([r.p_value < 0.05 for z, r in got.items() if z % 2 == odd])
    assert rejected(0) > 0.75 and rejected(1) < 0.15
    assert all((r.p_value < 0.05) == (r.statistic < r.critical_5) for r in got.values() if abs(r.p_value - 0.05) > 0.01)


def test_residuals_of_white_noise_lie_on_a_line(spark):
    rng = np.random.default_rng(6)
    season = np.tile(rng.standard_normal(12) * 100, 9)
    rows = FC.zone_residual_diagnostics(monthly(spark, [1000 + season + np.cumsum(rng.standard_normal(108))])).collect()
    line = np.array([(r.expected, r.value) for r in rows if r.view == "quantile"])
    assert len(line) == 95 and np.corrcoef(line.T)[0, 1] > 0.97
    near = [r for r in rows if r.view == "correlogram"]
    assert len(near) == 24 and np.mean([abs(r.value) < r.expected for r in near]) > 0.8


def test_normal_distribution_agrees_with_a_known_table(spark):
    ps = [1e-9, 1e-4, 0.01, 0.02425, 0.3, 0.5, 0.9, 0.99, 0.99999]
    rows = spark.createDataFrame([(p,) for p in ps], "p double").withColumn("x", normal_quantile(F.col("p")))
    for r in rows.withColumn("back", normal_cdf(F.col("x"))).collect():
        assert r.x == pytest.approx(NormalDist().inv_cdf(r.p), abs=1e-7) and r.back == pytest.approx(r.p, abs=1e-6)


def test_coefficients_of_a_zone_and_constant_series(spark):
    rng = np.random.default_rng(7)
    rows = FC.zone_sarimax_fit(monthly(spark, [rng.standard_normal(108), np.full(108, 5.0)])).collect()
    assert {(r.zone_id, r.term) for r in rows} == {(z, t) for z in (0, 1) for t in ("ma1", "ma2", "ma3", "ma_seasonal12")}
    assert all(r.std_err > 0 and r.n == 95 for r in rows if r.zone_id == 0)

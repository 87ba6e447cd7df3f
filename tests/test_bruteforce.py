"""Queries without a SQL statement, checked against brute-force pandas/NumPy on the sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest

from tapwise import jobs
from tapwise.plans import telemetry as TM
from tapwise.sources.tables import Tables


@pytest.fixture(scope="module")
def trimmed(spark, sf001):
    return TM.trim_outliers(TM.telemetry_daily_demand(Tables(spark, sf001).telemetry)).toPandas()


def test_seasonal_profile_and_week_profile(spark, sf001, trimmed):
    df = trimmed.assign(day=pd.to_datetime(trimmed["day"]))
    prof = jobs.zone_seasonal_profile(spark, sf001).toPandas()
    exp = df.groupby(["zone_id", df.day.dt.year, df.day.dt.month])["demand"].sum(min_count=1)
    got = prof.set_index(["zone_id", "year", "month"])["demand"]
    assert len(got) == len(exp)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v)
    means = prof.groupby(["zone_id", "month"])["demand"].mean()
    assert prof.apply(lambda r: abs(r.month_mean - means[(r.zone_id, r.month)]) < 1e-6, axis=1).all()
    week = jobs.zone_weekday_week_profile(spark, sf001).toPandas().set_index(["zone_id", "iso_week", "weekday"])
    iso = df.day.dt.isocalendar()
    exp_w = df.assign(w=iso.week.astype(int), d=df.day.dt.weekday).groupby(["zone_id", "w", "d"])["demand"].agg(["mean", "size"])
    assert len(week) == len(exp_w)
    for k, r in exp_w.iterrows():
        assert week.loc[k, "days"] == r["size"] and week.loc[k, "mean_demand"] == pytest.approx(r["mean"])


def test_monthly_demand_and_features(spark, sf001, trimmed):
    monthly = jobs.monthly_demand_features(spark, sf001).toPandas()
    df = trimmed.assign(day=pd.to_datetime(trimmed["day"]))
    exp = df.groupby(["zone_id", df.day.dt.to_period("M")])["demand"].sum()
    got = monthly.assign(p=pd.to_datetime(monthly["month_end"]).dt.to_period("M")).set_index(["zone_id", "p"])
    for k, v in exp.items():
        assert got.loc[k, "demand"] == pytest.approx(v)
    row = got.loc[(1, pd.Period("2016-05", "M"))]
    # May 2016: Ascension 5 May (also Liberation Day is only in lustrum years), Whit Sunday 15, Whit Monday 16
    assert (row["holidays"], row["mon"], row["sun"], row["days_in_month"]) == (3, 5, 5, 31)


def test_approx_quantiles_rank_error(spark, sf001):
    tel = Tables(spark, sf001).telemetry.toPandas()
    tel = tel[tel.demand_m3.notna()]
    got = jobs.approx_minute_demand_quantiles(spark, sf001).toPandas()
    tel["month"] = pd.to_datetime(tel.ts).dt.tz_localize(None).dt.to_period("M")
    for _, r in got.iterrows():
        vals = np.sort(tel[(tel.zone_id == r.zone_id) & (tel.month == pd.Period(pd.Timestamp(r.month), "M"))].demand_m3.to_numpy())
        n = len(vals)
        assert r.n == n
        for p, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo, hi = np.searchsorted(vals, r[col], "left"), np.searchsorted(vals, r[col], "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_active_objects_close_to_exact(spark, sf001):
    from tapwise.plans import readings as R

    t = Tables(spark, sf001)
    approx = {(r["region"], r["year"]): r["objects"] for r in R.approx_active_objects(t.readings, t.postcodes).collect()}
    pieces = R.yearly_pieces_with_region(t.readings, t.postcodes).select("region", "year", "object_id").distinct().toPandas()
    exact = pieces.groupby(["region", "year"]).size()
    assert set(approx) == set(exact.index)
    for k, v in exact.items():
        assert approx[k] == v if v < 100 else abs(approx[k] - v) <= 0.05 * v


def test_density_integrates_to_one(spark, sf001):
    dens = jobs.demand_density_estimate(spark, sf001).toPandas().sort_values(["zone_id", "x"])
    for _, g in dens.groupby("zone_id"):
        assert np.trapezoid(g.density, g.x) == pytest.approx(1.0, abs=0.02)

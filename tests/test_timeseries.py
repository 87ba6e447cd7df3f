"""Series operators on small series built in the test, against hand values and NumPy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapwise.functions.calendar import easter_sunday, is_public_holiday
from tapwise.operators.windows import interpolate, undifference
from tapwise.plans import telemetry as TM

D = dt.date.fromisoformat


def _months(spark, values, zone=1, start="2010-01-31"):
    base = dt.date.fromisoformat(start)
    rows = []
    for i, v in enumerate(values):
        y, m = base.year + (base.month - 1 + i) // 12, (base.month - 1 + i) % 12 + 1
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        rows.append((zone, nxt - dt.timedelta(days=1), float(v)))
    return spark.createDataFrame(rows, "zone_id long, month_end date, demand double")


def test_interpolate_case(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])], "k int, t int, v double")
    got = [r["v"] for r in interpolate(df, ["k"], "t", "v").orderBy("t").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 3.0]


def test_seasonal_fence_case(spark):
    rows = [(1, D(f"{2010 + i}-01-01"), float(v), 1) for i, v in enumerate([1, 2, 4, 10])]
    daily = spark.createDataFrame(rows, "zone_id long, day date, demand double, day_of_year int")
    r = TM.seasonal_fences(daily).first()
    assert (r["q1"], r["q3"]) == pytest.approx((1.75, 5.5))
    assert (r["lower"], r["upper"]) == pytest.approx((-3.875, 11.125))


def test_trend_extrapolate_case(spark):
    monthly = _months(spark, [1, 2, 6], start="2018-10-31")
    got = TM.zone_trend_extrapolate(monthly, steps=2).orderBy("step").collect()
    assert [r["value"] for r in got] == pytest.approx([8.5, 11.0])
    assert got[0]["month_end"] == D("2019-01-31")


def test_acf_pacf_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.normal(size=60)) + 10
    monthly = _months(spark, x)
    acf = {r["lag"]: r["acf"] for r in TM.zone_acf(monthly).collect()}
    c = x - x.mean()
    expected = [float(c[k:] @ c[: len(x) - k]) / float(c @ c) for k in range(37)]
    assert [acf[k] for k in range(37)] == pytest.approx(expected)
    pacf = {r["lag"]: r["pacf"] for r in TM.zone_pacf(TM.zone_acf(monthly)).collect()}
    r = np.array(expected)
    for k in (1, 2, 5, 12):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1 : k + 1])
        assert pacf[k] == pytest.approx(phi[-1])


def test_classical_decompose_matches_numpy(spark):
    rng = np.random.default_rng(4)
    t = np.arange(48)
    x = 100 + t + 10 * np.sin(2 * np.pi * t / 12) + rng.normal(size=48)
    rows = {r["month_end"]: r for r in TM.zone_classical_decompose(_months(spark, x)).collect()}
    ordered = [rows[k] for k in sorted(rows)]
    weights = np.r_[0.5, np.ones(11), 0.5] / 12
    trend = np.full(48, np.nan)
    for i in range(6, 42):
        trend[i] = weights @ x[i - 6 : i + 7]
    raw = np.array([np.nanmean((x - trend)[s::12]) for s in range(12)])
    seasonal = (raw - raw.mean())[t % 12]
    assert [r["trend"] for r in ordered[6:42]] == pytest.approx(list(trend[6:42]))
    assert ordered[0]["trend"] is None
    assert [r["seasonal"] for r in ordered] == pytest.approx(list(seasonal))


def test_difference_inverts(spark):
    x = [5.0, 7.0, 4.0, 9.0, 9.5]
    monthly = _months(spark, x)
    diffs = TM.zone_difference(monthly)
    first = monthly.orderBy("month_end").first()["demand"]
    back = undifference(diffs.withColumn("start", F.lit(first)), ["zone_id"], "month_end", "diff", "start")
    assert [r["level"] for r in back.orderBy("month_end").collect()] == pytest.approx(x[1:])


def test_rolling_stats(spark):
    x = np.arange(1.0, 16.0)
    got = TM.zone_rolling_stats(_months(spark, x)).orderBy("month_end").collect()
    assert got[0]["rolling_std"] is None
    assert got[14]["rolling_mean"] == pytest.approx(x[3:15].mean())
    assert got[14]["rolling_std"] == pytest.approx(x[3:15].std(ddof=1))


def test_trim_grouped_equals_rounds(spark):
    rng = np.random.default_rng(7)
    rows = []
    for zone in (1, 2):
        day = D("2010-01-01")
        for i in range(3 * 366):
            v = 100 + 20 * np.sin(2 * np.pi * i / 365) + rng.normal(scale=2)
            if rng.random() < 0.02:
                v *= 4
            rows.append((zone, day, float(v), day.timetuple().tm_yday))
            day += dt.timedelta(days=1)
    daily = spark.createDataFrame(rows, "zone_id long, day date, demand double, day_of_year int")
    a = {(r["zone_id"], r["day"]): r for r in TM.trim_outliers(daily, max_iter=4).collect()}
    b = {(r["zone_id"], r["day"]): r for r in TM.trim_outliers_rounds(daily, max_iter=4).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["rounds"] == b[k]["rounds"] and a[k]["converged"] == b[k]["converged"]
        assert (a[k]["demand"] is None) == (b[k]["demand"] is None)
        if a[k]["demand"] is not None:
            assert a[k]["demand"] == pytest.approx(b[k]["demand"])


def test_daily_demand_bounds_and_dense_days(spark):
    ts = dt.datetime
    rows = [(1, ts(2020, 8, 30, 10), 60.0, "OK"), (1, ts(2020, 8, 31, 0), 6.0, None), (1, ts(2020, 8, 31, 0, 1), 99.0, "OK"),
            (1, ts(2020, 8, 28, 5), None, "MISSING")]
    tel = spark.createDataFrame(rows, "zone_id long, ts timestamp, demand_m3 double, data_status string")
    got = {r["day"]: r["demand"] for r in TM.telemetry_daily_demand(tel).collect()}
    assert got == {D("2020-08-28"): 0.0, D("2020-08-29"): 0.0, D("2020-08-30"): 1.0, D("2020-08-31"): 0.1}


def test_holidays(spark):
    days = ["2016-03-25", "2016-03-27", "2016-03-28", "2016-05-05", "2016-05-15", "2016-05-16", "2014-04-26",
            "2010-04-30", "2015-05-05", "2016-12-26", "2016-04-27", "2016-01-02", "2013-04-29"]
    df = spark.createDataFrame([(D(d),) for d in days], "d date")
    got = {r["d"].isoformat(): r["h"] for r in df.select("d", is_public_holiday(F.col("d")).alias("h")).collect()}
    holidays = {"2016-03-25", "2016-03-27", "2016-03-28", "2016-05-05", "2016-05-15", "2016-05-16", "2014-04-26",
                "2010-04-30", "2015-05-05", "2016-12-26", "2016-04-27"}
    assert {d for d, h in got.items() if h} == holidays
    e = spark.range(1).select(easter_sunday(F.lit(2019)).alias("e")).first()["e"]
    assert e == D("2019-04-21")

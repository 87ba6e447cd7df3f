"""Weather response, planning totals and simple forecasts on small tables worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from tapwise.plans import demand_models as DM
from tapwise.plans import panel


def days_and_weather(spark, years: int = 2):
    """Demand made of known parts: 100 + 3 a degree + 2 an hour of sun - 1 an hour of rain + 50 on holidays + 10 on Saturdays."""
    rng, daily, weather = np.random.default_rng(1), [], []
    for i in range(365 * years):
        day = dt.date(2015, 1, 1) + dt.timedelta(days=i)
        t, sun, rain = (round(float(x), 1) for x in (10 + 8 * math.sin(i / 58) + rng.standard_normal(), rng.uniform(0, 12), rng.uniform(0, 5)))
        holiday = (day.month, day.day) in {(1, 1), (12, 25), (12, 26), (4, 27)} or day in {
            dt.date(2015, 4, 3), dt.date(2015, 4, 5), dt.date(2015, 4, 6), dt.date(2015, 5, 5), dt.date(2015, 5, 14), dt.date(2015, 5, 24), dt.date(2015, 5, 25),
            dt.date(2016, 3, 25), dt.date(2016, 3, 27), dt.date(2016, 3, 28), dt.date(2016, 5, 5), dt.date(2016, 5, 15), dt.date(2016, 5, 16)}
        daily.append((1, day, 100 + 3 * t + 2 * sun - rain + 50 * holiday + 10 * (day.weekday() == 5)))
        weather.append((day, *(str(x).replace(".", ",") for x in (sun, t, rain))))
    daily += [(2, dt.date(2015, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(9)] + [(3, dt.date(2015, 1, 1), None)]
    weather.append((dt.date(2014, 12, 31), "", "x", "1,0"))
    return (spark.createDataFrame(daily, "zone_id long, day date, demand double"),
            spark.createDataFrame(weather, "obs_date date, sun_hours string, temperature string, rain_hours string"))


def test_weather_response_recovers_the_parts(spark):
    days = DM.weather_days(*days_and_weather(spark))
    got = {(r.zone_id, r.term): r for r in DM.weather_demand_response(days).collect()}
    parts = {"intercept": 100, "temperature": 3, "sun_hours": 2, "rain_hours": -1, "holiday": 50, "sat": 10, "tue": 0, "wed": 0, "thu": 0, "fri": 0, "sun": 0}
    assert {t: round(got[1, t].coef, 6) + 0.0 for t in parts} == parts
    assert {z for z, _ in got} == {1, 2} and all(r.coef is None and r.std_err is None and r.n == 9 for (z, _), r in got.items() if z == 2)


def test_corrected_demand_removes_only_the_weather(spark):
    daily, weather = days_and_weather(spark)
    days = DM.weather_days(daily, weather)
    rows = {(r.zone_id, r.month_end): r for r in DM.weather_corrected_demand(days, DM.weather_demand_response(days), weather).collect()}
    march = [rows[1, dt.date(y, 3, 31)] for y in (2015, 2016)]
    assert all(math.isclose(r.corrected, r.demand - r.effect) and r.days == 31 for r in march)
    # The weather of both years averages to the normal, so the effects of a month cancel over its years.
    assert march[0].effect == pytest.approx(-march[1].effect, abs=1e-6)
    assert march[0].growth is None and march[1].growth == pytest.approx(march[1].corrected / march[0].corrected - 1)
    assert rows[2, dt.date(2015, 1, 31)].corrected is None


def test_backtest_of_a_straight_line(spark):
    rows = []
    for t in range(2010 * 12, 2019 * 12):
        end = dt.date((t + 1) // 12, (t + 1) % 12 + 1, 1) - dt.timedelta(days=1)
        rows.append((1, end, float(t - 2010 * 12)))
    got = {r.method: r for r in DM.zone_forecast_backtest(spark.createDataFrame(rows, "zone_id long, month_end date, demand double")).collect()}
    # Origins 2013 to 2017 have a following year; the line grows by 12 a year.
    assert {m: (r.forecasts, round(r.bias, 6) + 0.0, round(r.rmse, 6), r["rank"]) for m, r in got.items()} == {
        "trend": (60, 0.0, 0.0, 1), "naive": (60, -12.0, 12.0, 2), "average": (60, -24.0, 24.0, 3)}


def test_total_demand_comes_from_the_planning_sheet(spark):
    planning = spark.createDataFrame(
        [(1, "HB", 2018, 100.0, "delivered"), (2, "HB", 2020, 80.0, "forecast 2016"), (3, "HB", 2020, 90.0, "Forecast 2019 (concept)"), (4, None, None, None, None)],
        "row_no long, obj_class string, year int, demand double, kind string")
    ratios = spark.createDataFrame([("HB", 2020, 0.25), ("ZB", 2020, 0.0)], "obj_class string, year int, ratio double")
    forecast = spark.createDataFrame([(0, "HB", 2020, 20.0), (1, "HB", 2020, 30.0), (0, "ZB", 2020, 5.0)], "scenario int, obj_class string, year int, predicted double")
    prior = panel.prior_forecast(planning)
    grossed = panel.gross_up(forecast, ratios, prior, (0, 1))
    assert sorted((r.obj_class, r.scenario, r.predicted_total, r.prior_forecast) for r in grossed.collect() if r.obj_class == "HB") == [("HB", 0, 80.0, 90.0), ("HB", 1, 120.0, 90.0)]
    assert [r.predicted_total for r in grossed.collect() if r.obj_class == "ZB"] == [None]
    table = {(r.obj_class, r.year): tuple(r)[2:] for r in panel.forecast_comparison(grossed, panel.delivered_totals(planning), prior).collect()}
    assert table["HB", 2020] == (None, 90.0, 80.0, 120.0, None) and table["HB+ZB", 2018][0] == 100.0

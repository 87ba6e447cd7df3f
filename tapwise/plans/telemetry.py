"""Supply-zone telemetry: minute samples to daily and monthly series, outlier trimming, statistics.

Every operator runs over many series at once, keyed by ``zone_id``. Raw minute rows are
reduced by aggregation (combined map-side); later steps see one bounded series per zone, so
windows partition by zone and never gather a whole table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwise.functions.parse import utc_day, utc_instant
from tapwise.functions.calendar import days_in_month, is_public_holiday
from tapwise.functions.parse import decimal_comma
from tapwise.operators import stats
from tapwise.operators.windows import difference, interpolate, rolling, series_window, with_position
from tapwise.session import checkpointed, ensure_checkpoint_dir

log = logging.getLogger(__name__)

KEY = "zone_id"
DAILY_LO = dt.datetime(2010, 1, 1)
DAILY_HI = dt.datetime(2020, 8, 31)
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def dense_days(df: DataFrame, keys=(KEY,), day: str = "day") -> DataFrame:
    """Every day from each series' first to last day (one spine row per day)."""
    bounds = df.groupBy(*keys).agg(F.min(day).alias("__lo"), F.max(day).alias("__hi"))
    return bounds.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias(day))


def telemetry_daily_demand(telemetry: DataFrame, lo: dt.datetime = DAILY_LO, hi: dt.datetime = DAILY_HI,
                           divisor: float = 60.0) -> DataFrame:
    """Dense daily demand per zone: the day's summed minute demand / ``divisor``, 0 on empty days.

    Rows with lo <= ts <= hi count (copies too, status unfiltered, null demand as 0), so the
    last day holds only samples at exactly ``hi``.
    """
    kept = telemetry.filter((F.col("ts") >= utc_instant(lo)) & (F.col("ts") <= utc_instant(hi)))
    daily = kept.groupBy(KEY, utc_day("ts").alias("day")).agg(
        (F.sum(F.coalesce("demand_m3", F.lit(0.0))) / divisor).alias("demand")
    )
    return (
        dense_days(daily)
        .join(daily, [KEY, "day"], "left")
        .select(KEY, "day", F.coalesce("demand", F.lit(0.0)).alias("demand"), F.dayofyear("day").alias("day_of_year"))
    )


def seasonal_fences(daily: DataFrame, k: float = 1.5, smooth: int = 3, keys=(KEY,)) -> DataFrame:
    """Fences Q1 - k IQR and Q3 + k IQR per zone and day of year, each a trailing mean over
    this and up to ``smooth - 1`` preceding present days of year (no wrap at year end)."""
    q = daily.groupBy(*keys, "day_of_year").agg(
        F.percentile("demand", F.array(F.lit(0.25), F.lit(0.75))).alias("__q")
    )
    q = q.select(*keys, "day_of_year", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
    w = Window.partitionBy(*keys).orderBy("day_of_year").rowsBetween(1 - smooth, 0)
    raw_lo = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    raw_hi = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    return q.select(*keys, "day_of_year", "q1", "q3", F.avg(raw_lo).over(w).alias("lower"), F.avg(raw_hi).over(w).alias("upper"))


def _trim_series(day_of_year, values, max_iter: int, k: float, smooth: int = 3):
    """Fixpoint of fence-and-refill on one series in day order; returns (values, rounds, converged)."""
    import numpy as np
    import pandas as pd

    x = np.asarray(values, dtype=float).copy()
    doy = np.asarray(day_of_year)
    order = np.unique(doy)
    idx = np.searchsorted(order, doy)
    positions = np.arange(len(x), dtype=float)
    rounds, converged = 0, False
    for _ in range(max_iter):
        rounds += 1
        frame = pd.DataFrame({"d": doy, "x": x})
        q = frame.groupby("d")["x"].quantile([0.25, 0.75]).unstack().reindex(order)
        iqr = q[0.75] - q[0.25]
        lower = (q[0.25] - k * iqr).rolling(smooth, min_periods=1).mean().to_numpy()
        upper = (q[0.75] + k * iqr).rolling(smooth, min_periods=1).mean().to_numpy()
        with np.errstate(invalid="ignore"):
            out = (x < lower[idx]) | (x > upper[idx])
        nulled = int(out.sum())
        x[out] = np.nan
        present = ~np.isnan(x)
        if present.any():
            first = np.argmax(present)
            fill = np.interp(positions, positions[present], x[present])
            fill[:first] = np.nan
            x = np.where(present, x, fill)
        if nulled == 0:
            converged = True
            break
    return x, rounds, converged


def trim_outliers(daily: DataFrame, max_iter: int = 100, k: float = 1.5) -> DataFrame:
    """Null values outside the seasonal fences and refill them by interpolation, per zone,
    until a round nulls nothing or ``max_iter`` rounds have run.

    Zones are independent and each zone's daily series is bounded by the monitored time span,
    so the whole fixpoint of one zone runs inside one grouped task (``applyInPandas``): no
    per-round Spark job and no lineage growing with the rounds. ``trim_outliers_rounds`` is the
    same computation as checkpointed Spark rounds. Output: demand after the last round, the
    rounds run per zone and whether its last round nulled nothing.
    """
    import pandas as pd

    def per_zone(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        values, rounds, converged = _trim_series(pdf["day_of_year"].to_numpy(), pdf["demand"].to_numpy(dtype=float), max_iter, k)
        return pd.DataFrame(
            {KEY: pdf[KEY].to_numpy(), "day": pdf["day"].to_numpy(), "demand": values,
             "rounds": rounds, "converged": converged}
        )

    schema = f"{KEY} long, day date, demand double, rounds int, converged boolean"
    return daily.select(KEY, "day", "day_of_year", "demand").groupBy(KEY).applyInPandas(per_zone, schema=schema)


def trim_outliers_rounds(daily: DataFrame, max_iter: int = 100, k: float = 1.5) -> DataFrame:
    """``trim_outliers`` as one Spark job per round over the zones still active.

    The state is checkpointed to the cluster's checkpoint folder every round so lineage stays
    one round long; the driver only asks whether any zone is still active. Suited to few,
    very long series; the grouped form is faster when each series fits one task.
    """
    spark = daily.sparkSession
    ensure_checkpoint_dir(spark)
    state = checkpointed(
        with_position(daily.select(KEY, "day", "day_of_year", "demand"), [KEY], "day")
        .withColumn("rounds", F.lit(0))
        .withColumn("converged", F.lit(False))
        .repartition(KEY)
    )
    for _ in range(max_iter):
        active = state.filter(~F.col("converged"))
        fences = seasonal_fences(active, k=k).select(KEY, "day_of_year", "lower", "upper")
        flagged = active.join(fences, [KEY, "day_of_year"], "left").withColumn(
            "__out", F.coalesce((F.col("demand") < F.col("lower")) | (F.col("demand") > F.col("upper")), F.lit(False))
        )
        zone_w = Window.partitionBy(KEY)
        flagged = flagged.withColumn("__nulled", F.sum(F.col("__out").cast("int")).over(zone_w))
        cleared = flagged.withColumn("demand", F.when(F.col("__out"), F.lit(None)).otherwise(F.col("demand")))
        refilled = interpolate(cleared, [KEY], "day", "demand", pos="pos")
        stepped = refilled.select(
            KEY, "day", "day_of_year", "demand", "pos",
            (F.col("rounds") + 1).alias("rounds"),
            (F.col("__nulled") == 0).alias("converged"),
        )
        state = checkpointed(state.filter(F.col("converged")).unionByName(stepped).repartition(KEY))
        if state.filter(~F.col("converged")).limit(1).count() == 0:
            break
    return state.select(KEY, "day", "demand", "rounds", "converged")


def monthly_zone_demand(trimmed: DataFrame) -> DataFrame:
    """Monthly demand per zone, months labelled by their last day; nulls and empty months are 0."""
    monthly = trimmed.groupBy(KEY, F.last_day("day").alias("month_end")).agg(
        F.coalesce(F.sum("demand"), F.lit(0.0)).alias("demand")
    )
    bounds = monthly.groupBy(KEY).agg(F.min("month_end").alias("__lo"), F.max("month_end").alias("__hi"))
    spine = bounds.select(
        KEY, F.explode(F.sequence(F.trunc("__lo", "month"), F.trunc("__hi", "month"), F.expr("interval 1 month"))).alias("__m")
    ).select(KEY, F.last_day("__m").alias("month_end"))
    return spine.join(monthly, [KEY, "month_end"], "left").select(
        KEY, "month_end", F.coalesce("demand", F.lit(0.0)).alias("demand")
    )


def weather_parse(weather: DataFrame) -> DataFrame:
    """Daily weather with decimal-comma text read as doubles; blanks and junk become null."""
    return weather.select(
        "obs_date",
        decimal_comma("sun_hours").alias("sun_hours"),
        decimal_comma("temperature").alias("temperature"),
        decimal_comma("rain_hours").alias("rain_hours"),
    )


def month_calendar(months: DataFrame) -> DataFrame:
    """Per distinct ``month_end``: holiday count, seven weekday counts and the month length."""
    days = months.select("month_end").distinct().select(
        "month_end", F.explode(F.sequence(F.trunc("month_end", "month"), F.col("month_end"))).alias("__d")
    )
    wd = F.weekday("__d")
    return days.groupBy("month_end").agg(
        F.count_if(is_public_holiday(F.col("__d"))).cast("int").alias("holidays"),
        *[F.count_if(wd == i).cast("int").alias(name) for i, name in enumerate(WEEKDAYS)],
        F.first(days_in_month(F.col("month_end"))).cast("int").alias("days_in_month"),
    )


def monthly_demand_features(monthly: DataFrame, weather: DataFrame) -> DataFrame:
    """Monthly demand with calendar counts and monthly sums of the weather measures."""
    parsed = weather_parse(weather)
    weather_m = parsed.groupBy(F.last_day("obs_date").alias("month_end")).agg(
        F.sum("sun_hours").alias("sun_hours"), F.sum("temperature").alias("temperature"), F.sum("rain_hours").alias("rain_hours")
    )
    cal = month_calendar(monthly)
    return (
        monthly.join(cal, "month_end", "left")
        .join(weather_m, "month_end", "left")
        .select(KEY, "month_end", "demand", "holidays", *WEEKDAYS, "days_in_month", "sun_hours", "temperature", "rain_hours")
    )


def zone_seasonal_profile(trimmed: DataFrame) -> DataFrame:
    """Demand per zone, year and month, with each month's mean over the zone's years."""
    per = trimmed.groupBy(KEY, F.year("day").alias("year"), F.month("day").alias("month")).agg(F.sum("demand").alias("demand"))
    w = Window.partitionBy(KEY, "month")
    return per.withColumn("month_mean", F.avg("demand").over(w))


def zone_weekday_week_profile(trimmed: DataFrame) -> DataFrame:
    """Mean daily demand per zone, ISO week and weekday (0 = Monday)."""
    return trimmed.groupBy(KEY, F.weekofyear("day").alias("iso_week"), F.weekday("day").alias("weekday")).agg(
        F.avg("demand").alias("mean_demand"), F.count(F.lit(1)).cast("long").alias("days")
    )


def zone_rolling_stats(monthly: DataFrame, n: int = 12) -> DataFrame:
    mean, std = rolling(monthly, [KEY], "month_end", "demand", n)
    return monthly.select(KEY, "month_end", mean.alias("rolling_mean"), std.alias("rolling_std"))


def daily_gap_interpolation(telemetry: DataFrame) -> DataFrame:
    """Daily mean demand per zone; days without a valid sample are interpolated by day position."""
    raw = telemetry.groupBy(KEY, utc_day("ts").alias("day")).agg(F.avg("demand_m3").alias("raw"))
    spine = dense_days(raw)
    joined = spine.join(raw, [KEY, "day"], "left")
    bounds_w = Window.partitionBy(KEY)
    joined = joined.withColumn("__pos", F.datediff("day", F.min("day").over(bounds_w)))
    return interpolate(joined, [KEY], "day", "raw", pos="__pos", out="demand").select(KEY, "day", "demand")


def approx_minute_demand_quantiles(telemetry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 of minute demand per zone and month (exact count n)."""
    v = F.col("demand_m3")
    return (
        telemetry.filter(v.isNotNull())
        .groupBy(KEY, F.trunc(utc_day("ts"), "month").alias("month"))
        .agg(
            F.count(v).alias("n"),
            F.percentile_approx(v, [0.5, 0.95, 0.99], accuracy).alias("__q"),
        )
        .select(KEY, "month", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99"))
    )


def zone_linear_trend(monthly: DataFrame) -> DataFrame:
    """OLS line through each zone's monthly demand against month position 0, 1, 2, ..."""
    pos = with_position(monthly, [KEY], "month_end", "x")
    return pos.groupBy(KEY).agg(
        F.regr_slope("demand", "x").alias("slope"),
        F.regr_intercept("demand", "x").alias("intercept"),
        F.count(F.lit(1)).alias("n"),
    )


def zone_acf(monthly: DataFrame, nlags: int = 36) -> DataFrame:
    """Autocorrelation about the series mean over the total sum of squares, lags 0..min(nlags, n-1)."""
    w = series_window([KEY], "month_end")
    centred = monthly.withColumn("__c", F.col("demand") - F.avg("demand").over(Window.partitionBy(KEY)))
    lagged = centred.select(KEY, "__c", *[(F.col("__c") * F.lag("__c", k).over(w)).alias(f"__p{k}") for k in range(nlags + 1)])
    sums = lagged.groupBy(KEY).agg(F.count(F.lit(1)).alias("__n"), *[F.sum(f"__p{k}").alias(f"__s{k}") for k in range(nlags + 1)])
    rows = sums.select(
        KEY, "__n", "__s0",
        F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"__s{k}").alias("s")) for k in range(nlags + 1)])).alias("r"),
    )
    return rows.filter(F.col("r.lag") <= F.col("__n") - 1).select(
        KEY, F.col("r.lag").alias("lag"), F.when(F.col("__s0") != 0, F.col("r.s") / F.col("__s0")).alias("acf")
    )


def zone_pacf(acf: DataFrame) -> DataFrame:
    """Partial autocorrelations from the autocorrelations by the Durbin-Levinson recursion."""
    import pandas as pd

    def recurse(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        out = [1.0]
        phi_prev = np.zeros(0)
        for k in range(1, len(r)):
            if k == 1:
                phi_kk = r[1]
                phi = np.array([phi_kk])
            else:
                num = r[k] - np.dot(phi_prev, r[k - 1:0:-1])
                den = 1.0 - np.dot(phi_prev, r[1:k])
                phi_kk = num / den if den != 0 else np.nan
                phi = np.append(phi_prev - phi_kk * phi_prev[::-1], phi_kk)
            out.append(float(phi_kk))
            phi_prev = phi
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], "lag": np.arange(len(r), dtype="int32"), "pacf": out})

    return acf.groupBy(KEY).applyInPandas(recurse, schema=f"{KEY} long, lag int, pacf double")


def zone_classical_decompose(monthly: DataFrame, period: int = 12) -> DataFrame:
    """Additive decomposition: centred 2x12 moving average, zero-mean seasonal means, residual."""
    w = series_window([KEY], "month_end")
    half = period // 2
    terms = [0.5 * F.lag("demand", half).over(w), 0.5 * F.lead("demand", half).over(w)]
    terms += [F.lag("demand", j).over(w) for j in range(1, half)] + [F.lead("demand", j).over(w) for j in range(1, half)]
    trend = (sum(terms[1:], terms[0]) + F.col("demand")) / period
    base = with_position(monthly, [KEY], "month_end", "__t").withColumn("trend", trend)
    base = base.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(KEY))).filter(F.col("__n") >= 2 * period)
    base = base.withColumn("__s", F.col("__t") % period)
    raw = base.groupBy(KEY, "__s").agg(F.avg(F.col("demand") - F.col("trend")).alias("__raw"))
    raw = raw.withColumn("seasonal", F.col("__raw") - F.avg("__raw").over(Window.partitionBy(KEY)))
    out = base.join(raw.select(KEY, "__s", "seasonal"), [KEY, "__s"])
    return out.select(KEY, "month_end", "trend", "seasonal", (F.col("demand") - F.col("trend") - F.col("seasonal")).alias("resid"))


def zone_difference(monthly: DataFrame) -> DataFrame:
    return difference(monthly, [KEY], "month_end", "demand").select(KEY, "month_end", "diff")


def zone_trend_extrapolate(monthly: DataFrame, fit_years=(2017, 2018), steps: int = 20) -> DataFrame:
    """Extend each zone by the least-squares slope of the fit window, anchored on its last value."""
    lo, hi = fit_years
    window = monthly.filter(F.year("month_end").between(lo, hi))
    pos = with_position(window, [KEY], "month_end", "x")
    fit = pos.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__n"),
        F.regr_slope("demand", "x").alias("slope"),
        F.max_by("demand", "month_end").alias("last"),
        F.max("month_end").alias("__last_month"),
    ).filter(F.col("__n") >= 2)
    return fit.select(KEY, "slope", "last", "__last_month", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")).select(
        KEY,
        F.col("step").cast("int").alias("step"),
        F.last_day(F.add_months("__last_month", F.col("step"))).alias("month_end"),
        (F.col("last") + F.col("step") * F.col("slope")).alias("value"),
    )


def seasonal_naive_forecast_error(monthly: DataFrame, test=(2017, 2018), years=(2019, 2020)) -> DataFrame:
    """Errors of a same-month-last-year forecast: MSE and RMSE over ``test`` years, relative
    error of yearly sums for each of ``years``."""
    prior = monthly.select(KEY, F.last_day(F.add_months("month_end", 12)).alias("month_end"), F.col("demand").alias("forecast"))
    both = monthly.join(prior, [KEY, "month_end"], "inner").withColumn("__y", F.year("month_end"))
    lo, hi = test
    mse = both.filter(F.col("__y").between(lo, hi)).groupBy(KEY).agg(
        F.avg(F.pow(F.col("forecast") - F.col("demand"), 2)).alias("mse")
    ).select(KEY, F.lit(f"{lo}-{hi}").alias("period"), "mse", F.sqrt("mse").alias("rmse"), F.lit(None).cast("double").alias("rel_error"))
    rel = both.filter(F.col("__y").isin(list(years))).groupBy(KEY, "__y").agg(
        F.sum("forecast").alias("__f"), F.sum("demand").alias("__a")
    ).select(
        KEY,
        F.col("__y").cast("string").alias("period"),
        F.lit(None).cast("double").alias("mse"),
        F.lit(None).cast("double").alias("rmse"),
        F.when(F.col("__a") != 0, (F.col("__f") - F.col("__a")) / F.col("__a")).alias("rel_error"),
    )
    return mse.unionByName(rel)


def daily_demand_histogram(daily: DataFrame, bins: int = 20) -> DataFrame:
    return stats.histogram(daily, [KEY], "demand", bins)


def demand_density_estimate(daily: DataFrame, grid_points: int = 200) -> DataFrame:
    return stats.gaussian_kde(daily, [KEY], "demand", grid_points)

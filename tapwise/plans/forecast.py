"""Monthly demand of supply zones: seasonal forecasts, the models behind them and their diagnostics.

Input is monthly demand as ``telemetry.monthly_zone_demand`` gives it. A zone's months become arrays in one row,
whose length is bounded by the monitored time span; every further step is a column expression on
these rows, so all zones are fitted side by side without leaving the engine.

The forecast takes the trend out, then the month before and the same month of last year, and models
what is left as a seasonal moving average. Each step keeps the values needed to undo it, and the
forecast is led back through them in reverse order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwise.functions.normal import normal_cdf, normal_quantile
from tapwise.operators.arrays import as_series, cumulated, delayed, differenced, dot, let
from tapwise.operators.moving_average import SeasonalMovingAverage
from tapwise.operators.regression import array_products, sweep
from tapwise.operators.seasonal_trend import with_seasonal_trend
from tapwise.session import checkpointed

KEY = "zone_id"
TRAINED_UNTIL = dt.date(2018, 12, 31)
STEPS = 20
PERIOD = 12
TREND_MONTHS = 24  # the trend is extended by its slope over so many last months
MODEL = SeasonalMovingAverage(order=3, seasonal=True, period=PERIOD)
CONFIDENCE = 1.959963984540054  # half-width of a 95% interval in standard errors

# MacKinnon's response surfaces for the test with a constant: critical values by 1/n, and p-values by the statistic
CRITICAL = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809, 0.0),
}
P_LOW, P_HIGH = (2.1659, 1.4412, 0.038269), (1.7339, 0.93202, -0.12745, -0.010368)
P_SPLIT, P_RANGE = -1.61, (-18.83, 2.74)


def series_sum(coefs: Iterable[float], x: Column) -> Column:
    return sum((c * F.pow(x, F.lit(i)) for i, c in enumerate(coefs)), F.lit(0.0))


def zone_series(monthly: DataFrame) -> DataFrame:
    """One row per zone. Rows are few but costly to fit, so they stay spread over as many tasks as a shuffle has."""
    tasks = int(monthly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return as_series(monthly.repartition(tasks, KEY), [KEY], "month_end", "demand")


def decomposed(monthly: DataFrame) -> DataFrame:
    return with_seasonal_trend(zone_series(monthly), "demand", PERIOD)


def zone_stl_decompose(monthly: DataFrame) -> DataFrame:
    """Trend, seasonal part and remainder of every month; zones with under two years of months have no rows."""
    rows = decomposed(monthly).select(KEY, F.explode(F.arrays_zip("month_end", "demand", "trend", "seasonal")).alias("m"))
    return rows.select(KEY, "m.*", (F.col("m.demand") - F.col("m.trend") - F.col("m.seasonal")).alias("resid"))


def fitted_models(monthly: DataFrame, until: dt.date = TRAINED_UNTIL) -> DataFrame:
    """One row per zone: its months, what each transform took out, and the fitted model.

    ``changes`` are monthly changes of demand without trend, ``seasonal_changes`` their changes over a year. Zones
    with three years of months or less have no row.
    """
    rows = zone_series(monthly.filter(F.col("month_end") <= F.lit(until))).filter(F.size("month_end") > 3 * PERIOD)
    rows = with_seasonal_trend(rows, "demand", PERIOD)
    rows = rows.withColumn("detrended", F.zip_with("demand", "trend", lambda y, t: y - t))
    rows = rows.withColumn("changes", differenced(F.col("detrended"), 1)).withColumn("seasonal_changes", differenced(F.col("changes"), PERIOD))
    rows = checkpointed(checkpointed(rows).withColumn("fit", MODEL.fit(F.col("seasonal_changes"))))
    return checkpointed(rows.select(
        KEY, "month_end", "trend", "detrended", "changes", "seasonal_changes", "fit.coefs", F.col("fit.settled").alias("converged"),
        MODEL.shocks(F.col("seasonal_changes"), F.col("fit.coefs")).alias("shocks"),
        (F.col("fit.squares") / F.size("seasonal_changes")).alias("variance"),
    ))


def zone_sarimax_fit(monthly: DataFrame) -> DataFrame:
    """Coefficients with standard errors, and the conditional likelihood of each zone's model."""
    n = F.size("seasonal_changes")
    errors = MODEL.std_errors(F.col("seasonal_changes"), F.col("coefs"), F.col("variance"))
    terms = F.arrays_zip(F.array(*map(F.lit, MODEL.names)).alias("term"), F.col("coefs").alias("coef"), errors.alias("std_err"))
    likelihood = F.when(F.col("variance") > 0, -n / 2 * (F.ln(2 * math.pi * F.col("variance")) + 1))
    rows = fitted_models(monthly).select(KEY, F.explode(terms).alias("t"), n.cast("long").alias("n"), "variance", likelihood.alias("log_likelihood"), "converged")
    return rows.select(
        KEY, F.col("t")["term"].alias("term"), F.col("t")["coef"].alias("coef"), F.col("t")["std_err"].alias("std_err"),
        "n", "variance", "log_likelihood", (2 * (MODEL.size + 1) - 2 * F.col("log_likelihood")).alias("aic"), "converged",
    )


def future(known: Column, forecast: Column, lag: int) -> Column:
    """A forecast of changes over ``lag`` months as one of the values behind the known ones."""
    return let(cumulated(forecast, lag, known), lambda every: F.slice(every, F.size(known) + 1, F.size(forecast)))


def forecasts(models: DataFrame, steps: int, levels: bool) -> DataFrame:
    """Expected value, standard error and 95% bounds of the months after the last: demand if ``levels``, else its trend-free changes.

    The error of a month adds up the shocks of all forecast months before it, as each is carried on.
    """
    nothing = F.array().cast("array<double>")
    rows = models.withColumn("expected", MODEL.expected(F.col("shocks"), F.col("coefs"), steps)).withColumn("response", MODEL.responses(F.col("coefs"), steps))
    rows = rows.withColumn("expected", future(F.col("changes"), F.col("expected"), PERIOD)).withColumn("response", cumulated(F.col("response"), PERIOD, nothing))
    if levels:
        middle = (TREND_MONTHS - 1) / 2
        places = [i - middle for i in range(TREND_MONTHS)]
        slope = dot(F.slice("trend", -TREND_MONTHS, TREND_MONTHS), F.array(*map(F.lit, places))) / sum(p * p for p in places)
        rows = rows.withColumn("expected", future(F.col("detrended"), F.col("expected"), 1)).withColumn("response", cumulated(F.col("response"), 1, nothing))
        rows = rows.withColumn("slope", slope)
        rows = rows.withColumn("expected", F.transform("expected", lambda x, i: x + F.element_at("trend", -1) + (i + 1) * F.col("slope")))
    variances = F.slice(cumulated(F.transform("response", lambda r: r * r * F.col("variance")), 1, nothing), 1, steps)
    rows = rows.select(KEY, F.array_max("month_end").alias("last"), F.posexplode(F.arrays_zip(F.col("expected").alias("mean"), variances.alias("variance"))).alias("i", "f"))
    mean, error = F.col("f")["mean"], F.sqrt(F.col("f")["variance"])
    return rows.select(
        KEY, (F.col("i") + 1).alias("step"), F.last_day(F.add_months("last", F.col("i") + 1)).alias("month_end"),
        mean.alias("forecast"), error.alias("std_err"), (mean - CONFIDENCE * error).alias("lower"), (mean + CONFIDENCE * error).alias("upper"),
    )


def zone_forecast_intervals(monthly: DataFrame, steps: int = STEPS) -> DataFrame:
    """Forecast of the modelled series itself: monthly changes of demand without its trend."""
    return forecasts(fitted_models(monthly), steps, levels=False)


def seasonal_forecast(monthly: DataFrame, steps: int = STEPS, until: dt.date = TRAINED_UNTIL) -> DataFrame:
    """Forecast of monthly demand behind ``until``, beside the demand that came, where it is known."""
    found = forecasts(fitted_models(monthly, until), steps, levels=True)
    return found.join(monthly.select(KEY, "month_end", F.col("demand").alias("actual")), [KEY, "month_end"], "left")


def zone_residual_diagnostics(monthly: DataFrame, lags: int = 24) -> DataFrame:
    """Three views of each model's shocks in standard deviations, one row per point.

    ``residual``: by month. ``quantile``: sorted, beside the values that a normal distribution gives these ranks.
    ``correlogram``: correlation with the shocks so many months before, beside the bound that
    chance exceeds once in twenty.
    """
    rows = fitted_models(monthly).withColumn("z", F.transform("shocks", lambda e: e / F.nullif(F.sqrt("variance"), F.lit(0.0)))).withColumn("n", F.size("z"))
    point = lambda place, expected, value: F.struct(place.cast("int").alias("place"), expected.cast("double").alias("expected"), value.alias("value"))
    centred = lambda body: let(F.transform("z", lambda x: x - F.aggregate("z", F.lit(0.0), lambda a, b: a + b) / F.col("n")), body)
    correlation = lambda z, k: dot(F.slice(z, k + 1, F.col("n") - k), F.slice(z, F.lit(1), F.col("n") - k)) / F.nullif(dot(z, z), F.lit(0.0))
    views = {
        "residual": F.transform("z", lambda x, i: point(i + 1, F.lit(None), x)),
        "quantile": F.transform(F.array_sort("z"), lambda x, i: point(i + 1, normal_quantile((i + 0.5) / F.col("n")), x)),
        "correlogram": centred(lambda z: F.transform(F.sequence(F.lit(1), F.least(F.lit(lags), F.col("n") - 1)), lambda k: point(k, CONFIDENCE / F.sqrt("n"), correlation(z, k)))),
    }
    named = F.array(*[F.struct(F.lit(name).alias("view"), points.alias("points")) for name, points in views.items()])
    return rows.select(KEY, F.explode(named).alias("v")).select(KEY, "v.view", F.explode("v.points").alias("p")).select(KEY, "view", "p.*")


def zone_order_selection(monthly: DataFrame, most: int = 3, criterion: str = "aic", best_only: bool = True) -> DataFrame:
    """The number of own past values (ar) and past shocks (ma), near and a year back, that describes each zone best.

    The shocks come from a long autoregression. All candidates are then regressions on parts of one set of columns, so they are
    solved from one matrix of products per zone, and compared by ``aic`` or the stricter ``bic``.
    """
    series = zone_series(monthly)
    changes = checkpointed(series.select(KEY, let(differenced(F.col("demand"), 1), lambda d: differenced(d, PERIOD)).alias("w")))
    return order_candidates(changes, most, criterion, best_only)


def order_candidates(series: DataFrame, most: int, criterion: str, best_only: bool) -> DataFrame:
    """``zone_order_selection`` for rows that hold a differenced series ``w`` each."""
    long = PERIOD + 2
    known = series.filter(F.size("w") >= 3 * long + PERIOD)
    behind = lambda column, lag, skip: F.slice(delayed(F.col(column), lag), skip + 1, F.size(column))
    own = F.array(*[behind("w", i, long) for i in range(1, long + 1)], behind("w", 0, long))
    weights = F.transform(F.slice(sweep(array_products(own), F.sequence(F.lit(0), F.lit(long - 1))), 1, long), lambda row: F.get(row, F.lit(long)))
    past = lambda a, t: F.aggregate(F.sequence(F.lit(1), F.lit(long)), F.lit(0.0), lambda s, i: s + F.get(a, i - 1) * F.coalesce(F.get("w", t - i), F.lit(0.0)))
    rows = known.withColumn("e", let(weights, lambda a: F.transform("w", lambda x, t: F.when(t >= long, x - past(a, t)).otherwise(0.0))))
    skip = long + PERIOD
    places = {("ar", i): i - 1 for i in range(1, most + 1)} | {("ma", i): most + i - 1 for i in range(1, most + 1)} | {("ar", PERIOD): 2 * most, ("ma", PERIOD): 2 * most + 1}
    columns = [behind("w" if kind == "ar" else "e", lag, skip) for kind, lag in places]
    last = len(columns)
    rows = checkpointed(rows.select(KEY, array_products(F.array(*columns, behind("w", 0, skip))).alias("m"), (F.size("w") - skip).alias("n")))
    candidates = []
    for ar in range(most + 1):
        for ma in range(most + 1):
            for yearly_ar in (0, 1):
                for yearly_ma in (0, 1):
                    used = [places["ar", i] for i in range(1, ar + 1)] + [places["ma", i] for i in range(1, ma + 1)]
                    used += [places["ar", PERIOD]] * yearly_ar + [places["ma", PERIOD]] * yearly_ma
                    candidates.append((ar, ma, yearly_ar, yearly_ma, used))
    orders = ("ar", "ma", "seasonal_ar", "seasonal_ma")
    grid = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(orders, row)], F.array(*map(F.lit, row[4])).cast("array<int>").alias("used")) for row in candidates])
    tried = rows.select(KEY, "m", "n", F.explode(grid).alias("c"))
    left = F.get(F.get(sweep(F.col("m"), F.col("c.used")), F.lit(last)), F.lit(last))
    cost = F.lit(2.0) if criterion == "aic" else F.ln("n")
    scored = tried.withColumn("left", left).filter("left > 0").select(
        KEY, *[f"c.{c}" for c in orders], (F.col("n") * F.ln(F.col("left") / F.col("n")) + cost * (F.size("c.used") + 1)).alias(criterion)
    )
    if not best_only:
        return scored
    best = scored.groupBy(KEY).agg(F.min(F.struct(criterion, *orders)).alias("b"))
    return best.select(KEY, *[f"b.{c}" for c in (*orders, criterion)])


def zone_unit_root_test(monthly: DataFrame) -> DataFrame:
    """Whether a zone's demand wanders without returning to a mean (augmented Dickey-Fuller test with a constant).

    Changes are regressed on the level before and on earlier changes. How many of these are needed is decided by
    AIC over the same months, from one matrix; the statistic then uses all months that this number leaves. A p-value
    under 0.05 speaks against wandering. Zones with under two years of months have no row.
    """
    return unit_root_statistics(zone_series(monthly).withColumnRenamed("demand", "y"))


def unit_root_statistics(series: DataFrame) -> DataFrame:
    """``zone_unit_root_test`` for rows that hold a series ``y`` each."""
    n = F.size("y")
    rows = series.filter(n >= 2 * PERIOD).withColumn("y", let(F.aggregate("y", F.lit(0.0), lambda a, b: a + b) / n, lambda mean: F.transform("y", lambda x: x - mean)))
    most = F.least(F.ceil(12 * F.pow(n / 100, F.lit(0.25))), F.floor(n / 2) - 3).cast("int")
    rows = checkpointed(rows.withColumn("d", differenced(F.col("y"), 1)).withColumn("most", most))

    def products(skip: Column) -> Column:
        cut = lambda column: F.slice(column, skip + 1, F.size("d") - skip)
        earlier = F.transform(F.sequence(F.lit(1), F.col("most")), lambda i: cut(F.transform("d", lambda _, t: F.coalesce(F.get("d", t - i), F.lit(0.0)))))
        return array_products(F.concat(F.array(cut(F.transform("d", lambda _: F.lit(1.0))), cut(F.col("y"))), earlier, F.array(cut(F.col("d")))))

    corner = lambda m: F.element_at(F.element_at(m, -1), -1)
    used = F.size("d") - F.col("most")
    score = lambda m, lags: let(corner(sweep(m, F.sequence(F.lit(0), lags + 1))), lambda left: F.when(left > 0, used * F.ln(left / used) + 2 * (lags + 2)))
    tried = F.transform(F.sequence(F.lit(0), F.col("most")), lambda k: F.struct(F.coalesce(score(F.col("m"), k), F.lit(math.inf)), k.alias("lags")))
    rows = checkpointed(checkpointed(rows.withColumn("m", products(F.col("most")))).withColumn("lags", F.array_min(tried)["lags"]))
    rows = rows.withColumn("m", sweep(products(F.col("lags")), F.sequence(F.lit(0), F.col("lags") + 1))).withColumn("observations", F.size("d") - F.col("lags"))
    variance = corner(F.col("m")) / (F.col("observations") - F.col("lags") - 2)
    level = F.get("m", F.lit(1))
    rows = rows.withColumn("statistic", F.get(level, F.size("m") - 1) / F.nullif(F.sqrt(F.greatest(variance, F.lit(0.0)) * F.get(level, F.lit(1))), F.lit(0.0)))
    tau = F.col("statistic")
    p = F.when(tau.isNull(), None).when(tau < P_RANGE[0], 0.0).when(tau > P_RANGE[1], 1.0)
    p = p.when(tau <= P_SPLIT, normal_cdf(series_sum(P_LOW, tau))).otherwise(normal_cdf(series_sum(P_HIGH, tau)))
    critical = [series_sum(c, 1.0 / F.col("observations")).alias(name) for name, c in CRITICAL.items()]
    return rows.select(KEY, "statistic", p.alias("p_value"), "lags", "observations", *critical)

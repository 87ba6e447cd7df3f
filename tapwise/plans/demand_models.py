"""What drives daily demand, and how well simple forecasts of it do."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwise.functions.calendar import is_public_holiday
from tapwise.operators.regression import least_squares
from tapwise.plans.telemetry import WEEKDAYS, weather_parse

KEY = "zone_id"
MEASURES = ["temperature", "sun_hours", "rain_hours"]
ORIGINS = range(2013, 2019)


def weather_days(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Days with a known demand and all three weather measures."""
    measured = weather_parse(weather).select(F.col("obs_date").alias("day"), *MEASURES).na.drop()
    return daily.filter("demand IS NOT NULL").select(KEY, "day", "demand").join(measured, "day")


def weather_demand_response(days: DataFrame) -> DataFrame:
    """Least squares of each zone's daily demand on weather, public holidays and the day of the week, Monday being the base."""
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    terms = {"intercept": F.lit(1.0)} | {m: F.col(m) for m in MEASURES} | {"holiday": flag(is_public_holiday(F.col("day")))}
    terms |= {name: flag(F.weekday("day") == i) for i, name in enumerate(WEEKDAYS) if i}
    return least_squares(days, [KEY], F.col("demand"), terms)


def weather_corrected_demand(days: DataFrame, response: DataFrame, weather: DataFrame) -> DataFrame:
    """Monthly demand as it would have been in weather normal for the month, and its growth per day over a year."""
    normals = weather_parse(weather).groupBy(F.month("obs_date").alias("month")).agg(*[F.avg(m).alias(f"normal_{m}") for m in MEASURES])
    weights = response.filter(F.col("term").isin(MEASURES)).groupBy(KEY).agg(*[F.max(F.when(F.col("term") == m, F.col("coef"))).alias(f"coef_{m}") for m in MEASURES])
    effect = sum((F.col(f"coef_{m}") * (F.col(m) - F.col(f"normal_{m}")) for m in MEASURES), F.lit(0.0))
    known = days.withColumn("month", F.month("day")).join(F.broadcast(normals), "month").join(weights, KEY)
    months = known.groupBy(KEY, F.last_day("day").alias("month_end")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("demand").alias("demand"), F.sum(effect).alias("effect")
    ).withColumn("corrected", F.col("demand") - F.col("effect"))
    # A month is followed by the same month of next year if 12 months lie between them, found in one ordered pass.
    place = F.year("month_end") * 12 + F.month("month_end")
    same_month = Window.partitionBy(KEY, F.month("month_end")).orderBy("month_end")
    per_day = F.col("corrected") / F.col("days")
    before = F.when(place - F.lag(place).over(same_month) == 12, F.lag(per_day).over(same_month))
    return months.withColumn("growth", per_day / F.nullif(before, F.lit(0.0)) - 1)


def planning_demand_regression(planning: DataFrame, every: int = 5) -> DataFrame:
    """Straight line of planned and delivered demand over the years per class, with its accuracy on training and test rows.

    In the order of years every fifth row is held out for the test.
    """
    rows = planning.filter("obj_class IS NOT NULL AND year IS NOT NULL AND demand IS NOT NULL").select("obj_class", "row_no", F.col("year").cast("double").alias("x"), F.col("demand").alias("y"))
    place = F.row_number().over(Window.partitionBy("obj_class").orderBy("x", "row_no"))
    rows = rows.withColumn("test", place % every == 0)
    train = lambda c: F.when(~F.col("test"), F.col(c))
    lines = rows.groupBy("obj_class").agg(
        F.when(F.min(train("x")) < F.max(train("x")), F.regr_slope(train("y"), train("x"))).alias("slope"),
        F.when(F.min(train("x")) < F.max(train("x")), F.regr_intercept(train("y"), train("x"))).alias("intercept"),
        F.avg(train("y")).alias("mean_train"), F.avg(F.when(F.col("test"), F.col("y"))).alias("mean_test"),
    )
    error = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    scored = rows.join(lines, "obj_class").withColumn("error", error)
    on = lambda test, value: F.when(F.col("test") == test, value)
    spread = lambda test, mean: F.sum(on(test, F.pow(F.col("y") - F.col(mean), 2)))
    r2 = lambda test, mean: 1 - F.sum(on(test, F.pow("error", F.lit(2)))) / F.nullif(spread(test, mean), F.lit(0.0))
    return scored.groupBy("obj_class").agg(
        F.count_if(~F.col("test")).alias("n_train"), F.count_if("test").alias("n_test"),
        F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        r2(False, "mean_train").alias("r2_train"), r2(True, "mean_test").alias("r2_test"),
        F.avg(on(True, F.abs("error"))).alias("mae"), F.sqrt(F.avg(on(True, F.pow("error", F.lit(2))))).alias("rmse"),
    )


def zone_forecast_backtest(monthly: DataFrame, origins: Iterable[int] = ORIGINS) -> DataFrame:
    """Three simple forecasts of the twelve months after past year-ends, ranked by their error in each zone.

    ``naive`` repeats last year's month, ``average`` the mean of that month over three years, ``trend`` extends the
    origin by the slope of the last 24 months. Months are numbered, so each forecast is a look at earlier months.
    """
    months = monthly.select(KEY, (F.year("month_end") * 12 + F.month("month_end")).alias("t"), "demand")
    series = months.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("t", "demand"))).alias("at"))
    rows = series.withColumn("origin", F.explode(F.array(*[F.lit(y * 12 + 12) for y in origins])))
    at = lambda t: F.try_element_at("at", t)
    # Least-squares weights of positions 0 to 23 for the slope; a missing month makes the sum null.
    spread = sum((i - 11.5) ** 2 for i in range(24))
    slope = sum((at(F.col("origin") - 23 + i) * ((i - 11.5) / spread) for i in range(24)), F.lit(0.0))
    rows = rows.withColumn("slope", slope).withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(12))))
    t = F.col("origin") + F.col("i")
    forecasts = {
        "naive": at(t - 12), "average": (at(t - 12) + at(t - 24) + at(t - 36)) / 3, "trend": at(F.col("origin")) + F.col("i") * F.col("slope"),
    }
    tried = rows.select(KEY, at(t).alias("actual"), F.explode(F.array(*[F.struct(F.lit(m).alias("method"), f.alias("forecast")) for m, f in forecasts.items()])).alias("f"))
    error = F.col("f.forecast") - F.col("actual")
    scores = tried.filter(error.isNotNull()).groupBy(KEY, "f.method").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy(KEY).orderBy("rmse", "method")))


def zone_week_day_profiles(daily: DataFrame) -> DataFrame:
    """Demand by ISO week and by day of the year, each calendar year beside the mean over all years."""
    kinds = F.array(F.struct(F.lit("week").alias("period"), F.weekofyear("day").alias("number")), F.struct(F.lit("day").alias("period"), F.dayofyear("day").alias("number")))
    sums = daily.select(KEY, "demand", F.year("day").alias("year"), F.explode(kinds).alias("k")).groupBy(KEY, "k.period", "k.number", "year").agg(F.sum("demand").alias("demand"))
    return sums.withColumn("mean_demand", F.avg("demand").over(Window.partitionBy(KEY, "period", "number")))

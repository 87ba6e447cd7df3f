"""Regional panel models: random effects within-between regression, tests and scenario forecasts.

The panel is regions x years. Features are z-scored with training statistics, split into each
region's training mean (between) and the deviation from it (within), and regressed on the
metered demand of a class (HB households, ZB businesses). The random-intercept fit follows
Swamy and Arora: variance components from the within and between regressions, quasi-demeaning
with each region's theta, then OLS with a heteroskedasticity-robust sandwich covariance. Every
sum is a Spark aggregation; the driver only solves k x k systems.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwise.plans import features as FT
from tapwise.plans.models import solve_normal

# Time-varying regressors of each class, as in the regional model.
CLASS_FEATURES = {
    "HB": ["population", "total_households", "single_person_households", "unemployment_ww", "rental_reviews",
           "overnight_stays_hotels", "high_income", "natural_gas_m3", "built_1965_to_1975", "electricity_kwh"],
    "ZB": ["population", "total_households", "single_person_households", "households_wo_children", "rental_reviews",
           "unemployment_ww", "number_of_jobs", "overnight_stays_hotels", "places_to_eat", "natural_gas_m3",
           "electricity_kwh"],
}

TRAIN = (2011, 2017)
REFIT = (2011, 2018)
HORIZON = (2019, 2026)


def regressor_names(cls: str) -> list[str]:
    feats = CLASS_FEATURES[cls]
    return [f"{f}_between" for f in feats] + [f"{f}_within" for f in feats]


def design(panel_long: DataFrame, scaler: DataFrame, means: DataFrame | None, means_from=TRAIN,
           keys: Sequence[str] = ("region", "year")) -> DataFrame:
    """Wide design rows (keys, <feature>_between, <feature>_within) for all thirteen features."""
    z = FT.standardize(panel_long, scaler).select(*keys, "feature", "z")
    wb = FT.within_between(z, means_from=means_from, means=means)
    aggs = []
    for f in FT.FEATURE_COLUMNS:
        aggs.append(F.first(F.when(F.col("feature") == f, F.col("between")), ignorenulls=True).alias(f"{f}_between"))
        aggs.append(F.first(F.when(F.col("feature") == f, F.col("within")), ignorenulls=True).alias(f"{f}_within"))
    return wb.groupBy(*keys).agg(*aggs)


def training_means(panel_long: DataFrame, scaler: DataFrame, years) -> DataFrame:
    lo, hi = years
    z = FT.standardize(panel_long, scaler)
    return z.filter(F.col("year").between(lo, hi)).groupBy("region", "feature").agg(F.avg("z").alias("between"))


def with_target(design_rows: DataFrame, class_totals: DataFrame, cls: str) -> DataFrame:
    target = class_totals.filter(F.col("obj_class") == cls).select("region", "year", F.col("consumption").alias("y"))
    return design_rows.join(target, ["region", "year"], "left")


def _entity_blocks(rows: DataFrame, entity: str, cols: list[str]) -> list:
    """Per entity: row count, cross-products of deviations from the entity mean, and the mean.

    One grouped pass; the result has one small row per entity (regions), never data rows.
    """
    import pandas as pd

    def per_entity(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[cols].to_numpy(dtype=float)
        m = x.mean(axis=0)
        d = x - m
        return pd.DataFrame({"entity": [str(pdf[entity].iloc[0])], "t": [len(x)],
                             "within": [(d.T @ d).ravel().tolist()], "mean": [m.tolist()]})

    schema = "entity string, t long, within array<double>, mean array<double>"
    return rows.groupBy(entity).applyInPandas(per_entity, schema=schema).collect()


def fit_random_effects(data: DataFrame, y: str, xs: Sequence[str], entity: str = "region") -> dict:
    """Random-intercept GLS (Swamy-Arora) with a constant and robust covariance.

    Regional means of a ``_within`` column and yearly changes of a ``_between`` column carry no
    information, so each kind enters only its own auxiliary regression; columns that hardly vary
    there, measured on their own scale, are left out. The variance of the effects is NaN when too
    few regions remain to tell it.

    The within, between and quasi-demeaned normal equations all follow from each entity's
    count, mean and within cross-products, so one grouped pass gives the fit; a second pass
    over the rows gives the heteroskedasticity-robust meat of the sandwich covariance.
    """
    import pandas as pd

    xs = list(xs)
    cols = [*xs, y]
    k = len(xs)
    rows = data.na.drop(subset=cols).select(entity, *cols)
    blocks = _entity_blocks(rows, entity, cols)
    t = np.array([b["t"] for b in blocks], dtype=float)
    means = np.array([b["mean"] for b in blocks], dtype=float)
    within = [np.asarray(b["within"], dtype=float).reshape(k + 1, k + 1) for b in blocks]
    n, n_ent = int(t.sum()), len(blocks)
    gw = np.sum(within, axis=0)
    mean_sq = (t[:, None] * means**2).sum(axis=0)
    spread_sq = (t[:, None] * (means - means.mean(axis=0)) ** 2).sum(axis=0)
    scale = np.diag(gw) + mean_sq
    w_cols = [j for j, c in enumerate(xs) if not c.endswith("_between") and gw[j, j] > 1e-12 * scale[j]]
    b_cols = [j for j, c in enumerate(xs) if not c.endswith("_within") and spread_sq[j] > 1e-12 * scale[j]]
    # Within regression.
    gww, gwy = gw[np.ix_(w_cols, w_cols)], gw[w_cols, k]
    bw, _, rank_w = solve_normal(gww, gwy) if w_cols else (np.zeros(0), None, 0)
    rss_w = float(gw[k, k] - 2 * bw @ gwy + bw @ gww @ bw)
    dof_w = n - n_ent - rank_w
    sigma2_e = max(rss_w, 0.0) / dof_w if dof_w > 0 else 0.0
    # Between regression on the entity means, with a constant; centred columns keep their precision.
    zb = means[:, b_cols] - means[:, b_cols].mean(axis=0)
    yb = means[:, k] - means[:, k].mean()
    zb = zb / np.sqrt((zb**2).sum(axis=0))
    bb, _, rank_b, _ = np.linalg.lstsq(zb, yb, rcond=1e-10)
    dof_b = n_ent - 1 - int(rank_b)
    t_harm = n_ent / float(np.sum(1.0 / t))
    between = float(((yb - zb @ bb) ** 2).sum()) / dof_b if dof_b > 0 else float("nan")
    effects = max(0.0, between - sigma2_e / t_harm) if dof_b > 0 else float("nan")
    sigma2_u = effects if dof_b > 0 else 0.0
    theta = 1.0 - np.sqrt(sigma2_e / (t * sigma2_u + sigma2_e)) if sigma2_e > 0 else np.zeros(n_ent)
    # Quasi-demeaned system: sum over rows of (z - theta m)(z - theta m)' with z = (1, x, y).
    kk = k + 1
    g = np.zeros((kk + 1, kk + 1))
    for i in range(n_ent):
        m = np.r_[1.0, means[i]]
        w = np.zeros((kk + 1, kk + 1))
        w[1:, 1:] = within[i]
        g += w + t[i] * (1 - theta[i]) ** 2 * np.outer(m, m)
    beta, inv, rank = solve_normal(g[:kk, :kk], g[:kk, kk])
    names = ["const", *xs]
    # Robust meat: sum of e^2 x* x*' over rows, with each entity's theta and means.
    params = {b["entity"]: (float(th), np.asarray(b["mean"], dtype=float)) for b, th in zip(blocks, theta)}

    def meat_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        th, m = params[str(pdf[entity].iloc[0])]
        z = np.column_stack([np.ones(len(pdf)), pdf[cols].to_numpy(dtype=float)])
        zq = z - th * np.r_[1.0, m]
        e = zq[:, kk] - zq[:, :kk] @ beta
        xe = zq[:, :kk] * e[:, None]
        return pd.DataFrame({"m": [(xe.T @ xe).ravel().tolist()]})

    parts = rows.groupBy(entity).applyInPandas(meat_blocks, schema="m array<double>").collect()
    meat = np.sum([np.asarray(p["m"], dtype=float).reshape(kk, kk) for p in parts], axis=0)
    cov = inv @ meat @ inv
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    return {
        "names": names, "coef": beta, "std_err": se, "n": n, "entities": n_ent, "rank": rank,
        "sigma2_e": sigma2_e, "sigma2_u": effects,
    }


def coefficients(spark: SparkSession, fits: dict[str, dict]) -> DataFrame:
    rows = []
    for cls, fit in fits.items():
        for name, c, s in zip(fit["names"], fit["coef"], fit["std_err"]):
            rows.append((cls, name, float(c), float(s), float(c) / float(s) if s > 0 else None))
    return spark.createDataFrame(rows, "obj_class string, term string, coef double, std_err double, t double")


def variance_table(spark: SparkSession, fits: dict[str, dict]) -> DataFrame:
    rows = []
    for cls, fit in fits.items():
        effects = fit["sigma2_u"] if np.isfinite(fit["sigma2_u"]) else None
        total = (effects or 0.0) + fit["sigma2_e"]
        rows.append((cls, effects, fit["sigma2_e"], effects / total if effects is not None and total > 0 else None))
    return spark.createDataFrame(rows, "obj_class string, effects double, residual double, percent_due_to_effects double")


def predict_fixed(rows: DataFrame, fit: dict, out: str = "prediction") -> DataFrame:
    """Fixed part X beta (constant, between and within terms); region effects are not added."""
    expr = F.lit(0.0)
    for name, b in zip(fit["names"], fit["coef"]):
        expr = expr + (F.lit(float(b)) if name == "const" else F.col(name) * F.lit(float(b)))
    return rows.withColumn(out, expr)


class PanelModel:
    """Scaler, region means and one random-effects fit per class over a year range."""

    def __init__(self, consolidated: DataFrame, class_totals: DataFrame, fit_years=TRAIN):
        self.spark = consolidated.sparkSession
        self.fit_years = fit_years
        # The panel is regions x years and every fit below rereads it, so it is cached once.
        self.panel_long = FT.to_long(FT.base_panel(consolidated)).persist()
        self.scaler = FT.feature_scaler(self.panel_long, fit_years).persist()
        self.means = training_means(self.panel_long, self.scaler, fit_years).persist()
        self.rows = design(self.panel_long, self.scaler, self.means).persist()
        self.class_totals = class_totals

    def fit_rows(self, cls: str) -> DataFrame:
        """Design rows of the fit years beside the metered demand ``y`` of a class."""
        return with_target(self.rows.filter(F.col("year").between(*self.fit_years)), self.class_totals, cls)

    @cached_property
    def fits(self) -> dict[str, dict]:
        return {cls: fit_random_effects(self.fit_rows(cls), "y", regressor_names(cls)) for cls in CLASS_FEATURES}

    def predict(self, years) -> DataFrame:
        """Predictions per class, region and year for base-scenario features of ``years``."""
        lo, hi = years
        rows = self.rows.filter(F.col("year").between(lo, hi))
        return self._predict_rows(rows)

    def _predict_rows(self, rows: DataFrame, keys=("region", "year")) -> DataFrame:
        parts = []
        for cls, fit in self.fits.items():
            parts.append(predict_fixed(rows, fit).select(*keys, F.lit(cls).alias("obj_class"), "prediction"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def predict_scenarios(self, consolidated: DataFrame, years=HORIZON) -> DataFrame:
        """Predictions per scenario, class, region and year: features after the scenario rules,
        scaled with this model's scaler and centred on its region means."""
        lo, hi = years
        scen = FT.apply_scenarios(consolidated).filter(F.col("year").between(lo, hi))
        long = FT.to_long(scen, keys=("scenario", "region", "year")).na.fill(0.0, subset=["value"])
        z = FT.standardize(long, self.scaler).select("scenario", "region", "year", "feature", "z")
        wb = z.join(self.means, ["region", "feature"], "left").withColumn("within", F.col("z") - F.col("between"))
        aggs = []
        for f in FT.FEATURE_COLUMNS:
            aggs.append(F.first(F.when(F.col("feature") == f, F.col("between")), ignorenulls=True).alias(f"{f}_between"))
            aggs.append(F.first(F.when(F.col("feature") == f, F.col("within")), ignorenulls=True).alias(f"{f}_within"))
        rows = wb.groupBy("scenario", "region", "year").agg(*aggs)
        return self._predict_rows(rows, keys=("scenario", "region", "year"))


def yearly_sums(pred: DataFrame, keys=("obj_class", "year")) -> DataFrame:
    return pred.groupBy(*keys).agg(F.sum("prediction").alias("predicted"))


def panel_forecast_error(model: PanelModel, test_year: int = 2018) -> DataFrame:
    """Hold-out errors: per region actual - predicted and relative error; per class totals and RMSE."""
    pred = model.predict((test_year, test_year))
    actual = model.class_totals.select("region", "year", "obj_class", F.col("consumption").alias("actual"))
    rows = pred.join(actual, ["region", "year", "obj_class"], "inner").withColumn(
        "error", F.col("actual") - F.col("prediction")
    ).withColumn("rel_error", F.when(F.col("actual") != 0, F.col("error") / F.col("actual")))
    detail = rows.select("obj_class", "region", "actual", F.col("prediction").alias("predicted"), "error", "rel_error",
                         F.lit(None).cast("double").alias("rmse"))
    totals = rows.groupBy("obj_class").agg(
        F.sum("actual").alias("actual"), F.sum("prediction").alias("predicted"), F.sum("error").alias("error"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
    ).select("obj_class", F.lit(None).cast("string").alias("region"), "actual", "predicted", "error",
             F.when(F.col("actual") != 0, F.col("error") / F.col("actual")).alias("rel_error"), "rmse")
    return detail.unionByName(totals)


def delivered_totals(planning: DataFrame) -> DataFrame:
    """Total demand delivered per class and year, from the lines of the planning sheet."""
    return planning.filter(F.col("kind") == "delivered").groupBy("obj_class", "year").agg(F.sum("demand").alias("total"))


def planning_baseline(planning: DataFrame) -> DataFrame:
    """Demand per class and year from the planning sheet, as actual figures or as an edition of the forecast.

    Blank lines and lines of another kind are left out; ``edition`` is null for actual figures.
    """
    kind = F.lower(F.trim("kind"))
    type_ = F.when(kind == "delivered", F.lit("actual")).when(kind.startswith("forecast"), F.lit("forecast"))
    edition = F.when(type_ == "forecast", kind)
    return planning.select("obj_class", "year", "demand", type_.alias("type"), edition.alias("edition")).filter("type IS NOT NULL")


def prior_forecast(planning: DataFrame) -> DataFrame:
    """Forecast demand per class and year by the latest edition of the planning forecast that covers the year."""
    editions = planning_baseline(planning).filter("type = 'forecast' AND demand IS NOT NULL").groupBy("obj_class", "year", "edition").agg(F.sum("demand").alias("demand"))
    order = F.struct(F.regexp_extract("edition", r"(\d{4})", 1), "edition")
    return editions.groupBy("obj_class", "year").agg(F.max_by("demand", order).alias("prior_forecast"))


def coverage_ratio(class_totals: DataFrame, totals: DataFrame, fit_years=(2013, 2018),
                   horizon_end: int = 2026) -> DataFrame:
    """Metered share of total demand per class and year, its linear trend extended to ``horizon_end``.

    ``totals`` has obj_class, year and total. The trend starts from the ratio of the last fit year. A
    ratio is null where the metered or the total demand is missing, or the total is 0.
    """
    spark = class_totals.sparkSession
    lo, hi = fit_years
    metered = class_totals.groupBy("obj_class", "year").agg(F.sum("consumption").alias("metered"))
    grid = spark.range(lo, horizon_end + 1).select(
        F.explode(F.array(F.lit("HB"), F.lit("ZB"))).alias("obj_class"), F.col("id").cast("int").alias("year")
    )
    ratios = grid.join(metered, ["obj_class", "year"], "left").join(totals, ["obj_class", "year"], "left").select(
        "obj_class", "year", F.when(F.col("year") <= hi, F.try_divide("metered", "total")).alias("ratio")
    )
    fit = ratios.groupBy("obj_class").agg(
        F.regr_slope("ratio", "year").alias("slope"), F.max(F.when(F.col("year") == hi, F.col("ratio"))).alias("last")
    )
    trend = F.col("last") + (F.col("year") - hi) * F.col("slope")
    extended = F.col("year") > hi
    return ratios.join(fit, "obj_class").select(
        "obj_class", "year", F.when(extended, trend).otherwise(F.col("ratio")).alias("ratio"), extended.alias("extended")
    )


def scenario_forecast(model: PanelModel, consolidated: DataFrame, years=HORIZON) -> DataFrame:
    """Predicted metered demand summed per scenario, class and year."""
    return model.predict_scenarios(consolidated, years).groupBy("scenario", "obj_class", "year").agg(
        F.sum("prediction").alias("predicted")
    )


def gross_up(forecast: DataFrame, ratios: DataFrame, prior: DataFrame, scenarios: Sequence[int] = (0,)) -> DataFrame:
    """Total demand = predicted metered demand / coverage ratio, beside the prior official forecast."""
    kept = forecast.filter(F.col("scenario").isin(list(scenarios)))
    return (
        kept.join(ratios.select("obj_class", "year", "ratio"), ["obj_class", "year"], "left")
        .join(prior, ["obj_class", "year"], "left")
        .select("scenario", "obj_class", "year", F.col("predicted").alias("predicted_metered"), "ratio",
                F.when(F.col("ratio") != 0, F.col("predicted") / F.col("ratio")).alias("predicted_total"), "prior_forecast")
    )


def forecast_comparison(grossed: DataFrame, totals: DataFrame, prior: DataFrame) -> DataFrame:
    """Actual, prior forecast and each scenario's total by year and class, plus HB + ZB totals."""
    actual = totals.withColumnRenamed("total", "actual")
    scen = grossed.groupBy("obj_class", "year").agg(
        *[F.sum(F.when(F.col("scenario") == s, F.col("predicted_total"))).alias(f"scenario_{s}") for s in (0, 1, 2)]
    )
    keys = actual.select("obj_class", "year").unionByName(prior.select("obj_class", "year")).unionByName(
        scen.select("obj_class", "year")
    ).distinct()
    table = keys.join(actual, ["obj_class", "year"], "left").join(prior, ["obj_class", "year"], "left").join(
        scen, ["obj_class", "year"], "left"
    )
    measures = ["actual", "prior_forecast", "scenario_0", "scenario_1", "scenario_2"]
    both = table.groupBy("year").agg(*[F.sum(m).alias(m) for m in measures]).withColumn("obj_class", F.lit("HB+ZB"))
    return table.unionByName(both.select("obj_class", "year", *measures))

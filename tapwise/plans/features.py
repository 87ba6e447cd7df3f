"""Regional demand drivers: consolidated statistics, scenarios, standardisation and the panel.

The feature tables are regions x years (small and fixed in size), but every step stays a
DataFrame plan: long (region, year, feature) rows, aggregates per feature or per region, and
joins to those aggregates. Nothing is collected except the k x k systems of the model fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.sources.tables import FEATURE_COLUMNS

TRAIN_YEARS = (2011, 2017)
TEST_YEAR = 2018
PANEL_YEARS = (2011, 2026)

# Scenario rules: (scenarios, column, first year, last year, factor); factors of matching rules
# multiply. Working-from-home uplift in 2020 and restaurant growth, then the scenario growth.
SCENARIO_RULES = [
    ((0, 1, 2), "population", 2020, 2020, 1.02),
    ((0,), "places_to_eat", 2020, 2020, 1.3),
    ((1, 2), "places_to_eat", 2020, 2022, 1.3),
    ((1, 2), "population", None, None, 1.157),
    ((1, 2), "places_to_eat", None, None, 1.39),
]
# Years each scenario covers: the base runs 2011-2026, the alternatives from 2019.
SCENARIO_YEARS = {0: (2011, 2026), 1: (2019, 9999), 2: (2019, 9999)}


def consolidated_region_features(raw: DataFrame) -> DataFrame:
    """One row per (scenario, region, year): each measure summed over its raw rows, blanks as 0."""
    return raw.groupBy("scenario", "region", "year").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]
    )


def _rule_factor(column: str, rules=SCENARIO_RULES):
    factor = F.lit(1.0)
    for scenarios, col, lo, hi, f in rules:
        if col != column:
            continue
        cond = F.col("scenario").isin(list(scenarios))
        if lo is not None:
            cond = cond & F.col("year").between(lo, hi)
        factor = factor * F.when(cond, F.lit(f)).otherwise(F.lit(1.0))
    return factor


def apply_scenarios(features: DataFrame, rules=SCENARIO_RULES, years=None) -> DataFrame:
    """Scenario rows restricted to their years, with the rule factors applied."""
    years = years or SCENARIO_YEARS
    in_years = None
    for scenario, (lo, hi) in years.items():
        cond = (F.col("scenario") == scenario) & F.col("year").between(lo, hi)
        in_years = cond if in_years is None else in_years | cond
    scaled = features.filter(in_years)
    touched = sorted({r[1] for r in rules})
    return scaled.withColumns({c: F.col(c) * _rule_factor(c, rules) for c in touched})


def scenario_features(consolidated: DataFrame) -> DataFrame:
    """Population and restaurants per scenario, region and year after the scenario rules."""
    return apply_scenarios(consolidated).select("scenario", "region", "year", "population", "places_to_eat")


def base_panel(consolidated: DataFrame) -> DataFrame:
    """Scenario 0, years 2011-2026, with the 2020 working-from-home adjustments."""
    return apply_scenarios(consolidated.filter(F.col("scenario") == 0))


def to_long(panel: DataFrame, features=FEATURE_COLUMNS, keys=("region", "year")) -> DataFrame:
    """(keys..., feature, value) rows from a wide panel."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features]))
    return panel.select(*keys, stacked.alias("s")).select(*keys, "s.feature", "s.value")


def feature_scaler(long: DataFrame, train_years=TRAIN_YEARS) -> DataFrame:
    """Training mean and population standard deviation per feature."""
    lo, hi = train_years
    return (
        long.filter(F.col("year").between(lo, hi))
        .groupBy("feature")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    )


def standardize(long: DataFrame, scaler: DataFrame) -> DataFrame:
    """z = (value - mean) / std per feature, null when std is 0."""
    z = F.when(F.col("std") != 0, (F.col("value") - F.col("mean")) / F.col("std"))
    return long.join(scaler, "feature").withColumn("z", z)


def standardized_features(consolidated: DataFrame, train_years=TRAIN_YEARS) -> DataFrame:
    """Z-scores of the thirteen features with training-year means and population stds."""
    long = to_long(base_panel(consolidated))
    return standardize(long, feature_scaler(long, train_years)).select("region", "year", "feature", "z")


def within_between(z_long: DataFrame, means_from=TRAIN_YEARS, means: DataFrame | None = None) -> DataFrame:
    """between = the region's mean z over ``means_from`` years; within = z - between.

    ``means`` may carry precomputed (region, feature, between) rows, such as training means
    reused for a forecast horizon.
    """
    if means is None:
        lo, hi = means_from
        means = (
            z_long.filter(F.col("year").between(lo, hi))
            .groupBy("region", "feature")
            .agg(F.avg("z").alias("between"))
        )
    return z_long.join(means, ["region", "feature"], "left").withColumn("within", F.col("z") - F.col("between"))


def within_between_features(consolidated: DataFrame) -> DataFrame:
    out = within_between(standardized_features(consolidated))
    return out.select("region", "year", "feature", "between", "within")


def panel_target_join(consolidated: DataFrame, class_totals: DataFrame, years=(2011, 2018)) -> DataFrame:
    """Each (region, year) of the standardised panel for both classes with its metered target."""
    lo, hi = years
    rows = (
        standardized_features(consolidated)
        .filter(F.col("year").between(lo, hi))
        .select("region", "year")
        .distinct()
        .withColumn("obj_class", F.explode(F.array(F.lit("HB"), F.lit("ZB"))))
    )
    target = class_totals.select("region", "year", "obj_class", F.col("consumption").alias("target"))
    return rows.join(target, ["region", "year", "obj_class"], "left")


def per_capita_consumption(class_totals: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Household metered consumption per inhabitant per region and year."""
    pop = consolidated.filter(F.col("scenario") == 0).select("region", "year", "population")
    hb = class_totals.filter(F.col("obj_class") == "HB").select("region", "year", "consumption")
    return hb.join(pop, ["region", "year"], "left").withColumn(
        "per_capita", F.when(F.col("population") != 0, F.col("consumption") / F.col("population"))
    )


def hotel_capacity_by_region(hotels: DataFrame, hotel_regions: DataFrame) -> DataFrame:
    """Hotels, rooms and beds per region; regions without hotels give zeros, unmatched hotels a null region."""
    joined = hotels.join(hotel_regions, "district_code", "full")
    return joined.groupBy("region").agg(
        F.count("hotel_no").cast("long").alias("hotels"),
        F.coalesce(F.sum("rooms"), F.lit(0)).cast("long").alias("rooms"),
        F.coalesce(F.sum("beds"), F.lit(0)).cast("long").alias("beds"),
    )


def region_year_demand_drivers(postcodes: DataFrame, class_totals: DataFrame, activity: DataFrame,
                               capacity: DataFrame, consolidated: DataFrame, years=(2010, 2019)) -> DataFrame:
    """Every (region, year): household and business demand, reviews, hotel beds, population."""
    lo, hi = years
    grid = postcodes.select("region").distinct().withColumn("year", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    demand = class_totals.groupBy("region", "year").agg(
        F.sum(F.when(F.col("obj_class") == "HB", F.col("consumption"))).alias("hb"),
        F.sum(F.when(F.col("obj_class") == "ZB", F.col("consumption"))).alias("zb"),
    )
    reviews = activity.groupBy("region", F.year("review_date").alias("year")).agg(F.sum("reviews").alias("reviews"))
    beds = capacity.filter(F.col("region").isNotNull()).select("region", "beds")
    pop = consolidated.filter(F.col("scenario") == 0).select("region", "year", "population")
    return (
        grid.join(demand, ["region", "year"], "left")
        .join(reviews, ["region", "year"], "left")
        .join(beds, "region", "left")
        .join(pop, ["region", "year"], "left")
        .select(
            "region",
            "year",
            F.coalesce("hb", F.lit(0.0)).alias("hb"),
            F.coalesce("zb", F.lit(0.0)).alias("zb"),
            F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
            F.coalesce("beds", F.lit(0)).cast("long").alias("beds"),
            "population",
        )
    )

"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls. Each reads the tables it needs with their
declared schemas, runs one plan and returns the result DataFrame; jobs with side effects
(ledger, result tables, lookups) write under a fresh run folder of the shared work root.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tapwise.plans import daily as DL
from tapwise.plans import demand_models as DM
from tapwise.plans import features as FT
from tapwise.plans import forecast as FC
from tapwise.plans import lookups as LK
from tapwise.plans import monitoring as MO
from tapwise.plans import readings as RD
from tapwise.plans import rentals as RN
from tapwise.plans import telemetry as TM
from tapwise.operators import stats
from tapwise.operators.ordering import global_positions
from tapwise.session import checkpointed, new_run_dir
from tapwise.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- readings -----------------------------------------------------------------------------

def reading_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad readings with a reason; write quarantine and clean tables."""
    t = _t(spark, data_dir)
    checked = RD.validate_readings(t.readings, t.postcodes).persist()
    out = new_run_dir(spark, "reading_validation")
    checked.filter("reason is not null").write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.filter("reason is null").drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    checked.unpersist()
    return spark.read.parquet(f"{out}/quarantine").select("consumption_id", "reason")


def reading_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.reading_daily_rate(_t(spark, data_dir).readings)


def prorate_yearly_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RD.prorate_yearly_pieces(t.readings, t.postcodes)


def prorate_yearly_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.prorate_yearly_exact(_t(spark, data_dir).readings)


def prorate_monthly_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RD.prorate_monthly_pieces(t.readings, t.postcodes)


def region_year_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RD.region_year_consumption(t.readings, t.postcodes)


def region_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RD.region_daily_totals(t.readings, t.postcodes)


def object_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.object_first_attributes(_t(spark, data_dir).readings)


def yearly_object_consumption_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RD.yearly_object_consumption(t.readings, t.postcodes)


def yearly_object_consumption(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The batch job: report drops, append ids to the ledger in ``ledger_dir`` (else a new one), write the result by year."""
    from tapwise.plans.incremental import run_yearly_batch

    t = _t(spark, data_dir)
    return run_yearly_batch(t.readings, t.postcodes, new_run_dir(spark, "yearly_object_consumption"), ledger_dir=ledger_dir)


def long_object_years_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.long_object_years_audit(yearly_object_consumption_frame(spark, data_dir))


def undetermined_vs_known_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.undetermined_vs_known_usage(yearly_object_consumption_frame(spark, data_dir))


def top_objects_per_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.top_objects_per_region_year(yearly_object_consumption_frame(spark, data_dir))


def approx_active_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RD.approx_active_objects(t.readings, t.postcodes)


def consumption_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(yearly_object_consumption_frame(spark, data_dir), ["region"], "consumption")


def ordered_train_test_split(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    from pyspark.sql import functions as F

    yearly = yearly_object_consumption_frame(spark, data_dir).select("object_id", "year")
    ranked = global_positions(yearly, ["year", "object_id"])
    n = ranked.count()
    # floor(share * N) in exact decimal arithmetic: 0.7 * 22440 is 15708, not 15707.999...
    cut = int(Decimal(str(train_share)) * n)
    return ranked.select("object_id", "year", F.when(F.col("position") < cut, "train").otherwise("test").alias("role"))


def year_type_region_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RD.year_type_region_scaffold(t.readings, t.postcodes)


# --- profiles and reports -------------------------------------------------------------------

def readings_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.completeness(_t(spark, data_dir).readings)


def consumption_describe_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = RD.distinct_readings(_t(spark, data_dir).readings, ["consumption_id", "object_type", "consumption"])
    return stats.describe(readings, ["object_type"], "consumption")


def object_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    distinct = RD.distinct_readings(_t(spark, data_dir).readings, ["consumption_id", "object_type"])
    return distinct.groupBy("object_type").agg(F.count(F.lit(1)).alias("readings"))


def unmapped_postcodes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from tapwise.operators.relational import unmatched

    t = _t(spark, data_dir)
    per_code = RD.distinct_readings(t.readings, ["consumption_id", "postcode"]).groupBy("postcode").agg(F.count(F.lit(1)).alias("readings"))
    return unmatched(per_code, t.postcodes, "postcode").select("postcode", "readings")


def lookup_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lookup keys, persist the lookups as tables and return the duplicate report."""
    t = _t(spark, data_dir)
    lookups = {
        "postcodes": (t.postcodes, "postcode"),
        "neighbourhood_regions": (t.neighbourhood_regions, "neighbourhood"),
        "hotel_regions": (t.hotel_regions, "district_code"),
    }
    LK.persist_lookups(lookups, new_run_dir(spark, "lookups"))
    return LK.lookup_key_check(lookups)


def postcode_range_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.expand_code_ranges(LK.postcode_ranges(_t(spark, data_dir).postcodes))


# --- daily spread and segments --------------------------------------------------------------

def daily_type_postcode_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job: spread readings over days, write date-range shards, read back as one."""
    daily = DL.daily_type_postcode_consumption(_t(spark, data_dir).readings)
    return DL.write_daily_table(daily, f"{new_run_dir(spark, 'daily_consumption')}/daily")


def segment_cluster_yearly_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return DL.segment_cluster_yearly(t.readings, t.postcodes)


def segment_cluster_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster totals per borough and year, written as the table the panel model reads."""
    path = f"{new_run_dir(spark, 'segment_clusters')}/clusters"
    segment_cluster_yearly_frame(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def class_totals_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return DL.class_totals_by_region_year(segment_cluster_yearly_frame(spark, data_dir))


def class_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return DL.class_year_pivot(segment_cluster_yearly_frame(spark, data_dir))


# --- rentals and hotels ---------------------------------------------------------------------

def daily_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RN.run_daily_review_activity(
        t.reviews, t.listings, t.neighbourhood_regions, new_run_dir(spark, "daily_review_activity")
    )


def unmatched_listings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RN.unmatched_listings_report(t.reviews, t.listings)


def unmapped_neighbourhoods_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return RN.unmapped_neighbourhoods_report(t.listings, t.neighbourhood_regions)


def hotel_capacity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return FT.hotel_capacity_by_region(t.hotels, t.hotel_regions)


# --- regional features ----------------------------------------------------------------------

def consolidated_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.consolidated_region_features(_t(spark, data_dir).region_features)


def consolidated_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate raw statistics and write the feature table."""
    path = f"{new_run_dir(spark, 'region_features')}/consolidated"
    consolidated_frame(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.scenario_features(consolidated_frame(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.standardized_features(consolidated_frame(spark, data_dir))


def within_between_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.within_between_features(consolidated_frame(spark, data_dir))


def panel_target_join(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = DL.class_totals_by_region_year(segment_cluster_yearly_frame(spark, data_dir))
    return FT.panel_target_join(consolidated_frame(spark, data_dir), totals)


def per_capita_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = DL.class_totals_by_region_year(segment_cluster_yearly_frame(spark, data_dir))
    return FT.per_capita_consumption(totals, consolidated_frame(spark, data_dir))


def expanding_time_folds(spark: SparkSession, data_dir: str, n_splits: int = 5) -> DataFrame:
    from tapwise.plans.models import expanding_folds

    rows = (
        consolidated_frame(spark, data_dir)
        .filter("scenario = 0 and year between 2011 and 2018")
        .select("region", "year")
        .distinct()
    )
    return expanding_folds(rows, ["year", "region"], n_splits).select("fold", "region", "year", "role")


def region_year_demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    totals = DL.class_totals_by_region_year(DL.segment_cluster_yearly(t.readings, t.postcodes), exclude=[])
    activity = RN.daily_review_activity(t.reviews, t.listings, t.neighbourhood_regions)
    capacity = FT.hotel_capacity_by_region(t.hotels, t.hotel_regions)
    return FT.region_year_demand_drivers(t.postcodes, totals, activity, capacity, consolidated_frame(spark, data_dir))


# --- telemetry ------------------------------------------------------------------------------

def telemetry_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.telemetry_daily_demand(_t(spark, data_dir).telemetry)


def seasonal_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.seasonal_fences(telemetry_daily_demand(spark, data_dir))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.trim_outliers(telemetry_daily_demand(spark, data_dir))


def monthly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.monthly_zone_demand(trim_outliers(spark, data_dir))


def monthly_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.monthly_demand_features(monthly_zone_demand(spark, data_dir), _t(spark, data_dir).weather)


def weather_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.weather_parse(_t(spark, data_dir).weather)


def zone_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_seasonal_profile(trim_outliers(spark, data_dir))


def zone_weekday_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_weekday_week_profile(trim_outliers(spark, data_dir))


def zone_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_rolling_stats(monthly_zone_demand(spark, data_dir))


def daily_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.daily_gap_interpolation(_t(spark, data_dir).telemetry)


def approx_minute_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.approx_minute_demand_quantiles(_t(spark, data_dir).telemetry)


def zone_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_linear_trend(monthly_zone_demand(spark, data_dir))


def zone_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_acf(monthly_zone_demand(spark, data_dir))


def zone_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_pacf(zone_acf(spark, data_dir))


def zone_classical_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_classical_decompose(monthly_zone_demand(spark, data_dir))


def zone_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_difference(monthly_zone_demand(spark, data_dir))


def zone_trend_extrapolate(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.zone_trend_extrapolate(monthly_zone_demand(spark, data_dir))


def seasonal_naive_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.seasonal_naive_forecast_error(monthly_zone_demand(spark, data_dir))


def daily_demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.daily_demand_histogram(telemetry_daily_demand(spark, data_dir))


def demand_density_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.demand_density_estimate(telemetry_daily_demand(spark, data_dir))


def zone_week_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.zone_week_day_profiles(telemetry_daily_demand(spark, data_dir))


def zone_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.zone_forecast_backtest(monthly_zone_demand(spark, data_dir))


def weather_demand_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.weather_demand_response(DM.weather_days(trim_outliers(spark, data_dir), _t(spark, data_dir).weather))


def weather_corrected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = _t(spark, data_dir).weather
    days = checkpointed(DM.weather_days(trim_outliers(spark, data_dir), weather))
    return DM.weather_corrected_demand(days, DM.weather_demand_response(days), weather)


# --- monitoring -----------------------------------------------------------------------------

def missing_consumption_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.missing_consumption_estimates(_t(spark, data_dir).readings)


def object_leak_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.object_leak_suspects(_t(spark, data_dir).readings)


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return MO.register_reconciliation(t.object_register, t.readings)


def supply_billing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.supply_billing_balance(monthly_zone_demand(spark, data_dir), _t(spark, data_dir).readings)


def zone_night_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.zone_night_flow(_t(spark, data_dir).telemetry)


# --- seasonal forecasts -------------------------------------------------------------------

def zone_stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.zone_stl_decompose(checkpointed(monthly_zone_demand(spark, data_dir)))


def zone_sarimax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.zone_sarimax_fit(monthly_zone_demand(spark, data_dir))


def zone_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.zone_order_selection(monthly_zone_demand(spark, data_dir))


def zone_unit_root_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.zone_unit_root_test(monthly_zone_demand(spark, data_dir))


def zone_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.zone_forecast_intervals(monthly_zone_demand(spark, data_dir))


def zone_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.zone_residual_diagnostics(monthly_zone_demand(spark, data_dir))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry to cleaned months, then a forecast of the 20 months after 2018 with bounds."""
    return FC.seasonal_forecast(checkpointed(monthly_zone_demand(spark, data_dir)))


RUN_DATE = dt.date(2020, 9, 1)


# --- incremental ingest and streams -------------------------------------------------------

def landing_files(data_dir: str, name: str) -> str:
    """Files of one table arriving in a landing folder: ``<name>*.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def incremental_yearly_consumption(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Yearly totals of the readings that no earlier run over ``state_dir`` has seen."""
    from tapwise.plans.incremental import run_incremental

    t = _t(spark, data_dir)
    return run_incremental(t.readings, t.ledger, t.postcodes, state_dir or new_run_dir(spark, "incremental_yearly"), run_date)


def ledger_new_entries(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Append this run's unseen ids to a copy of the ledger table; return the appended rows."""
    from tapwise.plans.incremental import ledger_entries

    t = _t(spark, data_dir)
    out = new_run_dir(spark, "ledger")
    t.ledger.write.mode("overwrite").parquet(f"{out}/ledger")
    entries = ledger_entries(t.readings, t.ledger, run_date)
    entries.write.mode("overwrite").parquet(f"{out}/entries")
    appended = spark.read.parquet(f"{out}/entries")
    appended.write.mode("append").parquet(f"{out}/ledger")
    return appended.select("processed_id", "date_processed")


def ledger_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a copy of the ledger table to empty, keeping its schema."""
    from tapwise.plans.incremental import reset_ledger

    out = new_run_dir(spark, "ledger_reset")
    _t(spark, data_dir).ledger.write.mode("overwrite").parquet(f"{out}/ledger")
    return reset_ledger(spark, f"{out}/ledger")


def stream_yearly_consumption(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """With a ``state_dir`` of an earlier call, only files that arrived since are read."""
    from tapwise.streaming.jobs import stream_yearly_consumption as run

    t = _t(spark, data_dir)
    return run(spark, landing_files(data_dir, "readings"), t.postcodes, state_dir or new_run_dir(spark, "stream_yearly"), RUN_DATE)


def stream_review_activity(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """With a ``state_dir`` of an earlier call, only files that arrived since are read."""
    from tapwise.streaming.jobs import stream_review_activity as run

    t = _t(spark, data_dir)
    return run(spark, landing_files(data_dir, "reviews"), t.listings, t.neighbourhood_regions, state_dir or new_run_dir(spark, "stream_reviews"))


def stream_telemetry_daily(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """With a ``state_dir`` of an earlier call, only files that arrived since are read."""
    from tapwise.streaming.jobs import stream_telemetry_daily as run

    return run(spark, landing_files(data_dir, "telemetry"), state_dir or new_run_dir(spark, "stream_telemetry"))


def stream_supply_outages(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """With a ``state_dir`` of an earlier call, only files that arrived since are read."""
    from tapwise.streaming.jobs import stream_supply_outages as run

    return run(spark, landing_files(data_dir, "telemetry"), state_dir or new_run_dir(spark, "stream_outages"))


# --- geography ------------------------------------------------------------------------------

def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import geo

    return geo.service_areas(_t(spark, data_dir).areas)


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import geo

    return geo.area_centroids(_t(spark, data_dir).areas)


def area_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import geo

    return geo.area_web_mercator(_t(spark, data_dir).areas)


# --- regression and panel models ------------------------------------------------------------

def class_totals_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return DL.class_totals_by_region_year(segment_cluster_yearly_frame(spark, data_dir))


def ols_demand_year_class(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import models

    return models.ols_demand_year_class(class_totals_frame(spark, data_dir))


def regression_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import models

    return models.regression_fit_metrics(class_totals_frame(spark, data_dir))


def _panel_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Consolidated features and class totals, cached: both are regions x years in size."""
    return consolidated_frame(spark, data_dir).persist(), class_totals_frame(spark, data_dir).persist()


def _panel_model(spark: SparkSession, data_dir: str, fit_years, inputs=None):
    from tapwise.plans import panel

    consolidated, totals = inputs or _panel_inputs(spark, data_dir)
    return panel.PanelModel(consolidated, totals, fit_years)


def random_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the household and business random-effects fits on 2011-2017."""
    from tapwise.plans import panel

    model = _panel_model(spark, data_dir, panel.TRAIN)
    return panel.coefficients(spark, model.fits)


def variance_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import panel

    model = _panel_model(spark, data_dir, panel.TRAIN)
    return panel.variance_table(spark, model.fits)


def mixed_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per region with its own level and its own response to changing features, 2011-2017."""
    from tapwise.plans import mixed, panel

    model = _panel_model(spark, data_dir, panel.TRAIN)
    return mixed.panel_mixed_model(model)


def panel_predict_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-part predictions of the training fit summed per class and year, 2011-2018."""
    from tapwise.plans import panel

    model = _panel_model(spark, data_dir, panel.TRAIN)
    return panel.yearly_sums(model.predict(panel.REFIT))


def panel_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import panel

    return panel.panel_forecast_error(_panel_model(spark, data_dir, panel.TRAIN))


def coverage_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import panel

    return panel.coverage_ratio(class_totals_frame(spark, data_dir), panel.delivered_totals(_t(spark, data_dir).planning))


def _grossed_scenarios(spark: SparkSession, data_dir: str, scenarios, inputs=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scenario forecasts as total demand, and the delivered totals and prior forecast of the planning sheet."""
    from tapwise.plans import panel

    planning = _t(spark, data_dir).planning
    totals, prior = panel.delivered_totals(planning), panel.prior_forecast(planning)
    inputs = inputs or _panel_inputs(spark, data_dir)
    model = _panel_model(spark, data_dir, panel.REFIT, inputs)
    forecast = panel.scenario_forecast(model, inputs[0])
    return panel.gross_up(forecast, panel.coverage_ratio(model.class_totals, totals), prior, scenarios), totals, prior


def planning_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import demand_models

    return demand_models.planning_demand_regression(_t(spark, data_dir).planning)


def planning_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import panel

    return panel.planning_baseline(_t(spark, data_dir).planning)


def scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import panel

    inputs = _panel_inputs(spark, data_dir)
    model = _panel_model(spark, data_dir, panel.REFIT, inputs)
    return panel.scenario_forecast(model, inputs[0])


def gross_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grossed_scenarios(spark, data_dir, (0,))[0]


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapwise.plans import panel

    return panel.forecast_comparison(*_grossed_scenarios(spark, data_dir, (0, 1, 2)))


def panel_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole regional job: fit on 2011-2017 and test on 2018 (errors written), refit on
    2011-2018, forecast 2019-2026 under the three scenarios and gross up by coverage."""
    from tapwise.plans import panel

    out = new_run_dir(spark, "panel_scenarios")
    inputs = _panel_inputs(spark, data_dir)
    test_model = _panel_model(spark, data_dir, panel.TRAIN, inputs)
    panel.panel_forecast_error(test_model).write.mode("overwrite").parquet(f"{out}/test_error")
    model = _panel_model(spark, data_dir, panel.REFIT, inputs)
    panel.coefficients(spark, model.fits).write.mode("overwrite").parquet(f"{out}/coefficients")
    grossed, _, _ = _grossed_scenarios(spark, data_dir, (0, 1, 2), inputs)
    grossed.write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


# --- added rollups --------------------------------------------------------------------------

def service_region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and area-weighted centre of each service region over its land districts."""
    from tapwise.plans import geo

    return geo.region_centroids(_t(spark, data_dir).areas)


def region_month_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption, days and readings per region and month from the monthly pieces."""
    from pyspark.sql import functions as F

    from tapwise.operators import intervals

    t = _t(spark, data_dir)
    pieces = intervals.monthly_pieces(RD.mapped_readings(t.readings, t.postcodes, 2010), min_year=2010)
    return pieces.groupBy("region", "month").agg(
        F.sum("quantity").alias("consumption"),
        F.sum("days").cast("long").alias("days"),
        F.count(F.lit(1)).cast("long").alias("readings"),
    )


def forest_grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    from tapwise.plans import models

    return models.forest_grid_search(yearly_object_consumption_frame(spark, data_dir), grid)

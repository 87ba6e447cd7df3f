"""Physical-plan properties: pushed filters, pruned columns, no Python in relational jobs."""

from tapwise import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_plan_prunes_and_stays_on_the_jvm(spark, sf001):
    plan = _plan(jobs.region_year_consumption(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.split("\n") if "readings.parquet" in line][0]
    assert "city" not in scan and "estimated" not in scan
    assert "GreaterThanOrEqual(end_date,2010-01-01)" in scan and "IsNotNull(start_date)" in scan


def test_daily_and_segment_plans_have_no_python(spark, sf001):
    for name in ["daily_type_postcode_consumption", "segment_cluster_yearly", "region_daily_totals", "daily_review_activity",
                 "telemetry_daily_demand", "monthly_demand_features"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan, name


def test_lookups_are_broadcast(spark, sf001):
    plan = _plan(jobs.region_year_consumption(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_sweep_reads_readings_once_and_expands_after_the_running_sum(spark, sf001):
    from tapwise.plans import daily
    from tapwise.sources.tables import Tables

    plan = _plan(daily.daily_type_postcode_consumption(Tables(spark, sf001).readings))
    lines = plan.split("\n")
    assert sum("FileScan parquet" in line for line in lines) == 1 and "Union" not in plan
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    days = next(i for i, line in enumerate(lines) if "Generate explode(sequence(day" in line)
    assert days < window  # the day expansion sits above (after) the running sum

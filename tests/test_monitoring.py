"""Audits of meters and network on rows made for the test."""

import datetime as dt

import pytest

from tapwise import jobs
from tapwise.plans import monitoring as MO

READINGS = "consumption_id string, object_id string, start_date date, end_date date, consumption double"
D = dt.date


def test_gap_between_readings(spark):
    rows = [("a", "o", D(2015, 3, 1), D(2015, 3, 11), 20.0), ("b", "o", D(2015, 3, 14), D(2015, 3, 20), None),
            ("c", "p", D(2015, 3, 1), D(2015, 3, 11), 1.0), ("d", "p", D(2015, 3, 11), D(2015, 3, 20), 1.0), ("a", "o", D(2015, 3, 1), D(2015, 3, 11), 20.0)]
    got = MO.missing_consumption_estimates(spark.createDataFrame(rows, READINGS)).collect()
    assert [tuple(r) for r in got] == [("o", D(2015, 3, 11), D(2015, 3, 13), 3, 6.0)]


def test_tasks_follow_the_number_of_readings(spark, monkeypatch):
    monkeypatch.setattr(MO, "READINGS_A_TASK", 2)
    rows = [(f"{i}{c}", "o", D(2015, 3, i), D(2015, 3, i + 1), 1.0) for i in range(1, 30, 2) for c in "ab"]
    readings = spark.createDataFrame(rows, READINGS)
    assert MO.dated_readings(readings).rdd.getNumPartitions() == 15
    gaps = MO.missing_consumption_estimates(readings)
    assert gaps.rdd.getNumPartitions() == 15 and gaps.count() == 14


def test_balance_spreads_readings_over_months(spark):
    monthly = spark.createDataFrame([(z, D(y, 1, 31), 100.0) for z in (1, 2) for y in (2010, 2011)], "zone_id long, month_end date, demand double")
    readings = spark.createDataFrame([("a", "o", D(2010, 1, 22), D(2010, 2, 11), 20.0), ("b", "o", D(2009, 12, 31), D(2010, 1, 2), 2.0)], READINGS)
    rows = {r.month_end: r for r in MO.supply_billing_balance(monthly, readings).collect()}
    assert len(rows) == 128 and (rows[D(2010, 1, 31)].metered, rows[D(2010, 2, 28)].metered, rows[D(2010, 1, 31)].supplied) == (11.0, 10.0, 200.0)
    assert rows[D(2010, 11, 30)].share_12m is None
    assert rows[D(2010, 12, 31)].share_12m == pytest.approx((200 - 21) / 200) and rows[D(2011, 1, 31)].share_12m == pytest.approx((200 - 10) / 200)
    assert rows[D(2013, 1, 31)].share_12m is None


def test_late_samples_correct_outages(spark, tmp_path):
    def arrive(name: str, samples: list[tuple[int, float | None]]) -> set:
        start = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
        rows = [(1, start + dt.timedelta(minutes=m), v, "OK") for m, v in samples]
        spark.createDataFrame(rows, "zone_id long, ts timestamp, demand_m3 double, data_status string").write.parquet(f"{tmp_path}/in/telemetry{name}.parquet")
        return {r.minutes for r in jobs.stream_supply_outages(spark, f"{tmp_path}/in", f"{tmp_path}/state").collect()}

    assert arrive("1", [(0, 1.0), (360, 1.0), (1400, 1.0), (1000, None)]) == {1040}
    assert arrive("2", [(800, 1.0)]) == {440, 600}
    assert arrive("3", [(1100, 2.0), (600, 1.0), (800, 1.0)]) == set()


def test_ledger_grows_over_runs(spark, sf001, tmp_path):
    ledger = f"{tmp_path}/ledger"
    for run in (1, 2):
        jobs.yearly_object_consumption(spark, f"{sf001}/../sf0.001", ledger)
        stored = spark.read.parquet(ledger)
        assert stored.count() == run * stored.select("processed_id").distinct().count()

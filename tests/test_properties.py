"""Properties on random readings generated in the test: conservation, equivalences, partitioning."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapwise.plans import daily as DL
from tapwise.plans import readings as R
from tapwise.sources.tables import POSTCODES, READINGS

BASE = dt.date(2008, 6, 1)

interval = st.tuples(st.integers(0, 4000), st.integers(-40, 900), st.floats(-50, 500, allow_nan=False, allow_infinity=False))


def _frame(spark, specs):
    rows = []
    for i, (offset, length, qty) in enumerate(specs):
        s = BASE + dt.timedelta(days=offset)
        rows.append((f"id{i}", f"o{i % 3}", s, s + dt.timedelta(days=length), "N", float(qty), 1000, "T", "HHB"))
    return spark.createDataFrame(rows, READINGS)


@settings(max_examples=8, deadline=None)
@given(st.lists(interval, min_size=1, max_size=12))
def test_exact_shares_sum_to_each_reading(spark, specs):
    df = _frame(spark, specs)
    sums = {r["consumption_id"]: r["q"] for r in
            R.prorate_yearly_exact(df, min_year=1900).groupBy("consumption_id").agg(F.sum("quantity").alias("q")).collect()}
    for i, (_, length, qty) in enumerate(specs):
        if length >= 0:
            assert sums[f"id{i}"] == pytest.approx(qty, abs=1e-6)
        else:
            assert f"id{i}" not in sums


@settings(max_examples=6, deadline=None)
@given(st.lists(interval, min_size=1, max_size=10))
def test_sweep_line_equals_day_by_day_spread(spark, specs):
    df = _frame(spark, specs)
    got = {r["day"]: r["avg_day"] for r in DL.daily_type_postcode_consumption(df).collect()}
    expected = {}
    for offset, length, qty in specs:
        if qty == 0:
            continue
        s = BASE + dt.timedelta(days=offset)
        e = s + dt.timedelta(days=length)
        rate = qty / length if length != 0 else 0.0
        lo, hi = min(s, e), max(s, e)
        for k in range((hi - lo).days + 1):
            day = lo + dt.timedelta(days=k)
            expected[day] = expected.get(day, 0.0) + rate
    assert got.keys() == expected.keys()
    for day, v in expected.items():
        assert got[day] == pytest.approx(v, abs=1e-6)


def test_results_do_not_depend_on_partitioning(spark):
    specs = [(i * 37 % 3000, (i * 53) % 700 - 20, float(i % 11 - 3)) for i in range(300)]
    df = _frame(spark, specs)
    postcodes = spark.createDataFrame([(1000, "North", "North", "Mega")], POSTCODES)

    def snapshot(frame):
        out = R.yearly_object_consumption(frame, postcodes).collect()
        return sorted((r["object_id"], r["year"], r["days"], round(r["consumption"], 6), r["city"]) for r in out)

    assert snapshot(df.repartition(1)) == snapshot(df.repartition(13)) == snapshot(df.unionByName(df).repartition(5))

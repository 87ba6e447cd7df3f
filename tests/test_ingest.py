"""Incremental runs, ledger laws and the streaming jobs, on small reading files built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tapwise.plans import incremental as INC
from tapwise.plans import readings as R
from tapwise.sources.tables import LEDGER, POSTCODES, READINGS, REVIEWS, LISTINGS, NEIGHBOURHOOD_REGIONS, TELEMETRY
from tapwise.streaming import jobs as SJ

D = dt.date.fromisoformat
RUN = D("2020-09-01")


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def _rows(prefix, n, start="2015-01-01"):
    out = []
    for i in range(n):
        s = D(start) + dt.timedelta(days=37 * i)
        out.append((f"{prefix}{i:04d}", f"obj{i % 5}", s, s + dt.timedelta(days=200 + i), "N", float(10 + i), 1000 + i % 2,
                    "Town", "HHB"))
    return out


@pytest.fixture(scope="module")
def postcodes(spark):
    return spark.createDataFrame([(1000, "North", "North", "Mega"), (1001, "South", "South", "Small")], POSTCODES)


def _as_dict(df):
    return {(r["object_id"], r["year"]): (r["days"], round(r["consumption"], 9)) for r in df.collect()}


def test_incremental_delta_merges_to_full(spark, postcodes):
    old, new = _rows("a", 30), _rows("b", 20, "2016-06-01")
    ledger = spark.createDataFrame([(r[0], D("2020-01-01")) for r in old], LEDGER)
    readings = _readings(spark, old + new + new[:3])  # copies of three new readings
    store = tempfile.mkdtemp(prefix="inc-")
    delta = INC.run_incremental(readings, ledger, postcodes, store, RUN)
    existing = R.yearly_object_consumption(_readings(spark, old), postcodes)
    merged = INC.merge_yearly(existing, delta)
    full = R.yearly_object_consumption(readings, postcodes)
    assert _as_dict(merged) == _as_dict(full)
    assert _as_dict(delta) == _as_dict(R.yearly_object_consumption(_readings(spark, new), postcodes))
    # a second run over the updated ledger finds nothing new
    updated = ledger.unionByName(INC.YearlyStore(spark, store).ledger())
    again = INC.run_incremental(readings, updated, postcodes, tempfile.mkdtemp(prefix="inc-"), RUN)
    assert again.count() == 0


def test_store_replay_and_restart(spark, postcodes):
    store_dir = tempfile.mkdtemp(prefix="store-")
    store = INC.YearlyStore(spark, store_dir)
    first, second = _readings(spark, _rows("c", 10)), _readings(spark, _rows("d", 10, "2017-01-01"))
    assert store.process(first, postcodes, 0, RUN)
    assert not store.process(first, postcodes, 0, RUN)  # replay of a committed batch
    # a stopped run: data written but never committed is invisible and redone
    store.process(second, postcodes, 1, RUN)
    os.remove(os.path.join(store_dir, "_commits", "1"))
    assert store.committed() == [0]
    assert store.process(second, postcodes, 1, RUN)
    full = R.yearly_object_consumption(first.unionByName(second), postcodes)
    assert _as_dict(store.result()) == _as_dict(full)


def test_ledger_entries_and_reset(spark):
    readings = _readings(spark, _rows("e", 6) + _rows("e", 2))
    ledger = spark.createDataFrame([("e0000", D("2019-01-01")), ("e0001", D("2019-02-01")), ("zz", D("2019-01-01"))], LEDGER)
    got = sorted(r["processed_id"] for r in INC.ledger_entries(readings, ledger, RUN).collect())
    assert got == ["e0002", "e0003", "e0004", "e0005"]
    path = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    ledger.write.parquet(path)
    empty = INC.reset_ledger(spark, path)
    assert empty.count() == 0 and empty.schema == LEDGER
    assert INC.new_readings(readings, empty).select("consumption_id").distinct().count() == 6


def test_stream_yearly_equals_batch_across_files_and_restart(spark, postcodes):
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = _rows("f", 40)
    late = _rows("g", 5, "2011-01-01")  # old intervals arriving last
    chunks = [rows[:15], rows[15:30] + rows[:2], rows[30:], late]
    out = tempfile.mkdtemp(prefix="stream-")
    for i, chunk in enumerate(chunks[:2]):
        _readings(spark, chunk).coalesce(1).write.parquet(f"{landing}/part{i}")
    pattern = f"{landing}/part*/*.parquet"
    SJ.stream_yearly_consumption(spark, pattern, postcodes, out, RUN, max_files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        _readings(spark, chunk).coalesce(1).write.parquet(f"{landing}/part{i}")
    result = SJ.stream_yearly_consumption(spark, pattern, postcodes, out, RUN, max_files_per_trigger=1)
    full = R.yearly_object_consumption(_readings(spark, rows + late), postcodes)
    assert _as_dict(result) == _as_dict(full)
    # restarting with nothing new changes nothing
    again = SJ.stream_yearly_consumption(spark, pattern, postcodes, out, RUN)
    assert _as_dict(again) == _as_dict(full)


def test_stream_reviews_and_telemetry_equal_batch(spark):
    from tapwise.plans import rentals, telemetry

    listings = spark.createDataFrame(
        [(1, 1, "a", "Kade Noord", 52.0, 4.0, "Private room", 80.0), (2, 1, "b", "KADE NOORD", 52.0, 4.0, "Private room", 80.0),
         (3, 2, "c", "Oostpunt", None, 4.0, "Private room", 80.0)], LISTINGS)
    hoods = spark.createDataFrame([("Kade Noord", "Harbourside"), ("Oostpunt", "Lakeside")], NEIGHBOURHOOD_REGIONS)
    landing = tempfile.mkdtemp(prefix="reviews-")
    batches = [[(1, 1, D("2015-01-01"), 9), (2, 1, D("2015-01-01"), 9), (3, 2, D("2015-01-01"), 9)],
               [(1, 1, D("2015-01-01"), 9), (4, 1, D("2009-05-01"), 9), (5, 7, D("2016-01-01"), 9), (6, 1, D("2014-02-01"), 9)]]
    out = tempfile.mkdtemp(prefix="stream-rev-")
    for i, b in enumerate(batches):
        spark.createDataFrame(b, REVIEWS).coalesce(1).write.parquet(f"{landing}/b{i}")
        got = SJ.stream_review_activity(spark, f"{landing}/b*/*.parquet", listings, hoods, out)
    all_reviews = spark.createDataFrame([r for b in batches for r in b], REVIEWS)
    batch = rentals.daily_review_activity(all_reviews, listings, hoods)
    key = lambda df: sorted((r["review_date"], r["region"], r["reviews"]) for r in df.collect())
    assert key(got) == key(batch) == [(D("2014-02-01"), "Harbourside", 1), (D("2015-01-01"), "Harbourside", 3)]

    tel_rows = [(1, dt.datetime(2015, 3, 1, 10, m), float(m), "OK") for m in range(5)] + [(1, dt.datetime(2015, 3, 3, 1), None, None)]
    landing_t = tempfile.mkdtemp(prefix="tel-")
    out_t = tempfile.mkdtemp(prefix="stream-tel-")
    spark.createDataFrame(tel_rows[:3], TELEMETRY).coalesce(1).write.parquet(f"{landing_t}/t0")
    SJ.stream_telemetry_daily(spark, f"{landing_t}/t*/*.parquet", out_t)
    spark.createDataFrame(tel_rows[3:] + tel_rows[:1], TELEMETRY).coalesce(1).write.parquet(f"{landing_t}/t1")
    streamed = SJ.stream_telemetry_daily(spark, f"{landing_t}/t*/*.parquet", out_t)
    all_tel = spark.createDataFrame(tel_rows + tel_rows[:1], TELEMETRY)
    dense = telemetry.telemetry_daily_demand(all_tel)
    kept = dense.join(streamed.select("zone_id", "day"), ["zone_id", "day"])
    assert sorted((r["day"], round(r["demand"], 9)) for r in streamed.collect()) == sorted(
        (r["day"], round(r["demand"], 9)) for r in kept.collect())
    assert streamed.count() == 2


def test_upsert_table_compaction_keeps_latest(spark):
    from tapwise.streaming.sinks import UpsertTable

    table = UpsertTable(spark, tempfile.mkdtemp(prefix="upsert-"), ["k"])
    schema = "k string, v long"
    table.write_epoch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write_epoch(spark.createDataFrame([("a", 2)], schema), 1)
    table.write_epoch(spark.createDataFrame([("a", 9)], schema), 1)  # replay of a committed epoch: ignored
    assert table.compact(["k", "v"]) == 1
    table.write_epoch(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    got = sorted(map(tuple, table.read(["k", "v"]).collect()))
    assert got == [("a", 2), ("b", 5), ("c", 1)]


def test_runs_over_one_store_add_up_to_a_full_run(spark, postcodes, tmp_path):
    batches = [_rows("e", 20), _rows("f", 15, "2016-06-01"), _rows("g", 10, "2017-03-01"), _rows("h", 5, "2018-03-01")]
    ledger = spark.createDataFrame([(r[0], D("2020-01-01")) for r in batches[0]], LEDGER)
    arrived = []
    for i, batch in enumerate(batches):
        arrived += batch
        readings = _readings(spark, arrived)
        delta = INC.run_incremental(readings, ledger, postcodes, str(tmp_path), RUN)
        expected = _readings(spark, batch if i else [])
        assert _as_dict(delta) == _as_dict(R.yearly_object_consumption(expected, postcodes))
        assert INC.run_incremental(readings, ledger, postcodes, str(tmp_path), RUN).count() == 0
    assert _as_dict(INC.YearlyStore(spark, str(tmp_path)).result()) == _as_dict(R.yearly_object_consumption(readings, postcodes))


def test_cleaning_report_counts_a_reading_without_dates_once(spark, postcodes):
    row = _rows("d", 1)[0]
    undated = [("d1", row[1], None, None, *row[4:]), ("d2", row[1], None, *row[3:]), ("d3", *row[1:3], None, *row[4:])]
    report = R.cleaning_report(_readings(spark, [row, *undated, undated[0]]), postcodes)
    assert report == {"null_dates": 3, "unmapped_postcodes": 0}


def test_clean_readings_can_be_allocated_per_object(spark, postcodes):
    rows = _rows("v", 12)
    checked = R.validate_readings(_readings(spark, rows + [("v9999", "obj1", None, *rows[0][3:])]), postcodes)
    clean = checked.filter("reason IS NULL").drop("reason").withColumns({"estimated": F.lit("N"), "city": F.lit("Town")})
    assert _as_dict(R.yearly_object_consumption(clean, postcodes)) == _as_dict(
        R.yearly_object_consumption(_readings(spark, rows), postcodes)
    )

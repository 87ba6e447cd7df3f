"""Hand-derived proration cases, built as small readings inside the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapwise.plans import readings as R
from tapwise.sources.tables import POSTCODES, READINGS

D = dt.date.fromisoformat

CASES = [
    # (id, start, end, quantity, result with the yearly day counting, exact result)
    ("a", "2018-03-01", "2018-03-11", 20.0, {2018: 20.0}, {2018: 20.0}),
    ("b", "2018-07-01", "2019-07-01", 365.0, {2018: 183.0, 2019: 181.0}, {2018: 184.0, 2019: 181.0}),
    ("c", "2015-12-01", "2017-01-11", 407.0, {2015: 30.0, 2016: 365.0, 2017: 10.0}, {2015: 31.0, 2016: 366.0, 2017: 10.0}),
    ("d", "2017-12-31", "2018-01-11", 11.0, {2018: 10.0}, {2017: 1.0, 2018: 10.0}),
    ("e", "2018-01-01", "2019-01-01", 365.0, {2018: 364.0, 2019: 0.0}, {2018: 365.0}),
    ("f", "2009-12-22", "2010-01-11", 20.0, {2010: 10.0}, {2010: 10.0}),
    ("g", "2018-03-01", "2018-03-11", -20.0, {2018: -20.0}, {2018: -20.0}),
    ("h", "2018-05-05", "2018-05-05", 7.0, {2018: 0.0}, {2018: 7.0}),
    ("i", "2018-03-11", "2018-03-01", 20.0, {2018: 20.0}, {}),
    ("j", "2019-01-11", "2018-12-22", 20.0, {}, {}),
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(cid, "obj" + cid, D(s), D(e), "N", q, 1000, "Town", "HHB") for cid, s, e, q, _, _ in CASES]
    # a copy of one reading and a reading with an unmapped postcode
    rows.append(rows[0])
    rows.append(("z", "objz", D("2018-01-01"), D("2018-02-01"), "N", 5.0, 9999, "Town", "HHB"))
    readings = spark.createDataFrame(rows, READINGS)
    postcodes = spark.createDataFrame([(1000, "North", "North", "Mega")], POSTCODES)
    return readings, postcodes


def _by_id(rows, key="year", value="quantity"):
    out = {}
    for r in rows:
        out.setdefault(r["consumption_id"], {})[r[key]] = r[value]
    return out


def test_yearly_day_counting_pieces(frames):
    readings, postcodes = frames
    got = _by_id(R.prorate_yearly_pieces(readings, postcodes).collect())
    for cid, *_, expected, _exact in CASES:
        assert got.get(cid, {}) == pytest.approx(expected), cid
    assert "z" not in got


def test_exact_shares(frames):
    readings, _ = frames
    got = _by_id(R.prorate_yearly_exact(readings).collect())
    for cid, *_, expected in CASES:
        assert got.get(cid, {}) == pytest.approx(expected), cid


def test_exact_conserves_without_year_filter(frames):
    readings, _ = frames
    shares = R.prorate_yearly_exact(readings, min_year=1900)
    sums = {r["consumption_id"]: r["q"] for r in shares.groupBy("consumption_id").agg(F.sum("quantity").alias("q")).collect()}
    for cid, s, e, q, *_ in CASES:
        if D(e) >= D(s):
            assert sums[cid] == pytest.approx(q)


def test_reversed_piece_has_negative_days(frames):
    readings, postcodes = frames
    row = R.prorate_yearly_pieces(readings, postcodes).filter("consumption_id = 'i'").first()
    assert row["days"] == -10 and row["quantity"] == pytest.approx(20.0)


def test_yearly_object_totals(frames):
    readings, postcodes = frames
    rows = {(r["object_id"], r["year"]): r for r in R.yearly_object_consumption(readings, postcodes).collect()}
    assert rows[("objb", 2018)]["consumption"] == pytest.approx(183.0)
    assert rows[("objb", 2018)]["days"] == 183
    assert rows[("obja", 2018)]["region"] == "North"
    assert rows[("objh", 2018)]["consumption_per_day"] == 0.0


def test_monthly_pieces_month_end_start(spark):
    rows = [("m", "o", D("2018-01-31"), D("2018-03-10"), "N", 38.0, 1000, "T", "HHB")]
    readings = spark.createDataFrame(rows, READINGS)
    postcodes = spark.createDataFrame([(1000, "North", "North", "Mega")], POSTCODES)
    got = {r["month"]: (r["days"], r["quantity"]) for r in R.prorate_monthly_pieces(readings, postcodes).collect()}
    # the piece starting 31 January ends on 28 February and is dropped; February 1 starts a piece
    assert got == {D("2018-02-01"): (27, pytest.approx(27.0)), D("2018-03-01"): (9, pytest.approx(9.0))}

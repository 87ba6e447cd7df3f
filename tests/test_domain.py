"""Hand-derived cases for the daily spread, segments, features, lookups, geometry and reports."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tapwise.operators import stats
from tapwise.plans import daily as DL
from tapwise.plans import features as FT
from tapwise.plans import geo, lookups
from tapwise.sources.tables import AREAS, FEATURE_COLUMNS, POSTCODES, READINGS, REGION_FEATURES

D = dt.date.fromisoformat


def test_daily_spread_counts_both_ends(spark):
    r = spark.createDataFrame([("x", "o", D("2018-03-01"), D("2018-03-11"), "N", 20.0, 1000, "T", "HHB")], READINGS)
    rows = DL.daily_type_postcode_consumption(r).collect()
    assert len(rows) == 11 and all(row["avg_day"] == pytest.approx(2.0) for row in rows)


def test_daily_spread_reversed_and_overlaps(spark):
    rows = [
        ("a", "o", D("2018-03-11"), D("2018-03-01"), "N", 20.0, 1000, "T", "HHB"),  # reversed: negative rate
        ("b", "o", D("2018-03-05"), D("2018-03-06"), "N", 4.0, 1000, "T", "HHB"),
        ("c", "o", D("2018-03-05"), D("2018-03-06"), "N", None, 1000, "T", "HHB"),  # null usage still covers
        ("d", "o", D("2018-04-01"), D("2018-04-01"), "N", 3.0, 1000, "T", "HHB"),  # zero length: null rate
        ("e", "o", D("2018-03-05"), D("2018-03-06"), "N", 0.0, 1000, "T", "HHB"),  # zero usage dropped
        ("f", "o", D("2018-03-05"), D("2018-03-06"), "N", 5.0, 1000, "T", "ENG"),  # out of scope
    ]
    got = {r["day"]: r["avg_day"] for r in DL.daily_type_postcode_consumption(spark.createDataFrame(rows, READINGS)).collect()}
    assert got[D("2018-03-01")] == pytest.approx(-2.0)
    assert got[D("2018-03-05")] == pytest.approx(2.0) and got[D("2018-03-06")] == pytest.approx(2.0)
    assert got[D("2018-04-01")] == 0.0
    assert len(got) == 12


def test_segment_totals_equal_summed_daily_rows(spark, sf001):
    from tapwise.sources.tables import Tables

    t = Tables(spark, sf001)
    direct = {(r["borough"], r["object_cluster"], r["year"]): r["consumption"]
              for r in DL.segment_cluster_yearly(t.readings, t.postcodes).collect()}
    daily = DL.daily_type_postcode_consumption(t.readings).filter(F.col("day") >= "2010-01-01")
    via_days = (daily.join(t.postcodes, "postcode", "left").filter("borough is not null and segment is not null")
                .groupBy("borough", F.concat(F.substring("object_type", -2, 2), F.lit("_"), F.col("segment")).alias("c"),
                         F.year("day").alias("year")).agg(F.sum("avg_day").alias("v")))
    other = {(r["borough"], r["c"], r["year"]): r["v"] for r in via_days.collect()}
    assert direct.keys() == other.keys()
    for k in direct:
        assert direct[k] == pytest.approx(other[k], rel=1e-9, abs=1e-6)


def test_cluster_names(spark):
    rows = [(t, 1000 + i, D("2018-03-01"), D("2018-03-02")) for i, t in enumerate(["HHB", "GZB", "KZO"])]
    readings = spark.createDataFrame(
        [(f"r{i}", "o", s, e, "N", 1.0, p, "T", t) for i, (t, p, s, e) in enumerate(rows)]
        + [("r9", "o", D("2018-03-01"), D("2018-03-02"), "N", 1.0, 1003, "T", "HHB")], READINGS)
    postcodes = spark.createDataFrame([(1000, "A", "A", "Mega"), (1001, "A", "A", "Mega"), (1002, "A", "A", "Mega"),
                                       (1003, "A", "A", None)], POSTCODES)
    got = sorted(r["object_cluster"] for r in DL.segment_cluster_yearly(readings, postcodes).collect())
    assert got == ["HB_Mega", "ZB_Mega", "ZO_Mega"]


def _features(spark, rows):
    full = []
    for scenario, region, year, pop in rows:
        vals = {c: None for c in FEATURE_COLUMNS}
        vals["population"] = pop
        vals["places_to_eat"] = 10.0
        full.append((scenario, region, year, *[vals[c] for c in FEATURE_COLUMNS]))
    return spark.createDataFrame(full, REGION_FEATURES)


def test_scenario_rule_example(spark):
    raw = _features(spark, [(1, "A", 2020, 1000.0), (1, "A", 2021, 1000.0), (1, "A", 2018, 1000.0), (0, "A", 2020, 1000.0)])
    got = {(r["scenario"], r["year"]): r for r in FT.scenario_features(FT.consolidated_region_features(raw)).collect()}
    assert got[(1, 2020)]["population"] == pytest.approx(1180.14)
    assert got[(1, 2021)]["population"] == pytest.approx(1157.0)
    assert got[(1, 2020)]["places_to_eat"] == pytest.approx(10 * 1.3 * 1.39)
    assert got[(0, 2020)]["population"] == pytest.approx(1020.0) and got[(0, 2020)]["places_to_eat"] == pytest.approx(13.0)
    assert (1, 2018) not in got


def test_consolidation_sums_sparse_rows(spark):
    raw = _features(spark, [(0, "A", 2012, 5.0), (0, "A", 2012, None), (0, "A", 2012, 5.0)])
    row = FT.consolidated_region_features(raw).first()
    assert row["population"] == 10.0 and row["places_to_eat"] == 30.0 and row["high_income"] == 0.0


def test_standardize_and_within_between_cases(spark):
    long = spark.createDataFrame([("A", 2011, "population", 1.0), ("B", 2012, "population", 3.0), ("A", 2019, "population", 5.0)],
                                 "region string, year int, feature string, value double")
    z = FT.standardize(long, FT.feature_scaler(long, (2011, 2017)))
    assert sorted(r["z"] for r in z.collect()) == pytest.approx([-1.0, 1.0, 3.0])
    zl = spark.createDataFrame([("A", 2011 + i, "f", v) for i, v in enumerate([10.0, 20.0, 30.0])],
                               "region string, year int, feature string, z double")
    wb = {r["year"]: r for r in FT.within_between(zl).collect()}
    assert all(r["between"] == pytest.approx(20.0) for r in wb.values())
    assert [wb[y]["within"] for y in (2011, 2012, 2013)] == pytest.approx([-10.0, 0.0, 10.0])


def test_postcode_ranges_round_trip(spark, sf001):
    from tapwise.sources.tables import Tables

    pc = Tables(spark, sf001).postcodes
    back = lookups.expand_code_ranges(lookups.postcode_ranges(pc))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pc.select("postcode", "region").collect()))


def test_duplicate_lookup_keys_fail(spark, tmp_path):
    dup = spark.createDataFrame([(1, "A", None, None), (1, "B", None, None)], POSTCODES)
    with pytest.raises(lookups.DuplicateLookupKey):
        lookups.persist_lookups({"postcodes": (dup, "postcode")}, str(tmp_path))
    report = lookups.lookup_key_check({"postcodes": (dup, "postcode")}).collect()
    assert [(r["lookup"], r["key"], r["rows"]) for r in report] == [("postcodes", "1", 2)]


def test_square_with_hole(spark):
    outline = [[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]
    hole = [[6.0, 6.0], [6.0, 8.0], [8.0, 8.0], [8.0, 6.0], [6.0, 6.0]]  # clockwise
    areas = spark.createDataFrame([("M", "D1", "d", "NO", 1, [outline, hole]), ("M", "D2", "d", "NO", 1, [[[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]]])], AREAS)
    got = {r["district_code"]: r for r in geo.area_centroids(areas).collect()}
    assert got["D1"]["area"] == pytest.approx(96.0)
    assert got["D1"]["cx"] == pytest.approx((100 * 5 - 4 * 7) / 96)
    assert got["D2"]["area"] == 0.0 and got["D2"]["cx"] is None


def test_web_mercator_origin(spark):
    areas = spark.createDataFrame([("M", "D1", "d", "NO", 1, [[[155000.0, 463000.0]]])], AREAS)
    x, y = geo.area_web_mercator(areas).first()["geometry"][0][0]
    lat, lon = 52.15517440, 5.38720621
    assert x == pytest.approx(6378137.0 * math.radians(lon))
    assert y == pytest.approx(6378137.0 * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))


def test_service_areas(spark):
    areas = spark.createDataFrame([("Amberstad", "D1", "North", "NO", 5, [[[0.0, 0.0]]]), ("Amberstad", "D2", "Lake", "YES", None, [[[0.0, 0.0]]]),
                                   ("Heiveld", "D3", "Centre", "NO", None, [[[0.0, 0.0]]])], AREAS)
    got = {r["district_code"]: (r["region"], r["housing_stock"]) for r in geo.service_areas(areas).collect()}
    assert got == {"D1": ("North", 5), "D3": ("Heiveld", None)}


def test_histogram_and_box_stats(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 2, 3, 4, 100]] + [("b", 5.0), ("b", 5.0)], "k string, v double")
    h = {(r["k"], r["bin"]): r for r in stats.histogram(df, ["k"], "v", bins=4).collect()}
    assert [h[("a", b)]["count"] for b in (1, 2, 3, 4)] == [5, 0, 0, 1]
    assert h[("a", 4)]["hi"] == 100.0 and h[("b", 1)]["count"] == 2 and ("b", 2) not in h
    box = {r["k"]: r for r in stats.box_stats(df, ["k"], "v").collect()}
    assert box["a"]["q1"] == pytest.approx(2.0) and box["a"]["q3"] == pytest.approx(3.75)
    assert box["a"]["outliers"] == 1 and box["a"]["upper_whisker"] == 4.0 and box["a"]["lower_whisker"] == 1.0


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    hot = rng.normal(size=3000).round(1)  # many ties
    rows = [("hot", float(v)) for v in hot] + [("one", 5.0), ("two", 1.0), ("two", 3.0), ("nul", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: (r["q0"], r["q1"], r["q2"]) for r in stats.exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.9]).collect()}
    assert got["hot"] == pytest.approx(tuple(np.quantile(hot, [0.25, 0.5, 0.9])))
    assert got["one"] == (5.0, 5.0, 5.0) and got["two"] == pytest.approx((1.5, 2.0, 2.8))
    assert "nul" not in got


def test_wide_forms_hold_the_long_numbers(spark, sf001):
    from tapwise.plans import rentals
    from tapwise.sources.tables import Tables

    t = Tables(spark, sf001)
    long = rentals.daily_review_activity(t.reviews, t.listings, t.neighbourhood_regions)
    regions = sorted(r["region"] for r in t.neighbourhood_regions.select("region").distinct().collect())
    wide = rentals.activity_wide(long, regions).collect()
    cells = {(r["review_date"], reg): r[reg] for r in wide for reg in regions}
    expected = {(r["review_date"], r["region"]): r["reviews"] for r in long.collect()}
    assert all(cells[k] == v for k, v in expected.items())
    assert all(v == 0 for k, v in cells.items() if k not in expected)
    clusters = DL.segment_cluster_yearly(t.readings, t.postcodes)
    pivot = DL.class_year_pivot(clusters)
    years = sorted({r["year"] for r in pivot.collect()})
    wide_c = {r["object_cluster"]: r for r in DL.class_year_wide(pivot, years).collect()}
    for r in pivot.collect():
        assert wide_c[r["object_cluster"]][str(r["year"])] == pytest.approx(r["consumption"])


def test_persisted_lookup_round_trip_and_region_centre(spark, tmp_path):
    pc = spark.createDataFrame([(1, "A", None, None), (2, "B", None, None)], POSTCODES)
    lookups.persist_lookups({"postcodes": (pc, "postcode")}, str(tmp_path))
    back = lookups.load_lookup(spark, str(tmp_path / "postcodes"), "postcode")
    assert sorted(r["postcode"] for r in back.collect()) == [1, 2]
    sq = lambda x0, y0, s: [[[x0, y0], [x0 + s, y0], [x0 + s, y0 + s], [x0, y0 + s], [x0, y0]]]
    areas = spark.createDataFrame([("Amberstad", "D1", "North", "NO", 1, sq(0.0, 0.0, 2.0)),
                                   ("Heiveld", "D2", "a", "NO", 1, sq(10.0, 0.0, 1.0)),
                                   ("Heiveld", "D3", "b", "NO", 1, sq(12.0, 0.0, 1.0))], AREAS)
    got = {r["region"]: r for r in geo.region_centroids(areas).collect()}
    assert got["North"]["area"] == pytest.approx(4.0) and got["North"]["cx"] == pytest.approx(1.0)
    assert got["Heiveld"]["area"] == pytest.approx(2.0) and got["Heiveld"]["cx"] == pytest.approx(11.5)


def test_every_repeated_lookup_key_is_reported(spark, tmp_path):
    twice = spark.range(25).union(spark.range(25)).withColumnRenamed("id", "postcode")
    with pytest.raises(lookups.DuplicateLookupKey, match="25 lookup keys"):
        lookups.persist_lookups({"postcodes": (twice, "postcode")}, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/duplicate_keys").count() == 25


def test_telemetry_days_are_utc_in_any_session(spark, sf001):
    from tapwise import jobs

    zone = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for session in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", session)
        try:
            results.append(sorted((r.zone_id, r.day, round(r.demand, 6)) for r in jobs.telemetry_daily_demand(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1]

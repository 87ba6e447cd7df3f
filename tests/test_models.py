"""Regressions, panel fits and splits against dense NumPy solutions on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapwise.operators.ordering import global_positions
from tapwise.plans import models
from tapwise.plans.panel import fit_random_effects


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(0)
    x1 = rng.normal(size=200)
    x2 = 2010 + rng.integers(0, 10, size=200)
    y = 3 + 2 * x1 - 0.5 * x2 + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    fit = models.ols(df.withColumn("one", F.lit(1.0)), "y", ["one", "x1", "x2"])
    X = np.column_stack([np.ones(200), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert fit["coef"] == pytest.approx(beta, rel=1e-6)
    resid = y - X @ beta
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid) / (200 - 3))
    assert fit["std_err"] == pytest.approx(se, rel=1e-6)


def test_demand_regression_and_metrics(spark):
    rows = [("R", c, y, float(100 + 5 * (y - 2010) + (50 if c == "ZB" else 0) + (y % 3))) for c in ("HB", "ZB")
            for y in range(2010, 2020)]
    totals = spark.createDataFrame(rows, "region string, obj_class string, year int, consumption double")
    coef = {r["term"]: r for r in models.ols_demand_year_class(totals).collect()}
    X = np.array([[1.0, y, 1.0 if c == "ZB" else 0.0] for _, c, y, _ in rows])
    yv = np.array([r[3] for r in rows])
    beta, *_ = np.linalg.lstsq(X, yv, rcond=None)
    assert [coef[t]["coef"] for t in ("intercept", "year", "obj_class_ZB")] == pytest.approx(beta, rel=1e-6)
    m = models.regression_fit_metrics(totals).first()
    res = yv - X @ beta
    assert m["n"] == 20
    assert m["rmse"] == pytest.approx(np.sqrt(np.mean(res ** 2)))
    assert m["r2"] == pytest.approx(1 - res @ res / np.sum((yv - yv.mean()) ** 2))


def test_random_effects_matches_dense_swamy_arora(spark):
    rng = np.random.default_rng(5)
    rows, ids, xs, ys = [], [], [], []
    for e in range(12):
        u = rng.normal(scale=2)
        for t in range(8):
            x = rng.normal(size=2)
            y = 1 + x @ [1.5, -0.7] + u + rng.normal()
            rows.append((f"r{e}", float(x[0]), float(x[1]), float(y)))
            ids.append(e); xs.append(x); ys.append(y)
    df = spark.createDataFrame(rows, "region string, a double, b double, y double")
    fit = fit_random_effects(df, "y", ["a", "b"])
    ids, X, y = np.array(ids), np.array(xs), np.array(ys)
    means_x = np.array([X[ids == e].mean(axis=0) for e in range(12)])
    means_y = np.array([y[ids == e].mean() for e in range(12)])
    Xw, yw = X - means_x[ids], y - means_y[ids]
    bw, *_ = np.linalg.lstsq(Xw, yw, rcond=None)
    s2e = np.sum((yw - Xw @ bw) ** 2) / (96 - 12 - 2)
    Xb = np.column_stack([np.ones(12), means_x])
    bb, *_ = np.linalg.lstsq(Xb, means_y, rcond=None)
    s2u = max(0.0, np.sum((means_y - Xb @ bb) ** 2) / (12 - 3) - s2e / 8)
    theta = 1 - np.sqrt(s2e / (8 * s2u + s2e))
    Xq = np.column_stack([np.full(96, 1 - theta), X - theta * means_x[ids]])
    yq = y - theta * means_y[ids]
    beta, *_ = np.linalg.lstsq(Xq, yq, rcond=None)
    assert fit["sigma2_e"] == pytest.approx(s2e, rel=1e-6)
    assert fit["sigma2_u"] == pytest.approx(s2u, rel=1e-6)
    assert fit["coef"] == pytest.approx(beta, rel=1e-6)
    e = yq - Xq @ beta
    inv = np.linalg.inv(Xq.T @ Xq)
    cov = inv @ (Xq * e[:, None] ** 2).T @ Xq @ inv
    assert fit["std_err"] == pytest.approx(np.sqrt(np.diag(cov)), rel=1e-6)


def test_global_positions_follow_order(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("k"))
    pos = {r["k"]: r["position"] for r in global_positions(df, ["k"]).collect()}
    assert pos == {k: k for k in range(1000)}


def test_expanding_folds(spark):
    rows = spark.createDataFrame([(f"r{i % 3}", 2011 + i // 3) for i in range(24)], "region string, year int")
    folds = models.expanding_folds(rows, ["year", "region"], 5).collect()
    size = 24 // 6
    for k in range(1, 6):
        test = sorted((r["year"], r["region"]) for r in folds if r["fold"] == k and r["role"] == "test")
        train = [r for r in folds if r["fold"] == k and r["role"] == "train"]
        assert len(test) == size and len(train) == 24 - (6 - k) * size


def test_hash_split_is_stable_and_near_share(spark):
    df = spark.range(20000).selectExpr("cast(id as string) as k")
    a = {r["k"]: r["role"] for r in models.hash_split(df.repartition(3), "k").collect()}
    b = {r["k"]: r["role"] for r in models.hash_split(df.repartition(11), "k").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.18 < share < 0.22


def test_random_effects_find_regional_levels_between_and_within(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(40):
        level, between = rng.normal(scale=20), rng.normal()
        within = rng.normal(size=7)
        for w in within - within.mean():
            rows.append((f"r{i}", float(between), float(w), float(5 + 3 * between - 2 * w + level + rng.normal())))
    df = spark.createDataFrame(rows, "region string, x_between double, x_within double, y double")
    fit = fit_random_effects(df, "y", ["x_between", "x_within"])
    assert fit["sigma2_u"] == pytest.approx(400, rel=0.5)
    assert fit["sigma2_e"] == pytest.approx(1, rel=0.2)
    few = fit_random_effects(df.filter("region IN ('r1', 'r2')"), "y", ["x_between", "x_within"])
    assert np.isnan(few["sigma2_u"]) and np.isfinite(few["coef"]).all()


def test_coverage_ratio_extends_the_trend_from_the_last_fit_year(spark):
    from tapwise.plans import panel

    metered = [("HB", y, 50.0 + y - 2013) for y in range(2013, 2019)] + [("ZB", y, 10.0) for y in range(2013, 2018)]
    sheet = [(c, y, 60.0, "delivered") for c in ("HB", "ZB") for y in range(2013, 2020) if (c, y) != ("HB", 2015)]
    sheet += [("HB", y, 40.0, "delivered") for y in range(2013, 2020) if y != 2015]
    sheet += [("HB", 2018, 9e9, "Forecast 2017"), ("HB", 2018, None, "delivered"), (None, None, None, None)]
    totals = panel.delivered_totals(spark.createDataFrame(sheet, "obj_class string, year int, demand double, kind string"))
    rows = panel.coverage_ratio(spark.createDataFrame(metered, "obj_class string, year int, consumption double"), totals).collect()
    got = {(r["obj_class"], r["year"]): r["ratio"] for r in rows}
    assert len(rows) == len(got) == 28 and {r["year"] for r in rows if r["extended"]} == set(range(2019, 2027))
    assert got["HB", 2015] is None and got["HB", 2014] == pytest.approx(0.51)
    assert [got["HB", 2018 + i] for i in range(9)] == pytest.approx([0.55 + 0.01 * i for i in range(9)])
    assert got["ZB", 2018] is None and got["ZB", 2020] is None  # nothing to start the trend from


def test_forest_search_takes_a_grid(spark, sf001):
    from tapwise import jobs

    out = jobs.forest_grid_search(spark, f"{sf001}/../sf0.001", {"num_trees": [2], "max_depth": [3]}).collect()
    assert {(r.num_trees, r.max_depth) for r in out} == {(2, 3)} and len(out) == 6


def test_forest_search_does_not_depend_on_partitions(spark):
    from tapwise.plans.models import forest_grid_search

    rows = [(f"o{i}", 2010 + i % 6, 100 + i % 50, "AB"[i // 6 % 2], None if i % 7 == 0 else "r", float(i // 6 % 2 * 100 + i % 50)) for i in range(240)]
    yearly = spark.createDataFrame(rows, "object_id string, year int, days long, object_type string, region string, consumption double")
    grid = {"num_trees": [1, 5], "max_depth": [1, 6], "feature_subset": ["all", "auto"], "min_leaf": [1, 3]}
    first, second = ({tuple(r)[:5]: r.r2 for r in forest_grid_search(yearly.repartition(n), grid).collect()} for n in (2, 5))
    assert len(first) == 16 * 6 and first == pytest.approx(second)
    assert first[5, 6, "all", 1, None] > 0.97 and first[5, 6, "all", 1, None] > first[5, 1, "all", 1, None] > 0.8
    assert first[1, 6, "auto", 1, 3] == first[1, 6, "all", 1, 3]


def test_trees_keep_leaves_large_enough():
    codes, labels = np.array([[0, 1, 2, 3], [0, 0, 0, 0]]), np.array([0.0, 0.0, 0.0, 8.0])
    grow = lambda leaf: [level.tolist() for level in models.tree_levels(codes, [np.arange(4), None], np.ones(4), labels, 2, leaf, 2, np.random.default_rng(1))]
    assert grow(1) == [[2] * 4, [0, 0, 0, 8], [0, 0, 0, 8]]
    assert grow(2) == [[2] * 4, [0, 0, 4, 4], [0, 0, 4, 4]]


def test_trees_split_halfway_between_known_values():
    codes, weight = np.array([[0, 1, 2, 3]]), np.array([1.0, 0, 0, 1])
    levels = models.tree_levels(codes, [np.array([10, 12, 40, 50])], weight, np.array([0.0, 0, 0, 9]), 1, 1, 1, np.random.default_rng(1))
    assert levels[1].tolist() == [0, 0, 9, 9]

"""Regression and panel models fitted from distributed sums.

Spark computes every row-level quantity (cross-products, entity means, residuals) in one
aggregation; only the k x k normal equations (k = number of regressors) reach the driver, where
NumPy solves them with a rank-aware pseudo-inverse. Collinear regressors, such as the
between/within pairs of a panel, are therefore handled without failing the fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.operators.ordering import global_positions
from tapwise.session import checkpointed


def gram(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """Cross-product matrix of the columns (rows with a null are skipped) and the row count.

    Each partition multiplies its Arrow batches into one k x k block (BLAS on NumPy arrays);
    only one block per partition reaches the driver, where the blocks are added.
    """
    import pandas as pd

    cols = list(cols)
    k = len(cols)

    def blocks(batches):
        acc = np.zeros((k, k))
        n = 0
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            x = x[~np.isnan(x).any(axis=1)]
            acc += x.T @ x
            n += len(x)
        yield pd.DataFrame({"n": [n], "g": [acc.ravel().tolist()]})

    parts = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInPandas(
        blocks, "n long, g array<double>"
    ).collect()
    g = np.zeros((k, k))
    n = 0
    for row in parts:
        g += np.asarray(row["g"], dtype=float).reshape(k, k)
        n += int(row["n"])
    return g, n


def solve_normal(xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Least-squares coefficients, the pseudo-inverse of X'X and its rank.

    Columns are scaled to unit length first, so regressors of very different magnitude (a
    constant beside calendar years) keep their precision; all-zero columns get coefficient 0.
    """
    norms = np.sqrt(np.clip(np.diag(xtx), 0.0, None))
    scale = np.where(norms > 0, 1.0 / np.where(norms > 0, norms, 1.0), 0.0)
    scaled = xtx * np.outer(scale, scale)
    inv_scaled = np.linalg.pinv(scaled, rcond=1e-10, hermitian=True)
    inv = inv_scaled * np.outer(scale, scale)
    rank = int(np.linalg.matrix_rank(scaled, tol=1e-10 * max(1.0, float(np.abs(scaled).max())), hermitian=True))
    return inv @ xty, inv, rank


def ols(df: DataFrame, y: str, xs: Sequence[str], names: Sequence[str] | None = None) -> dict:
    """OLS of ``y`` on ``xs`` (include a column of ones for an intercept), classical inference."""
    cols = list(xs) + [y]
    g, n = gram(df, cols)
    k = len(xs)
    beta, inv, rank = solve_normal(g[:k, :k], g[:k, k])
    rss = float(g[k, k] - 2 * beta @ g[:k, k] + beta @ g[:k, :k] @ beta)
    dof = n - rank
    sigma2 = rss / dof if dof > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0)) if dof > 0 else np.full(k, np.nan)
    return {"names": list(names or xs), "coef": beta, "std_err": se, "n": n, "rss": rss, "rank": rank, "dof": dof}


def coefficient_table(spark, fit: dict) -> DataFrame:
    rows = []
    for name, c, s in zip(fit["names"], fit["coef"], fit["std_err"]):
        s = float(s) if np.isfinite(s) else None
        rows.append((name, float(c), s, (float(c) / s) if s not in (None, 0.0) else None))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double")


def predict(df: DataFrame, fit: dict, xs: Sequence[str], out: str = "prediction") -> DataFrame:
    """Linear predictor as a literal dot product (stays in codegen)."""
    expr = F.lit(0.0)
    for x, c in zip(xs, fit["coef"]):
        expr = expr + F.col(x) * F.lit(float(c))
    return df.withColumn(out, expr)


# --- demand on year and class ---------------------------------------------------------------

def class_year_data(class_totals: DataFrame) -> DataFrame:
    """Metered demand per class and year summed over regions, classes HB and ZB."""
    return (
        class_totals.filter(F.col("obj_class").isin("HB", "ZB"))
        .groupBy("obj_class", "year")
        .agg(F.sum("consumption").alias("consumption"))
        .withColumns({"__one": F.lit(1.0), "__year": F.col("year").cast("double"),
                      "__zb": (F.col("obj_class") == "ZB").cast("double")})
    )


DEMAND_TERMS = ["intercept", "year", "obj_class_ZB"]
DEMAND_XS = ["__one", "__year", "__zb"]


def ols_demand_year_class(class_totals: DataFrame) -> DataFrame:
    """consumption = b0 + b1 year + b2 [class is ZB], with classical standard errors."""
    data = class_year_data(class_totals)
    fit = ols(data, "consumption", DEMAND_XS, DEMAND_TERMS)
    if fit["n"] <= 3:
        fit["std_err"] = np.full(3, np.nan)
    return coefficient_table(data.sparkSession, fit)


def regression_fit_metrics(class_totals: DataFrame) -> DataFrame:
    """In-sample n, MAE, R squared and RMSE of the demand regression."""
    data = class_year_data(class_totals)
    fit = ols(data, "consumption", DEMAND_XS, DEMAND_TERMS)
    fitted = predict(data, fit, DEMAND_XS).withColumn("__res", F.col("consumption") - F.col("prediction"))
    sums = fitted.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("__res")).alias("mae"),
        F.sum(F.col("__res") ** 2).alias("__rss"),
        F.avg("consumption").alias("__mean"),
        F.sum(F.col("consumption") ** 2).alias("__yy"),
    )
    tss = F.col("__yy") - F.col("n") * F.col("__mean") ** 2
    return sums.select(
        "n", "mae", F.when(tss != 0, 1 - F.col("__rss") / tss).alias("r2"), F.sqrt(F.col("__rss") / F.col("n")).alias("rmse")
    )


# --- splits and folds -----------------------------------------------------------------------

def expanding_folds(rows: DataFrame, order: Sequence[str], n_splits: int = 5) -> DataFrame:
    """Expanding-window folds: fold k tests the k-th of the last ``n_splits`` blocks of size
    N // (n_splits + 1) and trains on every earlier row."""
    ranked = global_positions(rows, list(order))
    n = ranked.count()
    size = n // (n_splits + 1)
    test_lo = F.lit(n) - (F.lit(n_splits + 1) - F.col("fold")) * size
    test_hi = F.lit(n) - (F.lit(n_splits) - F.col("fold")) * size - 1
    # Each row belongs to at most n_splits folds: a bounded explode, then keep rows up to the test block.
    expanded = ranked.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits)))).filter(F.col("position") <= test_hi)
    return expanded.select(
        "fold", *[c for c in rows.columns], F.when(F.col("position") >= test_lo, "test").otherwise("train").alias("role")
    )


# --- random-forest search -------------------------------------------------------------------

# Trees, depth, share of features tried at a split and smallest leaf. A search is as large as its grid; this one is a first look.
FOREST_GRID = {"num_trees": [10, 30], "max_depth": [4, 8], "feature_subset": ["onethird"], "min_leaf": [1]}


DAY_BINS = 128
POISSON = np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, k + 1)) for k in range(10)])  # how often a bootstrap takes a row
CELL = ["year", "days_bin", "object_type", "region"]


def features_tried(subset: str, trees: int, n: int) -> int:
    """Number of the n features that a split may choose from."""
    if subset == "auto":
        subset = "all" if trees == 1 else "onethird"
    named = {"all": n, "onethird": n / 3, "sqrt": n**0.5, "log2": np.log2(n)}
    share = named[subset] if subset in named else int(subset) if subset.isdigit() else float(subset) * n
    return int(min(max(np.ceil(share), 1), n))


def bin_cuts(counts: Sequence[tuple[int, int]], bins: int) -> list[int]:
    """Last value of each bin but the largest, from ascending values and their counts.

    Bins hold alike many rows; where one value fills several, the values behind it get bins of their own.
    """
    step = sum(n for _, n in counts) / bins if len(counts) > bins else 0
    cuts, seen = [], 0
    for (value, n), (_, following) in zip(counts, counts[1:]):
        seen, target = seen + n, (len(cuts) + 1) * step
        if abs(seen - target) < abs(seen + following - target):
            cuts.append(value)
    return cuts


def tree_levels(codes: np.ndarray, scales: list[np.ndarray | None], weight: np.ndarray, total: np.ndarray, tried: int, leaf: int, depth: int,
                rng: np.random.Generator) -> list[np.ndarray]:
    """Predictions of a regression tree for every cell, cut off after 0, 1, ... ``depth`` splits.

    A cell has one code per feature, the weight of its training rows (0: none) and the sum of their labels. A feature with
    a scale, the ascending values of its codes, is split halfway between two values with rows; the codes of any other are
    split in the order of their means, those without rows last.
    """
    node, is_open, levels = np.zeros(codes.shape[1], np.int64), np.ones(1, bool), []
    while True:
        n = len(is_open)
        weights, totals = np.bincount(node, weight, n), np.bincount(node, total, n)
        levels.append((totals / weights)[node])
        if len(levels) > depth:
            return levels
        allowed = rng.random((n, len(codes))).argsort(axis=1).argsort(axis=1) < tried
        best, right = np.zeros(n), np.zeros(len(node), bool)
        for code, scale, may in zip(codes, scales, allowed.T):
            size = int(code.max()) + 1
            w, t = (np.bincount(node * size + code, v, n * size).reshape(n, size) for v in (weight, total))
            filled = w > 0
            mean = np.divide(t, w, out=np.full(w.shape, np.inf), where=filled)
            order = np.tile(np.arange(size), (n, 1)) if scale is not None else mean.argsort(axis=1, kind="stable")
            w, t = (np.take_along_axis(v, order, axis=1).cumsum(axis=1) for v in (w, t))
            rest, rest_total = weights[:, None] - w, totals[:, None] - t
            fits = (w >= leaf) & (rest >= leaf) & (may & is_open)[:, None]
            gain = np.where(fits, t**2 / np.maximum(w, 1) + rest_total**2 / np.maximum(rest, 1) - (totals**2 / weights)[:, None], 0)
            cut = gain.argmax(axis=1)
            gain = gain[np.arange(n), cut]
            if scale is None:
                above = order.argsort(axis=1)[node, code] > cut[node]
            else:
                following = (filled & (np.arange(size) > cut[:, None])).argmax(axis=1)
                above = scale[code] > ((scale[cut] + scale[following]) / 2)[node]
            right = np.where((gain > best)[node], above, right)
            best = np.maximum(best, gain)
        split = best > 0
        first = np.cumsum(1 + split) - (1 + split)
        node = first[node] + (right & split[node])
        is_open = np.repeat(split, 1 + split)


def forest_grid_search(yearly: DataFrame, grid: dict | None = None, n_splits: int = 5, seed: int = 42) -> DataFrame:
    """Test R squared of random forests over a parameter grid and expanding time folds.

    Rows are ordered by year then object; each fold trains on every row before its test block.
    Returns one row per setting and fold, plus one row per setting (fold null) with the mean.

    Trees see a row only by its year, type, region and bin of allocated days. Every tree draws its own bootstrap of all rows,
    which is summed by these cells once for all folds; trees then grow from the sums, each in a task of its own. A smaller
    forest is the first trees of a larger one, and a shallow tree the top of a deep one.
    """
    grid = FOREST_GRID | (grid or {})
    spark = yearly.sparkSession
    row = F.xxhash64("object_id", "year", F.lit(seed)).alias("row")
    ranked = global_positions(yearly.select("object_id", "year", "days", "object_type", "region", "consumption"), ["year", "object_id"])
    n = ranked.count()
    size = n // (n_splits + 1)
    start = n - n_splits * size  # every fold trains on the rows before it
    block = F.when(F.col("position") < start, 0).otherwise(F.floor((F.col("position") - start) / max(size, 1)) + 1).cast("int")
    lengths = ranked.groupBy("days").count().orderBy("days").collect()
    cuts = bin_cuts(lengths, DAY_BINS)
    bin_ends = np.array(cuts + [days for days, _ in lengths[-1:]])
    days_bin = sum(((F.col("days") > cut).cast("int") for cut in cuts), F.lit(0)).alias("days_bin")
    rows = ranked.select(row, block.alias("block"), "year", days_bin, "object_type", "region", F.col("consumption").alias("label"))

    trees = F.explode(F.sequence(F.lit(0), F.lit(max(grid["num_trees"]) - 1))).alias("tree")
    chance = F.pmod(F.xxhash64("row", "tree"), F.lit(2**32)) / 2**32
    drawn = rows.filter(F.col("block") < n_splits).select("*", trees).withColumn("chance", chance)
    drawn = drawn.withColumn("times", sum(((F.col("chance") >= float(p)).cast("int") for p in POISSON), F.lit(0))).filter("times > 0")
    sums = drawn.groupBy("block", "tree", *CELL).agg(F.sum("times").cast("double").alias("weight"), F.sum(F.col("times") * F.col("label")).alias("total"))
    train = sums.select(F.explode(F.sequence(F.col("block") + 1, F.lit(n_splits))).alias("fold"), "tree", *CELL, "weight", "total")
    label = F.col("label")
    tested = checkpointed(rows.filter("block > 0").groupBy(F.col("block").alias("fold"), *CELL).agg(
        F.count(label).alias("n"), F.sum(label).alias("sum"), F.sum(label**2).alias("squares")
    ).withColumn("cell", F.monotonically_increasing_id()))
    none = F.lit(0.0)
    test = tested.select("fold", trees, *CELL, none.alias("weight"), none.alias("total"), "cell")

    settings = [(*s, features_tried(s[2], s[0], len(CELL))) for s in product(*(grid[name] for name in FOREST_GRID))]
    kinds = sorted({(tried, leaf) for *_, leaf, tried in settings})
    depths = sorted(set(grid["max_depth"]))

    def grow(key, cells):
        import pandas as pd

        fold, tree = map(int, key)
        codes, values = zip(*(pd.factorize(cells[c], sort=True, use_na_sentinel=False) for c in CELL))
        scales = [values[0].to_numpy(), bin_ends[values[1]], None, None]
        asked = cells["cell"].notna().to_numpy()
        weight, total = cells["weight"].to_numpy(), cells["total"].to_numpy()
        parts = []
        for tried, leaf in kinds:
            rng = np.random.default_rng([seed, fold, tree, tried, leaf])
            levels = tree_levels(np.stack(codes), scales, weight, total, tried, leaf, depths[-1], rng)
            parts += [pd.DataFrame({"cell": cells["cell"][asked].astype("int64"), "tree": tree, "tried": tried, "min_leaf": leaf, "max_depth": d,
                                    "prediction": levels[d][asked]}) for d in depths]
        return pd.concat(parts)

    grown = train.withColumn("cell", F.lit(None).cast("long")).unionByName(test).groupBy("fold", "tree").applyInPandas(
        grow, "cell long, tree int, tried int, min_leaf int, max_depth int, prediction double"
    )
    names = spark.createDataFrame(settings, "num_trees int, max_depth int, feature_subset string, min_leaf int, tried int")
    forests = grown.join(F.broadcast(names), ["max_depth", "min_leaf", "tried"]).filter("tree < num_trees")
    p = F.col("prediction")
    scored = forests.groupBy("cell", *FOREST_GRID).agg(F.avg(p).alias("prediction")).join(tested, "cell").groupBy(*FOREST_GRID, "fold").agg(
        F.sum(F.col("squares") - 2 * p * F.col("sum") + F.col("n") * p**2).alias("rss"),
        (F.sum("squares") - F.sum("sum") ** 2 / F.sum("n")).alias("tss"),
    )
    out = checkpointed(scored.select(*FOREST_GRID, "fold", F.when(F.col("tss") > 0, 1 - F.col("rss") / F.col("tss")).alias("r2")))
    means = out.groupBy(*FOREST_GRID).agg(F.avg("r2").alias("r2")).select(
        *FOREST_GRID, F.lit(None).cast("int").alias("fold"), "r2"
    )
    return out.unionByName(means)


def hash_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded train/test split by a hash of ``key``: the same key always lands on the same side,
    whatever the partitioning, and no shuffle is needed."""
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(10_000))
    return df.withColumn("role", F.when(bucket < int(test_share * 10_000), "test").otherwise("train"))

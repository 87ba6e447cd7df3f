"""Descriptive statistics as single aggregations: completeness, describe, box plots, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.operators.relational import null_safe_join


def completeness(df: DataFrame) -> DataFrame:
    """Per column: null count, any-null flag and share present (percent, half-even to 2 places)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(cols)])
    stacked = counts.select(
        "__rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("present"), F.lit(i).alias("pos"))
                      for i, c in enumerate(cols)])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        (F.col("__rows") - F.col("s.present")).alias("nulls"),
        (F.col("__rows") - F.col("s.present") > 0).alias("any_null"),
        F.bround(F.try_divide(100.0 * F.col("s.present"), F.col("__rows")), 2).alias("pct_present"),
    )


def describe(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per group."""
    keys = list(keys)
    moments = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quart = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75])
    return null_safe_join(moments, quart, keys, "left").select(
        *keys, "n", "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75"), "max",
    )


def box_stats(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``k`` x IQR and the outlier count per group.

    Quartiles come from the distributed exact quantiles; the one-row-per-group fences are
    joined back (broadcast when small) so whiskers and outliers are one more aggregation.
    """
    keys = list(keys)
    quart = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75]).select(
        *keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    fenced = quart.withColumn("__lo", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi", F.col("q3") + k * (F.col("q3") - F.col("q1"))
    )
    v = F.col(value)
    joined = null_safe_join(df.filter(v.isNotNull()), fenced, keys, "inner")
    return joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).cast("long").alias("outliers"),
    )


def histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max] per group, empty bins included, with mean and population std.

    Bin b holds [lo_b, hi_b); the last bin also holds the maximum. A group whose values are
    all equal gets one bin holding everything.
    """
    v = F.col(value)
    stats = df.filter(v.isNotNull()).groupBy(*keys).agg(
        F.min(v).alias("__min"), F.max(v).alias("__max"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std_pop")
    ).withColumn("__nb", F.when(F.col("__max") > F.col("__min"), F.lit(bins)).otherwise(F.lit(1)))
    width = (F.col("__max") - F.col("__min")) / F.col("__nb")
    raw_bin = F.floor((v - F.col("__min")) / width).cast("int") + 1
    binned = (
        df.filter(v.isNotNull())
        .join(stats.select(*keys, "__min", "__max", "__nb"), list(keys))
        .withColumn("bin", F.when(F.col("__nb") == 1, F.lit(1)).otherwise(F.least(raw_bin, F.col("__nb"))))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("__nb"))))
    return (
        grid.join(binned, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("__min") + (F.col("bin") - 1) * width).alias("lo"),
            F.when(F.col("bin") == F.col("__nb"), F.col("__max")).otherwise(F.col("__min") + F.col("bin") * width).alias("hi"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "std_pop",
        )
    )


def gaussian_kde(df: DataFrame, keys: Sequence[str], value: str, grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid, bandwidth by Scott's rule.

    Each value is binned to a fine grid first (counts per bin are combined map-side), and the
    density sums kernels of bin centres weighted by their counts, so the cost is bins x grid
    points per group however many values there are.
    """
    v = F.col(value)
    fine_bins = 2048
    stats = df.filter(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("__n"), F.min(v).alias("__min"), F.max(v).alias("__max"), F.stddev_samp(v).alias("__sd")
    ).withColumn("__bw", F.coalesce(F.col("__sd"), F.lit(0.0)) * F.pow(F.col("__n"), F.lit(-0.2)))
    stats = stats.withColumn("__bw", F.when(F.col("__bw") > 0, F.col("__bw")).otherwise(F.lit(1.0)))
    span = F.greatest(F.col("__max") - F.col("__min"), F.lit(1e-12))
    binned = (
        df.filter(v.isNotNull())
        .join(stats.select(*keys, "__min", "__max"), list(keys))
        .withColumn("__b", F.least(F.floor((v - F.col("__min")) / span * fine_bins), F.lit(fine_bins - 1)))
        .groupBy(*keys, "__b")
        .agg(F.count(F.lit(1)).alias("__w"), F.avg(v).alias("__c"))
    )
    lo = F.col("__min") - 3 * F.col("__bw")
    hi = F.col("__max") + 3 * F.col("__bw")
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1)))).withColumn(
        "x", lo + (hi - lo) * F.col("point") / (grid_points - 1)
    )
    z = (F.col("x") - F.col("__c")) / F.col("__bw")
    kernel = F.col("__w") * F.exp(-0.5 * z * z) / (F.col("__n") * F.col("__bw") * F.sqrt(F.lit(2 * 3.141592653589793)))
    return (
        grid.join(binned, list(keys))
        .groupBy(*keys, "point", "x")
        .agg(F.sum(kernel).alias("density"))
        .select(*keys, "point", "x", "density")
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group (position p * (n - 1), linear interpolation), nulls skipped.

    No group is gathered into one task: rows are range-partitioned and sorted by (group, value,
    tie-breaker), so a group holding a third of all rows spreads over many partitions; each
    row's rank in its group is its global position minus the group's first position. Only the
    two order statistics around each target rank are kept and interpolated. Output: keys, then
    one column ``q<i>`` per probability, in order.
    """
    from tapwise.operators.ordering import global_positions

    keys = list(keys)
    v = F.col(value)
    base = df.filter(v.isNotNull() & ~F.isnan(v)).select(*keys, v.alias("__v")).withColumn(
        "__tie", F.monotonically_increasing_id()
    )
    ranked = global_positions(base, [*keys, "__v", "__tie"], "__pos")
    groups = ranked.groupBy(*keys).agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__n"))
    targets = groups.select(
        *keys, "__start", "__n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("__t"),
    ).select(*keys, "__start", "__n", F.col("__t.i").alias("__i"),
             (F.col("__t.p") * (F.col("__n") - 1)).alias("__h"))
    targets = targets.withColumn("__lo", F.floor("__h").cast("long")).withColumn(
        "__hi", F.least(F.col("__lo") + 1, F.col("__n") - 1)
    ).withColumn("__frac", F.col("__h") - F.col("__lo"))
    wanted = targets.select(*keys, "__i", "__frac", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), (F.col("__start") + F.col("__lo")).alias("pos")),
        F.struct(F.lit(1).alias("side"), (F.col("__start") + F.col("__hi")).alias("pos")),
    )).alias("__w")).select(*keys, "__i", "__frac", F.col("__w.side").alias("__side"), F.col("__w.pos").alias("__pos"))
    # groups x probabilities x 2 rows: broadcast when the checked size allows
    picked = null_safe_join(ranked.select(*keys, "__pos", "__v"), wanted, [*keys, "__pos"])
    per_q = picked.groupBy(*keys, "__i", "__frac").agg(
        F.max(F.when(F.col("__side") == 0, F.col("__v"))).alias("__a"),
        F.max(F.when(F.col("__side") == 1, F.col("__v"))).alias("__b"),
    ).withColumn("__q", F.col("__a") + F.col("__frac") * (F.col("__b") - F.col("__a")))
    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__i") == i, F.col("__q"))).alias(f"q{i}") for i in range(len(probs))]
    )

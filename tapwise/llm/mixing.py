"""Mixes document sources to target weights by entropy balancing.

Each source gets a target number of words. Within a source, the number of times a document is
expected in the mix is the choice closest to "every document once" (in relative entropy) that
meets the target: ``min(cap, exp(tilt * size))``. The tilt of every source solves a convex dual
problem; all sources take their Newton steps together, on a table of document counts by source
and size. Expected numbers are then rounded to whole copies, with the error carried along from
long documents to short ones so that the words of each source stay near its target.

Only DataFrame operations run here. Documents of one source and size are dealt into buckets before
they are ranked, so neither a large source nor a large group of equal documents meets in one task.

Defined cases: a null text has size 0; a null source is a source of its own, after all others;
documents of size 0 fit any mix and keep one copy unless their source is taken to the cap; repeated
rows are rounded on their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwise.session import checkpointed

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CAP = 2
BUCKET_ROWS = 10_000
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(classes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Words wanted from each source: shares by weight, none above ``cap`` times what the source holds.

    Sources are ordered by how soon they reach their cap. The level at which the weighted rest
    shares what the capped ones leave is then the largest of the running levels.
    """
    sources = classes.groupBy("mix_source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    place = F.row_number().over(Window.orderBy("mix_source")) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1)))
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), "mix_source")
    every = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("source_size").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * cap
    level = (F.sum("source_size").over(every) * share - capped) / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(F.col("source_size") * float(cap), F.max("level").over(every) * F.col("weight")))
        .select("mix_source", "source_size", "target")
    )


def solve_tilts(classes: DataFrame, targets: DataFrame, cap: float, rounds: int = 60) -> DataFrame:
    """Tilt per source at which the expected words meet the target; sources taken to the cap need none.

    Newton steps are kept within bounds that close in from both sides; a step outside them
    halves the interval instead.
    """
    x = F.col("size") / F.col("unit")
    unit = classes.groupBy("mix_source").agg(F.try_divide(F.sum(F.col("docs") * F.col("size") ** 2), F.sum(F.col("docs") * F.col("size"))).alias("unit"))
    reach = F.log(F.lit(float(cap))) * F.col("unit")  # here even a document of one word is at the cap
    state = targets.join(unit, "mix_source").select(
        "mix_source", "target", "unit", F.lit(0.0).alias("tilt"), (-F.lit(60.0) * F.col("unit")).alias("low"), reach.alias("high"),
        ((F.col("target") >= F.col("source_size") * float(cap) * (1 - 1e-12)) | F.col("unit").isNull()).alias("done"),
    )
    state = checkpointed(state)
    rate = F.exp(F.least(F.col("tilt") * x, F.log(F.lit(float(cap)))))
    words = F.col("docs") * F.col("size") * rate
    for _ in range(rounds):
        if state.filter(~F.col("done")).isEmpty():
            break
        sums = (
            classes.join(state.filter(~F.col("done")), "mix_source").groupBy("mix_source")
            .agg(F.sum(words).alias("words"), F.sum(F.when(rate < cap, words * x).otherwise(0.0)).alias("slope"))
        )
        over = F.col("words") > F.col("target")
        step = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        moved = (
            state.join(sums, "mix_source", "left")
            .withColumn("low", F.when(~over, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("done", F.col("done") | (F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")))
            .withColumn("next", F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")))
        )
        state = checkpointed(moved.select(*state.columns))
    return state.select("mix_source", "unit", F.round("tilt", 9).alias("tilt"))  # sums in another order give the same tilt


def whole_copies(classes: DataFrame, cap: int, corrections: int = 6) -> DataFrame:
    """Copies of each source and size, from the expected number ``rate`` per document.

    Running totals from long to short documents are rounded, so errors cancel between
    neighbours. What is left moves one copy at a time to the size that mends it best.
    """
    source = Window.partitionBy("mix_source")
    so_far = F.sum(F.col("docs") * F.col("rate")).over(source.orderBy(F.col("size").desc()))
    before = F.coalesce(F.lag("so_far").over(source.orderBy(F.col("size").desc())), F.lit(0.0))
    out = classes.withColumn("so_far", so_far).withColumn("copies", F.floor(F.col("so_far") + 0.5) - F.floor(before + 0.5))
    out = out.withColumn("copies", F.least(F.greatest("copies", F.lit(0)), F.col("docs") * cap))
    for _ in range(corrections):
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        step = F.signum("gap").cast("long")
        allowed = (F.col("copies") + step).between(0, F.col("docs") * cap)
        gain = F.when(allowed, F.abs("gap") - F.abs(F.abs("gap") - F.col("size")))
        out = out.withColumn("gap", gap).withColumn("gain", F.struct(gain.alias("words"), F.col("size")))
        best = F.max("gain").over(source)
        out = out.withColumn("best", best).withColumn(
            "copies", F.col("copies") + F.when((F.col("best.words") > 0) & (F.col("best") == F.col("gain")), step).otherwise(0)
        )
    return out.select("mix_source", "size", "docs", "copies", "source_size", "target")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, cap: int = CAP,
    id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` repeat over the sources in the order of their names, and the mix holds ``share``
    times the words of ``docs``. Returns the columns of ``docs`` in the struct ``doc``, and size,
    source_size, target, copies and taken (words with repeats).
    """
    source = F.when(F.col(source_col).isNull(), F.lit("t")).otherwise(F.concat(F.lit("s"), source_col))  # nulls last
    docs = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("mix_id"), F.col(size_col).alias("size"), source.alias("mix_source")
    )
    classes = checkpointed(docs.groupBy("mix_source", "size").agg(F.count(F.lit(1)).alias("docs")))
    targets = checkpointed(source_targets(classes, weights, share, cap))
    tilts = solve_tilts(classes, targets, cap)
    at_cap = F.col("target") >= F.col("source_size") * float(cap) * (1 - 1e-12)
    rate = F.when(F.col("source_size") == 0, 1.0).when(at_cap, float(cap)).otherwise(
        F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.log(F.lit(float(cap)))))
    )
    rated = classes.join(targets.join(tilts, "mix_source"), "mix_source").withColumn("rate", rate)
    plan = whole_copies(rated, cap)

    buckets = max(1, -(-(classes.agg(F.sum("docs")).first()[0] or 0) // BUCKET_ROWS))
    keys = ["mix_source", "size", "bucket"]
    docs = docs.withColumn("bucket", F.pmod(F.xxhash64("mix_id"), F.lit(buckets)))
    dealt = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).join(plan, ["mix_source", "size"])
    upto = F.sum("rows").over(Window.partitionBy("mix_source", "size").orderBy("bucket"))
    extra = F.col("copies") % F.col("docs")
    dealt = dealt.withColumn("upto", upto).select(
        *keys, "source_size", "target", F.floor(F.col("copies") / F.col("docs")).alias("each"),
        (F.floor(extra * F.col("upto") / F.col("docs")) - F.floor(extra * (F.col("upto") - F.col("rows")) / F.col("docs"))).alias("more"),
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("mix_id", F.lit(1)), "mix_id"))
    mixed = docs.withColumn("place", place).join(dealt, keys)
    copies = F.col("each") + (F.col("place") <= F.col("more")).cast("long")
    return mixed.select("doc", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized).select("doc.doc_id", "size", "source_size", "target", "taken", "copies")

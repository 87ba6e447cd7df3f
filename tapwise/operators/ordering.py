"""Global row positions without a single-partition window.

Spark files have no row order, so jobs that need "the first 70% of rows" or "the k-th row"
sort by explicit keys. A window without ``partitionBy`` would pull every row into one task;
instead the frame is range-partitioned and sorted, materialised once so that both passes see
the same partitions, and each row's position is the count of rows in earlier partitions plus
its index inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwise.session import checkpointed


def global_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add a 0-based position column following ``order`` (keys should make the order total)."""
    ordered = checkpointed(
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    # One row per partition: bounded by the partition count, not the data.
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(_all_partitions_window()) - F.col("__n")).alias("__offset"),
    )
    local_index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__offset") + local_index)
        .drop("__pid", "__mid", "__offset")
    )


def _all_partitions_window():
    from pyspark.sql import Window

    return Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, 0)

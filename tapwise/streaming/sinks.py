"""An idempotent keyed upsert sink for ``foreachBatch`` on plain Parquet.

Each micro-batch writes the rows it updated into its own ``epoch=<id>`` partition (a replayed
epoch overwrites exactly its own partition) and then a commit marker. Reading the table keeps,
per key, the row of the latest committed epoch. No batch rewrites the whole table, so the cost
of a batch follows its updates, not the table size; ``compact`` writes a snapshot of the latest
rows so reads start from it instead of from every epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwise.plans.incremental import list_names, path_exists, write_marker


class UpsertTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def write_epoch(self, updates: DataFrame, epoch: int) -> None:
        if path_exists(self.spark, f"{self.root}/_commits/{epoch}"):
            return
        updates.withColumn("epoch", F.lit(int(epoch))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(f"{self.root}/updates")
        write_marker(self.spark, f"{self.root}/_commits/{epoch}")

    def snapshots(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_snapshots") if n.isdigit())

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Latest row per key: the newest snapshot plus the committed epochs after it."""
        epochs = self.committed()
        values = [c for c in columns if c not in self.keys]
        if not epochs:
            return None
        snaps = [e for e in self.snapshots() if e <= max(epochs)]
        base = snaps[-1] if snaps else -1
        newer = [e for e in epochs if e > base]
        parts = []
        if newer:
            parts.append(self.spark.read.parquet(f"{self.root}/updates").filter((F.col("epoch") > base) & (F.col("epoch") <= newer[-1]))
                         .select(*self.keys, *values, "epoch"))
        if base >= 0:
            parts.append(self.spark.read.parquet(f"{self.root}/snapshot/upto={base}")
                         .select(*self.keys, *values).withColumn("epoch", F.lit(base)))
        stored = parts[0]
        for p in parts[1:]:
            stored = stored.unionByName(p)
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("epoch")).alias("__v")
        )
        return latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values]).select(*columns)

    def compact(self, columns: Sequence[str]) -> int | None:
        """Write the current latest rows as a snapshot so reads skip the epochs it covers.

        Nothing is deleted: the snapshot is a new folder published by its marker, and readers
        start from the newest snapshot. Returns the last epoch it covers.
        """
        epochs = self.committed()
        if not epochs:
            return None
        upto = max(epochs)
        if upto in self.snapshots():
            return upto
        self.read(columns).write.mode("overwrite").parquet(f"{self.root}/snapshot/upto={upto}")
        write_marker(self.spark, f"{self.root}/_snapshots/{upto}")
        return upto

"""Incremental yearly consumption: a processed-id ledger and batch commits on plain Parquet.

Layout of a store folder::

    ledger/batch=<n>/     ids processed by batch n, with the run date
    deltas/batch=<n>/     yearly totals (object, year) of the readings new in batch n
    _commits/<n>          marker written last; a batch without it does not exist

A batch writes its ledger rows and its delta under the same batch number and publishes both at
once by writing the marker. Readers only see committed batches, so a run stopped half-way is
invisible and is simply redone (its partitions are overwritten). The result is the sum of the
committed deltas per (object, year): merging is re-aggregation, never appending duplicates.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwise.plans import readings as RD
from tapwise.sources.tables import LEDGER

log = logging.getLogger(__name__)

DELTA_COLUMNS = ["object_id", "year", "consumption_per_day", "days", "consumption"]
DELTA_SCHEMA = "object_id string, year int, consumption_per_day double, days bigint, consumption double"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def new_readings(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Readings whose id has no ledger row (ids compared exactly)."""
    ids = ledger.select(F.col("processed_id").alias("consumption_id"))
    return readings.join(ids, "consumption_id", "left_anti")


def ledger_entries(readings: DataFrame, ledger: DataFrame, run_date: dt.date) -> DataFrame:
    """Ledger rows a run appends: each unseen reading id once, stamped with the run date."""
    return (
        new_readings(readings, ledger)
        .select(F.col("consumption_id").alias("processed_id"))
        .distinct()
        .withColumn("date_processed", F.lit(run_date))
    )


def yearly_delta(readings: DataFrame, postcodes: DataFrame, min_year: int = 2010) -> DataFrame:
    """Yearly totals per object of the given readings, with the batch job's rules."""
    pieces = RD.yearly_pieces_with_region(readings, postcodes, min_year)
    return RD.yearly_totals(pieces).select(*DELTA_COLUMNS)


def merge_yearly(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta into a yearly result by re-aggregating per (object, year)."""
    both = existing.select(*DELTA_COLUMNS).unionByName(delta.select(*DELTA_COLUMNS))
    return both.groupBy("object_id", "year").agg(
        F.sum("consumption_per_day").alias("consumption_per_day"),
        F.sum("days").cast("long").alias("days"),
        F.sum("consumption").alias("consumption"),
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def reset_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Overwrite the ledger with an empty table of the same schema; the next run is a full load."""
    empty_ledger(spark).write.mode("overwrite").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


class YearlyStore:
    """Committed batches of ledger rows and yearly deltas under one folder.

    A batch that stopped before its commit is redone under its number before any later one runs, so
    everything up to the last commit is committed.
    """

    def __init__(self, spark: SparkSession, root: str, seed_ledger: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_ledger = seed_ledger

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def is_committed(self, batch: int) -> bool:
        return path_exists(self.spark, f"{self.root}/_commits/{batch}")

    def ledger(self) -> DataFrame:
        parts = self.seed_ledger.select("processed_id", "date_processed") if self.seed_ledger is not None else empty_ledger(self.spark)
        batches = self.committed()
        if batches and path_exists(self.spark, f"{self.root}/ledger"):
            stored = self.spark.read.parquet(f"{self.root}/ledger").filter(F.col("batch") <= batches[-1])
            parts = parts.unionByName(stored.select("processed_id", "date_processed"))
        return parts

    def result(self) -> DataFrame:
        batches = self.committed()
        if not batches or not path_exists(self.spark, f"{self.root}/deltas"):
            return self.spark.createDataFrame([], DELTA_SCHEMA)
        deltas = self.spark.read.parquet(f"{self.root}/deltas").filter(F.col("batch") <= batches[-1])
        return deltas.groupBy("object_id", "year").agg(
            F.sum("consumption_per_day").alias("consumption_per_day"),
            F.sum("days").cast("long").alias("days"),
            F.sum("consumption").alias("consumption"),
        )

    def delta(self, batch: int) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/deltas"):
            return self.spark.createDataFrame([], DELTA_SCHEMA)
        stored = self.spark.read.parquet(f"{self.root}/deltas").filter(F.col("batch") == batch)
        return stored.select("object_id", F.col("year").cast("int").alias("year"), *DELTA_COLUMNS[2:])

    def process(self, readings: DataFrame, postcodes: DataFrame, batch: int, run_date: dt.date,
                min_year: int = 2010) -> bool:
        """Run one batch; returns False when it was already committed or had no new ids."""
        if self.is_committed(batch):
            return False
        fresh = RD.distinct_readings(new_readings(readings, self.ledger()))
        fresh = fresh.persist()
        try:
            if fresh.limit(1).count() == 0:
                log.info("batch %d: no new readings", batch)
                return False
            # Dynamic overwrite replaces only this batch's partition, so a redone batch never
            # touches committed ones.
            entries = fresh.select(F.col("consumption_id").alias("processed_id")).withColumn(
                "date_processed", F.lit(run_date)
            ).withColumn("batch", F.lit(batch))
            entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
                f"{self.root}/ledger"
            )
            delta = yearly_delta(fresh, postcodes, min_year).withColumn("batch", F.lit(batch))
            delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
                f"{self.root}/deltas"
            )
            write_marker(self.spark, f"{self.root}/_commits/{batch}", run_date.isoformat())
            return True
        finally:
            fresh.unpersist()


def run_yearly_batch(readings: DataFrame, postcodes: DataFrame, out_dir: str, run_date: dt.date | None = None,
                     min_year: int = 2010, ledger_dir: str | None = None) -> DataFrame:
    """The full batch job: report drops, append processed ids, write the result partitioned by year.

    The ledger in ``ledger_dir`` grows with every run; each run's result has a new folder of its own.
    """
    spark = readings.sparkSession
    run_date = run_date or dt.date.today()
    RD.cleaning_report(readings, postcodes)
    ledger_path = ledger_dir or f"{out_dir}/ledger"
    ids = readings.select(F.col("consumption_id").alias("processed_id")).distinct()
    ids.withColumn("date_processed", F.lit(run_date)).write.mode("append").parquet(ledger_path)
    # Both the yearly totals and the first attributes read the distinct readings: cache them for
    # the write so the de-duplication shuffle runs once.
    kept = RD.kept_for_yearly(readings, postcodes).persist(StorageLevel.MEMORY_AND_DISK)
    result = RD.yearly_from_kept(kept, min_year)
    result.write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/result")
    kept.unpersist()
    back = spark.read.parquet(f"{out_dir}/result")
    return back.select("object_id", back["year"].cast("int").alias("year"), *[c for c in result.columns if c not in ("object_id", "year")])


def run_incremental(readings: DataFrame, ledger: DataFrame, postcodes: DataFrame, store_dir: str,
                    run_date: dt.date, min_year: int = 2010) -> DataFrame:
    """One restartable incremental run over a store seeded with the existing ledger.

    A new store first takes the readings that the ledger already covers as batch 0, the existing
    result. Every run then takes the next free batch number for the readings that neither the
    ledger nor an earlier batch holds; a batch stopped before its commit is redone under the same
    number. Returns the delta of this run (no rows when nothing was new).
    """
    spark = readings.sparkSession
    store = YearlyStore(spark, store_dir)
    if not store.is_committed(0):
        seen_ids = ledger.select(F.col("processed_id").alias("consumption_id"))
        already = readings.join(seen_ids, "consumption_id", "left_semi")
        store.process(already, postcodes, 0, run_date, min_year)
        if not store.is_committed(0):
            write_marker(spark, f"{store_dir}/_commits/0", run_date.isoformat())
    store.seed_ledger = ledger
    batch = max(store.committed()) + 1
    if store.process(readings, postcodes, batch, run_date, min_year):
        return store.delta(batch)
    return spark.createDataFrame([], DELTA_SCHEMA)

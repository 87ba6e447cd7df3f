"""Structured Streaming versions of the ingest jobs.

All read files as a stream with an explicit schema, keep their progress in a checkpoint
folder for restart, and write each micro-batch idempotently (a replayed batch id changes
nothing). None uses a watermark: old readings, late reviews and out-of-order telemetry are
always accepted, as the batch jobs accept them. The aggregation state is bounded by the key
space (days x regions, zones x days), not by the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwise.functions.parse import utc_day, utc_instant
from tapwise.plans.incremental import YearlyStore
from tapwise.plans.rentals import ACTIVITY_FROM, listing_regions
from tapwise.plans.telemetry import DAILY_HI, DAILY_LO, KEY
from tapwise.sources.tables import READINGS, REVIEWS, TELEMETRY
from tapwise.streaming.sinks import UpsertTable

OUTAGE_MINUTES = 360


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_yearly_consumption(spark: SparkSession, readings_path: str, postcodes: DataFrame, out_root: str,
                              run_date: dt.date | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream reading files into the yearly object result.

    Each micro-batch drops ids already in the ledger, appends its new ids to the ledger and
    its yearly delta to the result, committed together under the batch id. Returns the result
    after all available files: sums of the committed deltas per (object, year).
    """
    run_date = run_date or dt.date.today()
    store = YearlyStore(spark, f"{out_root}/store")
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(readings_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        store.process(batch, postcodes, int(epoch), run_date)

    _run(stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint").foreachBatch(handle))
    return store.result()


def stream_review_activity(spark: SparkSession, reviews_path: str, listings: DataFrame, neighbourhoods: DataFrame,
                           out_root: str, from_date: str = ACTIVITY_FROM) -> DataFrame:
    """Stream review files into counts per (review_date, region) upserted into a keyed table."""
    resolved = listing_regions(listings, neighbourhoods)
    counts = (
        spark.readStream.schema(REVIEWS)
        .parquet(reviews_path)
        .filter(F.col("review_date") >= F.to_date(F.lit(from_date)))
        .join(resolved, "listing_id", "inner")
        .groupBy("review_date", "region")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    table = UpsertTable(spark, f"{out_root}/table", ["review_date", "region"])
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(lambda df, epoch: table.write_epoch(df, epoch))
    )
    table.compact(["review_date", "region", "reviews"])
    return _or_empty(spark, table.read(["review_date", "region", "reviews"]), "review_date date, region string, reviews bigint")


def stream_telemetry_daily(spark: SparkSession, telemetry_path: str, out_root: str, lo: dt.datetime = DAILY_LO,
                           hi: dt.datetime = DAILY_HI, divisor: float = 60.0) -> DataFrame:
    """Stream minute samples into daily totals per zone, upserted into a keyed table."""
    daily = (
        spark.readStream.schema(TELEMETRY)
        .parquet(telemetry_path)
        .filter((F.col("ts") >= utc_instant(lo)) & (F.col("ts") <= utc_instant(hi)))
        .groupBy(KEY, utc_day("ts").alias("day"))
        .agg((F.sum(F.coalesce("demand_m3", F.lit(0.0))) / divisor).alias("demand"))
    )
    table = UpsertTable(spark, f"{out_root}/table", [KEY, "day"])
    _run(
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(lambda df, epoch: table.write_epoch(df, epoch))
    )
    table.compact([KEY, "day", "demand"])
    result = _or_empty(spark, table.read([KEY, "day", "demand"]), f"{KEY} bigint, day date, demand double")
    return result.withColumn("day_of_year", F.dayofyear("day"))


def stream_supply_outages(spark: SparkSession, telemetry_path: str, out_root: str, longest: int = OUTAGE_MINUTES) -> DataFrame:
    """Stream minute samples and find the periods over ``longest`` minutes without a valid one, per zone.

    Time is cut into buckets as long as a period may last, so a longer one always crosses a border: it
    lies between the last sample of a bucket and the first of the next one that has any. The stream keeps these two per bucket.
    Samples may arrive in any order; a late one moves them, and with them the outages on both sides.
    """
    micros = longest * 60_000_000
    ends = (
        spark.readStream.schema(TELEMETRY)
        .parquet(telemetry_path)
        .filter(F.col("demand_m3").isNotNull())
        .groupBy(KEY, F.floor(F.unix_micros("ts") / micros).alias("bucket"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    columns = [KEY, "bucket", "first", "last"]
    table = UpsertTable(spark, f"{out_root}/table", columns[:2])
    _run(
        ends.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(lambda df, epoch: table.write_epoch(df, epoch))
    )
    table.compact(columns)
    known = _or_empty(spark, table.read(columns), f"{KEY} bigint, bucket bigint, first timestamp, last timestamp")
    before = F.lag("last").over(Window.partitionBy(KEY).orderBy("bucket"))
    silence = F.unix_micros("outage_end") - F.unix_micros("outage_start")
    pairs = known.select(KEY, before.alias("outage_start"), F.col("first").alias("outage_end")).filter(silence > micros)
    return pairs.withColumn("minutes", F.floor(silence / 60_000_000))


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)

"""Daily spread of in-scope readings and the customer-segment totals built on it.

The daily table is computed with a sweep line per (object type, postcode): boundary events are
summed per key and day and only covered segments are expanded, so its cost follows the size of
the result rather than readings x days. Segment totals skip the daily table altogether: a
reading's rate times its inclusive days of overlap with a year equals the sum of that rate
over the year's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.operators import intervals
from tapwise.operators.relational import lookup_join
from tapwise.plans.readings import IN_SCOPE_TYPES, UNDETERMINED, distinct_readings

SEGMENT_FROM = "2010-01-01"


def in_scope_readings(readings: DataFrame) -> DataFrame:
    """Distinct in-scope readings with both dates and a postcode, non-zero usage, and their rate."""
    filtered = readings.filter(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & F.col("postcode").isNotNull()
        & F.col("object_type").isin(IN_SCOPE_TYPES)
        & (F.col("consumption").isNull() | (F.col("consumption") != 0))
    )
    kept = distinct_readings(filtered, ["consumption_id", "start_date", "end_date", "consumption", "postcode", "object_type"])
    return kept.withColumn("rate", intervals.safe_rate("consumption", intervals.day_count()))


def daily_type_postcode_consumption(readings: DataFrame) -> DataFrame:
    """Sum of daily rates per day, object type and postcode over covering readings.

    A reading covers every day from the earlier to the later of its dates, both included.
    """
    spread = in_scope_readings(readings).withColumn("__first", F.least("start_date", "end_date")).withColumn(
        "__last", F.greatest("start_date", "end_date")
    )
    daily = intervals.sweep_daily_totals(spread, ["object_type", "postcode"], "__first", "__last", "rate", out="avg_day")
    return daily.select("day", "object_type", "postcode", "avg_day")


def write_daily_table(daily: DataFrame, path: str, shards: int | None = None) -> DataFrame:
    """Write daily rows as date-range shards and read them back as one dataset.

    The shard count defaults to the session's shuffle parallelism, so it grows with the cluster
    rather than staying at a fixed number of files.
    """
    n = shards or int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    daily.repartitionByRange(n, "day").write.mode("overwrite").parquet(path)
    return daily.sparkSession.read.parquet(path)


def segment_cluster_yearly(readings: DataFrame, postcodes: DataFrame, from_date: str = SEGMENT_FROM) -> DataFrame:
    """Yearly consumption per borough and customer cluster (type suffix + '_' + segment)."""
    yearly = intervals.inclusive_year_overlap(in_scope_readings(readings), from_date).withColumn(
        "value", F.coalesce(F.col("rate") * F.col("days"), F.lit(0.0))
    )
    segments = postcodes.select("postcode", "borough", "segment")
    joined = lookup_join(yearly, segments, "postcode", "left").filter(
        F.col("borough").isNotNull() & F.col("segment").isNotNull()
    )
    cluster = F.concat(F.substring("object_type", -2, 2), F.lit("_"), F.col("segment"))
    return (
        joined.groupBy("borough", cluster.alias("object_cluster"), "year")
        .agg(F.sum("value").alias("consumption"))
        .select("borough", "object_cluster", "year", "consumption")
    )


def class_totals_by_region_year(clusters: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Metered totals per region, class (HB households, ZB businesses) and year."""
    exclude = [UNDETERMINED] if exclude is None else exclude
    kept = clusters.withColumnRenamed("borough", "region")
    if exclude:
        kept = kept.filter(~F.coalesce(F.col("region").isin(exclude), F.lit(False)))
    return kept.groupBy("region", F.substring("object_cluster", 1, 2).alias("obj_class"), "year").agg(
        F.sum("consumption").alias("consumption")
    )


def class_year_totals(class_totals: DataFrame) -> DataFrame:
    """Totals per class and year: the sum of the regional rows."""
    return class_totals.groupBy("obj_class", "year").agg(F.sum("consumption").alias("consumption"))


def class_year_pivot(clusters: DataFrame) -> DataFrame:
    """Consumption per object cluster and year, summed over boroughs (long form)."""
    return clusters.groupBy("object_cluster", "year").agg(F.sum("consumption").alias("consumption"))


def class_year_wide(long: DataFrame, years: list[int]) -> DataFrame:
    """Wide form of ``class_year_pivot``: one column per year, null where nothing was metered."""
    return long.groupBy("object_cluster").pivot("year", years).agg(F.first("consumption"))

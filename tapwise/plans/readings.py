"""Meter-reading jobs: validation, daily rates, yearly and monthly proration, yearly totals.

A reading is the quantity an object used between two dates. Exports repeat whole rows now and
then, so every job first keeps one row per ``consumption_id`` (a hash shuffle on a uniformly
spread id; a bulk meter holding many rows does not skew it). Proration is a narrow ``explode``
of a clamped year or month sequence, and the yearly totals are combined map-side before the
shuffle on (object, year).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwise.operators import intervals
from tapwise.operators.relational import bounded_broadcast, first_non_null, lookup_join

log = logging.getLogger(__name__)

IN_SCOPE_TYPES = ["HHO", "HHB", "GZB", "KZB", "KZO"]
UNDETERMINED = "Undetermined"
ATTRIBUTE_COLUMNS = ["estimated", "postcode", "city", "object_type", "region"]
READING_ORDER = ["start_date", "end_date", "consumption_id"]


# Columns the allocation jobs read; attribute columns are added where a job reports them.
ALLOCATION_COLUMNS = ["consumption_id", "object_id", "start_date", "end_date", "consumption", "postcode", "object_type"]


def distinct_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per reading id, keeping ``columns`` (which must include the id).

    Copies of a reading are identical rows, so a distinct over the needed columns is one row
    per id. Grouping on the columns themselves keeps the de-duplication a hash aggregate (no
    sort) and lets the scan read only those columns.
    """
    cols = columns or readings.columns
    return readings.select(*cols).distinct()


def with_rate(readings: DataFrame) -> DataFrame:
    """Adds ``period`` (end - start in days) and ``rate`` (consumption per day, null at 0 days)."""
    return readings.withColumn("period", intervals.day_count()).withColumn(
        "rate", intervals.safe_rate("consumption", "period")
    )


def mapped_readings(readings: DataFrame, postcodes: DataFrame, min_year: int | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Distinct readings with both dates whose postcode has a region, plus period and rate.

    Copies of a reading are identical rows, so filters and the (broadcast) region lookup run
    before de-duplication: the filters reach the Parquet scan and unmapped rows never enter
    the shuffle. With ``min_year``, readings ending before that year (which yield no piece) are
    skipped at the scan as well.
    """
    regions = postcodes.select("postcode", "region")
    kept = readings.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    if min_year is not None:
        kept = kept.filter(F.col("end_date") >= F.lit(dt.date(min_year, 1, 1)))
    kept = kept.select(*(columns or ALLOCATION_COLUMNS))
    return with_rate(distinct_readings(lookup_join(kept, regions, "postcode", "inner")))


def reading_daily_rate(readings: DataFrame) -> DataFrame:
    """Per reading: length in days and average daily consumption."""
    both = readings.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    out = with_rate(distinct_readings(both, ["consumption_id", "object_id", "start_date", "end_date", "consumption"]))
    return out.select("consumption_id", "object_id", F.col("period").alias("period_days"), "rate")


def prorate_yearly_pieces(readings: DataFrame, postcodes: DataFrame, min_year: int = 2010) -> DataFrame:
    """Kept yearly pieces of every mapped reading, with the yearly job's day counting."""
    pieces = intervals.yearly_pieces(mapped_readings(readings, postcodes, min_year), min_year=min_year)
    return pieces.select(
        "consumption_id", "object_id", "piece_start", "piece_end", "year", "days", "rate", "quantity"
    )


def prorate_yearly_exact(readings: DataFrame, min_year: int = 2010) -> DataFrame:
    """Exact year shares of each reading by day overlap of [start, end); shares sum to the reading."""
    usable = readings.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & F.col("consumption").isNotNull()
        & (F.col("end_date") >= F.col("start_date")) & (F.col("end_date") >= F.lit(dt.date(min_year, 1, 1)))
    )
    cols = ["consumption_id", "object_id", "start_date", "end_date", "consumption"]
    shares = intervals.exact_yearly_shares(distinct_readings(usable, cols), min_year=min_year)
    return shares.select("consumption_id", "object_id", "year", "days", "quantity")


def prorate_monthly_pieces(readings: DataFrame, postcodes: DataFrame, min_year: int = 2010) -> DataFrame:
    """Kept monthly pieces of every mapped reading, the yearly rules applied to months."""
    pieces = intervals.monthly_pieces(mapped_readings(readings, postcodes, min_year), min_year=min_year)
    return pieces.select("consumption_id", "object_id", "piece_start", "piece_end", "month", "days", "quantity")


def yearly_pieces_with_region(readings: DataFrame, postcodes: DataFrame, min_year: int = 2010) -> DataFrame:
    """Kept yearly pieces carrying the region and object type of their reading."""
    return intervals.yearly_pieces(mapped_readings(readings, postcodes, min_year), min_year=min_year)


def yearly_totals(pieces: DataFrame) -> DataFrame:
    """Sum pieces per object and year: rates, days and quantities (nulls count 0)."""
    return pieces.groupBy("object_id", "year").agg(
        F.coalesce(F.sum("rate"), F.lit(0.0)).alias("consumption_per_day"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("days"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("consumption"),
    )


def object_attributes(kept: DataFrame) -> DataFrame:
    """Each object's first non-null estimated flag, postcode, city, type and region."""
    return first_non_null(kept, ["object_id"], READING_ORDER, ATTRIBUTE_COLUMNS)


def yearly_object_consumption(readings: DataFrame, postcodes: DataFrame, min_year: int = 2010) -> DataFrame:
    """Consumption per object and year from readings split at each 1 January.

    Readings without both dates or with an unmapped postcode are dropped; pieces before
    ``min_year`` or crossing a year end are discarded. Attributes are each object's first
    non-null values among its kept readings, ordered by start, end and id.
    """
    return yearly_from_kept(kept_for_yearly(readings, postcodes), min_year)


def kept_for_yearly(readings: DataFrame, postcodes: DataFrame) -> DataFrame:
    """The distinct mapped readings with the attribute columns the yearly result reports."""
    return mapped_readings(readings, postcodes, columns=ALLOCATION_COLUMNS + ["estimated", "city"])


def yearly_from_kept(kept: DataFrame, min_year: int = 2010) -> DataFrame:
    """Yearly totals and first attributes from already cleaned, distinct readings.

    A job that caches ``kept`` runs the de-duplication shuffle once for both branches.
    """
    totals = yearly_totals(intervals.yearly_pieces(kept, min_year=min_year))
    attrs = object_attributes(kept)
    return totals.join(attrs, "object_id", "left").select(
        "object_id", "year", "consumption_per_day", "days", "consumption", *ATTRIBUTE_COLUMNS
    )


def cleaning_report(readings: DataFrame, postcodes: DataFrame) -> dict[str, int]:
    """Counts of readings dropped for missing dates and for unmapped postcodes, in one pass."""
    regions = bounded_broadcast(postcodes.select("postcode", F.lit(True).alias("__mapped")))
    distinct = distinct_readings(readings, ["consumption_id", "start_date", "end_date", "postcode"])
    row = (
        distinct.join(regions, "postcode", "left")
        .agg(
            F.count_if(F.col("start_date").isNull() | F.col("end_date").isNull()).alias("null_dates"),
            F.count_if(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & F.col("__mapped").isNull()).alias(
                "unmapped_postcodes"
            ),
        )
        .first()
    )
    report = {"null_dates": int(row["null_dates"] or 0), "unmapped_postcodes": int(row["unmapped_postcodes"] or 0)}
    log.info("dropped null dates: %(null_dates)d, unmapped postcodes: %(unmapped_postcodes)d", report)
    return report


def quarantine_rules() -> list:
    """Validation rules in the order they are checked: (reason code, broken condition)."""
    return [
        ("null_start", F.col("start_date").isNull()),
        ("null_end", F.col("end_date").isNull()),
        ("reversed", F.col("end_date") < F.col("start_date")),
        ("zero_length", F.col("end_date") == F.col("start_date")),
        ("null_consumption", F.col("consumption").isNull()),
        ("unmapped_postcode", F.col("__mapped").isNull()),
        ("out_of_scope_type", ~F.coalesce(F.col("object_type").isin(IN_SCOPE_TYPES), F.lit(False))),
    ]


def validate_readings(readings: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Distinct readings with ``reason``: the first rule each breaks, null when clean."""
    mapped = bounded_broadcast(postcodes.select("postcode", F.lit(True).alias("__mapped")))
    cols = ["consumption_id", "object_id", "start_date", "end_date", "consumption", "postcode", "object_type"]
    checked = distinct_readings(readings, cols).join(mapped, "postcode", "left")
    reason = F.lit(None).cast("string")
    for code, broken in reversed(quarantine_rules()):
        reason = F.when(broken, F.lit(code)).otherwise(reason)
    return checked.withColumn("reason", reason).drop("__mapped")


def reading_validation_quarantine(readings: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Failing readings with the code of the first rule they break."""
    return validate_readings(readings, postcodes).filter(F.col("reason").isNotNull()).select("consumption_id", "reason")


def region_year_consumption(readings: DataFrame, postcodes: DataFrame, min_year: int = 2010) -> DataFrame:
    """Consumption, days and contributing readings per region and year from the yearly pieces."""
    pieces = yearly_pieces_with_region(readings, postcodes, min_year)
    # A reading yields at most one piece per year, so counting pieces counts distinct readings.
    return pieces.groupBy("region", "year").agg(
        F.sum("quantity").alias("consumption"),
        F.sum("days").cast("long").alias("days"),
        F.count(F.lit(1)).cast("long").alias("readings"),
    )


def region_daily_totals(readings: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Daily consumption per region, each forward reading spread evenly over [start, end)."""
    regions = postcodes.select("postcode", "region")
    forward = distinct_readings(
        readings.filter(F.col("consumption").isNotNull() & (F.col("start_date") < F.col("end_date"))),
        ["consumption_id", "start_date", "end_date", "consumption", "postcode"],
    )
    spread = with_rate(lookup_join(forward, regions, "postcode", "inner")).withColumn(
        "last_day", F.date_sub("end_date", 1)
    )
    return intervals.sweep_daily_totals(spread, ["region"], "start_date", "last_day", "rate", out="consumption").select(
        "region", "day", "consumption"
    )


def object_first_attributes(readings: DataFrame) -> DataFrame:
    """Each object's first non-null attributes over all its readings, column by column."""
    return first_non_null(readings, ["object_id"], READING_ORDER, ["estimated", "postcode", "city", "object_type"])


def long_object_years_audit(yearly: DataFrame, max_days: int = 365) -> DataFrame:
    """Object-years whose allocated days exceed ``max_days`` (overlapping or repeated readings)."""
    return yearly.filter(F.col("days") > max_days).select("object_id", "year", "days", "consumption", "region")


def undetermined_vs_known_usage(yearly: DataFrame) -> DataFrame:
    """Mean yearly usage of objects in the undetermined region against those in known regions."""
    return (
        yearly.groupBy((F.col("region") == UNDETERMINED).alias("undetermined"))
        .agg(F.count(F.lit(1)).alias("object_years"), F.sum("consumption").alias("total"))
        .withColumn("mean_consumption", F.col("total") / F.col("object_years"))
    )


def top_objects_per_region_year(yearly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest consumers per region and year; ties broken by object id.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the shuffle, so
    no region-year is gathered whole into one task.
    """
    w = Window.partitionBy("region", "year").orderBy(F.col("consumption").desc_nulls_last(), F.col("object_id"))
    return (
        yearly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("region", "year", "rank", "object_id", "consumption", "object_type")
    )


def approx_active_objects(readings: DataFrame, postcodes: DataFrame, min_year: int = 2010, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct objects with allocated consumption per region and year.

    A HyperLogLog sketch of 16 KB per group has a standard error below 1%; small groups are counted
    from a list of hashes, which is exact but for hash collisions.
    """
    pieces = yearly_pieces_with_region(readings, postcodes, min_year)
    return pieces.groupBy("region", "year").agg(F.hll_sketch_estimate(F.hll_sketch_agg("object_id", log2_buckets)).alias("objects"))


def year_type_region_scaffold(readings: DataFrame, postcodes: DataFrame, first_year: int = 2010,
                              last_year: int = 2020) -> DataFrame:
    """Dense year x type x region grid of yearly piece quantities, 0 where nothing was metered."""
    pieces = yearly_pieces_with_region(readings, postcodes, first_year).filter(F.col("object_type").isin(IN_SCOPE_TYPES))
    values = pieces.groupBy("year", "object_type", "region").agg(F.sum("quantity").alias("consumption"))
    grid = (
        postcodes.select("region").distinct()
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .withColumn("object_type", F.explode(F.array(*[F.lit(t) for t in IN_SCOPE_TYPES])))
    )
    return (
        grid.join(values, ["year", "object_type", "region"], "left")
        .select("year", "object_type", "region", F.coalesce("consumption", F.lit(0.0)).alias("consumption"))
    )

"""Lands the utility's text exports as typed tables, with control totals to compare with the sender's.

Readings come with commas, a header and a leading running number; telemetry without header, with ``|`` between
values and UTC times ending in Z; weather with semicolons, a header and decimal commas. A value may be quoted
and then hold separators, quotes (doubled) and line breaks; nothing between separators is a null, and
``""`` an empty text. Lines that don't fit the schema are set aside, never dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapwise.functions.parse import decimal_comma, parse_utc, utc_day
from tapwise.sources.tables import READINGS, TELEMETRY, WEATHER

BROKEN = "broken_line"
NO_VALUE = "\x00"  # stands for nothing between separators, so that an empty text stays apart
QUOTING = {"quote": '"', "escape": '"', "emptyValue": "", "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class Export(NamedTuple):
    """How one export is written, and which day and amount its control totals use."""

    schema: T.StructType
    as_text: dict[str, Column]  # columns read as text and how they become values
    options: dict
    day: Column
    amount: str
    numbered: bool = False


EXPORTS = {
    "readings": lambda: Export(READINGS, {}, {"sep": ",", "header": True}, F.col("end_date"), "consumption", numbered=True),
    "telemetry": lambda: Export(TELEMETRY, {"ts": parse_utc("ts")}, {"sep": "|", "header": False}, utc_day("ts"), "demand_m3"),
    "weather": lambda: Export(
        WEATHER, {c: decimal_comma(c) for c in ("sun_hours", "temperature", "rain_hours")}, {"sep": ";", "header": True}, F.col("obs_date"), "temperature"
    ),
}
MUST_PARSE = {"ts"}  # a text here that is no value makes the line unfit; elsewhere it is a missing measure


def read_export(spark: SparkSession, path: str, export: Export) -> DataFrame:
    """Typed rows; ``broken_line`` holds the text of a line that doesn't fit, and is null otherwise."""
    fields = [T.StructField(f.name, T.StringType() if f.name in export.as_text else f.dataType) for f in export.schema]
    number = [T.StructField("running_number", T.LongType())] * export.numbered
    schema = T.StructType([*number, *fields, T.StructField(BROKEN, T.StringType())])
    options = QUOTING | export.options | {"nullValue": NO_VALUE, "columnNameOfCorruptRecord": BROKEN}
    raw = spark.read.schema(schema).options(**options).csv(path).drop("running_number")
    unfit = F.col(BROKEN)
    for name in sorted(MUST_PARSE & set(export.as_text)):
        unfit = F.coalesce(unfit, F.when(F.col(name).isNotNull() & export.as_text[name].isNull(), F.to_csv(F.struct(*[f.name for f in fields]))))
    return raw.withColumn(BROKEN, unfit).withColumns(export.as_text)


def land_export(spark: SparkSession, name: str, source: str, target: str) -> DataFrame:
    """Writes the typed table to ``target`` in one pass, unfit lines in a folder of their own, and reads the table back."""
    rows = read_export(spark, source, EXPORTS[name]())
    rows.withColumn("fits", F.col(BROKEN).isNull()).write.partitionBy("fits").parquet(target)
    return spark.read.schema(T.StructType([*rows.schema, T.StructField("fits", T.BooleanType())])).parquet(target).filter("fits").drop("fits", BROKEN)


def set_aside(spark: SparkSession, target: str) -> DataFrame:
    """The lines of a landed export that didn't fit its schema."""
    return spark.read.schema(f"{BROKEN} string, fits boolean").parquet(target).filter("NOT fits").select(BROKEN)


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """Rows, missing values and summed amount per year of one landed table."""
    export = EXPORTS[name]()
    missing = sum((F.col(c).isNull().cast("int") for c in table.columns), F.lit(0))
    return table.groupBy(F.lit(name).alias("export"), F.year(export.day).alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("nulls"), F.sum(F.coalesce(F.col(export.amount), F.lit(0.0))).alias("amount")
    )


def land_text_exports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Lands ``source/<export>`` of every kind as ``target/<export>`` and returns the control totals."""
    totals = [control_totals(land_export(spark, name, f"{source}/{name}", f"{target}/{name}"), name) for name in EXPORTS]
    out = totals[0]
    for part in totals[1:]:
        out = out.unionByName(part)
    return out

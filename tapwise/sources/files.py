"""Readers and writers for the exported text files and landed feature files.

Every reader takes an explicit schema: nothing is inferred at run time, so a changed export
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapwise.functions.parse import decimal_comma, parse_utc


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", index_column: bool = False,
             header: bool = True) -> DataFrame:
    """Headered CSV with a declared schema; a leading unnamed index column can be discarded."""
    fields = ([T.StructField("__index", T.StringType())] if index_column else []) + list(schema.fields)
    df = spark.read.schema(T.StructType(fields)).option("header", header).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    return df.drop("__index") if index_column else df


def read_telemetry_text(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Headerless delimited telemetry (ISO time with 'Z', demand, status) as typed columns."""
    raw = spark.read.schema("ts_text string, demand_m3 double, data_status string").option("sep", sep).csv(path)
    return raw.select(parse_utc("ts_text").alias("ts"), "demand_m3", "data_status")


def read_decimal_comma_csv(spark: SparkSession, path: str, text_schema: T.StructType, measures: list[str],
                           sep: str = ";", blank_as_zero: bool = False) -> DataFrame:
    """Semicolon CSV whose measures use a decimal comma; blanks become null, or 0 when asked."""
    df = spark.read.schema(text_schema).option("header", True).option("sep", sep).csv(path)
    out = {}
    for m in measures:
        v = decimal_comma(F.coalesce(F.col(m), F.lit("")))
        out[m] = F.coalesce(v, F.lit(0.0)) if blank_as_zero else v
    return df.withColumns(out)


FEATURE_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ])),
    ]))),
])


def read_features(spark: SparkSession, path: str, properties: dict[str, str]) -> DataFrame:
    """GeoJSON feature collections (one per file) to rows: chosen properties, typed, plus the
    polygon rings as ``geometry``."""
    fc = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).json(path)
    feats = fc.select(F.explode("features").alias("f"))
    cols = [F.col("f.properties").getItem(name).cast(dtype).alias(name) for name, dtype in properties.items()]
    return feats.select(*cols, F.col("f.geometry.coordinates").alias("geometry"))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite a result table as headered CSV."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append to a Parquet table, creating it when absent."""
    df.write.mode("append").parquet(path)


def write_sharded(df: DataFrame, path: str, by: str, shards: int) -> DataFrame:
    """Write ``shards`` range-partitioned files ordered by ``by`` and read them back as one."""
    df.repartitionByRange(shards, by).sortWithinPartitions(by).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Lookup dimensions: key checks, persistence and postcode range expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwise.operators.relational import duplicated_keys


class DuplicateLookupKey(ValueError):
    """A lookup table holds a key more than once."""


def lookup_key_check(lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Duplicated keys of each lookup: (lookup, key as text, rows). Empty when all pass."""
    reports = [duplicated_keys(df, key, name) for name, (df, key) in lookups.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def persist_lookups(lookups: dict[str, tuple[DataFrame, str]], out_dir: str) -> DataFrame:
    """Write every lookup as a table after checking its keys.

    The report of repeated keys is written first, as ``duplicate_keys``; any row in it is an error.
    """
    path = f"{out_dir}/duplicate_keys"
    lookup_key_check(lookups).write.mode("overwrite").parquet(path)
    report = next(iter(lookups.values()))[0].sparkSession.read.parquet(path)
    repeated = report.count()
    if repeated:
        raise DuplicateLookupKey(f"{repeated} lookup keys repeat; see {path}")
    for name, (df, _key) in lookups.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return report


def load_lookup(spark, path: str, key: str) -> DataFrame:
    """Read a persisted lookup and verify its key is unique."""
    df = spark.read.parquet(path)
    dupes = duplicated_keys(df, key, path).limit(1).collect()
    if dupes:
        raise DuplicateLookupKey(f"{path}: key {dupes[0]['key']} repeats")
    return df


def postcode_ranges(postcodes: DataFrame) -> DataFrame:
    """Maximal runs of consecutive postcodes sharing a region, as (region, start, length)."""
    w = Window.partitionBy("region").orderBy("postcode")
    islands = postcodes.select("region", "postcode").withColumn("__grp", F.col("postcode") - F.row_number().over(w))
    return islands.groupBy("region", "__grp").agg(
        F.min("postcode").alias("start"), F.count(F.lit(1)).cast("int").alias("length")
    ).drop("__grp")


def expand_code_ranges(ranges: DataFrame) -> DataFrame:
    """One row per code in [start, start + length) for ranges of positive length."""
    return ranges.filter(F.col("length") > 0).select(
        F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("postcode"), "region"
    )

"""Object register cleaning: the per-object export of type, reading count and yearly usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTER = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("yearly_consumption", T.DoubleType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("ref_begin", T.DateType()),
    T.StructField("ref_end", T.DateType()),
    T.StructField("type_since", T.DateType()),
])
EXCLUDED_TYPES = ["ENG", "IND", "GZB"]


def clean_object_register(register: DataFrame, exclude=EXCLUDED_TYPES, lo: dt.date = dt.date(2010, 1, 1),
                          hi: dt.date = dt.date(2020, 8, 31)) -> DataFrame:
    """Drop excluded types (nulls kept) and objects without a reading count, fill numeric gaps
    with 0, keep objects whose type date falls in [lo, hi], and add its year, month and day."""
    kept = register.filter(~F.coalesce(F.col("object_type").isin(list(exclude)), F.lit(False)))
    kept = kept.filter(F.col("n_readings").isNotNull()).na.fill(0, subset=["yearly_consumption"])
    kept = kept.filter(F.col("type_since").between(F.lit(lo), F.lit(hi)))
    return kept.withColumns({
        "year": F.year("type_since"), "month": F.month("type_since"), "day": F.dayofmonth("type_since"),
    })


def register_monthly_mean(clean: DataFrame) -> DataFrame:
    """Mean yearly consumption of registered objects by the month their type took effect."""
    return clean.groupBy("year", "month").agg(F.avg("yearly_consumption").alias("mean_consumption"),
                                               F.count(F.lit(1)).alias("objects"))

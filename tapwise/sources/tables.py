"""Explicit schemas of the utility's tables and a reader that applies them.

Reading with a declared schema keeps types stable across exports and lets the Parquet scan
push filters and prune columns; nothing is inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURE_COLUMNS = [
    "population",
    "total_households",
    "single_person_households",
    "households_wo_children",
    "unemployment_ww",
    "number_of_jobs",
    "rental_reviews",
    "overnight_stays_hotels",
    "places_to_eat",
    "high_income",
    "natural_gas_m3",
    "electricity_kwh",
    "built_1965_to_1975",
]

READINGS = T.StructType(
    [
        T.StructField("consumption_id", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("estimated", T.StringType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("postcode", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("object_type", T.StringType()),
    ]
)

LEDGER = T.StructType(
    [T.StructField("processed_id", T.StringType()), T.StructField("date_processed", T.DateType())]
)

POSTCODES = T.StructType(
    [
        T.StructField("postcode", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

TELEMETRY = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("demand_m3", T.DoubleType()),
        T.StructField("data_status", T.StringType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("obs_date", T.DateType()),
        T.StructField("sun_hours", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("rain_hours", T.StringType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("reviewer_id", T.LongType()),
    ]
)

NEIGHBOURHOOD_REGIONS = T.StructType(
    [T.StructField("neighbourhood", T.StringType()), T.StructField("region", T.StringType())]
)

REGION_FEATURES = T.StructType(
    [
        T.StructField("scenario", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

HOTELS = T.StructType(
    [
        T.StructField("hotel_no", T.IntegerType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("beds", T.IntegerType()),
    ]
)

HOTEL_REGIONS = T.StructType(
    [T.StructField("district_code", T.StringType()), T.StructField("region", T.StringType())]
)

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

AREAS = T.StructType(
    [
        T.StructField("municipality", T.StringType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("water", T.StringType()),
        T.StructField("housing_stock", T.IntegerType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

PLANNING = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("obj_class", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("kind", T.StringType()),
    ]
)

OBJECT_REGISTER = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("readings_count", T.LongType()),
        T.StructField("yearly_consumption", T.DoubleType()),
        T.StructField("type_since", T.DateType()),
        T.StructField("reference_date", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "object_register": OBJECT_REGISTER,
    "planning": PLANNING,
    "readings": READINGS,
    "ledger": LEDGER,
    "postcodes": POSTCODES,
    "telemetry": TELEMETRY,
    "weather": WEATHER,
    "listings": LISTINGS,
    "reviews": REVIEWS,
    "neighbourhood_regions": NEIGHBOURHOOD_REGIONS,
    "region_features": REGION_FEATURES,
    "hotels": HOTELS,
    "hotel_regions": HOTEL_REGIONS,
    "areas": AREAS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, path).readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

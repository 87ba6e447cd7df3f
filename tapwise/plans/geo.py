"""Service-area geography: land districts, polygon areas and centres, map reprojection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.operators.geometry import polygon_area_centroid, rd_to_web_mercator

SPLIT_MUNICIPALITIES = ["Amberstad"]


def distinct_areas(areas: DataFrame) -> DataFrame:
    return areas.dropDuplicates(["district_code"])


def service_areas(areas: DataFrame, split: list[str] | None = None) -> DataFrame:
    """Land districts with their service region: the district for split municipalities, else
    the whole municipality."""
    split = SPLIT_MUNICIPALITIES if split is None else split
    land = distinct_areas(areas).filter(F.col("water") == "NO")
    is_split = F.coalesce(F.col("municipality").isin(split), F.lit(False))
    region = F.when(is_split, F.col("district_name")).otherwise(F.col("municipality"))
    return land.select("district_code", "municipality", region.alias("region"), "housing_stock")


def area_centroids(areas: DataFrame) -> DataFrame:
    """Area (holes subtracted) and area-weighted centre of each district polygon."""
    out = distinct_areas(areas).select("district_code", polygon_area_centroid("geometry").alias("g"))
    return out.select("district_code", "g.area", "g.cx", "g.cy")


def area_web_mercator(areas: DataFrame) -> DataFrame:
    """District polygons reprojected to web Mercator for map layers."""
    return distinct_areas(areas).select(
        "district_code", "municipality", "district_name", "water", "housing_stock",
        rd_to_web_mercator("geometry").alias("geometry"),
    )


def region_centroids(areas: DataFrame, split: list[str] | None = None) -> DataFrame:
    """Area-weighted centre of each service region over its land districts."""
    regions = service_areas(areas, split).select("district_code", "region")
    parts = area_centroids(areas).join(regions, "district_code")
    return parts.groupBy("region").agg(
        F.sum("area").alias("area"),
        (F.sum(F.col("cx") * F.col("area")) / F.sum("area")).alias("cx"),
        (F.sum(F.col("cy") * F.col("area")) / F.sum("area")).alias("cy"),
    )

"""Short-stay rental activity: reviews per date and region, and the unmatched-key reports.

Review counts are highly skewed across listings, so reviews are first counted per
(listing, date) with a map-side combine; only those counts meet the listings table, which is
broadcast when its checked size allows and shuffle-joined otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.operators.relational import bounded_broadcast, unmatched

log = logging.getLogger(__name__)

ACTIVITY_FROM = "2010-01-01"


def listing_regions(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings that resolve to a region (exact name match) and have coordinates."""
    return (
        listings.filter(F.col("neighbourhood").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("listing_id", "neighbourhood")
        .join(bounded_broadcast(neighbourhoods.select("neighbourhood", "region")), "neighbourhood", "inner")
        .select("listing_id", "region")
    )


def review_counts(reviews: DataFrame, from_date: str = ACTIVITY_FROM) -> DataFrame:
    """Review rows (copies included) per listing and date from ``from_date``."""
    return (
        reviews.filter(F.col("review_date") >= F.to_date(F.lit(from_date)))
        .groupBy("listing_id", "review_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def daily_review_activity(reviews: DataFrame, listings: DataFrame, neighbourhoods: DataFrame,
                          from_date: str = ACTIVITY_FROM) -> DataFrame:
    """Reviews per date and region; dates without reviews are absent."""
    counts = review_counts(reviews, from_date)
    resolved = listing_regions(listings, neighbourhoods)
    return (
        counts.join(resolved, "listing_id", "inner")
        .groupBy("review_date", "region")
        .agg(F.sum("n").cast("long").alias("reviews"))
    )


def activity_wide(activity: DataFrame, regions: list[str]) -> DataFrame:
    """Date x region table of review counts, 0 where a region had none that day."""
    return activity.groupBy("review_date").pivot("region", regions).agg(F.first("reviews")).na.fill(0, subset=regions)


def unmatched_listings_report(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review listing ids with no listing, with the number of review rows carrying each."""
    per_listing = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).cast("long").alias("reviews"))
    return unmatched(per_listing, listings, "listing_id").select("listing_id", "reviews")


def unmapped_neighbourhoods_report(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listing neighbourhood names (null included) without a region, with listing counts."""
    per_name = listings.groupBy("neighbourhood").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    return unmatched(per_name, neighbourhoods, "neighbourhood").select("neighbourhood", "listings")


def report_unmatched(reviews: DataFrame, listings: DataFrame, neighbourhoods: DataFrame, out_dir: str) -> None:
    """Write the neighbourhood names and review listing ids that find no match as tables, and log where they are."""
    reports = {
        "unmapped_neighbourhoods": unmapped_neighbourhoods_report(listings, neighbourhoods),
        "unmatched_listings": unmatched_listings_report(reviews, listings),
    }
    for name, report in reports.items():
        report.write.parquet(f"{out_dir}/{name}")
        log.info("%s: %d keys in %s", name, report.sparkSession.read.parquet(f"{out_dir}/{name}").count(), f"{out_dir}/{name}")


def run_daily_review_activity(reviews: DataFrame, listings: DataFrame, neighbourhoods: DataFrame, out_dir: str) -> DataFrame:
    """The rental-activity job: report unmatched keys, write the long and the wide table, return the long counts."""
    report_unmatched(reviews, listings, neighbourhoods, out_dir)
    daily_review_activity(reviews, listings, neighbourhoods).write.mode("overwrite").parquet(f"{out_dir}/daily_activity")
    activity = reviews.sparkSession.read.parquet(f"{out_dir}/daily_activity")
    regions = [r["region"] for r in neighbourhoods.select("region").distinct().orderBy("region").collect()]
    activity_wide(activity, regions).write.mode("overwrite").parquet(f"{out_dir}/daily_activity_wide")
    return activity

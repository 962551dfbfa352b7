"""Spatial join of rental listings to regions, used to validate the lookup by neighbourhood name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.spatial import points_in_outlines
from meterwell.plans.regional.boundaries import (
    read_boundary_files,
    select_served_features,
    read_stored_boundaries,
)
from meterwell.plans.regional.rentals import (
    build_neighbourhood_lookup,
    with_neighbourhood_region,
)
from meterwell.plans.scope import FIRST_DAY
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.files import check_not_exists
from meterwell.sources.tables import read_table, write_table

STATUSES = ("agree", "differ", "map_only", "name_only", "neither")


def geolocate_listings(
    spark: SparkSession, data_dir: str, boundaries: DataFrame
) -> DataFrame:
    """Compare each listing's region by coordinates with its region by neighbourhood, and count its reviews from 2010.

    ``features`` counts the service region boundaries that contain the listing. If several match, the one with the
    lowest ``feature_id`` is used.
    """
    listings, regions = (
        read_table(spark, data_dir, name)
        for name in ("rental_listings", "service_regions")
    )
    outlines = select_served_features(boundaries, regions).select(
        "feature_id", "region_name", "outline"
    )
    spatial_matches = points_in_outlines(
        listings, outlines, "longitude", "latitude", point_id="listing_id"
    )
    matches_per_listing = spatial_matches.groupBy("listing_id").agg(
        F.count("*").alias("features"),
        F.min(F.struct("feature_id", "region_name")).alias("first"),
    )
    reviews = read_table(spark, data_dir, "rental_reviews").filter(
        F.col("review_date") >= FIRST_DAY
    )

    map_region = F.col("first.region_name")
    named_region = F.col("region")
    conditions = (
        map_region == named_region,
        map_region != named_region,
        map_region.isNotNull(),
        named_region.isNotNull(),
        F.lit(True),
    )
    return (
        with_neighbourhood_region(listings, build_neighbourhood_lookup(regions))
        .join(matches_per_listing, "listing_id", "left")
        .join(reviews.groupBy("listing_id").count(), "listing_id", "left")
        .select(
            "listing_id",
            F.zeroifnull("features").alias("features"),
            "first.feature_id",
            map_region.alias("map_region"),
            named_region.alias("named_region"),
            F.coalesce(*map(F.when, conditions, STATUSES)).alias("status"),
            F.zeroifnull("count").alias("reviews"),
        )
    )


def run_listing_placement(
    spark: SparkSession, data_dir: str, boundaries_dir: str, output_dir: str
) -> JobResult:
    """Geolocate the rental listings against boundaries given as one GeoJSON feature collection per layer, of any size.

    ``output_dir`` must not exist yet.
    """
    check_not_exists(spark, output_dir)
    boundaries, counts = read_boundary_files(
        spark, boundaries_dir, output_dir, collections=True
    )
    status_conditions = {status: F.col("status") == status for status in STATUSES}
    geolocated, observation = observe_counts(
        geolocate_listings(spark, data_dir, boundaries), **status_conditions
    )
    return report(
        "listing placement",
        write_table(geolocated, f"{output_dir}/placement"),
        counts | observation.get,
    )


def listing_map_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each rental listing to show which reviews the neighbourhood lookup misses or misattributes."""
    return geolocate_listings(spark, data_dir, read_stored_boundaries(spark, data_dir))

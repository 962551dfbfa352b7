"""Daily review counts of short-stay rentals per region, as a proxy for tourism."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.operators.joins import join_summary
from meterwell.plans.scope import FIRST_DAY
from meterwell.reporting import JobResult, report, quarantine_rows
from meterwell.scratch import checkpoint
from meterwell.session import shuffle_partitions
from meterwell.sources.delimited import COMMA, read_raw_table
from meterwell.sources.lookups import NEIGHBOURHOOD_LOOKUP
from meterwell.sources.tables import read_table, write_table


def build_neighbourhood_lookup(service_regions: DataFrame) -> DataFrame:
    """Map each neighbourhood to its region, taking the first alphabetically if multiple regions list it."""
    exploded = service_regions.select(
        F.explode("neighbourhoods").alias("neighbourhood"), "region"
    ).dropna()
    return exploded.groupBy("neighbourhood").agg(F.min("region").alias("region"))


def with_neighbourhood_region(
    listings: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Add the ``region`` of each listing's neighbourhood, or null if there is no match."""
    lookup = neighbourhoods.dropna(subset=["neighbourhood"])
    return join_summary(
        listings, lookup, ["neighbourhood"], "left", spread_by="listing_id"
    )


def assign_listing_regions(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return each listing with either its ``region`` or the ``reason`` its reviews cannot be counted."""
    has_coordinates = F.forall(
        F.array("latitude", "longitude"),
        lambda coord: coord.isNotNull() & ~F.isnan(coord),
    )
    reason = F.when(F.isnull("region"), "no_region").when(
        ~has_coordinates, "no_position"
    )
    return with_neighbourhood_region(listings, neighbourhoods).select(
        "listing_id",
        "neighbourhood",
        F.when(has_coordinates, F.col("region")).alias("region"),
        reason.alias("reason"),
    )


def load_listing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    neighbourhoods = build_neighbourhood_lookup(
        read_table(spark, data_dir, "service_regions")
    )
    return assign_listing_regions(
        read_table(spark, data_dir, "rental_listings"), neighbourhoods
    )


def count_by_listing(reviews: DataFrame) -> DataFrame:
    """Count ``reviews`` per listing and date from 2010 onwards. One row per day limits skew from popular listings."""
    in_period = reviews.filter(F.col("review_date") >= FIRST_DAY)
    return in_period.groupBy("listing_id", "review_date").agg(
        F.count("*").alias("reviews")
    )


def count_by_region(daily_counts: DataFrame, listing_regions: DataFrame) -> DataFrame:
    """Sum ``reviews`` per ``review_date`` and ``region``, omitting combinations without reviews."""
    joined = daily_counts.join(
        listing_regions.filter(F.isnotnull("region")), "listing_id"
    )
    return joined.groupBy("review_date", "region").agg(
        F.sum("reviews").alias("reviews")
    )


def fill_zero_review_days(counts: DataFrame) -> DataFrame:
    """Add a row with 0 reviews for each region on every date when only other regions had reviews.

    The date arrays are bounded by the number of calendar days, so each region's missing dates can be found
    with an array difference instead of a join. ``counts`` is read three times.
    """
    all_dates = counts.agg(F.collect_set("review_date")).scalar()
    missing_dates = (
        counts.repartition(shuffle_partitions(counts.sparkSession), "region")
        .groupBy("region")
        .agg(F.collect_list("review_date").alias("dates"))
        .select(
            F.explode(F.array_except(all_dates, "dates")).alias("review_date"), "region"
        )
    )
    return counts.unionByName(missing_dates.withColumn("reviews", F.lit(0)))


def find_unmatched(daily_counts: DataFrame, listing_regions: DataFrame) -> DataFrame:
    """Return listings that are unknown or have no assigned region, with their ``reviews``. Null IDs share one row."""
    review_totals = daily_counts.groupBy("listing_id").agg(
        F.sum("reviews").alias("reviews")
    )
    return (
        listing_regions.join(review_totals, "listing_id", "full")
        .filter(F.isnull("region"))
        .select(
            "listing_id",
            F.coalesce("reason", F.lit("no_listing")).alias("reason"),
            "neighbourhood",
            F.zeroifnull("reviews").alias("reviews"),
        )
    )


def run_neighbourhood_lookup(
    spark: SparkSession, data_dir: str, lookup_dir: str
) -> JobResult:
    """Save the neighbourhood-to-region lookup in ``lookup_dir``."""
    path = f"{lookup_dir}/neighbourhoods"
    lookup = NEIGHBOURHOOD_LOOKUP.save(
        build_neighbourhood_lookup(read_table(spark, data_dir, "service_regions")), path
    )
    return report("neighbourhood lookup", lookup, {"neighbourhoods": lookup.count()})


def run_daily_reviews(
    spark: SparkSession,
    reviews_path: str,
    listings_path: str,
    lookup_path: str,
    output_dir: str,
) -> JobResult:
    """Count the reviews in raw CSV files per day and region, and quarantine unmatched records."""
    daily_counts = checkpoint(
        count_by_listing(read_raw_table(spark, reviews_path, "rental_reviews"))
    )
    listings = read_raw_table(
        spark, listings_path, "rental_listings", COMMA.with_line_breaks()
    )
    listing_regions = checkpoint(
        assign_listing_regions(listings, NEIGHBOURHOOD_LOOKUP.load(spark, lookup_path))
    )
    region_counts = checkpoint(count_by_region(daily_counts, listing_regions))
    unmatched = checkpoint(find_unmatched(daily_counts, listing_regions))

    no_region = F.col("reason") == "no_region"
    neighbourhoods = (
        unmatched.filter(no_region)
        .groupBy("neighbourhood")
        .agg(F.count("*").alias("listings"))
    )
    quarantine_rows(neighbourhoods, f"{output_dir}/unmapped_neighbourhoods")
    quarantine_rows(
        unmatched.filter(F.col("reviews") > 0), f"{output_dir}/unmatched_reviews"
    )

    unmatched_stats = unmatched.agg(
        F.count_if(no_region).alias("unmapped_listings"),
        total("reviews").alias("unmatched_reviews"),
    )
    matched_stats = region_counts.agg(
        total("reviews").alias("counted_reviews"),
        F.count_distinct("review_date").alias("review_dates"),
        F.count_distinct("region").alias("review_regions"),
    )
    output = write_table(
        fill_zero_review_days(region_counts), f"{output_dir}/daily_reviews"
    )
    return report(
        "daily reviews",
        output,
        unmatched_stats.first().asDict() | matched_stats.first().asDict(),
    )


def _load_daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_listing(read_table(spark, data_dir, "rental_reviews"))


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts per day and region, omitting days without reviews."""
    return count_by_region(
        _load_daily_listing_counts(spark, data_dir),
        load_listing_regions(spark, data_dir),
    )


def daily_reviews_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled review counts per day and region, omitting dates with no reviews in any region."""
    return fill_zero_review_days(checkpoint(review_counts(spark, data_dir)))


def unmatched_rental_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose reviews cannot be assigned to a region, with the reason."""
    unmatched = find_unmatched(
        _load_daily_listing_counts(spark, data_dir),
        load_listing_regions(spark, data_dir),
    )
    return unmatched.filter(F.isnotnull("listing_id"))

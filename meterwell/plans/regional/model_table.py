"""Dense region-by-year tables used as model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.plans.readings.yearly import yearly_object_consumption
from meterwell.plans.regional.hotels import hotel_capacity
from meterwell.plans.regional.indicators import regional_features
from meterwell.plans.regional.rentals import review_counts
from meterwell.plans.scope import BASE_SCENARIO, FIRST_DAY, LAST_DAY, OBJECT_TYPES
from meterwell.sources.tables import read_table


def _build_region_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per region and analysis year, excluding totals and the anonymised region (null coverage)."""
    service_regions = read_table(spark, data_dir, "service_regions").filter(
        F.isnotnull("coverage")
    )
    return service_regions.select(
        "region",
        F.explode(F.sequence(F.lit(FIRST_DAY.year), F.lit(LAST_DAY.year))).alias(
            "year"
        ),
    )


def dimension_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of year, object type and region, whether or not it has readings."""
    return _build_region_year_grid(spark, data_dir).select(
        "year", F.explode(F.lit(list(OBJECT_TYPES))).alias("object_type"), "region"
    )


def region_year_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join consumption, rental reviews, hotel beds and population per region and year."""
    join_keys = ["region", "year"]
    consumption = (
        yearly_object_consumption(spark, data_dir)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("objects"), F.sum("consumption").alias("consumption"))
    )
    reviews = (
        review_counts(spark, data_dir)
        .groupBy("region", F.year("review_date").alias("year"))
        .agg(F.sum("reviews").alias("reviews"))
    )
    beds = hotel_capacity(spark, data_dir).select(
        "region", F.col("beds").alias("hotel_beds")
    )
    population = regional_features(spark, data_dir).filter(
        F.col("scenario") == BASE_SCENARIO
    )
    return (
        _build_region_year_grid(spark, data_dir)
        .join(beds, "region", "left")
        .join(consumption, join_keys, "left")
        .join(reviews, join_keys, "left")
        .join(population, join_keys, "left")
        .select(
            *join_keys, "objects", "consumption", "reviews", "hotel_beds", "population"
        )
        .fillna(0, ["objects", "reviews"])
    )

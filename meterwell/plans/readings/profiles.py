"""Exact and approximate data profiling of the readings export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import is_finite
from meterwell.operators.intervals import daily_rate, period_days
from meterwell.operators.ordering import with_position
from meterwell.operators.profiling import profile_completeness, describe
from meterwell.operators.quantiles import QUARTILES, named_quartiles
from meterwell.plans.readings.rules import with_region
from meterwell.sources.tables import create_literal_table, read_table


def readings_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the readings table."""
    return profile_completeness(
        read_table(spark, data_dir, "meter_readings"), ["volume", "postcode"]
    ).drop("stage")


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of the numeric reading and hotel measures."""
    readings = read_table(spark, data_dir, "meter_readings").select(
        "volume", period_days().alias("period_days"), daily_rate().alias("avg_day")
    )
    hotels = read_table(spark, data_dir, "hotels").select("rooms", "beds")
    values = readings.unpivot([], None, "measure", "value").unionByName(
        hotels.unpivot([], None, "measure", "value")
    )
    measures = create_literal_table(
        spark, zip(readings.columns + hotels.columns), "measure string"
    )
    return measures.join(
        describe(values, ["measure"], "value"), "measure", "left"
    ).fillna(0, ["n"])


def readings_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for postcode, region, city, type and start year. Nulls are counted only for postcode."""
    readings = read_table(spark, data_dir, "meter_readings").withColumn(
        "start_year", F.year("start_date")
    )
    attributes = ("postcode", "region", "city", "object_type", "start_year")
    counts = (
        with_region(readings, read_table(spark, data_dir, "postcode_regions"), "left")
        .select(*(F.col(name).cast("string") for name in attributes))
        .unpivot([], None, "attribute", "value")
        .filter(F.col("value").isNotNull() | (F.col("attribute") == "postcode"))
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("readings"))
    )
    ranked = with_position(
        counts, [F.desc("readings"), F.asc_nulls_last("value")], keys=["attribute"]
    )
    return ranked.select("attribute", "position", "value", "readings")


def approx_rate_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate daily consumption quartiles per object type and year in a single pass, using compact sketches."""
    readings = read_table(spark, data_dir, "meter_readings").filter(
        F.col("object_type").isNotNull() & is_finite("volume") & (period_days() > 0)
    )
    quartiles = F.percentile_approx(
        "rate", list(QUARTILES.values()), int(1 / rank_error)
    )
    return (
        readings.withColumn("rate", daily_rate())
        .groupBy("object_type", F.year("end_date").alias("year"))
        .agg(
            F.count("*").alias("readings"),
            F.min("rate").alias("minimum"),
            *named_quartiles(quartiles).values(),
            F.max("rate").alias("maximum"),
        )
    )


def approx_object_counts(
    spark: SparkSession, data_dir: str, log2_entries: int = 13
) -> DataFrame:
    """Estimate the distinct object count per region and year without shuffling the object ids.

    A theta sketch retains at most ``2 ** log2_entries`` hashes. Below that cardinality it is exact and small;
    above it, the default gives an error of about 1%, regardless of the order or number of readings.
    """
    readings = read_table(spark, data_dir, "meter_readings").filter(
        F.isnotnull("object_id") & F.isnotnull("end_date")
    )
    object_count = F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64("object_id"), log2_entries)
    )
    return (
        with_region(readings, read_table(spark, data_dir, "postcode_regions"))
        .groupBy("region", F.year("end_date").alias("year"))
        .agg(F.count("*").alias("readings"), object_count.alias("objects"))
    )

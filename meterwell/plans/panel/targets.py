"""Target variables for the panel models: yearly consumption per region and customer class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.regression import linear_fit_aggregates
from meterwell.plans.readings.segments import (
    class_of_cluster,
    segment_yearly_consumption,
)
from meterwell.plans.regional.indicators import regional_features
from meterwell.plans.scope import BASE_SCENARIO
from meterwell.scratch import checkpoint
from meterwell.sources.tables import read_table

HOUSEHOLDS, BUSINESSES = "HB", "ZB"

# The first and last years fully covered by the readings.
HISTORY_YEARS = (2011, 2018)


def filter_modelled_regions(df: DataFrame, data_dir: str) -> DataFrame:
    """Filter to the regions included in the panel models."""
    return df.join(
        read_table(df.sparkSession, data_dir, "service_regions").filter("modelled"),
        "region",
        "left_semi",
    )


def load_class_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the total ``volume`` per ``customer_class``, modelled ``region`` and ``year``."""
    clusters = segment_yearly_consumption(spark, data_dir).withColumn(
        "customer_class", class_of_cluster()
    )
    modelled = filter_modelled_regions(
        clusters.filter(F.col("customer_class").isin(HOUSEHOLDS, BUSINESSES)), data_dir
    )
    return modelled.groupBy("customer_class", "region", "year").agg(
        F.sum("volume").alias("volume")
    )


def load_indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical indicators for the modelled regions."""
    is_history = (F.col("scenario") == BASE_SCENARIO) & F.col("year").between(
        *HISTORY_YEARS
    )
    return filter_modelled_regions(
        regional_features(spark, data_dir).filter(is_history), data_dir
    ).drop("scenario")


def class_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly household and business consumption per modelled region, with the mean across those regions."""
    volumes = checkpoint(load_class_volumes(spark, data_dir))
    means = volumes.groupBy("customer_class", "year").agg(
        F.avg("volume").alias("year_mean")
    )
    # Safe to broadcast: at most one row per year for each of the two classes.
    return volumes.join(F.broadcast(means), ["customer_class", "year"]).select(
        *volumes.columns, "year_mean"
    )


def consumption_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita household consumption by region and year."""
    households = load_class_volumes(spark, data_dir).filter(
        F.col("customer_class") == HOUSEHOLDS
    )
    return (
        load_indicator_history(spark, data_dir)
        .join(households, ["region", "year"], "left")
        .select(
            "region",
            "year",
            "population",
            "volume",
            F.try_divide("volume", "population").alias("per_person"),
        )
    )


def per_person_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each region's per-capita household consumption, to show where it is declining."""
    non_null = consumption_per_person(spark, data_dir).filter(F.isnotnull("per_person"))
    return non_null.groupBy("region").agg(
        F.count("*").alias("years"), *linear_fit_aggregates("per_person", "year")
    )


def region_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each region's yearly household and business consumption."""
    last_year = HISTORY_YEARS[1]
    return (
        load_class_volumes(spark, data_dir)
        .filter(F.col("year").between(*HISTORY_YEARS))
        .groupBy("customer_class", "region")
        .agg(F.count("*").alias("years"), *linear_fit_aggregates("volume", "year"))
        .withColumn(
            f"fitted_{last_year}", F.col("intercept") + F.col("slope") * last_year
        )
    )

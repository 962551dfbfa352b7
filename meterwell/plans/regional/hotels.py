"""Hotel capacity per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.operators.joins import join_summary
from meterwell.sources.tables import read_table


def _load_capacity_by_region_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "hotels")
        .groupBy("region_code")
        .agg(
            F.count("hotel_id").alias("hotels"),
            total("rooms").alias("rooms"),
            total("beds").alias("beds"),
        )
    )


def hotel_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotel, room and bed counts per region, with zeros for regions that have none."""
    regions = read_table(spark, data_dir, "service_regions")
    capacity = _load_capacity_by_region_code(spark, data_dir).dropna(
        subset=["region_code"]
    )
    joined = join_summary(
        regions, capacity, ["region_code"], "left", spread_by="region"
    )
    return joined.select("region", "hotels", "rooms", "beds").fillna(0)


def hotel_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hotel region codes with the service regions, showing the capacity that has no matching region."""
    region_counts = (
        read_table(spark, data_dir, "service_regions")
        .filter(F.isnotnull("region_code"))
        .groupBy("region_code")
        .agg(F.count("*").alias("regions"))
    )
    status = (
        F.when(F.isnull("regions"), "no_region")
        .when(F.isnull("hotels"), "no_hotel")
        .otherwise("matched")
    )
    joined = region_counts.join(
        _load_capacity_by_region_code(spark, data_dir), "region_code", "full"
    )
    return joined.select(
        "region_code", status.alias("status"), "regions", "hotels", "rooms", "beds"
    ).fillna(0)

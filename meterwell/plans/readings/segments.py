"""Yearly consumption per region and customer cluster: the target variable of the panel models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.operators.intervals import DayCount, Grain, allocate_consumption
from meterwell.plans.readings.rules import filter_in_scope
from meterwell.plans.scope import FIRST_DAY
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.delimited import (
    SEMICOLON,
    Dialect,
    read_raw_table,
    write_result_csv,
)
from meterwell.sources.lookups import POSTCODE_LOOKUP
from meterwell.sources.tables import read_table

# A customer class is the last two letters of an object type.
CUSTOMER_CLASSES = ("HB", "HO", "ZB", "ZO")


def cluster_label() -> Column:
    """Combine customer class and segment into a label such as ``HB_Mega``; null if either is null."""
    return F.concat(F.right("object_type", F.lit(2)), F.lit("_"), "segment")


def class_of_cluster() -> Column:
    return F.left("object_cluster", F.lit(2))


def segment_of_cluster() -> Column:
    return F.substr("object_cluster", F.lit(4))


def aggregate_cluster_years(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Sum ``volume`` per ``region``, ``object_cluster`` and ``year``.

    The result equals the sum of the daily rates, but is computed as rate times days per year to avoid daily
    rows. Pre-aggregating by postcode before the lookup keeps a hot postcode from skewing the join.
    """
    allocations = allocate_consumption(
        filter_in_scope(readings), Grain.YEAR, DayCount.INCLUSIVE, since=FIRST_DAY
    )
    postcode_totals = allocations.groupBy(
        "postcode", "object_type", F.year("piece_start").alias("year")
    ).agg(total("consumption").alias("volume"))
    return (
        postcode_totals.join(segments.dropna(subset=["region", "segment"]), "postcode")
        .groupBy("region", cluster_label().alias("object_cluster"), "year")
        .agg(F.sum("volume").alias("volume"))
    )


def run_segment_consumption(
    spark: SparkSession,
    data_dir: str,
    segments_path: str,
    output_path: str,
    dialect: Dialect = SEMICOLON,
) -> JobResult:
    """Aggregate the readings by the clusters in the supplied segment file and write the result as CSV."""
    segments = POSTCODE_LOOKUP.checked(
        read_raw_table(spark, segments_path, "postcode_regions", dialect)
    )
    result, observation = observe_counts(
        aggregate_cluster_years(
            read_table(spark, data_dir, "meter_readings"), segments
        ),
        rows=F.lit(True),
    )
    return report(
        "segment consumption", write_result_csv(result, output_path), observation.get
    )


def segment_yearly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly consumption per region and customer cluster."""
    return aggregate_cluster_years(
        read_table(spark, data_dir, "meter_readings"),
        read_table(spark, data_dir, "postcode_regions"),
    )


def cluster_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot yearly consumption per segment into one column per customer class."""
    return (
        segment_yearly_consumption(spark, data_dir)
        .withColumns(
            {
                "segment": segment_of_cluster(),
                "customer_class": F.lower(class_of_cluster()),
            }
        )
        .groupBy("year", "segment")
        .pivot("customer_class", [name.lower() for name in CUSTOMER_CLASSES])
        .sum("volume")
    )

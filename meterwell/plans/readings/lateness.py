"""Restatements caused by late-arriving readings, and estimates of consumption not yet reported.

A reading is exported only after its period has ended, and some arrive years later, so each incremental load restates
years that appeared complete. Readings are split by year exactly as for the object-year table and partially aggregated
before any shuffle; all later steps process one row per group, year and export.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.operators.development import ZERO_TOLERANCE, chain_ladder
from meterwell.plans.readings.rules import with_region
from meterwell.plans.readings.yearly import is_valid_reading, split_readings_by_year
from meterwell.scratch import checkpoint_with_metrics
from meterwell.sources.tables import read_table


def aggregate_by_export(
    readings: DataFrame, postcodes: DataFrame, group_col: str
) -> DataFrame:
    """Count the ``readings`` and sum the consumption they ``added`` per ``group_col``, year and export."""
    allocations = split_readings_by_year(
        with_region(readings, postcodes).filter(is_valid_reading())
    )
    return allocations.groupBy(group_col, "year", "exported_on").agg(
        F.count("*").alias("readings"), total("consumption").alias("added")
    )


def estimate_final_consumption(
    readings: DataFrame, postcodes: DataFrame, group_col: str, settled_after: int = 20
) -> DataFrame:
    """Estimate final consumption per ``group_col`` and year with the chain-ladder method.

    Returns the consumption ``reported`` as of the latest export, the ``expected`` final total and the ``unreported``
    difference. A year's ``age`` is the number of quarters from its start through the quarter of an export. Ages are
    capped at ``settled_after``, when a year is considered fully developed, so later readings are counted at that age.
    """
    if settled_after < 1:
        raise ValueError("A year needs at least one quarter to settle")
    export_quarter = 4 * F.year("exported_on") + F.quarter("exported_on")
    increments, metrics = checkpoint_with_metrics(
        aggregate_by_export(readings, postcodes, group_col),
        latest=F.max(export_quarter),
    )

    def age_at(quarter: Column) -> Column:
        return F.least(
            F.greatest(quarter - 4 * F.col("year"), F.lit(0)), F.lit(settled_after)
        )

    with_ages = increments.withColumns(
        {
            "age": age_at(export_quarter),
            "current_age": age_at(F.lit(metrics["latest"]).cast("int")),
        }
    )
    return chain_ladder(with_ages, [group_col], "year").withColumn(
        "unreported", F.col("expected") - F.col("reported")
    )


def consumption_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's increment per region and year, with the running total and its share of the latest total.

    Each reading is attributed to the region of its own postcode. The share is null unless the latest total is positive.
    """
    region_year_window = Window.partitionBy("region", "year")
    running_total = F.sum("added").over(region_year_window.orderBy("exported_on"))
    latest_total = F.sum("added").over(region_year_window)
    increments = aggregate_by_export(*_load_inputs(spark, data_dir), "region")
    return increments.withColumns(
        {
            "reported": running_total,
            "share": F.when(
                latest_total > ZERO_TOLERANCE, F.try_divide(running_total, latest_total)
            ),
        }
    )


def unreported_consumption(
    spark: SparkSession, data_dir: str, settled_after: int = 20
) -> DataFrame:
    """Estimate each year's unreported consumption, grouped by object type because bulk meters are read sooner."""
    return estimate_final_consumption(
        *_load_inputs(spark, data_dir), "object_type", settled_after
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "meter_readings"), read_table(
        spark, data_dir, "postcode_regions"
    )

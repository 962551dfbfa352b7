"""Allocation of readings to months or years, and the effect of day-count conventions on their volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import is_finite
from meterwell.operators.intervals import (
    DayCount,
    Grain,
    allocate_consumption,
    daily_rate,
    period_days,
)
from meterwell.plans.readings.rules import with_region
from meterwell.reporting import quarantine_rows
from meterwell.scratch import scratch_path
from meterwell.sources.tables import read_table


def monthly_reading_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reading at month boundaries and prorate its volume across the resulting intervals."""
    readings = read_table(spark, data_dir, "meter_readings")
    enriched = with_region(
        readings, read_table(spark, data_dir, "postcode_regions"), "left"
    )
    allocated = allocate_consumption(enriched, Grain.MONTH, DayCount.PERIOD_END)
    return allocated.select(
        "reading_id",
        "piece_start",
        "piece_end",
        "object_id",
        "region",
        "days",
        "consumption",
    )


def conserving_allocation(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Allocate each reading to calendar years, preserving its total volume.

    Readings that end before they start cannot be allocated and are quarantined in ``rejects_path``.
    """
    readings = read_table(spark, data_dir, "meter_readings")
    quarantine_rows(
        readings.filter(period_days() < 0),
        rejects_path or scratch_path(spark, "reversed_readings"),
    )
    allocated = allocate_consumption(
        readings.filter(is_finite("volume")), Grain.YEAR, DayCount.EXACT
    )
    return allocated.select(
        "reading_id",
        F.year("piece_start").alias("year"),
        "object_id",
        "days",
        "consumption",
    )


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume lost by the yearly split and gained by the daily expansion, per region.

    The yearly split drops a day at each year boundary within a reading; the daily expansion counts one extra day.
    """
    readings = read_table(spark, data_dir, "meter_readings").filter(
        is_finite("volume") & (period_days() > 0)
    )
    year_boundaries = F.year("end_date") - F.year("start_date")
    metered = F.sum("volume")
    lost = F.sum(daily_rate() * year_boundaries)
    gained = F.sum(daily_rate())
    return (
        with_region(readings, read_table(spark, data_dir, "postcode_regions"))
        .groupBy("region")
        .agg(
            F.count("*").alias("readings"),
            metered.alias("metered"),
            lost.alias("lost_by_yearly_split"),
            gained.alias("gained_by_daily_expansion"),
            (metered - lost).alias("yearly_split_total"),
            (metered + gained).alias("daily_expansion_total"),
        )
    )

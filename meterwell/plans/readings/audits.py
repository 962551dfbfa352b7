"""Data quality audits for readings: overlaps, coverage gaps, unmapped postcodes and extreme volumes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import finite_or_null, is_finite, total
from meterwell.operators.intervals import daily_rate, has_dates
from meterwell.operators.joins import join_with_lookup, join_summary
from meterwell.operators.ordering import (
    count_before,
    last_non_null_before,
    max_before,
    with_position,
    with_running_aggregates,
)
from meterwell.plans.readings.yearly import yearly_object_consumption
from meterwell.scratch import checkpoint
from meterwell.sources.tables import read_table

# The yearly split counts at most this many days for one reading, even in a leap year.
MAX_DAYS_PER_YEAR = 365

CARRIED_ATTRIBUTES = ("postcode", "city", "object_type")


def _find_years_with_excess_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_object_consumption(spark, data_dir).filter(
        F.col("days") > MAX_DAYS_PER_YEAR
    )


def overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object-years with more than ``MAX_DAYS_PER_YEAR`` covered days, ranked by days descending."""
    overlapping = _find_years_with_excess_days(spark, data_dir).select(
        "object_id", "year", "days", "consumption", "region"
    )
    return with_position(overlapping, [F.desc("days"), "object_id", "year"]).drop(
        "group_rows"
    )


def overlap_reading_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dated readings of objects in the overlap audit, with their days of overlap with earlier readings."""
    flagged_ids = (
        _find_years_with_excess_days(spark, data_dir).select("object_id").distinct()
    )
    dated = (
        read_table(spark, data_dir, "meter_readings")
        .filter(has_dates())
        .select(
            "reading_id",
            "object_id",
            "start_date",
            "end_date",
            finite_or_null("volume").alias("volume"),
        )
    )
    readings = checkpoint(
        join_summary(
            dated, flagged_ids, ["object_id"], "left_semi", spread_by="reading_id"
        )
    )
    with_coverage = with_running_aggregates(
        readings,
        ["object_id"],
        ["start_date", "end_date", "reading_id"],
        {"covered_until": max_before("end_date")},
    )
    overlap_end = F.least("end_date", F.coalesce("covered_until", "start_date"))
    overlap_days = F.greatest(F.datediff(overlap_end, "start_date"), F.lit(0))
    return with_coverage.select(*readings.columns, overlap_days.alias("overlap_days"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps between each object's readings. Consumption in these gaps is missing from all totals.

    Any reading that ends after it starts covers its period, regardless of volume. ``missed_volume`` is estimated from
    the daily rate of the reading after the gap, breaking ties by shortest period and then lowest id. It is null if
    that reading has no rate.
    """
    periods = (
        read_table(spark, data_dir, "meter_readings")
        .filter(F.isnotnull("object_id") & (F.col("end_date") > F.col("start_date")))
        .select(
            "reading_id",
            "object_id",
            "start_date",
            "end_date",
            daily_rate().alias("rate"),
        )
    )
    with_coverage = with_running_aggregates(
        periods,
        ["object_id"],
        ["start_date", "end_date", "reading_id"],
        {"gap_start": max_before("end_date")},
    )
    gap_days = F.datediff("start_date", "gap_start")
    return with_coverage.filter(gap_days > 0).select(
        "object_id",
        "gap_start",
        F.col("start_date").alias("gap_end"),
        gap_days.alias("days"),
        F.col("reading_id").alias("next_reading_id"),
        (gap_days * F.col("rate")).alias("missed_volume"),
    )


def covered_days_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count object-years by number of covered days, ranked from least to most frequent."""
    frequency = (
        yearly_object_consumption(spark, data_dir)
        .groupBy("days")
        .agg(F.count("*").alias("object_years"))
    )
    return with_position(frequency, ["object_years", "days"]).drop("group_rows")


def object_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each object's readings in date order and forward-fill null attributes."""
    readings = (
        read_table(spark, data_dir, "meter_readings")
        .filter(F.col("object_id").isNotNull())
        .select("reading_id", "object_id", "end_date", *CARRIED_ATTRIBUTES)
    )
    aggregates = {
        "earlier": count_before(),
        **{f"known_{name}": last_non_null_before(name) for name in CARRIED_ATTRIBUTES},
    }
    return with_running_aggregates(
        readings, ["object_id"], ["end_date", "reading_id"], aggregates
    ).select(
        "reading_id",
        "object_id",
        (F.zeroifnull("earlier") + 1).alias("sequence_no"),
        (~F.col("is_last")).alias("superseded"),
        *(F.coalesce(name, f"known_{name}").alias(name) for name in CARRIED_ATTRIBUTES),
    )


def unmapped_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcodes in the readings that map to no region, with the reading count, object count and volume lost."""
    readings = read_table(spark, data_dir, "meter_readings").filter(
        F.col("postcode").isNotNull()
    )
    lookup = read_table(spark, data_dir, "postcode_regions").select(
        "postcode", F.isnotnull("region").alias("mapped")
    )
    return (
        join_with_lookup(readings, lookup, "postcode", "left", spread_by="reading_id")
        .filter(~F.col("mapped").eqNullSafe(True))
        .groupBy(
            "postcode",
            F.when(F.isnull("mapped"), "absent").otherwise("no_region").alias("reason"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("object_id").alias("objects"),
            total(finite_or_null("volume")).alias("volume"),
        )
    )


def extreme_readings(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top and bottom ``count`` readings by volume. The lowest are the largest negative corrections."""
    readings = read_table(spark, data_dir, "meter_readings").filter(is_finite("volume"))
    columns = ("reading_id", "object_id", "start_date", "end_date", "volume")

    def rank_top_n(side: str, rank_by: Column) -> DataFrame:
        top_n = (
            readings.select(rank_by.alias("rank_by"), *columns)
            .orderBy("rank_by", "reading_id")
            .limit(count)
        )
        ranked = top_n.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
        ).select(F.posexplode("rows"))
        return ranked.select(
            F.lit(side).alias("side"), (F.col("pos") + 1).alias("position"), "col.*"
        ).drop("rank_by")

    return rank_top_n("highest", -F.col("volume")).unionByName(
        rank_top_n("lowest", F.col("volume"))
    )

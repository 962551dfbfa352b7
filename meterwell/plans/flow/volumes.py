"""Aggregate raw flow samples into daily and monthly demand per station."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.calendar import SECONDS_PER_DAY, calendar_features, utc_day
from meterwell.functions.numeric import finite_or_null
from meterwell.functions.parsing import parse_utc_time
from meterwell.operators.series import Series, resample_daily, resample_monthly
from meterwell.plans.scope import FIRST_DAY, LAST_DAY
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.delimited import PIPE_LOG, Dialect, read_raw_table
from meterwell.sources.tables import read_table, write_table

DAILY = Series(keys=("station_id",), time="day", value="volume")
MONTHLY = Series(keys=("station_id",), time="month_end", value="volume")

# Each sample is an hourly flow rate covering a one-minute interval.
SAMPLES_PER_HOUR = 60


def parse_samples(raw_df: DataFrame) -> DataFrame:
    """Parse raw samples into typed columns, with ``time_valid`` indicating whether the timestamp parsed."""
    return raw_df.select(
        "station_id",
        parse_utc_time("datetime_utc").alias("sample_time"),
        finite_or_null("demand_m3").alias("demand_m3"),
        "data_status",
    ).withColumn("time_valid", F.isnotnull("sample_time"))


def in_period(first_day: date | None, last_day: date | None) -> Column:
    """Return a predicate for samples between midnight UTC on ``first_day`` and ``last_day``, inclusive.

    Only the first instant of ``last_day`` is included. ``None`` leaves that end of the range unbounded.
    """
    sample_time = F.col("sample_time")
    return sample_time.between(
        *(
            datetime.combine(day, time(), UTC) if day else sample_time
            for day in (first_day, last_day)
        )
    )


def aggregate_daily_volume(
    samples_df: DataFrame,
    first_day: date | None = FIRST_DAY,
    last_day: date | None = LAST_DAY,
) -> DataFrame:
    """Aggregate ``samples`` and ``volume`` per station and UTC day in the period, zero-filling missing days."""
    dated_df = samples_df.withColumns(
        {"day": utc_day("sample_time"), "volume": F.col("demand_m3")}
    )
    daily_df = resample_daily(dated_df, DAILY, in_period(first_day, last_day))
    return daily_df.withColumn("volume", F.col("volume") / SAMPLES_PER_HOUR)


def preaggregate_samples(samples_df: DataFrame) -> DataFrame:
    """Sum samples into at most two rows per station and day, preserving daily volumes for any period.

    Midnight samples are grouped separately because periods end at midnight.
    """
    is_midnight = F.unix_seconds("sample_time") % SECONDS_PER_DAY == 0
    grouped = samples_df.groupBy(
        "station_id",
        utc_day("sample_time").alias("_day"),
        is_midnight.alias("_at_midnight"),
    )
    aggregated_df = grouped.agg(
        F.min("sample_time").alias("sample_time"), F.sum("demand_m3").alias("demand_m3")
    )
    return aggregated_df.drop("_day", "_at_midnight")


def run_flow_ingest(
    spark: SparkSession, log_path: str, output_path: str, dialect: Dialect = PIPE_LOG
) -> JobResult:
    """Ingest flow logs in one pass to Parquet partitioned by ``time_valid``; usable rows are in ``time_valid=true``."""
    samples_df, observation = observe_counts(
        parse_samples(read_raw_table(spark, log_path, "flow_samples", dialect)),
        samples=F.lit(True),
        unreadable_times=~F.col("time_valid"),
    )
    return report(
        "flow ingest",
        write_table(samples_df, output_path, partition_by="time_valid"),
        observation.get,
    )


def typed_flow_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flow samples with UTC timestamps, flagging timestamps that fail to parse."""
    return parse_samples(read_table(spark, data_dir, "flow_samples"))


def flow_daily_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return a gap-filled daily demand series per station."""
    return aggregate_daily_volume(
        typed_flow_samples(spark, data_dir), first_day, last_day
    )


def flow_monthly_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return monthly demand per station, with the station's annual total on each row."""
    daily_df = flow_daily_volume(spark, data_dir, first_day, last_day)
    monthly_df = resample_monthly(daily_df, DAILY, F.count("*").alias("days"))
    year_volume = F.sum("volume").over(
        Window.partitionBy("station_id", F.year("month_end"))
    )
    return monthly_df.select(
        "station_id", "month_end", "days", "volume", year_volume.alias("year_volume")
    )


def flow_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with date parts, a public holiday flag and weekday indicators."""
    return (
        flow_daily_volume(spark, data_dir)
        .drop("samples")
        .withColumns(calendar_features("day"))
    )

"""Cleaning of daily demand: filling outage gaps and handling seasonal outliers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.outliers import flag_outliers, trim_outliers
from meterwell.operators.series import Series, forward_fill, interpolate_linear
from meterwell.plans.flow.volumes import DAILY, flow_daily_volume
from meterwell.plans.scope import FIRST_DAY, LAST_DAY

# End date of the iteratively interpolated series, which is the input to the forecast without regressors.
REFILLED_LAST_DAY = date(2020, 8, 31)
MAX_REFILL_PASSES = 20


def flag_outlier_days(daily_df: DataFrame) -> DataFrame:
    """Add quartiles and outlier fences, computed per station and day of year, and an ``is_outlier`` flag."""
    return flag_outliers(
        daily_df.select("station_id", "day", "volume"), DAILY, F.dayofyear("day")
    )


def refill_outliers(
    daily_df: DataFrame, max_passes: int = MAX_REFILL_PASSES, series: Series = DAILY
) -> DataFrame:
    """Iteratively replace outliers with interpolated values, for at most ``max_passes`` passes."""
    return _trim_volume_outliers(
        daily_df, series, refill_each_pass=True, max_passes=max_passes
    )


def mask_outliers(daily_df: DataFrame) -> DataFrame:
    """Iteratively mask outliers until none remain, then interpolate once."""
    return _trim_volume_outliers(
        daily_df, DAILY, refill_each_pass=False, max_passes=None
    ).drop("converged")


def _trim_volume_outliers(
    daily_df: DataFrame, series: Series, refill_each_pass: bool, max_passes: int | None
) -> DataFrame:
    raw_df = daily_df.select(*series.keys, "day", "volume")
    trimmed_df = trim_outliers(
        raw_df,
        series,
        F.dayofyear("day"),
        refill_each_pass=refill_each_pass,
        max_passes=max_passes,
    )
    return trimmed_df.withColumnRenamed("volume", "raw_volume").withColumnRenamed(
        "cleaned", "volume"
    )


def flow_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute outage days using two methods: forward fill and linear interpolation."""
    observed = DAILY.of("observed")
    daily_df = flow_daily_volume(spark, data_dir).select(
        "station_id",
        "day",
        F.when(F.col("samples") > 0, F.col("volume")).alias("observed"),
    )
    return daily_df.withColumns(
        {
            "carried": forward_fill(observed),
            "interpolated": interpolate_linear(observed),
        }
    )


def seasonal_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in daily demand per station and day of year."""
    return flag_outlier_days(flow_daily_volume(spark, data_dir))


def trim_interpolate(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = REFILLED_LAST_DAY,
) -> DataFrame:
    """Clean daily demand by iteratively replacing seasonal outliers with interpolated values."""
    return refill_outliers(flow_daily_volume(spark, data_dir, first_day, last_day))


def trim_mask(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Clean daily demand by masking seasonal outliers until none remain, then interpolating once."""
    return mask_outliers(flow_daily_volume(spark, data_dir, first_day, last_day))


def cleaned_demand_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked and interpolated daily demand with its final outlier fences, to assess how much was trimmed."""
    cleaned_df = trim_mask(spark, data_dir).withColumn(
        "kept", F.when(~F.col("trimmed"), F.col("volume"))
    )
    flagged_df = flag_outliers(cleaned_df, DAILY.of("kept"), F.dayofyear("day"))
    return flagged_df.select(
        "station_id", "day", "volume", "trimmed", "fence_low", "fence_high"
    )

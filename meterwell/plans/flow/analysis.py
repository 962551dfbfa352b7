"""Exploratory analysis of demand per station: seasonality, trend, autocorrelation and stationarity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.operators import decomposition
from meterwell.operators.correlation import autocorrelation, partial_autocorrelation
from meterwell.operators.profiling import (
    small_group_box_stats,
    small_group_distribution,
)
from meterwell.operators.series import (
    Series,
    add_future_months,
    extrapolate_linear,
    difference,
    resample_monthly,
    rolling_stats,
    undifference,
)
from meterwell.operators.unit_root import adf_test
from meterwell.plans.flow.cleaning import trim_mask
from meterwell.plans.flow.volumes import (
    DAILY,
    MONTHLY,
    flow_daily_volume,
    flow_monthly_volume,
)

MONTHS_PER_YEAR = 12

# Monthly demand (``level``) and its first differences (``difference``) as two series per station.
LEVELS_AND_CHANGES = Series(
    keys=("station_id", "series"), time="month_end", value="value"
)


def _load_monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_monthly_volume(spark, data_dir).select(
        "station_id", "month_end", "volume"
    )


def stack_levels_and_changes(monthly_df: DataFrame) -> DataFrame:
    """Stack levels and first differences with ``explode``, which unlike ``unpivot`` keeps partitioning by station."""
    series_map = F.create_map(F.lit("level"), "volume", F.lit("difference"), "change")
    differenced_df = monthly_df.withColumn("change", difference(MONTHLY))
    return differenced_df.select(
        "station_id", "month_end", F.explode(series_map).alias("series", "value")
    )


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand across years by month, week and day (sums), and across weeks by weekday (means)."""
    year, week = F.year("day"), F.weekofyear("day")

    def build_profile_key(profile: str, row_key: Column, column_key: Column) -> Column:
        return F.struct(
            F.lit(profile).alias("profile"),
            row_key.alias("row_key"),
            column_key.alias("column_key"),
        )

    profile_keys = F.array(
        build_profile_key("month", F.month("day"), year),
        build_profile_key("week", week, year),
        build_profile_key("day", F.dayofyear("day"), year),
        build_profile_key("weekday", F.weekday("day"), week),
    )
    return (
        flow_daily_volume(spark, data_dir)
        .select("station_id", "volume", F.inline(profile_keys))
        .groupBy("station_id", "profile", "row_key", "column_key")
        .agg(
            F.when(F.col("profile") == "weekday", F.avg("volume"))
            .otherwise(F.sum("volume"))
            .alias("value")
        )
        .withColumn(
            "row_mean",
            F.avg("value").over(Window.partitionBy("station_id", "profile", "row_key")),
        )
    )


def month_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and box-plot statistics of daily demand per station and month of the year."""
    daily_df = flow_daily_volume(spark, data_dir).withColumn("month", F.month("day"))
    return small_group_box_stats(daily_df, ["station_id", "month"], "volume")


def rolling_demand_stats(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute the trailing mean and standard deviation of monthly demand."""
    return _load_monthly_volumes(spark, data_dir).withColumns(
        rolling_stats(MONTHLY, months)
    )


def demand_trend(
    spark: SparkSession, data_dir: str, months_ahead: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Fit a linear trend to monthly demand and extrapolate from the last observed value with the fitted slope."""
    slope = F.col("slope")
    fitted = F.col("intercept") + slope * F.col("step")
    return (
        add_future_months(_load_monthly_volumes(spark, data_dir), MONTHLY, months_ahead)
        .select("station_id", "month_end", MONTHLY.step().alias("step"), "volume")
        .withColumn("slope", F.regr_slope("volume", "step").over(MONTHLY.whole))
        .withColumn("intercept", F.regr_intercept("volume", "step").over(MONTHLY.whole))
        .withColumn(
            "trend",
            F.when(F.isnotnull("volume"), fitted).otherwise(
                extrapolate_linear(MONTHLY, "step", slope)
            ),
        )
    )


def demand_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference monthly demand at lag 1 and then lag 12, and reconstruct the levels from the first differences."""
    differences = MONTHLY.of("difference")
    return (
        _load_monthly_volumes(spark, data_dir)
        .withColumn("difference", difference(MONTHLY))
        .withColumn("seasonal_difference", difference(differences, MONTHS_PER_YEAR))
        .withColumn(
            "restored",
            undifference(differences, F.first("volume").over(MONTHLY.so_far)),
        )
    )


def decompose_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly demand into a moving-average trend, a fixed seasonal component and a residual."""
    return decomposition.decompose_classical(
        _load_monthly_volumes(spark, data_dir), MONTHLY, MONTHS_PER_YEAR
    )


def decompose_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classical decomposition after masking outliers, so that outages and bursts do not distort seasonality."""
    monthly_df = resample_monthly(trim_mask(spark, data_dir), DAILY)
    return decomposition.decompose_classical(monthly_df, MONTHLY, MONTHS_PER_YEAR)


def demand_acf(spark: SparkSession, data_dir: str, max_lag: int = 36) -> DataFrame:
    """Compute the autocorrelation of monthly demand and its first differences."""
    return autocorrelation(
        stack_levels_and_changes(_load_monthly_volumes(spark, data_dir)),
        LEVELS_AND_CHANGES,
        max_lag,
    )


def demand_pacf(spark: SparkSession, data_dir: str, max_lag: int = 36) -> DataFrame:
    """Compute the partial autocorrelation of monthly demand and its first differences, for model order selection."""
    return partial_autocorrelation(
        stack_levels_and_changes(_load_monthly_volumes(spark, data_dir)),
        LEVELS_AND_CHANGES,
        max_lag,
    )


def demand_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unit-root tests on monthly demand and its first differences to determine whether differencing is needed."""
    return adf_test(
        stack_levels_and_changes(_load_monthly_volumes(spark, data_dir)),
        LEVELS_AND_CHANGES,
    )


def demand_distribution(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of monthly demand, with a fitted normal curve and a kernel density estimate."""
    histogram = small_group_distribution(
        _load_monthly_volumes(spark, data_dir), ["station_id"], "volume", bins
    )
    return histogram.withColumnRenamed("count", "months")

"""Data profiling: completeness, summary statistics, box plot statistics and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.functions.distributions import normal_density
from meterwell.functions.numeric import is_finite
from meterwell.operators.joins import join_summary
from meterwell.operators.outliers import DEFAULT_FENCES
from meterwell.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    named_quartiles,
    count_values,
)


def profile_completeness(
    df: DataFrame, measures: Sequence[str], stages: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``total_rows``, ``nulls``, ``zeros`` and ``percent_present``, with one row per ``stage`` and column.

    A stage is a named row filter; all stages are counted in a single pass. NaN is treated as null, and
    zeros are counted only for columns in ``measures``.
    """

    def profile_column(
        stage: str, stage_filter: Column, name: str, data_type: str
    ) -> Column:
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if data_type in ("double", "float")
            else F.isnull(name)
        )
        is_zero = F.col(name) == 0 if name in measures else F.lit(False)
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            F.count_if(stage_filter).alias("total_rows"),
            F.count_if(stage_filter & is_missing).alias("nulls"),
            F.count_if(stage_filter & is_zero).alias("zeros"),
        )

    stages = stages or {"all": F.lit(True)}
    profiles = [
        profile_column(*stage, *column)
        for stage in stages.items()
        for column in df.dtypes
    ]
    percent_present = F.try_divide(
        100 * (F.col("total_rows") - F.col("nulls")), F.col("total_rows")
    )
    counts_df = df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
    return counts_df.withColumn("percent_present", F.bround(percent_present, 2))


def describe(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per group with finite values."""
    x, weight = F.col("value"), F.col("weight")
    n = F.sum(weight)
    # The median is within one standard deviation of the mean, so centring on it avoids catastrophic cancellation.
    deviation = x - F.col("median")
    sum_of_squares = (
        F.sum(weight * deviation * deviation) - F.sum(weight * deviation) ** 2 / n
    )
    return (
        _value_counts_with_quartiles(df, keys, value)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            (F.sum(weight * x) / n).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std"),
            F.min(x).alias("minimum"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.max(x).alias("maximum"),
        )
    )


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute box plot statistics for groups of any size. Whiskers are the most extreme values within the fences."""
    return _aggregate_box_stats(_value_counts_with_quartiles(df, keys, value), keys)


def small_group_box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute :func:`box_stats` in a single pass, for groups of bounded size such as the days of one series."""
    quartiles = F.percentile("value", list(QUARTILES.values())).over(
        Window.partitionBy(*keys)
    )
    values_df = _finite_values(df, keys, value).withColumns(
        {"weight": F.lit(1), "quantiles": quartiles}
    )
    return _aggregate_box_stats(
        values_df.withColumns(named_quartiles(F.col("quantiles"))), keys
    )


def _value_counts_with_quartiles(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    counts_df = count_values(df, keys, value)
    quartiles = exact_quantiles(counts_df, keys, list(QUARTILES.values()))
    return join_summary(counts_df, quartiles, keys, spread_by="value").withColumns(
        named_quartiles(F.col("quantiles"))
    )


def _aggregate_box_stats(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value, weight = F.col("value"), F.col("weight")
    is_outlier = DEFAULT_FENCES.is_outside(
        value, *DEFAULT_FENCES.around(F.col("q1"), F.col("q3"))
    )
    return values_df.groupBy(*keys).agg(
        F.sum(weight).alias("n"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean"),
        *(F.first(name).alias(name) for name in QUARTILES),
        F.min(F.when(~is_outlier, value)).alias("whisker_low"),
        F.max(F.when(~is_outlier, value)).alias("whisker_high"),
        F.sum(F.when(is_outlier, weight).otherwise(0)).alias("outliers"),
    )


def distribution(
    df: DataFrame, keys: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Compute an equal-width histogram per group, with fitted normal and kernel densities at each bin midpoint.

    The last bin includes the maximum, and the kernel bandwidth follows Scott's rule. Groups whose
    values are all equal produce no rows. ``df`` is read twice.
    """
    values_df = _finite_values(df, keys, value)
    stats_df = values_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in _distribution_aggregates().items())
    )
    return _histogram(
        join_summary(values_df, stats_df, keys, spread_by="value"), keys, bins
    )


def small_group_distribution(
    df: DataFrame, keys: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Compute :func:`distribution` in a single pass, for groups of bounded size such as the months of one series."""
    stats = {
        name: agg.over(Window.partitionBy(*keys))
        for name, agg in _distribution_aggregates().items()
    }
    return _histogram(_finite_values(df, keys, value).withColumns(stats), keys, bins)


def _finite_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.filter(is_finite(value)).select(*keys, F.col(value).alias("value"))


def _distribution_aggregates() -> dict[str, Column]:
    aggregates = {
        "_n": F.count,
        "_min": F.min,
        "_max": F.max,
        "_mean": F.avg,
        "_std": F.stddev_pop,
    }
    return {name: agg("value") for name, agg in aggregates.items()}


def _histogram(values_df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    x = F.col("value")
    n = F.col("_n")
    bin_number = F.col("bin")
    bandwidth = F.col("_std") * F.sqrt(n / (n - 1)) * F.pow(n, -0.2)
    bin_width = (F.col("_max") - F.col("_min")) / bins
    low, high = F.col("bin_low"), F.col("bin_high")
    midpoint = (low + high) / 2
    count = F.count_if((x >= low) & ((x < high) | (bin_number == bins)))
    return (
        values_df.filter(F.col("_min") < F.col("_max"))
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .withColumns(
            {
                "bin_low": F.col("_min") + (bin_number - 1) * bin_width,
                "bin_high": F.when(
                    bin_number < bins, F.col("_min") + bin_number * bin_width
                ).otherwise(F.col("_max")),
            }
        )
        .groupBy(*keys, "bin", "bin_low", "bin_high")
        .agg(
            count.alias("count"),
            (count / F.first(n * bin_width)).alias("density"),
            normal_density(midpoint, F.first("_mean"), F.first("_std")).alias(
                "normal_density"
            ),
            F.avg(normal_density(midpoint, x, bandwidth)).alias("kernel_density"),
        )
    )

"""Operators on tables that hold many time series.

The number of raw samples is unbounded, so :func:`resample_daily` aggregates them per day before the
shuffle. After that, each series has at most one row per calendar day regardless of input skew, so
window functions and grouped UDFs over a single series are safe.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwell.functions.numeric import finite_or_null, total
from meterwell.session import shuffle_partitions


@dataclass(frozen=True)
class Series:
    """The key, time and value column names of a table of time series."""

    keys: tuple[str, ...]
    time: str
    value: str

    def of(self, value: str) -> "Series":
        """Return a copy with a different value column."""
        return replace(self, value=value)

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def in_order(self) -> WindowSpec:
        return self.whole.orderBy(self.time)

    @property
    def so_far(self) -> WindowSpec:
        return self.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def step(self) -> Column:
        """Return the zero-based row number within the series."""
        return F.row_number().over(self.in_order) - 1


def resample_daily(samples: DataFrame, series: Series, condition: Column) -> DataFrame:
    """Sum the samples matching ``condition`` per series and day, and count their finite values as ``samples``.

    ``series.time`` holds each sample's date. Gaps between the first and last matching day of a series
    are filled with zeros.
    """
    value = F.when(condition, finite_or_null(series.value))
    # Filter after aggregating so that Spark does not repeat the parsing in ``condition`` for the filter.
    daily_df = (
        samples.groupBy(*series.keys, F.unix_date(series.time).alias("_known"))
        .agg(
            F.bool_or(condition).alias("_kept"),
            F.count(value).alias("samples"),
            total(value).alias(series.value),
        )
        .where("_kept")
    )
    observed_day = F.col("_known")
    gap_end = F.coalesce(
        F.lead(observed_day).over(series.whole.orderBy(observed_day)) - 1, observed_day
    )
    return (
        daily_df.withColumn("_gap_end", gap_end)
        .withColumn("_day", F.explode(F.sequence(observed_day, F.col("_gap_end"))))
        .select(
            *series.keys,
            F.date_from_unix_date("_day").alias(series.time),
            *(
                F.when(F.col("_day") == observed_day, F.col(c)).otherwise(0).alias(c)
                for c in ("samples", series.value)
            ),
        )
    )


def resample_monthly(
    daily_df: DataFrame, series: Series, *aggregates: Column
) -> DataFrame:
    """Sum a daily series per month, labelled ``month_end``, and compute any additional aggregates."""
    by_month = daily_df.groupBy(
        *series.keys, F.last_day(series.time).alias("month_end")
    )
    return by_month.agg(total(series.value).alias(series.value), *aggregates)


def forward_fill(series: Series) -> Column:
    """Return the last non-null value up to and including the current row."""
    return F.last(series.value, ignorenulls=True).over(series.so_far)


def interpolate_linear(series: Series) -> Column:
    """Interpolate nulls linearly by date. Leading nulls remain null, and trailing nulls are forward-filled."""
    value = F.col(series.value)
    point = F.when(
        value.isNotNull(),
        F.struct(F.col(series.time).alias("time"), value.alias("value")),
    )
    # Spark recomputes an unbounded-following frame for every row; reversing the sort order avoids that.
    desc_window = series.whole.orderBy(F.desc(series.time)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_point = F.last(point, ignorenulls=True).over(series.so_far)
    next_point = F.last(point, ignorenulls=True).over(desc_window)
    slope = F.try_divide(
        next_point.value - prev_point.value,
        F.datediff(next_point.time, prev_point.time),
    )
    return prev_point.value + F.zeroifnull(slope) * F.datediff(
        series.time, prev_point.time
    )


def rolling_stats(series: Series, window_size: int) -> dict[str, Column]:
    """Return the mean and sample standard deviation of the trailing ``window_size`` rows, allowing partial windows."""
    frame = series.in_order.rowsBetween(1 - window_size, Window.currentRow)
    return {
        "rolling_mean": F.avg(series.value).over(frame),
        "rolling_std": F.stddev_samp(series.value).over(frame),
    }


def difference(series: Series, lag: int = 1) -> Column:
    return F.col(series.value) - F.lag(series.value, lag).over(series.in_order)


def undifference(differences: Series, start: Column) -> Column:
    """Reconstruct levels by adding the cumulative differences to ``start``, treating null differences as zero."""
    return start + F.zeroifnull(F.sum(differences.value).over(differences.so_far))


def extrapolate_linear(series: Series, step_col: str, slope: Column) -> Column:
    """Extrapolate from the series' last non-null point with the given slope per unit of ``step_col``."""
    observed_step = F.when(F.col(series.value).isNotNull(), F.col(step_col))
    last_value = F.max_by(series.value, observed_step).over(series.whole)
    return last_value + slope * (
        F.col(step_col) - F.max(observed_step).over(series.whole)
    )


def add_future_months(
    monthly_df: DataFrame, series: Series, months_ahead: int
) -> DataFrame:
    """Extend each monthly series by ``months_ahead`` month-end rows with null values."""
    is_last = F.lead(series.time).over(series.in_order).isNull()
    return (
        monthly_df.withColumn("_extra", F.when(is_last, months_ahead).otherwise(0))
        .withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.col("_extra"))))
        .select(
            *series.keys,
            F.last_day(F.add_months(series.time, F.col("_ahead"))).alias(series.time),
            F.when(F.col("_ahead") == 0, F.col(series.value)).alias(series.value),
        )
    )


def transform_per_series(
    df: DataFrame, series: Series, func: Callable[[pd.DataFrame], dict], added_ddl: str
) -> DataFrame:
    """Apply ``func`` to each time-sorted series and add the columns it returns, as declared in ``added_ddl``."""
    schema = StructType([*df.schema.toNullable(), *StructType.fromDDL(added_ddl)])
    return _apply_per_series(df, series, lambda pdf: pdf.assign(**func(pdf)), schema)


def summarise_per_series(
    df: DataFrame,
    series: Series,
    func: Callable[[pd.DataFrame], list[tuple]],
    summary_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each time-sorted series and return its rows, as declared in ``summary_ddl``, with the keys."""
    schema = StructType.fromDDL(summary_ddl)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        summary = pd.DataFrame(func(pdf), columns=schema.names)
        return summary.assign(**{key: pdf[key].iloc[0] for key in series.keys})

    return _apply_per_series(
        df,
        series,
        summarise,
        StructType([*df.select(*series.keys).schema.toNullable(), *schema]),
    )


def _apply_per_series(
    df: DataFrame,
    series: Series,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType,
) -> DataFrame:
    def sort_and_apply(pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf.sort_values(series.time, ignore_index=True))

    # The work is CPU-bound, so set an explicit partition count to stop AQE from coalescing small partitions.
    # The count must differ from the default, or Spark reuses an earlier shuffle on the same keys instead.
    repartitioned_df = df.repartition(
        2 * shuffle_partitions(df.sparkSession), *series.keys
    )
    return repartitioned_df.groupBy(*series.keys).applyInPandas(sort_and_apply, schema)

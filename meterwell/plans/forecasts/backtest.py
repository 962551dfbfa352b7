"""Rolling-origin backtest of the monthly forecast from past year ends, against a seasonal naive baseline."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.models.sarima import TOO_SHORT
from meterwell.operators.series import resample_monthly
from meterwell.plans.flow.analysis import MONTHS_PER_YEAR
from meterwell.plans.flow.cleaning import (
    REFILLED_LAST_DAY,
    refill_outliers,
    trim_interpolate,
)
from meterwell.plans.flow.volumes import DAILY, MONTHLY
from meterwell.plans.forecasts.demand import (
    predict_around_trend,
    predicted_level,
    quarantine_unfitted,
)
from meterwell.plans.scope import FIRST_DAY
from meterwell.scratch import checkpoint

# Each (station, origin) pair is a separate series, so all backtest folds run in parallel in one query plan.
BACKTEST_KEYS = ("station_id", "origin_year")
BACKTEST_DAILY = replace(DAILY, keys=BACKTEST_KEYS)
BACKTEST_MONTHLY = replace(MONTHLY, keys=BACKTEST_KEYS)


def build_backtest_months(
    daily_df: DataFrame, origin_years: Sequence[int]
) -> DataFrame:
    """Return the training months up to each origin, together with the following year's monthly actuals.

    To avoid leakage, training data is cleaned using only days up to the origin. ``daily_df`` must contain
    ``raw_volume`` and a ``volume`` cleaned over the full period. It is read twice.
    """
    origins = F.lit(sorted(set(origin_years))).cast("array<int>")
    raw_df = daily_df.select(
        "station_id",
        F.explode(origins).alias("origin_year"),
        "day",
        F.col("raw_volume").alias("volume"),
    )
    train_df = refill_outliers(
        raw_df.filter(F.year("day") <= F.col("origin_year")), series=BACKTEST_DAILY
    )
    actuals_df = resample_monthly(daily_df, DAILY).withColumn(
        "origin_year", F.year("month_end") - 1
    )
    return resample_monthly(train_df, BACKTEST_DAILY).unionByName(
        actuals_df.filter(F.col("origin_year").isin(*origin_years))
    )


def backtest(
    daily_df: DataFrame, origin_years: Sequence[int], skipped_path: str | None = None
) -> DataFrame:
    """Return the ``forecast``, the seasonal ``naive`` baseline and their MAEs for the year after each origin.

    Origins with insufficient history produce no rows, and failed fits produce null forecasts. Both are written to
    ``skipped_path``.
    """
    monthly_df = build_backtest_months(daily_df, origin_years)
    predictions_df = checkpoint(
        predict_around_trend(monthly_df, BACKTEST_MONTHLY, F.col("origin_year"))
    )
    quarantine_unfitted(predictions_df, skipped_path, BACKTEST_KEYS)

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - F.col("actual"))).over(
            BACKTEST_MONTHLY.whole
        )

    return (
        predictions_df.filter(F.col("status") != TOO_SHORT)
        .select(
            *BACKTEST_KEYS,
            "month_end",
            F.col("volume").alias("actual"),
            (predicted_level(BACKTEST_MONTHLY) + F.col("trend")).alias("forecast"),
            F.lag("volume", MONTHS_PER_YEAR)
            .over(BACKTEST_MONTHLY.in_order)
            .alias("naive"),
        )
        .filter(F.year("month_end") > F.col("origin_year"))
        .withColumns(
            {
                "mae": mean_absolute_error("forecast"),
                "naive_mae": mean_absolute_error("naive"),
            }
        )
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    first_origin: int = 2015,
    last_origin: int = 2019,
    first_day: date = FIRST_DAY,
    last_day: date = REFILLED_LAST_DAY,
) -> DataFrame:
    """Backtest each station's forecast against actual demand, using past year ends as forecast origins."""
    daily_df = trim_interpolate(spark, data_dir, first_day, last_day).select(
        "station_id", "day", "raw_volume", "volume"
    )
    return backtest(
        checkpoint(daily_df), range(first_origin, last_origin + 1), skipped_path
    )

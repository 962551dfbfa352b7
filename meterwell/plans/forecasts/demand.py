"""Monthly demand forecasts per station, using two seasonal ARIMA models fitted to first differences."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.calendar import WEEKDAY_COLUMNS
from meterwell.models.arima import Order
from meterwell.models.sarima import FITTED, UNSETTLED, Sarima, bounds
from meterwell.operators.decomposition import decompose_stl
from meterwell.operators.metrics import accuracy_metrics
from meterwell.operators.series import (
    Series,
    add_future_months,
    forward_fill,
    extrapolate_linear,
    difference,
    resample_monthly,
)
from meterwell.plans.flow.cleaning import (
    REFILLED_LAST_DAY,
    mask_outliers,
    refill_outliers,
)
from meterwell.plans.flow.features import model_months, monthly_features
from meterwell.plans.flow.volumes import (
    DAILY,
    MONTHLY,
    preaggregate_samples,
    aggregate_daily_volume,
    in_period,
    parse_samples,
    typed_flow_samples,
)
from meterwell.plans.flow.weather import WEATHER_MEASURES, weather_monthly
from meterwell.plans.scope import FIRST_DAY, LAST_DAY
from meterwell.reporting import JobResult, report, quarantine_rows, observe_counts
from meterwell.scratch import checkpoint, scratch_path
from meterwell.sources.delimited import PIPE_LOG, Dialect, read_raw_table
from meterwell.sources.tables import write_table

LAST_TRAINING_YEAR = 2018
MIN_TRAINING_MONTHS = 48

# Number of trailing training years used to estimate the slope for trend extrapolation.
TREND_YEARS = 2

DETRENDED_MODEL = Sarima(
    Order(0, 0, 3, 0, 1, 1), min_observations=MIN_TRAINING_MONTHS - 1
)
REGRESSION_MODEL = Sarima(
    Order(2, 0, 5, 0, 1, 1),
    regressors=("days_in_month", "holidays", *WEATHER_MEASURES, *WEEKDAY_COLUMNS),
    min_observations=MIN_TRAINING_MONTHS - 1,
)

# The models are fitted to the first differences of ``level``, which is null after the training period.
LEVELS = MONTHLY.of("level")
CHANGES = MONTHLY.of("change")


def in_training(last_training_year: int | Column = LAST_TRAINING_YEAR) -> Column:
    return F.year("month_end") <= last_training_year


def predict_detrended(
    samples_df: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    first_day: date | None = FIRST_DAY,
    last_day: date | None = REFILLED_LAST_DAY,
    months_ahead: int = 0,
) -> DataFrame:
    """Clean the flow data, aggregate it by month, and predict the months after training with the detrended model."""
    daily_df = refill_outliers(aggregate_daily_volume(samples_df, first_day, last_day))
    monthly_df = add_future_months(
        resample_monthly(daily_df, DAILY), MONTHLY, months_ahead
    )
    return predict_around_trend(monthly_df, MONTHLY, last_training_year)


def predict_around_trend(
    monthly_df: DataFrame, series: Series, last_training_year: int | Column
) -> DataFrame:
    """Detrend each series' training months with STL, extrapolate ``trend``, and predict the detrended differences."""
    level_series = series.of("level")
    monthly_df = monthly_df.withColumn(
        "level", F.when(in_training(last_training_year), F.col(series.value))
    )
    is_recent = F.year("month_end") > last_training_year - TREND_YEARS
    recent_slope = F.regr_slope(F.when(is_recent, F.col("trend")), "step").over(
        series.whole
    )
    detrended_df = (
        decompose_stl(monthly_df, level_series)
        .withColumns({"level": F.col("level") - F.col("trend"), "step": series.step()})
        .withColumns(
            {
                "change": difference(level_series),
                "trend": extrapolate_linear(series.of("trend"), "step", recent_slope),
            }
        )
    )
    return DETRENDED_MODEL.predict(detrended_df, series.of("change"))


def build_regression_inputs(
    features_df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Add training levels and first differences to the monthly features, filling missing weather values with 0."""
    level = F.when(in_training(last_training_year), F.col("volume"))
    monthly_df = features_df.fillna(0, list(WEATHER_MEASURES)).withColumn(
        "level", level
    )
    return monthly_df.withColumn("change", difference(LEVELS))


def predict_with_regressors(
    features_df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict differenced demand using SARIMAX with calendar and weather regressors."""
    return REGRESSION_MODEL.predict(
        build_regression_inputs(features_df, last_training_year), CHANGES
    )


def predicted_level(series: Series) -> Column:
    """Return the last training ``level`` plus the cumulative forecast differences, or null without a forecast."""
    forecast_diff = F.when(F.isnull("level"), F.col("y_hat"))
    return forward_fill(series.of("level")) + F.sum(forecast_diff).over(series.so_far)


def rebuild_levels(predictions_df: DataFrame) -> DataFrame:
    """Invert the differencing from the last training level, adding back ``trend`` if present.

    The interval width is that of a single monthly difference. It ignores error accumulated over the
    forecast horizon, so it is narrower than a true 95% prediction interval for the level.
    """
    trend_cols = ["trend"] if "trend" in predictions_df.columns else []
    level = predicted_level(MONTHLY)
    return (
        predictions_df.filter(F.col("status").isin(FITTED, UNSETTLED))
        .withColumn("forecast", level + F.col("trend") if trend_cols else level)
        .filter(F.isnull("level"))
        .select(
            "station_id",
            "month_end",
            F.col("volume").alias("actual"),
            "y_hat",
            "y_hat_se",
            *trend_cols,
            "forecast",
        )
        .withColumns(bounds("forecast"))
    )


def quarantine_unfitted(
    fits_df: DataFrame, path: str | None, keys: Sequence[str] = MONTHLY.keys
) -> int:
    """Quarantine stations with insufficient history or a fit that failed or did not converge.

    Writes to the shared scratch directory if no path is given.
    """
    skipped_df = (
        fits_df.filter(F.col("status") != FITTED).select(*keys, "status").distinct()
    )
    return quarantine_rows(
        skipped_df, path or scratch_path(fits_df.sparkSession, "skipped_stations")
    )


def run_demand_forecast(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    dialect: Dialect = PIPE_LOG,
    last_training_year: int = LAST_TRAINING_YEAR,
    first_day: date | None = None,
    last_day: date | None = None,
    months_ahead: int = 0,
) -> JobResult:
    """Forecast demand from flow logs and write the forecast and skipped stations under ``output_dir``.

    The forecast covers each station's months after training, plus ``months_ahead`` beyond its last observed month.
    The full log is used unless a date range is given; samples outside that range are counted in the job result.
    """
    samples_df, observation = observe_counts(
        parse_samples(read_raw_table(spark, log_path, "flow_samples", dialect)),
        samples_outside_period=~in_period(first_day, last_day),
    )
    predictions_df = checkpoint(
        predict_detrended(
            samples_df, last_training_year, first_day, last_day, months_ahead
        )
    )
    counts = {
        "skipped_stations": quarantine_unfitted(
            predictions_df, f"{output_dir}/skipped_stations"
        ),
        **observation.get,
    }
    return report(
        "demand forecast",
        write_table(rebuild_levels(predictions_df), f"{output_dir}/forecast"),
        counts,
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    first_day: date = FIRST_DAY,
    last_day: date = REFILLED_LAST_DAY,
) -> DataFrame:
    """Forecast each station's monthly demand after the training period using only its own history."""
    samples_df = typed_flow_samples(spark, data_dir)
    predictions_df = checkpoint(
        predict_detrended(samples_df, last_training_year, first_day, last_day)
    )
    quarantine_unfitted(predictions_df, skipped_path)
    return rebuild_levels(predictions_df)


def demand_forecast_exog(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Forecast each station's monthly demand after the training period using calendar and weather regressors."""
    features_df = monthly_features(spark, data_dir, first_day, last_day)
    predictions_df = checkpoint(
        predict_with_regressors(features_df, last_training_year)
    )
    quarantine_unfitted(predictions_df, skipped_path)
    return rebuild_levels(predictions_df)


def forecast_yearly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both forecasts against actual supply per station and year; positive ``total_error`` is an overforecast."""
    samples_df = checkpoint(preaggregate_samples(typed_flow_samples(spark, data_dir)))
    sarima_df = rebuild_levels(predict_detrended(samples_df)).drop("trend")
    features_df = model_months(
        mask_outliers(aggregate_daily_volume(samples_df)),
        weather_monthly(spark, data_dir),
    )
    sarimax_df = rebuild_levels(predict_with_regressors(features_df))
    metrics = accuracy_metrics("actual", "forecast")
    return (
        sarima_df.withColumn("model", F.lit("sarima"))
        .unionByName(sarimax_df.withColumn("model", F.lit("sarimax")))
        .groupBy("model", "station_id", F.year("month_end").alias("year"))
        .agg(
            F.count("*").alias("months"),
            metrics["total_actual"].alias("actual"),
            metrics["total_predicted"].alias("forecast"),
            (-metrics["total_rel_error"]).alias("total_error"),
            metrics["mae"],
            metrics["rmse"],
        )
    )

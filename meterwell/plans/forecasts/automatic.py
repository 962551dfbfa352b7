"""Monthly demand forecasts with automatic model selection per station.

OCSB and KPSS tests on the training months select the differencing orders, and a stepwise search selects the rest.
The best model forecasts the level directly, so its prediction intervals widen with the horizon.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.models.order_search import (
    ORDER_COLUMNS,
    best_level_predictions,
    search_orders,
)
from meterwell.models.sarima import FAILED, TOO_SHORT, bounds
from meterwell.operators.series import (
    Series,
    add_future_months,
    difference,
    resample_monthly,
)
from meterwell.plans.flow.cleaning import trim_mask
from meterwell.plans.flow.volumes import DAILY, MONTHLY
from meterwell.plans.forecasts.demand import (
    CHANGES,
    LEVELS,
    MIN_TRAINING_MONTHS,
    in_training,
    quarantine_unfitted,
)
from meterwell.plans.forecasts.diagnostics import TrainingPeriod
from meterwell.scratch import checkpoint


def forecast_by_search(
    monthly_df: DataFrame,
    last_training_year: int,
    skipped_path: str | None = None,
    search_fn: Callable[[DataFrame, Series], DataFrame] = search_orders,
) -> DataFrame:
    """Return ``actual``, ``forecast``, ``std_error`` and a 95% prediction interval for each month after training.

    The reported orders describe the model of the differenced series. Stations with too few training months, or for
    which ``search_fn`` finds no model, are excluded from the result and written to ``skipped_path``.
    """
    is_long_enough = F.count("level").over(MONTHLY.whole) >= MIN_TRAINING_MONTHS
    level = F.when(in_training(last_training_year), F.col("volume")).alias("level")
    levels_df = monthly_df.select(
        "station_id", "month_end", F.col("volume").alias("actual"), level
    )
    prepared_df = checkpoint(
        levels_df.withColumns(
            {"change": difference(LEVELS), "is_long_enough": is_long_enough}
        )
    )
    eligible_df = prepared_df.filter("is_long_enough")
    predictions_df = checkpoint(
        best_level_predictions(eligible_df, LEVELS, search_fn(eligible_df, CHANGES))
    )

    stations_df = prepared_df.select("station_id", "is_long_enough").distinct()
    station_status_df = stations_df.join(
        predictions_df.select("station_id", "status").distinct(), "station_id", "left"
    )
    status = F.coalesce(
        "status", F.when(F.col("is_long_enough"), FAILED).otherwise(TOO_SHORT)
    )
    quarantine_unfitted(station_status_df.withColumn("status", status), skipped_path)

    forecast_cols = {
        "forecast": F.col("y_hat"),
        "std_error": F.col("y_hat_se"),
        **bounds("y_hat"),
    }
    forecast_df = predictions_df.filter(
        ~in_training(last_training_year) & F.isnotnull("y_hat")
    )
    return forecast_df.withColumns(forecast_cols).select(
        "station_id", "month_end", *ORDER_COLUMNS, "actual", *forecast_cols
    )


def demand_forecast_searched(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    months_ahead: int = 0,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Forecast monthly demand after the training period, selecting model orders automatically per station.

    The forecast extends ``months_ahead`` months beyond each station's last observed month.
    """
    monthly_df = resample_monthly(
        trim_mask(spark, data_dir, training.first_day, training.last_day), DAILY
    )
    extended_df = add_future_months(monthly_df, MONTHLY, months_ahead)
    return forecast_by_search(extended_df, training.last_training_year, skipped_path)

"""Accuracy of the supplier's prior forecasts, compared with the panel model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.plans.panel.fits import panel_holdout_errors
from meterwell.plans.panel.targets import HISTORY_YEARS
from meterwell.plans.supply.sheets import (
    get_latest_class_volumes,
    read_supply_lines,
    supply_sheet_read,
)
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.files import check_not_exists
from meterwell.sources.tables import write_table

# Holdout year used to evaluate the panel model.
HELD_OUT_YEAR = HISTORY_YEARS[1]


def score_prior_forecasts(lines: DataFrame, model_errors: DataFrame) -> DataFrame:
    """Compute forecast errors for each class, region and year that has both actual supply and a forecast.

    The model predicts metered consumption while the sheets forecast total supply, so only relative errors are compared.
    """
    series_keys = ["customer_class", "region"]
    kind = F.col("kind")
    rel_error = F.col("rel_error")
    holdout_errors = model_errors.select(
        *series_keys,
        F.lit(HELD_OUT_YEAR).alias("year"),
        rel_error.alias("model_rel_error")
    )
    return (
        get_latest_class_volumes(lines.filter(kind.isin("actual", "forecast")))
        .groupBy(*series_keys, "year")
        .agg(
            F.count("*").alias("kinds"),
            F.max(F.when(kind == "actual", F.col("volume"))).alias("actual"),
            F.max(F.when(kind == "forecast", F.col("volume"))).alias("prior_forecast"),
        )
        .filter(F.col("kinds") == 2)
        .drop("kinds")
        .withColumn("error", F.col("actual") - F.col("prior_forecast"))
        .withColumn("rel_error", F.try_divide("error", "actual"))
        .withColumn(
            "mean_abs_rel_error",
            F.avg(F.abs(rel_error)).over(Window.partitionBy(*series_keys)),
        )
        .join(holdout_errors, [*series_keys, "year"], "left")
        .withColumn("model_closer", F.abs("model_rel_error") < F.abs(rel_error))
    )


def run_forecast_scoring(
    spark: SparkSession, data_dir: str, sheets_path: str, output_path: str
) -> JobResult:
    """Score the prior forecasts in a directory of exported sheets, each named after its region.

    ``output_path`` must not exist yet.
    """
    check_not_exists(spark, output_path)
    scores = score_prior_forecasts(
        read_supply_lines(spark, sheets_path), panel_holdout_errors(spark, data_dir)
    )
    model_closer = F.col("model_closer")
    observed_df, observation = observe_counts(
        scores,
        scored=F.isnotnull("rel_error"),
        compared=model_closer.isNotNull(),
        model_closer=model_closer,
    )
    return report(
        "forecast scoring", write_table(observed_df, output_path), observation.get
    )


def prior_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier's prior forecast errors per region, with the panel model's errors for its holdout year."""
    return score_prior_forecasts(
        supply_sheet_read(spark, data_dir), panel_holdout_errors(spark, data_dir)
    )

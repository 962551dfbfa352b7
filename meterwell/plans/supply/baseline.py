"""Linear baselines fitted to each planning sheet, as a benchmark for other forecasts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.joins import join_summary
from meterwell.operators.metrics import accuracy_metrics
from meterwell.operators.profiling import distribution
from meterwell.operators.regression import (
    ols_fit_summary,
    ols_inference,
    ols_with_category,
    linear_fit_aggregates,
)
from meterwell.operators.residual_tests import ols_residual_tests
from meterwell.operators.splits import split_random
from meterwell.plans.supply.sheets import supply_sheet_read
from meterwell.scratch import checkpoint

TEST_SHARE = Fraction(1, 5)


def _load_demand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply_sheet_read(spark, data_dir).filter(F.isnotnull("demand"))


def _load_demand_lines_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_demand_lines(spark, data_dir).withColumnRenamed("line_type", "type")


def _demand_in_split(split: str) -> Column:
    return F.when(F.col("split") == split, F.col("demand"))


def _fit_demand_trends(lines: DataFrame, seed: int) -> DataFrame:
    split_df = split_random(
        lines.select("region", "line_no", "year", "demand"),
        ["line_no"],
        TEST_SHARE,
        seed,
        ["region"],
    )
    fits = split_df.groupBy("region").agg(
        *linear_fit_aggregates(_demand_in_split("train"), "year")
    )
    return (
        join_summary(split_df, fits, ["region"], spread_by="line_no")
        .withColumn("predicted", F.col("intercept") + F.col("slope") * F.col("year"))
        .withColumn("residual", F.col("demand") - F.col("predicted"))
    )


def baseline_forecast(
    spark: SparkSession, data_dir: str, seed: int = 1, actuals_only: bool = False
) -> DataFrame:
    """Fit a linear trend to each sheet's yearly demand and evaluate it on a seeded random 20% test split.

    The sheets' prior forecasts are included as observations unless ``actuals_only`` is set.
    """
    lines = _load_demand_lines(spark, data_dir)
    fitted = _fit_demand_trends(
        lines.filter(F.col("kind") == "actual") if actuals_only else lines, seed
    )
    train_metrics, test_metrics = (
        accuracy_metrics(_demand_in_split(split), "predicted")
        for split in ("train", "test")
    )
    scores = fitted.groupBy("region").agg(
        test_metrics["mae"],
        test_metrics["rmse"],
        train_metrics["r2"].alias("r2_train"),
        test_metrics["r2"].alias("r2_test"),
    )
    return join_summary(fitted, scores, ["region"], spread_by="line_no")


def baseline_residual_distribution(
    spark: SparkSession, data_dir: str, seed: int = 1, bins: int = 10
) -> DataFrame:
    """Return a histogram of each sheet's baseline residuals, for a visual normality check."""
    histogram = distribution(
        _fit_demand_trends(_load_demand_lines(spark, data_dir), seed),
        ["region"],
        "residual",
        bins,
    )
    return histogram.withColumnRenamed("count", "lines")


def supply_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress yearly demand on year and line type, and return the coefficient table for each sheet."""
    return ols_with_category(
        _load_demand_lines_with_type(spark, data_dir),
        ["region"],
        "demand",
        "year",
        "type",
    )


def supply_ols_bounds(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Return each sheet's coefficients with Student's t confidence intervals, showing uncertainty in yearly growth."""
    return ols_with_category(
        _load_demand_lines_with_type(spark, data_dir),
        ["region"],
        "demand",
        "year",
        "type",
        confidence,
    )


def supply_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjusted R-squared, F-test, AIC and BIC for each sheet's regression of demand on year and line type."""
    return ols_fit_summary(
        _load_demand_lines_with_type(spark, data_dir),
        ["region"],
        "demand",
        "year",
        "type",
    )


def supply_ols_inference(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Return confidence intervals per regression term, with each sheet's adjusted R-squared and F-test."""
    return ols_inference(
        _load_demand_lines_with_type(spark, data_dir),
        ["region"],
        "demand",
        "year",
        "type",
        confidence,
    )


def supply_ols_residual_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression diagnostics per sheet: residual normality, autocorrelation and collinearity."""
    lines = checkpoint(
        _load_demand_lines_with_type(spark, data_dir).select(
            "region", "line_no", "demand", "year", "type"
        )
    )
    return ols_residual_tests(
        lines, ["region"], "demand", "year", "type", order="line_no"
    )

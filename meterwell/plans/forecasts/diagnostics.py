"""Model selection and diagnostics for the monthly demand models, using only the training months."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.distributions import chi_square_survival, normal_test
from meterwell.models.order_search import best_coefficients, search_orders
from meterwell.models.sarima import FAILED, TOO_SHORT, bounds
from meterwell.operators import decomposition
from meterwell.operators.correlation import correlogram
from meterwell.operators.diagnostics import white_noise_statistics, with_normal_quantile
from meterwell.operators.differencing import choose_differencing, ocsb_test
from meterwell.operators.metrics import information_criteria
from meterwell.operators.profiling import small_group_distribution
from meterwell.operators.series import difference, resample_monthly, rolling_stats
from meterwell.operators.unit_root import adf_test
from meterwell.plans.flow.analysis import LEVELS_AND_CHANGES, stack_levels_and_changes
from meterwell.plans.flow.cleaning import mask_outliers, trim_mask
from meterwell.plans.flow.features import model_months, monthly_features
from meterwell.plans.flow.volumes import DAILY, MONTHLY, flow_daily_volume
from meterwell.plans.flow.weather import weather_monthly
from meterwell.plans.forecasts.demand import (
    CHANGES,
    LAST_TRAINING_YEAR,
    MIN_TRAINING_MONTHS,
    REGRESSION_MODEL,
    in_training,
    predict_with_regressors,
    build_regression_inputs,
    quarantine_unfitted,
)
from meterwell.plans.scope import FIRST_DAY, LAST_DAY
from meterwell.scratch import checkpoint

# Number of trailing training years used to evaluate one-step-ahead predictions.
CHECKED_YEARS = 2

STANDARDISED = MONTHLY.of("standardised")


@dataclass(frozen=True)
class TrainingPeriod:
    """The date range of flow data to clean, and the last year within it used for training."""

    last_training_year: int = LAST_TRAINING_YEAR
    first_day: date = FIRST_DAY
    last_day: date = LAST_DAY


def _load_cleaned_days(
    spark: SparkSession, data_dir: str, training: TrainingPeriod
) -> DataFrame:
    return trim_mask(spark, data_dir, training.first_day, training.last_day)


def _to_training_months(daily_df: DataFrame, training: TrainingPeriod) -> DataFrame:
    """Return monthly training volumes for stations with at least ``MIN_TRAINING_MONTHS`` training months."""
    monthly_df = resample_monthly(daily_df, DAILY).filter(
        in_training(training.last_training_year)
    )
    counted_df = monthly_df.withColumn("months", F.count("*").over(MONTHLY.whole))
    return counted_df.filter(F.col("months") >= MIN_TRAINING_MONTHS).drop("months")


def _to_training_changes(daily_df: DataFrame, training: TrainingPeriod) -> DataFrame:
    diffs_df = _to_training_months(daily_df, training).select(
        "station_id", "month_end", difference(MONTHLY).alias("change")
    )
    return diffs_df.filter(F.isnotnull("change"))


def _load_training_months(
    spark: SparkSession, data_dir: str, training: TrainingPeriod
) -> DataFrame:
    return _to_training_months(_load_cleaned_days(spark, data_dir, training), training)


def _load_training_changes(
    spark: SparkSession, data_dir: str, training: TrainingPeriod
) -> DataFrame:
    return _to_training_changes(_load_cleaned_days(spark, data_dir, training), training)


def _load_regression_inputs(
    spark: SparkSession, data_dir: str, training: TrainingPeriod
) -> DataFrame:
    features_df = monthly_features(
        spark, data_dir, training.first_day, training.last_day
    )
    return build_regression_inputs(features_df, training.last_training_year)


def _compute_residuals(
    spark: SparkSession, data_dir: str, training: TrainingPeriod
) -> DataFrame:
    """Compute raw and standardised SARIMAX residuals for training months that have a one-step-ahead prediction."""
    features_df = monthly_features(
        spark, data_dir, training.first_day, training.last_day
    )
    last_year = training.last_training_year
    predictions_df = predict_with_regressors(
        features_df.filter(in_training(last_year)), last_year
    )
    residual = F.col("change") - F.col("y_hat")
    return predictions_df.filter(F.isnotnull("y_hat")).withColumns(
        {"residual": residual, "standardised": F.try_divide(residual, "y_hat_se")}
    )


def decompose_stl(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Decompose each station's training series into trend, time-varying seasonal and residual components with STL."""
    return decomposition.decompose_stl(
        _load_training_months(spark, data_dir, training), MONTHLY
    )


def training_adf_test(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Run ADF tests on the cleaned training series and its differences, which the models assume are stationary."""
    return adf_test(
        stack_levels_and_changes(_load_training_months(spark, data_dir, training)),
        LEVELS_AND_CHANGES,
    )


def training_correlogram(
    spark: SparkSession,
    data_dir: str,
    max_lag: int = 36,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Compute the ACF and PACF of the cleaned, differenced training series, with significance bands."""
    return correlogram(
        checkpoint(_load_training_changes(spark, data_dir, training)), CHANGES, max_lag
    )


def correlogram_bands(
    spark: SparkSession,
    data_dir: str,
    max_lag: int = 36,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Flag lags outside the 95% ACF and PACF bands for raw demand, its differences and cleaned training differences."""
    daily_df = checkpoint(
        flow_daily_volume(spark, data_dir, training.first_day, training.last_day)
    )
    cleaned_df = _to_training_changes(mask_outliers(daily_df), training).select(
        "station_id",
        "month_end",
        F.lit("training_change").alias("series"),
        F.col("change").alias("value"),
    )
    stacked_df = checkpoint(
        stack_levels_and_changes(resample_monthly(daily_df, DAILY)).unionByName(
            cleaned_df
        )
    )
    correlation_cols = [
        column
        for name in ("acf", "pacf")
        for column in (
            name,
            f"{name}_band",
            (F.abs(name) > F.col(f"{name}_band")).alias(f"{name}_significant"),
        )
    ]
    return correlogram(stacked_df, LEVELS_AND_CHANGES, max_lag).select(
        "station_id", "series", "lag", "n", *correlation_cols
    )


def training_rolling_stats(
    spark: SparkSession,
    data_dir: str,
    months: int = 12,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Compute the trailing mean and standard deviation of the cleaned training differences to check stationarity."""
    return _load_training_changes(spark, data_dir, training).withColumns(
        rolling_stats(CHANGES, months)
    )


def training_distribution(
    spark: SparkSession,
    data_dir: str,
    bins: int = 20,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Return a histogram of the cleaned training differences, with a normal curve and a kernel density estimate."""
    histogram_df = small_group_distribution(
        _load_training_changes(spark, data_dir, training),
        ["station_id"],
        "change",
        bins,
    )
    return histogram_df.withColumnRenamed("count", "months")


def training_change_profile(
    spark: SparkSession,
    data_dir: str,
    months: int = 12,
    bins: int = 20,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Return long-format plot data for checking stationarity and normality of the cleaned training differences.

    For the differences, their linear trend and rolling statistics, ``position`` is the month index. For histogram
    values, it is the bin index and ``month_end`` is null.
    """
    diffs_df = checkpoint(_load_training_changes(spark, data_dir, training))
    slope, intercept = (
        regr_fn("change", "position").over(CHANGES.whole)
        for regr_fn in (F.regr_slope, F.regr_intercept)
    )
    monthly_df = diffs_df.withColumn("position", CHANGES.step() + 1).withColumns(
        {
            "trend": intercept + slope * F.col("position"),
            **rolling_stats(CHANGES, months),
        }
    )
    histogram_df = (
        small_group_distribution(diffs_df, ["station_id"], "change", bins)
        .withColumnsRenamed({"bin": "position", "count": "months"})
        .withColumn("month_end", F.lit(None).cast("date"))
    )
    id_cols = ["station_id", "position", "month_end"]
    monthly_long_df, histogram_long_df = (
        df.unpivot(id_cols, None, "figure", "value")
        for df in (monthly_df, histogram_df)
    )
    return monthly_long_df.unionByName(histogram_long_df).select(
        "station_id", "figure", "position", "month_end", "value"
    )


def seasonal_unit_root_test(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Run the OCSB test to check whether each station's first differences need seasonal differencing."""
    return ocsb_test(_load_training_changes(spark, data_dir, training), CHANGES)


def differencing_order_choice(
    spark: SparkSession,
    data_dir: str,
    max_d: int = 3,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Run the KPSS tests the order search uses to select the differencing order for each station's first differences."""
    return choose_differencing(
        checkpoint(_load_training_changes(spark, data_dir, training)),
        CHANGES,
        max_d=max_d,
    )


def sarima_order_search(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Return the SARIMA orders evaluated for each station's differenced series, flagging the best by AIC."""
    return search_orders(
        checkpoint(_load_training_changes(spark, data_dir, training)), CHANGES
    )


def sarimax_coefficients(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Return the coefficients of each station's SARIMAX model with calendar and weather regressors.

    The weekday counts sum to the month length, so those eight collinear terms have no individual standard errors.
    """
    fits_df = checkpoint(
        REGRESSION_MODEL.coefficients(
            _load_regression_inputs(spark, data_dir, training), CHANGES
        )
    )
    quarantine_unfitted(fits_df, skipped_path)
    return fits_df.filter(F.col("status") != TOO_SHORT).select(
        "station_id",
        "term",
        (F.col("observations") + 1).alias("train_months"),
        "estimate",
        "std_error",
        "z",
    )


def sarimax_term_tests(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Return SARIMAX coefficients with p-values and 95% confidence intervals for terms that have a standard error."""
    coefficients_df = sarimax_coefficients(spark, data_dir, skipped_path, training)
    return coefficients_df.withColumns(normal_test("estimate", "std_error"))


def sarimax_joint_errors(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Return coefficient covariance and residual heteroskedasticity diagnostics per station.

    The ``days_in_month`` coefficient is fixed at its estimate because the weekday counts sum to that regressor.
    Stations with insufficient history or a fit that failed or did not converge are written to ``skipped_path``.
    """
    inputs_df = _load_regression_inputs(spark, data_dir, training)
    term_pairs_df = checkpoint(
        REGRESSION_MODEL.joint_errors(inputs_df, CHANGES, held=["days_in_month"])
    )
    quarantine_unfitted(term_pairs_df, skipped_path)
    return term_pairs_df.filter(F.col("status") != TOO_SHORT).drop("status")


def sarimax_fit_summary(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Return the fit status, log-likelihood, AIC and BIC of each station's SARIMAX model."""
    return REGRESSION_MODEL.summary(
        _load_regression_inputs(spark, data_dir, training), CHANGES
    )


def station_fit_summary(
    spark: SparkSession,
    data_dir: str,
    skipped_path: str | None = None,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Return coefficient tests, log-likelihood, AIC and BIC for each station's SARIMAX and auto-selected models.

    AIC and BIC penalise every listed term, including collinear ones. Stations with insufficient history and fits
    that failed or did not converge are written to ``skipped_path``.
    """
    keys = ["station_id", "model"]
    daily_df = checkpoint(_load_cleaned_days(spark, data_dir, training))
    inputs_df = build_regression_inputs(
        model_months(daily_df, weather_monthly(spark, data_dir)),
        training.last_training_year,
    )
    sarimax_df = (
        REGRESSION_MODEL.coefficients(inputs_df, CHANGES)
        .drop("z")
        .withColumn("model", F.lit("sarimax"))
    )
    diffs_df = checkpoint(_to_training_changes(daily_df, training))
    candidates_df = search_orders(diffs_df, CHANGES)
    best_model_df = best_coefficients(diffs_df, CHANGES, candidates_df).withColumn(
        "model", F.lit("searched")
    )
    fits_df = checkpoint(sarimax_df.unionByName(best_model_df))

    no_model_df = (
        candidates_df.groupBy("station_id")
        .agg(F.bool_or("is_best").alias("found"))
        .filter(~F.col("found"))
    )
    failed_df = no_model_df.select(
        "station_id", F.lit("searched").alias("model"), F.lit(FAILED).alias("status")
    )
    quarantine_unfitted(
        fits_df.select(*keys, "status").unionByName(failed_df), skipped_path, keys
    )

    term_count = F.count("*").over(Window.partitionBy(*keys))
    term_cols = ("term", "estimate", "std_error", "p_value", "ci_lower", "ci_upper")
    return (
        fits_df.filter(F.col("status") != TOO_SHORT)
        .withColumns(
            normal_test("estimate", "std_error")
            | information_criteria("log_likelihood", term_count, "scored")
        )
        .select(
            *keys,
            *term_cols,
            F.col("scored").alias("observations"),
            "log_likelihood",
            "aic",
            "bic",
        )
    )


def one_step_predictions(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Return one-step-ahead predictions of the differences in the final training years, with intervals and RMSE."""
    in_evaluation_period = (
        F.year("month_end") > training.last_training_year - CHECKED_YEARS
    )
    evaluation_df = _compute_residuals(spark, data_dir, training).filter(
        in_evaluation_period
    )
    return evaluation_df.select(
        "station_id",
        "month_end",
        F.col("change").alias("observed"),
        F.col("y_hat").alias("predicted"),
        *(bound.alias(name) for name, bound in bounds("y_hat").items()),
        F.sqrt(F.avg(F.col("residual") ** 2).over(MONTHLY.whole)).alias("rmse"),
    )


def residual_diagnostics(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Return monthly training residuals with their theoretical Q-Q quantiles and per-station white-noise statistics."""
    monthly_df = _compute_residuals(spark, data_dir, training)
    residuals_df = checkpoint(
        monthly_df.select("station_id", "month_end", "residual", "standardised")
    )
    statistics_df = white_noise_statistics(residuals_df, STANDARDISED)
    month_cols = ("residual", "standardised", "normal_quantile")
    station_cols = ("correlogram", "ljung_box", "skewness", "kurtosis", "jarque_bera")
    joined_df = with_normal_quantile(residuals_df, STANDARDISED).join(
        statistics_df, "station_id"
    )
    return joined_df.select("station_id", "month_end", "n", *month_cols, *station_cols)


def residual_tests(
    spark: SparkSession, data_dir: str, training: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Test each station's residuals for autocorrelation (Ljung-Box) and normality (Jarque-Bera), with p-values."""
    residuals_df = checkpoint(
        _compute_residuals(spark, data_dir, training).select(
            "station_id", "month_end", "standardised"
        )
    )
    return white_noise_statistics(residuals_df, STANDARDISED).select(
        "station_id",
        "n",
        "ljung_box",
        chi_square_survival(F.col("ljung_box"), F.array_size("correlogram")).alias(
            "ljung_box_p"
        ),
        "jarque_bera",
        chi_square_survival(F.col("jarque_bera"), F.lit(2)).alias("jarque_bera_p"),
    )


def residual_distribution(
    spark: SparkSession,
    data_dir: str,
    bins: int = 10,
    training: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Return a histogram of each station's standardised residuals, with a normal curve and a kernel density estimate."""
    histogram_df = small_group_distribution(
        _compute_residuals(spark, data_dir, training),
        ["station_id"],
        "standardised",
        bins,
    )
    return histogram_df.withColumnRenamed("count", "months")

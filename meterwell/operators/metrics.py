"""Row-level and aggregate forecast error metrics, and model selection criteria."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwell.functions.numeric import ColumnOrName, as_column


def row_error_columns(
    actual: ColumnOrName, predicted: ColumnOrName
) -> dict[str, Column]:
    """Return ``error`` (positive for an underestimate) and ``rel_error`` (error divided by the actual value)."""
    error = as_column(actual) - as_column(predicted)
    return {"error": error, "rel_error": F.try_divide(error, as_column(actual))}


def accuracy_metrics(
    actual: ColumnOrName, predicted: ColumnOrName
) -> dict[str, Column]:
    """Return named accuracy aggregates over rows where both values are non-null. Division by zero yields null."""
    error = as_column(actual) - as_column(predicted)
    actual, predicted = (
        F.when(error.isNotNull(), as_column(value)) for value in (actual, predicted)
    )
    mse = F.avg(error * error)
    # Merging partial variances can leave a small positive rounding error even when all values are equal.
    variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))
    aggregates = {
        "total_actual": F.sum(actual),
        "total_predicted": F.sum(predicted),
        "total_error": F.sum(error),
        "total_rel_error": F.try_divide(F.sum(error), F.sum(actual)),
        "mae": F.avg(F.abs(error)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": 1 - F.try_divide(mse, variance),
    }
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}


def information_criteria(
    log_likelihood: ColumnOrName,
    num_params: ColumnOrName,
    num_observations: ColumnOrName,
) -> dict[str, Column]:
    """Return ``aic`` and ``bic``, which penalize a model for its parameter count; lower is better."""
    deviance = -2 * as_column(log_likelihood)
    num_params = as_column(num_params)
    return {
        "aic": deviance + 2 * num_params,
        "bic": deviance + F.log(num_observations) * num_params,
    }

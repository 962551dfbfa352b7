"""Stepwise search for seasonal ARIMA orders (Hyndman and Khandakar, 2008), run on all series in parallel.

Each (series, candidate order) pair is one row, so the fits are distributed across the cluster even
when there are few series. Each iteration fits the untried neighbours of every series' current best order.
The search ends for a series when no untried neighbours remain.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.numeric import sum_columns
from meterwell.models import arima
from meterwell.models.sarima import PREDICTION_COLUMNS, TERM_COLUMNS, Sarima
from meterwell.operators.differencing import choose_differencing
from meterwell.operators.series import (
    Series,
    transform_per_series,
    summarise_per_series,
)
from meterwell.scratch import checkpoint
from meterwell.session import shuffle_partitions

# Inclusive upper bound for each order in the search space.
MAX_ORDERS = {"p": 12, "q": 6, "seasonal_p": 2, "seasonal_q": 2}
INITIAL_CANDIDATES = ((1, 1, 0, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1))

ORDER_COLUMNS = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")


def search_orders(
    df: DataFrame,
    series: Series,
    period: int = 12,
    max_orders: Mapping[str, int] = MAX_ORDERS,
    first_candidates: Sequence[tuple[int, int, int, int]] = INITIAL_CANDIDATES,
    differencing: DataFrame | None = None,
) -> DataFrame:
    """Return one row per series and evaluated candidate; ``is_best`` flags the lowest ``aic`` in each series.

    All candidates for a series use the same differencing, so their likelihoods are comparable. It is selected by
    unit-root tests unless ``differencing`` supplies ``d`` and ``seasonal_d`` per series. An undifferenced series
    retains its mean, so its candidates also estimate an intercept. A candidate whose fit fails or does not
    converge gets a null likelihood and is excluded from the ranking. ``df`` is read several times.
    """
    keys = list(series.keys)
    if differencing is None:
        differencing = choose_differencing(df, series, period).where("chosen")
    values = F.sort_array(F.collect_list(F.struct(series.time, series.value)))[
        series.value
    ]
    values_df = (
        df.dropna(subset=[series.value]).groupBy(*keys).agg(values.alias("values"))
    )
    series_df = checkpoint(
        values_df.join(differencing.select(*keys, "d", "seasonal_d"), keys)
    )
    initial_orders = F.array(
        *(_candidate_struct(*map(F.lit, orders)) for orders in first_candidates)
    )
    results_df = batch_df = _fit_candidates(
        series_df.select("*", F.inline(initial_orders)), period
    )
    while not batch_df.isEmpty():
        batch_df = _fit_candidates(
            _untried_neighbours(results_df, keys, max_orders).join(series_df, keys),
            period,
        )
        results_df = results_df.unionByName(batch_df)
    # The order limits bound the size of each window partition.
    is_best = F.coalesce(
        _ranking_key() == F.min(_ranking_key()).over(series.whole), F.lit(False)
    )
    return results_df.select(
        *keys,
        *ORDER_COLUMNS,
        "parameters",
        "log_likelihood",
        "aic",
        is_best.alias("is_best")
    )


def best_coefficients(
    df: DataFrame, series: Series, results_df: DataFrame, period: int = 12
) -> DataFrame:
    """Return the coefficient table for each series' best order in ``results_df``, the output of :func:`search_orders`.

    Fitting is deterministic, so the best model is refitted instead of storing the coefficients of every candidate.
    """

    def fit_coefficients(pdf: pd.DataFrame) -> list[tuple]:
        order = _extract_order(pdf, period)
        model = Sarima(order, ("intercept",) * _num_intercepts(order))
        return model.term_rows(pdf.assign(intercept=1.0), series.value)

    best_df = results_df.where("is_best").select(*series.keys, *ORDER_COLUMNS)
    values_df = df.select(*series.keys, series.time, series.value).dropna(
        subset=[series.value]
    )
    return summarise_per_series(
        values_df.join(best_df, list(series.keys)),
        series,
        fit_coefficients,
        TERM_COLUMNS,
    )


def best_level_predictions(
    df: DataFrame, levels: Series, results_df: DataFrame, period: int = 12
) -> DataFrame:
    """Add each series' best order and level predictions, given ``results_df`` from a search on its first differences.

    Incrementing ``d`` converts a model of the differences into the equivalent model of the levels, with the intercept
    as drift. ``y_hat_se`` therefore accumulates error over the horizon. Series without a best order are dropped.
    """

    def predict(pdf: pd.DataFrame) -> dict:
        order = _extract_order(pdf, period)
        model = Sarima(
            order._replace(d=order.d + 1), ("drift",) * _num_intercepts(order)
        )
        return model.predictions(pdf.assign(drift=np.arange(len(pdf))), levels.value)

    best_df = results_df.where("is_best").select(*levels.keys, *ORDER_COLUMNS)
    return transform_per_series(
        df.join(best_df, list(levels.keys)), levels, predict, PREDICTION_COLUMNS
    )


def _extract_order(pdf: pd.DataFrame, period: int) -> arima.Order:
    return arima.Order(*(int(pdf[name].iloc[0]) for name in ORDER_COLUMNS), period)


def _num_intercepts(order: arima.Order) -> int:
    return int(order.d + order.seasonal_d == 0)


def _candidate_struct(*orders: Column) -> Column:
    return F.struct(
        *(order.alias(name) for name, order in zip(MAX_ORDERS, orders, strict=True))
    )


def _ranking_key() -> Column:
    return F.when(F.isnotnull("aic"), F.struct("aic", *MAX_ORDERS))


def _untried_neighbours(
    results_df: DataFrame, keys: list[str], max_orders: Mapping[str, int]
) -> DataFrame:
    search_state_df = results_df.groupBy(*keys).agg(
        F.min(_ranking_key()).alias("best"),
        F.collect_list(F.struct(*MAX_ORDERS)).alias("seen"),
    )
    neighbours = F.array(
        *(
            _candidate_struct(
                *(
                    F.col("best")[name] + (step if name == varied_order else 0)
                    for name in MAX_ORDERS
                )
            )
            for varied_order in MAX_ORDERS
            for step in (-1, 1)
        )
    )
    untried_df = search_state_df.select(
        *keys, F.inline(F.array_except(neighbours, "seen"))
    )
    for name, max_order in max_orders.items():
        untried_df = untried_df.where(F.col(name).between(0, max_order))
    return untried_df


def _fit_candidates(candidates_df: DataFrame, period: int) -> DataFrame:
    @F.pandas_udf("double")
    def log_likelihood(values: pd.Series, orders: pd.DataFrame) -> pd.Series:
        fits = (
            arima.fit(
                arima.Order(*order, period),
                y,
                np.ones((len(y), _num_intercepts(order))),
            )
            for y, order in zip(values, orders.itertuples(index=False), strict=True)
        )
        return pd.Series(
            [fit.log_likelihood if fit and fit.settled else np.nan for fit in fits],
            dtype=float,
        )

    num_intercepts = (F.col("d") + F.col("seasonal_d") == 0).cast("int")
    return checkpoint(
        candidates_df.repartition(shuffle_partitions(candidates_df.sparkSession))
        .withColumn(
            "log_likelihood", log_likelihood("values", F.struct(*ORDER_COLUMNS))
        )
        .withColumn(
            "parameters", sum_columns(map(F.col, MAX_ORDERS)) + num_intercepts + 1
        )
        .withColumn("aic", 2 * F.col("parameters") - 2 * F.col("log_likelihood"))
        .drop("values")
    )

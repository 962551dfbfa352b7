"""Feature engineering for panel data, which has one row per entity and year and thus few rows per entity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.functions.numeric import sum_columns


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the training mean and population standard deviation. Constant features are only centred."""

    centres: Mapping[str, float]
    spreads: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        stats = (
            F.array(F.min(name), F.max(name), F.avg(name), F.stddev_pop(name))
            for name in features
        )
        means, scales = {}, {}
        for name, (minimum, maximum, mean, stddev) in zip(
            features, train_df.agg(*stats).first(), strict=True
        ):
            means[name], scales[name] = (
                (minimum, 1.0) if minimum == maximum else (mean, stddev)
            )
        return cls(means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (F.col(name) - self.centres[name]) / self.spreads[name]
                for name in self.centres
            }
        )


def between(feature: str) -> str:
    return f"{feature}_between"


def within(feature: str) -> str:
    return f"{feature}_within"


def split_between_within(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add each feature's mean grouped by ``keys``, and each row's deviation from that mean."""
    means = {
        between(name): F.avg(name).over(Window.partitionBy(*keys)) for name in features
    }
    return _with_deviations(df.withColumns(means), features)


def split_between_within_from_history(
    df: DataFrame, history: DataFrame, entity_key: str, features: Sequence[str]
) -> DataFrame:
    """Like :func:`split_between_within`, but with means from ``history``. Entities without history get nulls."""
    means = history.groupBy(entity_key).agg(
        *(F.avg(name).alias(between(name)) for name in features)
    )
    return _with_deviations(df.join(means, entity_key, "left"), features)


def _with_deviations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {within(name): F.col(name) - F.col(between(name)) for name in features}
    )


def linear_prediction(coefficients: Mapping[str, float]) -> Column:
    """Return the sum of the named columns, weighted by their coefficients."""
    return sum_columns(
        F.col(term) * coefficient for term, coefficient in coefficients.items()
    )


@dataclass(frozen=True)
class Multiplier:
    """A scenario multiplier for one feature, applied over the inclusive ``years`` range, or all years if unset."""

    feature: str
    factor: float
    years: tuple[int, int] | None = None


def apply_multipliers(
    df: DataFrame, multipliers: Mapping[int, Sequence[Multiplier]]
) -> DataFrame:
    """Multiply each row's features by all factors that apply to its ``scenario`` and ``year``."""
    adjusted: dict[str, Column] = {}
    for scenario, rules in multipliers.items():
        for rule in rules:
            condition = F.col("scenario") == scenario
            if rule.years:
                condition &= F.col("year").between(*rule.years)
            value = adjusted.get(rule.feature, F.col(rule.feature))
            adjusted[rule.feature] = value * F.when(condition, rule.factor).otherwise(
                1.0
            )
    return df.withColumns(adjusted)

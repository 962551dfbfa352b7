"""Consumption forecasts under what-if scenarios, compared with actual supply and prior forecasts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.operators.panel import (
    Multiplier,
    Scaler,
    apply_multipliers,
    between,
    split_between_within_from_history,
)
from meterwell.plans.panel.dataset import (
    CLASS_FEATURES,
    REFIT,
    Panel,
    feature_parts,
    explode_customer_classes,
)
from meterwell.plans.panel.fits import DEFAULT_ESTIMATOR, predict_by_class
from meterwell.plans.panel.targets import (
    HISTORY_YEARS,
    load_class_volumes,
    filter_modelled_regions,
    load_indicator_history,
)
from meterwell.plans.regional.indicators import regional_features
from meterwell.plans.supply.sheets import class_supply, supply_sheet_read
from meterwell.scratch import checkpoint
from meterwell.sources.tables import INDICATORS

OUTLOOK_YEARS = (2019, 2026)

# Inclusive year range used to fit the metered share trend.
SHARE_YEARS = (2013, HISTORY_YEARS[1])


@dataclass(frozen=True)
class Scenario:
    """Multipliers for a scenario's indicators. ``gross_up`` scales its metered forecast up to total supply."""

    multipliers: tuple[Multiplier, ...] = ()
    gross_up: bool = False


_GROWTH = (
    Multiplier("population", 1.02, years=(2020, 2020)),
    Multiplier("population", 1.157),
    Multiplier("places_to_eat", 1.3, years=(2020, 2022)),
    Multiplier("places_to_eat", 1.39),
)

# Planning scenarios, keyed by their id in the indicator table. All account for increased home working in 2020.
SCENARIOS = {
    0: Scenario(
        (
            Multiplier("population", 1.02, years=(2020, 2020)),
            Multiplier("places_to_eat", 1.3, years=(2020, 2020)),
        ),
        gross_up=True,
    ),
    1: Scenario(_GROWTH),
    2: Scenario(_GROWTH),
}

_CLASS_YEAR = ["customer_class", "year"]


def scenario_features(
    spark: SparkSession, data_dir: str, scenarios: Mapping[int, Scenario] = SCENARIOS
) -> DataFrame:
    """Return each scenario's indicators, adjusted by its multipliers and scaled using the historical data."""
    history = checkpoint(load_indicator_history(spark, data_dir))
    outlook = _load_adjusted_outlook(spark, data_dir, scenarios).withColumn(
        "adjusted", F.struct(*INDICATORS)
    )
    features = F.array(
        *(
            feature_parts(name, F.col("adjusted")[name].alias("adjusted"))
            for name in INDICATORS
        )
    )
    scaled = _scale_and_split_outlook(outlook, history, Scaler.fit(history, INDICATORS))
    return scaled.select("scenario", "region", "year", F.inline(features))


def scenario_region_forecast(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[int, Scenario] = SCENARIOS,
    estimator: str = DEFAULT_ESTIMATOR,
) -> DataFrame:
    """Forecast metered consumption per scenario, class, region and year, using models refitted on the full history."""
    return _forecast_regions(
        spark, data_dir, load_class_volumes(spark, data_dir), scenarios, estimator
    )


def metered_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metered share of each class's supply, extrapolated linearly from the last observed share."""
    return compute_supply_and_share(
        load_class_volumes(spark, data_dir), supply_sheet_read(spark, data_dir)
    ).select(*_CLASS_YEAR, "metered", "supplied", "share", "slope")


def scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[int, Scenario] = SCENARIOS,
    estimator: str = DEFAULT_ESTIMATOR,
) -> DataFrame:
    """Return yearly actual supply, prior forecast and scenario forecasts for households, businesses and their total."""
    volumes = checkpoint(load_class_volumes(spark, data_dir))
    metered = (
        _forecast_regions(spark, data_dir, volumes, scenarios, estimator)
        .groupBy(*_CLASS_YEAR)
        .pivot("scenario", list(scenarios))
        .sum("predicted")
    )
    forecasts = (
        F.try_divide(
            str(number), F.col("share") if scenario.gross_up else F.lit(1)
        ).alias(f"scenario_{number}")
        for number, scenario in scenarios.items()
    )
    outlook = compute_supply_and_share(
        volumes, supply_sheet_read(spark, data_dir)
    ).join(metered, _CLASS_YEAR, "left")
    return _with_totals(
        outlook.select(*_CLASS_YEAR, "actual", "prior_forecast", *forecasts)
    )


def _load_adjusted_outlook(
    spark: SparkSession, data_dir: str, scenarios: Mapping[int, Scenario]
) -> DataFrame:
    is_outlook = F.col("scenario").isin(*scenarios) & F.col("year").between(
        *OUTLOOK_YEARS
    )
    outlook = filter_modelled_regions(
        regional_features(spark, data_dir).filter(is_outlook), data_dir
    )
    return apply_multipliers(
        outlook,
        {number: scenario.multipliers for number, scenario in scenarios.items()},
    )


def _scale_and_split_outlook(
    outlook: DataFrame, history: DataFrame, scaler: Scaler
) -> DataFrame:
    return split_between_within_from_history(
        scaler.transform(outlook), scaler.transform(history), "region", INDICATORS
    )


def _forecast_regions(
    spark: SparkSession,
    data_dir: str,
    volumes: DataFrame,
    scenarios: Mapping[int, Scenario],
    estimator: str,
) -> DataFrame:
    panel = Panel.build(load_indicator_history(spark, data_dir), volumes, REFIT)
    outlook = _scale_and_split_outlook(
        _load_adjusted_outlook(spark, data_dir, scenarios), panel.unscaled, panel.scaler
    )
    with_history = outlook.filter(F.isnotnull(between("population")))
    predicted = predict_by_class(panel, estimator).alias("predicted")
    return explode_customer_classes(with_history).select(
        "scenario", "customer_class", "region", "year", predicted
    )


def compute_supply_and_share(volumes: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Compute supply and metered share per class and year, from the start of the share trend to the outlook's end."""
    year, (first_year, last_known_year) = F.col("year"), SHARE_YEARS
    years = volumes.sparkSession.range(
        first_year, OUTLOOK_YEARS[1] + 1, numPartitions=1
    )
    grid = explode_customer_classes(
        years.select(F.col("id").cast("int").alias("year"))
    ).select(*_CLASS_YEAR)
    metered = (
        volumes.filter(year.between(*SHARE_YEARS))
        .groupBy(*_CLASS_YEAR)
        .agg(F.sum("volume").alias("metered"))
    )

    class_window = Window.partitionBy("customer_class")
    share = F.try_divide("metered", "supplied")
    slope = F.regr_slope(share, year).over(class_window)
    extrapolated = F.max(F.when(year == last_known_year, share)).over(
        class_window
    ) + slope * (year - last_known_year)
    return (
        grid.join(metered, _CLASS_YEAR, "left")
        .join(class_supply(sheet_lines), _CLASS_YEAR, "left")
        .withColumn("supplied", F.when(year <= last_known_year, F.col("actual")))
        .withColumns(
            {
                "share": F.when(year <= last_known_year, share).otherwise(extrapolated),
                "slope": slope,
            }
        )
    )


def _with_totals(df: DataFrame) -> DataFrame:
    """Add a ``total`` class per year. Each total is null unless every class has a value."""
    label = F.col("label")
    expected_count = F.when(label == "total", len(CLASS_FEATURES)).otherwise(1)
    measures = [name for name in df.columns if name not in _CLASS_YEAR]
    return (
        df.withColumn("label", F.explode(F.array("customer_class", F.lit("total"))))
        .groupBy("label", "year")
        .agg(
            *(
                F.when(F.count(name) == expected_count, F.sum(name)).alias(name)
                for name in measures
            )
        )
        .withColumnRenamed("label", "customer_class")
    )

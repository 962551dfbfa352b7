"""Build the panel dataset used for model fitting.

Each feature is scaled and decomposed into the region mean (``_between``), which captures variation across regions,
and the yearly deviation from that mean (``_within``), which captures variation over time. Fitting a separate
coefficient for each component gives a within-between model (Bell and Jones, 2015).
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.panel import Scaler, between, split_between_within, within
from meterwell.operators.splits import split_by_time
from meterwell.plans.panel.targets import (
    BUSINESSES,
    HISTORY_YEARS,
    HOUSEHOLDS,
    load_class_volumes,
    load_indicator_history,
)
from meterwell.scratch import checkpoint
from meterwell.sources.tables import INDICATORS

# Indicators used as predictors of each customer class's consumption.
_SHARED_FEATURES = (
    "population",
    "total_households",
    "single_person_households",
    "unemployment",
    "rental_review_count",
    "hotel_nights",
    "natural_gas_m3",
    "electricity_kwh",
)
CLASS_FEATURES = {
    HOUSEHOLDS: (*_SHARED_FEATURES, "high_income", "built_1965_to_1975"),
    BUSINESSES: (
        *_SHARED_FEATURES,
        "households_wo_children",
        "number_of_jobs",
        "places_to_eat",
    ),
}

# Models are evaluated on the last year of history, then refitted on the full history for forecasting.
HOLD_OUT = {"train": (2011, 2017), "test": (2018, 2018)}
REFIT = {"train": HISTORY_YEARS}

CONSTANT, TIME = "const", "time"


def class_terms(customer_class: str) -> list[str]:
    return [
        CONSTANT,
        *(
            component(feature)
            for feature in CLASS_FEATURES[customer_class]
            for component in (between, within)
        ),
    ]


def explode_customer_classes(region_years_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``customer_class`` and add the constant and time terms."""
    exploded_df = region_years_df.select(
        "*", F.explode(F.lit(list(CLASS_FEATURES))).alias("customer_class")
    )
    return exploded_df.withColumns({CONSTANT: F.lit(1.0), TIME: F.col("year")})


def expression_by_class(expressions: Mapping[str, Column]) -> Column:
    """Select the expression matching each row's ``customer_class``."""
    return F.coalesce(
        *(
            F.when(F.col("customer_class") == name, expr)
            for name, expr in expressions.items()
        )
    )


def feature_parts(name: str, *extra: Column) -> Column:
    """Pack a feature's columns into a struct for reshaping from wide to long format."""
    return F.struct(
        F.lit(name).alias("feature"),
        *extra,
        F.col(name).alias("scaled"),
        F.col(between(name)).alias("x_between"),
        F.col(within(name)).alias("x_within"),
    )


@dataclass(frozen=True)
class Panel:
    """Panel data with one row per customer class, region and year, holding ``split``, ``target`` and the model terms."""

    rows: DataFrame
    unscaled: DataFrame
    scaler: Scaler

    @classmethod
    def build(
        cls,
        history_df: DataFrame,
        volumes_df: DataFrame,
        splits: Mapping[str, tuple[int, int]],
    ) -> "Panel":
        """Build the panel, fitting the scaler on the training split and computing region means within each split."""
        labelled_df = checkpoint(
            history_df.withColumn("split", split_by_time("year", splits)).dropna(
                subset=["split"]
            )
        )
        scaler = Scaler.fit(labelled_df.filter(F.col("split") == "train"), INDICATORS)
        features_df = split_between_within(
            scaler.transform(labelled_df), ["region", "split"], INDICATORS
        )
        targets_df = volumes_df.withColumnRenamed("volume", "target")
        panel_df = explode_customer_classes(features_df).join(
            targets_df, ["customer_class", "region", "year"], "left"
        )
        return cls(checkpoint(panel_df), labelled_df, scaler)

    def part(self, split: str, customer_class: str | None = None) -> DataFrame:
        split_df = self.rows.filter(F.col("split") == split)
        return (
            split_df.filter(F.col("customer_class") == customer_class)
            if customer_class
            else split_df
        )


def build_hold_out_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Build the panel with the last year of history held out for testing."""
    return Panel.build(
        load_indicator_history(spark, data_dir),
        load_class_volumes(spark, data_dir),
        HOLD_OUT,
    )


def panel_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test panel in long format: one row per class, region, year and feature of that class."""
    feature_structs = expression_by_class(
        {
            name: F.array(*map(feature_parts, features))
            for name, features in CLASS_FEATURES.items()
        }
    )
    long_df = build_hold_out_panel(spark, data_dir).rows.select(
        "*", F.inline(feature_structs)
    )
    return long_df.select(
        "customer_class",
        "region",
        "year",
        "feature",
        "split",
        "scaled",
        "x_between",
        "x_within",
        "target",
    )

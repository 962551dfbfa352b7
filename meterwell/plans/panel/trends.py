"""Confidence bands for the linear trends underlying the outlook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.bootstrap import bootstrap_trend_bands
from meterwell.operators.series import Series
from meterwell.plans.panel.scenarios import SHARE_YEARS, compute_supply_and_share
from meterwell.plans.panel.targets import HISTORY_YEARS, load_class_volumes
from meterwell.plans.supply.sheets import supply_sheet_read
from meterwell.scratch import checkpoint

TRENDS = Series(("measure", "customer_class", "region"), "year", "observed")

# Region label for the metered share, which is aggregated across all regions.
ALL_REGIONS = "all"


def trend_confidence_bands(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 1000,
    seed: int = 0,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the regional consumption trends and the metered share trend, with bootstrap confidence bands."""

    def select_series(df: DataFrame, measure: str, years: tuple[int, int]) -> DataFrame:
        labelled = df.withColumns(
            {"measure": F.lit(measure), "observed": F.col(measure)}
        )
        return labelled.filter(F.col("year").between(*years)).select(
            *TRENDS.keys, "year", "observed"
        )

    volumes = checkpoint(load_class_volumes(spark, data_dir))
    shares = compute_supply_and_share(
        volumes, supply_sheet_read(spark, data_dir)
    ).withColumn("region", F.lit(ALL_REGIONS))
    observations = select_series(volumes, "volume", HISTORY_YEARS).union(
        select_series(shares, "share", SHARE_YEARS)
    )
    return bootstrap_trend_bands(
        checkpoint(observations), TRENDS, resamples, seed, confidence
    )

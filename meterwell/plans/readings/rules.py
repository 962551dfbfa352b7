"""Business rules shared by the meter reading jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.operators.intervals import daily_rate, has_dates
from meterwell.operators.joins import join_with_lookup
from meterwell.plans.scope import OBJECT_TYPES


def rate_or_zero() -> Column:
    """Return a reading's volume per day, or 0 if that rate is null."""
    return F.zeroifnull(daily_rate())


def filter_in_scope(readings: DataFrame) -> DataFrame:
    """Keep household and business readings with dates and a postcode. Zero volumes are dropped; nulls are kept."""
    volume = F.col("volume")
    return readings.filter(
        has_dates()
        & F.col("postcode").isNotNull()
        & F.col("object_type").isin(*OBJECT_TYPES)
        & (volume.isNull() | (volume != 0))
    )


def with_region(
    readings: DataFrame, postcodes: DataFrame, how: str = "inner", tasks: int = 0
) -> DataFrame:
    """Add each reading's ``region`` from the postcode lookup. An inner join drops unmatched readings.

    If the lookup is too large to broadcast, the join uses at least ``tasks`` partitions.
    """
    region_lookup = postcodes.filter(F.col("region").isNotNull()).select(
        "postcode", "region"
    )
    return join_with_lookup(
        readings, region_lookup, "postcode", how, spread_by="reading_id", tasks=tasks
    )

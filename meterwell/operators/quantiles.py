"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. This module instead computes value
counts, sorts them into blocks across the cluster, and searches only the few blocks that contain a target
rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.functions.numeric import is_finite
from meterwell.operators.joins import join_summary
from meterwell.operators.ordering import (
    BLOCK,
    preceding_blocks_window,
    sort_into_blocks,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct finite values (``value``) and their counts (``weight``) in sorted blocks."""
    counts_df = (
        df.filter(is_finite(value))
        .groupBy(*keys, F.col(value).cast("double").alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    return sort_into_blocks(counts_df, [*keys, "value"])


def exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one ``quantiles`` array per group at the given probabilities, from the output of :func:`count_values`.

    The quantile at probability p is linearly interpolated at the zero-based rank (n - 1) * p.
    """
    ranks = F.col("_ranks")

    def contains_target_rank(end_rank: Column, row_count: Column) -> Column:
        return F.exists(
            ranks, lambda rank: (rank > end_rank - row_count - 1) & (rank < end_rank)
        )

    group_size = F.sum("_rows").over(Window.partitionBy(*keys))
    target_blocks = (
        counts_df.groupBy(*keys, BLOCK)
        .agg(F.sum("weight").alias("_rows"))
        .withColumns(
            {
                "_before": F.zeroifnull(
                    F.sum("_rows").over(preceding_blocks_window(keys))
                ),
                "_n": group_size,
            }
        )
        .withColumn(
            "_ranks",
            F.transform(F.lit(list(probabilities)), lambda p: (F.col("_n") - 1) * p),
        )
        .filter(contains_target_rank(F.col("_before") + F.col("_rows"), F.col("_rows")))
    )
    cumulative_count = F.col("_before") + F.sum("weight").over(
        Window.partitionBy(*keys, BLOCK).orderBy("value")
    )
    # The filter leaves at most two values per quantile to collect.
    neighbours = (
        join_summary(counts_df, target_blocks, [*keys, BLOCK], spread_by="value")
        .withColumn("up_to", cumulative_count)
        .filter(contains_target_rank(F.col("up_to"), F.col("weight")))
        .groupBy(*keys, "_ranks")
        .agg(F.sort_array(F.collect_list(F.struct("up_to", "value"))).alias("_values"))
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.get(F.filter("_values", lambda entry: entry.up_to > rank), 0).value

    def interpolate_quantile(rank: Column) -> Column:
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    return neighbours.select(
        *keys, F.transform(ranks, interpolate_quantile).alias("quantiles")
    )


def named_quartiles(quantiles: Column) -> dict[str, Column]:
    """Unpack an array of quartiles, in ``QUARTILES`` order, into named columns."""
    return {name: quantiles[index].alias(name) for index, name in enumerate(QUARTILES)}

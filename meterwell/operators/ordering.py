"""Row numbers and running aggregates over groups of any size.

A window function sorts each group in one task, which fails when a group is the whole table or a third
of it. These operators range-partition the sorted rows into blocks, one per task, process each block
independently, and propagate only one summary row per block to later blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterwell.functions.numeric import ColumnOrName
from meterwell.operators.joins import find_hot_keys, join_null_safe, join_summary
from meterwell.operators.partitioning import fits_one_task, sort_by_range
from meterwell.scratch import checkpoint
from meterwell.session import shuffle_partitions

BLOCK = "_block"
_ROW = "_row"


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[ColumnOrName], expected_rows: float = 0
) -> DataFrame:
    """Sort ``df`` into numbered blocks, with consecutive ``_row`` IDs within each block.

    Spark resamples range boundaries in every job, so the result is checkpointed to give later passes
    and retried tasks the same blocks. Sampling takes an extra pass, so when ``expected_rows`` is large
    the input is also checkpointed to avoid computing it twice.
    """
    sorted_df = sort_by_range(
        df if fits_one_task(expected_rows) else checkpoint(df), order_by, expected_rows
    )
    return checkpoint(
        sorted_df.withColumns(
            {BLOCK: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
    )


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over block summaries that covers all preceding blocks in the same group."""
    return _preceding_rows_window(Window.partitionBy(*keys).orderBy(BLOCK))


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    expected_rows: float = 0,
) -> DataFrame:
    """Add ``position`` (the 1-based row number within each group) and ``group_rows`` (the group's row count).

    Without ``keys`` the whole table is one group. ``order_by`` should have no ties. If given, ``expected_rows``
    determines the number of blocks instead of the session's setting.
    """
    blocks = sort_into_blocks(
        df.withColumn("_table", F.lit(0)), [*keys, *order_by], expected_rows
    )
    grouping = ["_table", *keys]
    offsets = (
        blocks.groupBy(*grouping, BLOCK)
        .agg(F.count("*").alias("_rows"), F.min(_ROW).alias("_first"))
        .select(
            *grouping,
            BLOCK,
            (
                F.zeroifnull(F.sum("_rows").over(preceding_blocks_window(grouping)))
                + 1
                - F.col("_first")
            ).alias("_offset"),
            F.sum("_rows").over(Window.partitionBy(*grouping)).alias("group_rows"),
        )
    )
    joined_df = join_summary(blocks, offsets, [*grouping, BLOCK], spread_by=_ROW)
    return joined_df.select(
        *df.columns, (F.col(_ROW) + F.col("_offset")).alias("position"), "group_rows"
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows whose partial results can be merged across blocks."""

    value: Column
    in_window: Callable[[Column], Column]
    of_block: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def count_before() -> RunningAggregate:
    """Return an aggregate that counts preceding rows; null for the first row."""
    return RunningAggregate(
        F.lit(1),
        F.sum,
        F.sum,
        lambda acc, current: F.coalesce(acc + current, acc, current),
    )


def max_before(column: str) -> RunningAggregate:
    """Return an aggregate for the maximum value over preceding rows."""
    return RunningAggregate(F.col(column), F.max, F.max, F.greatest)


def last_non_null_before(column: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value over preceding rows."""
    return RunningAggregate(
        F.col(column),
        lambda value: F.last(value, ignorenulls=True),
        lambda value: F.max_by(value, F.when(value.isNotNull(), F.col(_ROW))),
        lambda acc, current: F.coalesce(current, acc),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the running aggregates in ``aggs`` and an ``is_last`` flag within each group.

    Groups that fit in one task use a single shuffle and a regular window. Only hot keys are split into blocks.
    ``df`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.isEmpty():
        return _aggregate_over_window(df, keys, order_by, aggs)
    hot_keys = F.broadcast(hot_keys)
    unskewed_df = _aggregate_over_window(
        join_null_safe(df, hot_keys, keys, "left_anti"), keys, order_by, aggs
    )
    return unskewed_df.unionByName(
        _aggregate_over_blocks(
            join_null_safe(df, hot_keys, keys, "left_semi"), keys, order_by, aggs
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    agg_columns = {
        name: agg.in_window(agg.value).over(_preceding_rows_window(window))
        for name, agg in aggs.items()
    }
    return df.withColumns(
        {**agg_columns, "is_last": F.lead(F.lit(False), default=True).over(window)}
    )


def _aggregate_over_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    blocks = sort_into_blocks(df, [*keys, *order_by])
    block_summaries = blocks.groupBy(*keys, BLOCK).agg(
        *(agg.of_block(agg.value).alias(name) for name, agg in aggs.items())
    )
    prefix_aggs_df = block_summaries.select(
        *keys,
        BLOCK,
        (F.col(BLOCK) == F.max(BLOCK).over(Window.partitionBy(*keys))).alias(
            "_is_last_block"
        ),
        *(
            agg.in_window(F.col(name))
            .over(preceding_blocks_window(keys))
            .alias(f"_earlier_{name}")
            for name, agg in aggs.items()
        ),
    )
    partitioned_df = blocks.repartitionById(shuffle_partitions(df.sparkSession), BLOCK)
    local_aggs_df = _aggregate_over_window(
        partitioned_df, [*keys, BLOCK], order_by, aggs
    )
    # Safe to broadcast: the hot key count and block count are each bounded by the shuffle partition count.
    joined_df = join_null_safe(
        local_aggs_df, F.broadcast(prefix_aggs_df), [*keys, BLOCK]
    )
    return joined_df.select(
        *df.columns,
        *(
            agg.combine(F.col(f"_earlier_{name}"), F.col(name)).alias(name)
            for name, agg in aggs.items()
        ),
        (F.col("is_last") & F.col("_is_last_block")).alias("is_last"),
    )

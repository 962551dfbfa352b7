"""Allocate volumes measured over date intervals to calendar periods.

The input has a ``start_date``, an ``end_date`` and, for allocation, a ``volume``. Each row is exploded
into one segment per period, so splitting needs no shuffle. Yearly and monthly segments are computed
arithmetically, without generating daily rows.
"""

from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.functions.calendar import date_in_year
from meterwell.functions.numeric import ascending_sequence, finite_or_null
from meterwell.operators.partitioning import (
    SOURCE_PARTITION,
    repartition_by_keys_and_source,
    tasks_for_files,
)

_BITS_PER_MAGNITUDE = 8


class Grain(Enum):
    """A calendar granularity. Periods are numbered consecutively, so a range of periods maps to an integer range."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    def number(self, day: Column) -> Column:
        if self is Grain.DAY:
            return F.unix_date(day)
        if self is Grain.MONTH:
            return F.year(day) * 12 + F.month(day) - 1
        return F.year(day)

    def first_day(self, period_number: Column) -> Column:
        if self is Grain.DAY:
            return F.date_from_unix_date(period_number)
        if self is Grain.MONTH:
            return F.make_date(
                F.floor(period_number / 12), period_number % 12 + 1, F.lit(1)
            )
        return date_in_year(period_number, 1, 1)


class DayCount(Enum):
    """The day-count convention for an interval.

    PERIOD_END
        A segment's length is its last day minus its first, so one day is lost at every period boundary.
        Reversed dates produce one negative-length segment if they are in the same period, and none otherwise.
    INCLUSIVE
        Counts from the earlier date to the later, both inclusive, which adds one day per interval.
    EXACT
        Counts from the start (inclusive) to the end (exclusive), so volume is conserved. A
        zero-length interval keeps its full volume, and reversed dates produce no segments.
    """

    PERIOD_END = "period_end"
    INCLUSIVE = "inclusive"
    EXACT = "exact"


def period_days() -> Column:
    """Return the number of days from start to end; negative for reversed dates."""
    return F.datediff("end_date", "start_date")


def daily_rate() -> Column:
    """Return the volume per day; null for a zero-length interval or a non-finite volume."""
    return F.try_divide(finite_or_null("volume"), period_days())


def has_dates() -> Column:
    return F.col("start_date").isNotNull() & F.col("end_date").isNotNull()


def split_intervals(
    df: DataFrame,
    grain: Grain,
    day_count: DayCount,
    since: date | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Split each interval into one row per period, adding ``piece_start``, ``piece_end`` and ``days``.

    Intervals with a null date are dropped. Periods before the one containing ``since`` are never generated.
    With ``keep_empty``, an interval with both dates but no segments produces one row with nulls in the added columns.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    if day_count is DayCount.INCLUSIVE:
        first_day = F.least(start, end)
        last_day = F.greatest(start, end)
    elif day_count is DayCount.EXACT:
        first_day = start
        last_day = F.when(end > start, F.date_sub(end, 1)).when(end == start, end)
    else:
        first_day, last_day = start, end

    first_period = grain.number(first_day)
    if day_count is DayCount.PERIOD_END:
        # An interval that starts on a period's last day and extends past it has no segment in that period.
        first_period = grain.number(
            F.when(end > start, F.date_add(start, 1)).otherwise(start)
        )
    if since:
        first_period = F.greatest(first_period, grain.number(F.lit(since)))

    period = F.col("_period")
    explode = F.explode_outer if keep_empty else F.explode
    segments_df = (
        df.filter(has_dates())
        .withColumn(
            "_period", explode(ascending_sequence(first_period, grain.number(last_day)))
        )
        .withColumns(
            {
                "piece_start": F.when(
                    period.isNotNull(), F.greatest(first_day, grain.first_day(period))
                ),
                "piece_end": F.when(
                    period.isNotNull(),
                    F.least(last_day, F.date_sub(grain.first_day(period + 1), 1)),
                ),
            }
        )
    )
    last_day_adjustment = {
        DayCount.PERIOD_END: F.lit(0),
        DayCount.INCLUSIVE: F.lit(1),
        DayCount.EXACT: (end > start).cast("int"),
    }[day_count]
    return segments_df.withColumn(
        "days", F.datediff("piece_end", "piece_start") + last_day_adjustment
    ).drop("_period")


def allocate_consumption(
    df: DataFrame,
    grain: Grain,
    day_count: DayCount,
    since: date | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Apply :func:`split_intervals` and add each segment's prorated volume as ``consumption``."""
    consumption = F.col("days") * daily_rate()
    if day_count is DayCount.EXACT:
        consumption = F.when(
            F.col("days") == period_days(), finite_or_null("volume")
        ).otherwise(consumption)
    return split_intervals(df, grain, day_count, since, keep_empty).withColumn(
        "consumption", consumption
    )


def daily_totals(
    df: DataFrame, keys: list[str], rate: Column, since: date | None = None
) -> DataFrame:
    """Return the number of ``active`` intervals and the ``total`` of their rates per key and ``day``.

    An interval is active from its earlier date to its later, both inclusive; days with no active
    interval are omitted. Instead of exploding each interval into days, a sweep line uses one start and
    one end event per interval. Events are pre-aggregated by day in two stages, so each running sum
    processes at most one row per calendar day, however many intervals a key has.

    Subtracting a very large rate leaves a rounding error that could dominate all later totals. Each order of
    magnitude therefore has its own running sum, which is included only while one of its intervals is active.
    """
    magnitude = F.floor(
        F.log2(F.greatest(F.abs("_rate"), F.lit(1.0))) / _BITS_PER_MAGNITUDE
    ).alias("_magnitude")
    first_day = F.least("start_date", "end_date")
    last_day = F.greatest("start_date", "end_date")
    if since:
        first_day = F.greatest(first_day, F.lit(since))

    def event(day: Column, sign: int) -> Column:
        rate_delta = sign * F.col("_rate")
        return F.struct(
            F.unix_date(day).alias("_day"),
            F.lit(sign).alias("active"),
            rate_delta.alias("total"),
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("active", "total")]
    num_partitions = tasks_for_files(df)
    intervals_df = df.filter(has_dates() & (first_day <= last_day)).select(
        *keys,
        first_day.alias("_on"),
        F.date_add(last_day, 1).alias("_off"),
        rate.alias("_rate"),
    )
    deltas_df = (
        repartition_by_keys_and_source(intervals_df, keys, num_partitions)
        .select(
            *keys,
            SOURCE_PARTITION,
            magnitude,
            F.inline(F.array(event(F.col("_on"), 1), event(F.col("_off"), -1))),
        )
        .groupBy(*keys, SOURCE_PARTITION, "_magnitude", "_day")
        .agg(*sum_exprs)
        .repartition(num_partitions, *keys)
        .groupBy(*keys, "_magnitude", "_day")
        .agg(*sum_exprs)
    )
    day_window = Window.partitionBy(*keys, "_magnitude").orderBy("_day")
    running_totals_df = deltas_df.withColumns(
        {
            "active": F.sum("active").over(day_window),
            "total": F.sum("total").over(day_window),
            "_next_change": F.lead("_day").over(day_window),
        }
    )
    return (
        running_totals_df.filter(F.col("active") > 0)
        .withColumn("_day", F.explode(F.sequence("_day", F.col("_next_change") - 1)))
        .groupBy(*keys, F.date_from_unix_date("_day").alias("day"))
        .agg(*sum_exprs)
    )


def expand_ranges(
    df: DataFrame, start: str, length: str, name: str, chunk: int = 100_000
) -> DataFrame:
    """Explode each range into one row per integer from ``start`` to ``start + length - 1``.

    Rows with a null start or length, or a length below 1, are dropped. Ranges are chunked and repartitioned
    first, so an erroneous length in the millions causes neither a huge array nor a straggler task.
    """
    offset = F.col("_offset")
    chunks_df = df.filter(F.col(start).isNotNull() & (F.col(length) > 0)).withColumn(
        "_offset",
        F.explode(F.sequence(F.lit(0), F.col(length).cast("bigint") - 1, F.lit(chunk))),
    )
    numbers = F.sequence(
        F.col(start) + offset, F.col(start) + F.least(offset + chunk, F.col(length)) - 1
    )
    return (
        chunks_df.repartition(start, "_offset")
        .withColumn(name, F.explode(numbers))
        .drop(start, length, "_offset")
    )

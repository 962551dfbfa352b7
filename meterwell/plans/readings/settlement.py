"""Settlement of estimated readings against the next actual reading.

When a meter is not read, its consumption is estimated, and the next actual reading corrects the difference, often with
a negative volume. Only the total over such a chain was measured, so that total is prorated evenly over its days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.numeric import is_finite
from meterwell.operators import partitioning
from meterwell.sources.tables import read_table

ESTIMATED, MEASURED = "Y", "N"


def settle_estimates(readings: DataFrame) -> DataFrame:
    """Return one row per object and period with its ``chain_id``, ``settled`` flag and ``settled_volume``.

    Readings must have an object id, a finite volume and an end after their start. Duplicate periods keep the lowest
    ``reading_id``. Ordered by start and end, a reading continues the previous reading's chain if that reading is an
    estimate ending on this one's start date. A chain of multiple readings is settled if its last reading was
    measured; all other chains keep their original volumes.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    volume = F.col("volume")
    valid_readings = readings.filter(
        F.isnotnull("object_id") & is_finite(volume) & (end > start)
    )
    num_partitions = partitioning.tasks_for_files(readings)
    # Co-locating an object's readings compresses well. Only hot keys that would overload a task are split by start date.
    hot_keys = valid_readings.groupBy("object_id").agg(F.count("*").alias("_readings"))
    hot_keys = hot_keys.filter(F.col("_readings") > partitioning.ROWS_PER_TASK)
    periods = (
        valid_readings.join(F.broadcast(hot_keys), "object_id", "left")
        .withColumn("part", F.when(F.isnotnull("_readings"), start))
        .repartition(num_partitions, "object_id", "part")
        .groupBy("object_id", "part", start, end)
        .agg(
            F.min("reading_id").alias("reading_id"),
            F.min_by(volume, "reading_id").alias("volume"),
            F.min_by(F.col("estimated").eqNullSafe(ESTIMATED), "reading_id").alias(
                "is_estimate"
            ),
            F.min_by(F.col("estimated").eqNullSafe(MEASURED), "reading_id").alias(
                "is_measured"
            ),
        )
    )
    # Among an object's periods with the same start, only the shortest can continue a chain and only the longest can be
    # continued. Isolating the rest bounds skew: even a hot key has at most two rows per day in its window partition.
    same_start_window = Window.partitionBy("object_id", "part", start)
    is_isolated = (F.min(end).over(same_start_window) < end) & (
        end < F.max(end).over(same_start_window)
    )
    ordered_window = Window.partitionBy("object_id", "alone").orderBy(start, end)
    continues_chain = (
        F.lag(F.when(F.col("is_estimate"), end)).over(ordered_window).eqNullSafe(start)
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    chain_window = Window.partitionBy("object_id", "alone", "chain_id")
    days = F.datediff(end, start)
    prorated_volume = F.sum(volume).over(chain_window) * (
        days / F.sum(days).over(chain_window)
    )
    return (
        periods.withColumn("alone", F.when(is_isolated, F.col("reading_id")))
        .repartition(num_partitions, "object_id", "alone")
        .withColumn("opens", F.when(~continues_chain, F.col("reading_id")))
        .withColumn("chain_id", F.last("opens", ignorenulls=True).over(running_window))
        .withColumn(
            "settled",
            (F.count("*").over(chain_window) > 1)
            & F.max_by("is_measured", start).over(chain_window),
        )
        .withColumn(
            "settled_volume",
            F.when(F.col("settled"), prorated_volume).otherwise(volume),
        )
        .select(
            "reading_id",
            "object_id",
            start,
            end,
            volume,
            "chain_id",
            "settled",
            "settled_volume",
        )
    )


def estimated_reading_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its settled volume, so corrections to estimates do not distort yearly totals."""
    return settle_estimates(read_table(spark, data_dir, "meter_readings"))

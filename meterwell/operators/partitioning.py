"""Shuffles whose partition count scales with the input, keeping rows per task stable across table sizes.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. Meter readings
compress so well that such a task sorts millions of rows and spills to disk.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from posixpath import splitext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.scratch import setting_held
from meterwell.session import shuffle_partitions
from meterwell.sources.files import file_size

ROWS_PER_TASK = 500_000
SOURCE_PARTITION = "_part"

# Deliberately low, since overestimating the row count only makes tasks smaller.
_BYTES_PER_ROW = {".csv": 100, ".gz": 25}
_BYTES_PER_COLUMNAR_ROW = 10


def fits_one_task(rows: float) -> bool:
    return rows <= ROWS_PER_TASK


def tasks_for_rows(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks needed for a row count, rounded up to a multiple of the core count."""
    cores = max(spark.sparkContext.defaultParallelism, 2)
    return cores * max(math.ceil(rows / ROWS_PER_TASK / cores), 1)


def estimate_row_count(df: DataFrame) -> float:
    """Estimate the number of rows in the input files of ``df`` from their sizes."""
    return sum(
        file_size(df.sparkSession, path)
        / _BYTES_PER_ROW.get(splitext(path)[1], _BYTES_PER_COLUMNAR_ROW)
        for path in df.inputFiles()
    )


def tasks_for_files(df: DataFrame) -> int:
    """Apply :func:`tasks_for_rows` to the input files' row estimate, falling back to the shuffle partition count."""
    estimated_rows = estimate_row_count(df)
    return (
        tasks_for_rows(df.sparkSession, estimated_rows)
        if estimated_rows
        else shuffle_partitions(df.sparkSession)
    )


def scan_partitions_sized_for(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set the minimum scan partition count to :func:`tasks_for_files`, subject to file splittability."""
    return setting_held(
        df.sparkSession, "spark.sql.files.minPartitionNum", str(tasks_for_files(df))
    )


def sort_by_range(
    df: DataFrame, order: Sequence[Column | str], rows: float
) -> DataFrame:
    """Sort into range partitions sized for the estimated ``rows``. If they fit one task, Spark picks the task count."""
    partition_args = (
        [] if fits_one_task(rows) else [tasks_for_rows(df.sparkSession, rows)]
    )
    return df.repartitionByRange(*partition_args, *order).sortWithinPartitions(*order)


def repartition_by_keys_and_source(
    df: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition by ``keys`` and ``_part``, the source partition ID.

    Grouping by both reduces rows as much as a map-side aggregation would, and distributes hot keys as widely.
    """
    return df.withColumn(SOURCE_PARTITION, F.spark_partition_id()).repartition(
        tasks, *keys, SOURCE_PARTITION
    )


def has_hot_key(df: DataFrame, key: str, rows: int) -> bool:
    """Estimate whether any key exceeds one task's capacity, given ``rows`` total rows. Only affects plan selection."""
    if fits_one_task(rows):
        return False
    fraction = min(1000 / ROWS_PER_TASK, 1.0)
    key_counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    return not key_counts.filter(F.col("count") > fraction * ROWS_PER_TASK).isEmpty()

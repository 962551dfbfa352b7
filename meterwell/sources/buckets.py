"""Bucketed Parquet directories, which allow joins and aggregations on the bucket key without a shuffle.

Spark only gets bucketing metadata from its catalog. The directories are therefore registered as an external table
just long enough to write them or plan a read. The table is then dropped, which leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterwell.sources import files

# Fits the 10 bits per value needed for a 1% false positive rate, after Parquet rounds up to a power of two.
_BLOOM_FILTER_BYTES_PER_VALUE = 4


@dataclass(frozen=True)
class Bucketing:
    """Bucketing spec: rows are hashed on ``columns`` into ``count`` buckets, and each file is sorted by ``order``."""

    count: int
    columns: Sequence[str]
    order: Sequence[str]

    def write(
        self, df: DataFrame, path: str, bloom_filter_ndv: int | None = None
    ) -> None:
        """Write a new directory with one file per task and bucket, so ``df`` should be partitioned like the buckets.

        Pass ``bloom_filter_ndv``, the expected distinct count, to add Parquet Bloom filters on the bucket columns.
        """
        writer = (
            df.write.format("parquet")
            .bucketBy(self.count, *self.columns)
            .sortBy(*self.order)
        )
        writer = writer.option("compression", "zstd")
        if bloom_filter_ndv:
            ndv_per_file = bloom_filter_ndv // self.count + 1000
            writer = writer.option(
                "parquet.bloom.filter.max.bytes",
                _BLOOM_FILTER_BYTES_PER_VALUE * ndv_per_file,
            )
            for column in self.columns:
                writer = writer.option(
                    f"parquet.bloom.filter.expected.ndv#{column}", ndv_per_file
                )
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, path=files.qualify_path(df.sparkSession, path))

    def read(
        self, spark: SparkSession, schema: str, base_path: str, subdirs: Sequence[str]
    ) -> DataFrame:
        """Read ``subdirs`` of ``base_path`` as one table. All must have been written with this bucketing spec."""
        if missing := [
            subdir
            for subdir in subdirs
            if not files.exists(spark, f"{base_path}/{subdir}")
        ]:
            raise FileNotFoundError(f"{base_path} lacks {', '.join(missing)}")
        bucket_clause = f"CLUSTERED BY ({_format_column_list(self.columns)}) SORTED BY ({_format_column_list(self.order)}) INTO {self.count} BUCKETS"
        location = f"{files.qualify_path(spark, base_path)}/{{{','.join(subdirs)}}}"
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION {{location}}",
                location=location,
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.meterwell_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)

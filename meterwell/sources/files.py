"""Path checks and I/O for small metadata files on any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Matches Spark output: part files, partition and staging directories, markers and checksums.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Spark's catalog would resolve a relative one against the warehouse directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def file_size(spark: SparkSession, uri: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def check_not_exists(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists. Use for outputs that must never overwrite existing data."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, so a mistyped path cannot overwrite unrelated files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        spark_outputs = fs.listStatus(
            hadoop_path, _get_hadoop_class(spark, "GlobFilter")(_SPARK_OUTPUT_GLOB)
        )
        if len(spark_outputs) < len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} holds files that are not the result of an earlier run"
            )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another run")

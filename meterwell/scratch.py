"""Checkpoints and intermediate results on shared storage, where they survive executor loss."""

import atexit
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps (session, config key) to the number of active ``setting_held`` contexts and the key's original value.
_active_contexts: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_active_contexts_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that goes when the
    program ends; on a cluster, such a folder would be invisible to the other machines.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or posixpath.normpath(urlparse(configured_dir).path) in current_dir
    ):
        return current_dir
    if not configured_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        configured_dir = _temporary_folder()
    sc.setCheckpointDir(configured_dir)
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="meterwell-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def scratch_path(spark: SparkSession, prefix: str, key: str | None = None) -> str:
    """Return a path in the shared directory: deterministic for a given ``key``, otherwise unique per call."""
    suffix = uuid.uuid5(uuid.NAMESPACE_URL, key) if key else uuid.uuid4()
    return f"{shared_folder(spark)}/{prefix}-{suffix.hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint` and collect the named aggregates in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return checkpointed, observation.get


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as the action completes.

    Chained checkpoints never reread these files, which would otherwise fill the disks until the next GC.
    """
    return setting_held(spark, _SHUFFLE_CLEANUP, "true")


@contextmanager
def setting_held(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the duration of the context.

    The config is session-wide, so if contexts overlap, the original value is restored when the last one exits.
    """
    with _active_contexts_lock:
        ref_count, original_value = _active_contexts.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _active_contexts[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _active_contexts_lock:
            ref_count, original_value = _active_contexts.pop((spark, key))
            if ref_count > 1:
                _active_contexts[spark, key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)

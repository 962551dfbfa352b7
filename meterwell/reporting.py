"""Job results, row count metrics and quarantining of rejected rows."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterwell.sources.tables import write_table

log = logging.getLogger("meterwell")


@dataclass(frozen=True)
class JobResult:
    """A job's saved output table and its named counts."""

    table: DataFrame
    counts: Mapping[str, int]


def report(job_name: str, table: DataFrame, counts: Mapping[str, int]) -> JobResult:
    """Log a completed job's counts and return them with its output table."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return JobResult(table, counts)


def count_where(df: DataFrame, **conditions: Column) -> dict[str, int]:
    """Count the rows that match each condition in a single pass."""
    return df.agg(*_counters(conditions)).first().asDict()


def observe_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Count the rows that match each condition during the next write, without an extra pass.

    ``Observation.get`` holds the counts after the returned DataFrame has been written.
    """
    observation = Observation()
    return df.observe(observation, *_counters(conditions)), observation


def quarantine_rows(df: DataFrame, path: str) -> int:
    """Write rejected rows to ``path`` for later inspection and return the row count."""
    observed_df, observation = observe_counts(df, rows=F.lit(True))
    write_table(observed_df, path)
    count = observation.get["rows"]
    if count:
        log.warning("%d rows set aside in %s", count, path)
    return count


def _counters(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]

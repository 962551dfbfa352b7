"""Region-year totals maintained incrementally from the object-year store, so cost scales with newly loaded data.

Summing the new readings is not enough: a late-arriving reading with a low id can change its object's first known
region, which moves all of that object's years. Instead, each changed object's previous contribution is subtracted and
its current one added. Both states are looked up in the store's buckets, and only region-year sums are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.joins import KeyedBatch
from meterwell.plans.readings.incremental import OBJECTS, read_snapshot_consumption
from meterwell.plans.readings.yearly import aggregate_region_years
from meterwell.reporting import JobResult, log, report
from meterwell.scratch import checkpoint_with_metrics
from meterwell.sources.store import Snapshot, Store, StoredTable

REGION_YEARS = StoredTable(
    "region_years",
    "region string, year int, objects bigint, consumption double",
    key=("region", "year"),
    merge={"objects": F.sum, "consumption": F.sum},
)


def refresh_region_totals(totals_store: Store, source_store: Store) -> JobResult:
    """Update ``totals_store`` to the latest version of ``source_store``, across any number of loads or micro-batches.

    The processed version is committed with the sums, so an interrupted or repeated run never double-counts. The totals
    are ``rebuilt`` from the full table on the first run, after the source is reset, repaired or fully rewritten, and
    when the directories of the last processed version have been deleted.
    """
    current = source_store.snapshot()
    counts = {
        "source_version": current.manifest.version,
        "rebuilt": 0,
        "written_rows": 0,
    }
    with totals_store.change() as transaction:
        last_version = max(transaction.manifest.last_batch, 0)
        if last_version > current.manifest.version:
            raise ValueError(
                f"{totals_store.root} follows a store with more versions than {source_store.root}"
            )
        if transaction.claim_batch(
            transaction.manifest.generation, current.manifest.version
        ):
            updates = compute_version_deltas(
                source_store.snapshot(last_version), current
            )
            if updates is None:
                transaction.clear(REGION_YEARS)
                updates, counts["rebuilt"] = (
                    aggregate_region_years(read_snapshot_consumption(current)),
                    1,
                )
            updates, metrics = checkpoint_with_metrics(
                updates, written_rows=F.count("*")
            )
            transaction.add(REGION_YEARS, updates, metrics["written_rows"])
            counts |= metrics
    return report("region totals", read_region_totals(totals_store), counts)


def read_region_totals(totals_store: Store) -> DataFrame:
    """Read the latest committed totals, excluding region-years that no longer have any objects."""
    return totals_store.read(REGION_YEARS).filter(F.col("objects") > 0)


def compute_version_deltas(previous: Snapshot, current: Snapshot) -> DataFrame | None:
    """Return the region-year deltas between two versions, or ``None`` if the store cannot determine them."""
    written_keys = current.written_since(OBJECTS, previous)
    if written_keys is None:
        return None
    changed_objects = KeyedBatch.of(written_keys.distinct(), OBJECTS.key)
    current_totals = aggregate_region_years(
        read_snapshot_consumption(current, changed_objects)
    )
    try:
        previous_totals = aggregate_region_years(
            read_snapshot_consumption(previous, changed_objects)
        )
    except FileNotFoundError as error:
        log.warning(
            "Version %d can no longer be read: %s", previous.manifest.version, error
        )
        return None
    return (
        current_totals.unionByName(
            previous_totals.withColumns(
                {name: -F.col(name) for name in REGION_YEARS.merge}
            )
        )
        .groupBy(*REGION_YEARS.key)
        .agg(*(F.sum(name).alias(name) for name in REGION_YEARS.merge))
        .filter((F.col("objects") != 0) | (F.col("consumption") != 0))
    )


def run_region_totals(spark: SparkSession, store_dir: str) -> JobResult:
    """Update the region-year totals with the data loaded since the last refresh.

    ``store_dir`` is the recurring run's store directory: the job reads ``consumption`` and writes ``region_totals``.
    """
    return refresh_region_totals(
        Store(spark, f"{store_dir}/region_totals"),
        Store(spark, f"{store_dir}/consumption"),
    )

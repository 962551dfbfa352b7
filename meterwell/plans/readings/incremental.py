"""Incremental loading of the object-year table.

A ledger records the id of every reading received, usable or not. Each load processes only readings with
a new id, regardless of their dates, and ignores updates to existing ids. The ledger and the sums are
committed atomically, so an interrupted run neither loses nor double-counts a reading.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.operators.joins import KeyedBatch
from meterwell.operators.partitioning import has_hot_key
from meterwell.plans.readings import yearly
from meterwell.reporting import JobResult, report
from meterwell.scratch import checkpoint_with_metrics
from meterwell.session import run_concurrently
from meterwell.sources.store import Change, Snapshot, Store, StoredTable

LEDGER = StoredTable(
    "ledger",
    "processed_id bigint, date_processed date",
    key=("processed_id",),
    bloom_filters=True,
)
YEARLY_SUMS = StoredTable(
    "object_years",
    "object_id string, year int, "
    + ", ".join(f"{name} {dtype}" for name, dtype in yearly.MEASURES.items()),
    key=("object_id", "year"),
    merge=dict.fromkeys(yearly.MEASURES, F.sum),
    bucketed_by=("object_id",),
)
OBJECTS = StoredTable(
    "objects",
    "object_id string, "
    + ", ".join(
        f"{name} struct<reading_id: bigint, value: {dtype}>"
        for name, dtype in yearly.ATTRIBUTES.items()
    ),
    key=("object_id",),
    merge=dict.fromkeys(yearly.ATTRIBUTES, F.min),
)


def load_readings(
    store: Store, incoming: DataFrame, postcodes: DataFrame, run_date: date
) -> JobResult:
    """Incrementally load the incoming readings into the store, creating it if it does not exist."""
    with store.change() as change:
        counts = merge_readings(change, incoming, postcodes, run_date)
    return report("incremental load", read_stored_consumption(store), counts)


def read_stored_consumption(store: Store) -> DataFrame:
    """Read the latest published version of the object-year table."""
    return read_snapshot_consumption(store.snapshot())


def read_snapshot_consumption(
    snapshot: Snapshot, objects: KeyedBatch | None = None
) -> DataFrame:
    """Read the object-year table from a snapshot, optionally filtered to the given objects."""
    tables = YEARLY_SUMS, OBJECTS
    dfs = (
        snapshot.read(table) if objects is None else snapshot.find(table, objects)
        for table in tables
    )
    return yearly.with_attributes(*dfs)


def reset_ledger(spark: SparkSession, store_dir: str) -> None:
    """Reset the ledger and stream so all readings are reprocessed, and clear the sums to avoid double-counting."""
    with Store(spark, store_dir).change() as change:
        for table in (LEDGER, YEARLY_SUMS, OBJECTS):
            change.clear(table)
        change.restart_stream()


def merge_readings(
    change: Change, incoming: DataFrame, postcodes: DataFrame, run_date: date
) -> dict[str, int]:
    """Merge new readings into the ledger and the sums, and return counts of new and dropped readings."""
    new_ids, new_readings = find_new_readings(change, incoming)
    if not new_ids:
        return {"new_readings": 0, "null_dates": 0, "unmapped_readings": 0}
    is_skewed = has_hot_key(incoming, "object_id", len(new_ids))
    counts, _ = run_concurrently(
        incoming.sparkSession,
        lambda: _add_to_sums(change, new_readings, postcodes, len(new_ids), is_skewed),
        lambda: _append_to_ledger(change, new_ids, run_date),
    )
    return counts


def replace_readings(
    change: Change, export: DataFrame, postcodes: DataFrame, run_date: date
) -> None:
    """Recompute the sums from a full export. Existing ledger entries are preserved and new ids are appended."""
    for table in (YEARLY_SUMS, OBJECTS):
        change.clear(table)
    key = ["processed_id"]
    incoming_ids = KeyedBatch.of(export.select(F.col("reading_id").alias(*key)), key)
    if not incoming_ids:
        return
    # Match the ledger's bucketing so that deduplication and the join to find new ids share one shuffle.
    distinct_ids = incoming_ids.rows.repartition(
        change.buckets_beside(LEDGER, len(incoming_ids)), *key
    ).distinct()
    known_ids = change.read_beside(LEDGER, incoming_ids).select(
        *key, F.lit(True).alias("known")
    )
    ids = KeyedBatch.of(distinct_ids.join(known_ids, key, "left"), key)
    deduplicated = (
        export.dropDuplicates(["reading_id"])
        if len(incoming_ids) > len(ids)
        else export
    )
    _add_to_sums(
        change,
        deduplicated,
        postcodes,
        len(ids),
        has_hot_key(export, "object_id", len(ids)),
    )
    if new_ids := KeyedBatch.of(ids.rows.filter(F.isnull("known")).select(*key), key):
        _append_to_ledger(change, new_ids, run_date)


def record_new_readings(change: Change, incoming: DataFrame, run_date: date) -> None:
    """Append new reading ids to the ledger without updating any other table."""
    new_ids, _ = find_new_readings(change, incoming)
    if new_ids:
        _append_to_ledger(change, new_ids, run_date)


def find_new_readings(
    snapshot: Snapshot, incoming: DataFrame
) -> tuple[KeyedBatch, DataFrame]:
    """Return the incoming ids that are not in the ledger, and their deduplicated readings.

    Exports mostly contain rows that were already loaded, so only the id column is compared with the ledger.
    """
    key = ["processed_id"]
    incoming = incoming.withColumnRenamed("reading_id", "processed_id")
    incoming_ids = KeyedBatch.of(incoming.select(*key), key)
    new_ids = KeyedBatch.of(
        _find_new_ids(snapshot, incoming_ids).groupBy(*key).count(),
        key,
        readings=F.sum("count"),
    )
    if not new_ids:
        new_readings = incoming.limit(0)
    else:
        new_readings = (
            incoming
            if new_ids.measures["readings"] == len(incoming_ids)
            else new_ids.sift(incoming)
        )
        new_readings = (
            new_readings.dropDuplicates(key)
            if new_ids.measures["readings"] > len(new_ids)
            else new_readings
        )
    return new_ids, new_readings.withColumnRenamed("processed_id", "reading_id")


def _find_new_ids(snapshot: Snapshot, ids: KeyedBatch) -> DataFrame:
    """Return the ids that are not in the ledger, repartitioned to match its buckets.

    Spark skips the shuffle if the lookup already produced that partitioning.
    """
    new_ids = (
        snapshot.absent(LEDGER, ids)
        if ids and not snapshot.is_blank(LEDGER)
        else ids.rows
    )
    return new_ids.repartition(snapshot.buckets_beside(LEDGER, len(ids)), *LEDGER.key)


def _append_to_ledger(change: Change, new_ids: KeyedBatch, run_date: date) -> None:
    """Append ids to the ledger, reusing their partitioning unless the ledger now needs a different bucket count."""
    entries = new_ids.rows.withColumn("date_processed", F.lit(run_date))
    change.add_together(
        [(LEDGER, entries)], len(new_ids), dealt_to=entries.rdd.getNumPartitions()
    )


def _add_to_sums(
    change: Change,
    readings: DataFrame,
    postcodes: DataFrame,
    row_count: int,
    is_skewed: bool,
) -> dict[str, int]:
    """Aggregate the readings into their objects' buckets, then write both tables without another shuffle."""
    num_buckets = change.shared_buckets([YEARLY_SUMS, OBJECTS], row_count)
    summaries, counts = checkpoint_with_metrics(
        yearly.summarise_objects(readings, postcodes, num_buckets, is_skewed),
        **{name: total(name) for name in yearly.COUNTS},
    )
    usable = summaries.filter("usable")
    table_updates = [
        (YEARLY_SUMS, usable.select("object_id", F.inline("years"))),
        (OBJECTS, usable),
    ]
    change.add_together(table_updates, row_count, dealt_to=num_buckets)
    return counts

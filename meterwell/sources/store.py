"""Bucketed Parquet tables with atomic multi-table commits for incremental jobs.

A transaction appends its rows as a new layer, then commits by publishing a versioned manifest that lists the layers
of each table. Readers use only the latest manifest, so uncommitted files from an interrupted run are never read and
retries are safe. Nothing is overwritten or deleted. A store supports one writer at a time; a commit fails if another
writer has committed first.

All layers of a table share the same bucketing, so rows with the same key are co-located in one task. They are merged
within that task on read and during compaction, and stored rows are never shuffled.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwell.operators.joins import KeyedBatch
from meterwell.operators.partitioning import ROWS_PER_TASK
from meterwell.reporting import observe_counts
from meterwell.session import shuffle_partitions, run_concurrently
from meterwell.sources import files
from meterwell.sources.buckets import Bucketing
from meterwell.sources.tables import create_literal_table

# A table gets one bucket per shuffle partition if each would hold at least MIN_BUCKET_ROWS, and always enough buckets
# to stay within MAX_BUCKET_ROWS. Buckets are split once the table needs SPLIT_FACTOR times as many.
MIN_BUCKET_ROWS = 50_000
MAX_BUCKET_ROWS = ROWS_PER_TASK
SPLIT_FACTOR = 4

# The largest power of two that Spark accepts by default.
MAX_BUCKETS = 1 << 16

# Sequence number column, incremented on every write to a table.
_WRITE = "_write"


def latest(column: str) -> Column:
    """Aggregate a column to its most recently written value, even if that value is null."""
    return F.max_by(column, _WRITE)


@dataclass(frozen=True)
class StoredTable:
    """A table definition, sorted by ``key`` and bucketed by either ``key`` or its subset ``bucketed_by``.

    ``merge`` maps each non-key column to the aggregate that combines rows with the same key: sum, min, max
    or :func:`latest`. Without it, each key may be written only once.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    bucketed_by: tuple[str, ...] = ()
    bloom_filters: bool = False

    def bucketing(self, count: int) -> Bucketing:
        return Bucketing(count, self.bucketed_by or self.key, self.key)


class Layer(NamedTuple):
    """A directory of data files containing one row per key."""

    folder: str
    rows: int
    buckets: int


@dataclass
class Manifest:
    """The layers of each table, oldest first, and the progress of the stream that writes to them."""

    version: int = 0
    layers: dict[str, list[Layer]] = field(default_factory=dict)
    writes: dict[str, int] = field(default_factory=dict)
    generation: int = 0
    last_batch: int = -1


class Store:
    """The tables under one root directory. A table that exceeds ``max_layers`` has its newest layers compacted."""

    def __init__(self, spark: SparkSession, root: str, max_layers: int = 16):
        self.spark = spark
        self.root = root
        self.max_layers = max_layers

    def manifest(self, version: int | None = None) -> Manifest:
        """Load a manifest, by default the latest. Version 0 represents a store that does not exist yet."""
        version = self._latest_version() if version is None else version
        if not version:
            return Manifest()
        fields = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        if "layers" not in fields:
            raise ValueError(
                f"{self.root} was written before tables were bucketed; load its data into a new store"
            )
        layers = {
            name: [Layer(*layer) for layer in entries]
            for name, entries in fields.pop("layers").items()
        }
        return Manifest(layers=layers, **fields)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of the latest version, or of an earlier one as long as its files are retained."""
        return Snapshot(self, self.manifest(version))

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table's latest committed state, or an empty DataFrame with its schema if it has none."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits atomically on exit, unless the block raises or writes nothing."""
        change = Change(self, self.manifest())
        yield change
        if change.modified:
            change.manifest.version += 1
            manifest_json = json.dumps(asdict(change.manifest), indent=2)
            files.publish_text(
                self.spark, self._manifest_path(change.manifest.version), manifest_json
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot:
    """A view of a store at one manifest version."""

    def __init__(self, store: Store, manifest: Manifest):
        self.store = store
        self.manifest = manifest

    def is_blank(self, table: StoredTable) -> bool:
        """Return True if no rows have been written to the table since it was created or cleared."""
        return not self._layers(table)

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table with one row per key. Filters on the key prune buckets and row groups."""
        layers = self._layers(table)
        return _merge_layers(table, self._scan(table, layers), layers).drop(_WRITE)

    def read_beside(self, table: StoredTable, batch: KeyedBatch) -> DataFrame:
        """Like :meth:`read`, but with enough partitions for a join with the batch."""
        return _merge_layers(
            table, self._scan_for(table, batch), self._layers(table)
        ).drop(_WRITE)

    def find(self, table: StoredTable, batch: KeyedBatch) -> DataFrame:
        """Return stored rows matching the batch's keys. At most the batch is shuffled, into the table's buckets."""
        return _merge_layers(
            table, batch.matches_in(self._scan_for(table, batch)), self._layers(table)
        ).drop(_WRITE)

    def absent(self, table: StoredTable, batch: KeyedBatch) -> DataFrame:
        """Return batch rows whose key is not in the table, with the same shuffle behaviour as :meth:`find`."""
        return batch.rows.join(
            batch.narrow(self._scan_for(table, batch)), list(batch.keys), "left_anti"
        )

    def written_since(
        self, table: StoredTable, earlier: "Snapshot"
    ) -> DataFrame | None:
        """Return the keys in layers added since ``earlier``, with duplicates, or ``None`` if no layer is shared."""
        layers = self._layers(table)
        new_layers = [layer for layer in layers if layer not in earlier._layers(table)]
        return (
            self._scan(table, new_layers).select(*table.key)
            if len(new_layers) < len(layers)
            else None
        )

    def buckets_beside(self, table: StoredTable, rows: int) -> int:
        """Return the table's bucket count, or one sized for ``rows`` if it is empty or has far too few buckets."""
        layers = self._layers(table)
        return (
            layers[0].buckets
            if layers and not self._is_outgrown(layers, rows)
            else self._buckets_for(rows)
        )

    def _scan_for(self, table: StoredTable, batch: KeyedBatch) -> DataFrame:
        """Scan the table, repartitioning it if its bucket count would limit parallelism for a much larger batch."""
        layers = self._layers(table)
        df = self._scan(table, layers)
        return (
            df.repartition(*batch.keys) if self._is_outgrown(layers, len(batch)) else df
        )

    def _scan(self, table: StoredTable, layers: Sequence[Layer]) -> DataFrame:
        spark = self.store.spark
        schema = f"{table.schema}, {_WRITE} int"
        if not layers:
            return create_literal_table(spark, [], schema)
        folders = [layer.folder for layer in layers]
        return table.bucketing(layers[0].buckets).read(
            spark, schema, f"{self.store.root}/{table.name}", folders
        )

    def _buckets_for(self, rows: int) -> int:
        """Choose a power-of-two bucket count, so that after a split each bucket has exactly one parent bucket."""
        target = max(
            rows / MAX_BUCKET_ROWS,
            min(rows / MIN_BUCKET_ROWS, shuffle_partitions(self.store.spark)),
            1,
        )
        return min(2 ** math.ceil(math.log2(target)), MAX_BUCKETS)

    def _is_outgrown(self, layers: Sequence[Layer], rows: int) -> bool:
        return (
            bool(layers) and self._buckets_for(rows) >= SPLIT_FACTOR * layers[0].buckets
        )

    def _layers(self, table: StoredTable) -> list[Layer]:
        return self.manifest.layers.setdefault(table.name, [])


class Change(Snapshot):
    """A transaction: a snapshot plus uncommitted writes."""

    modified = False

    def add(self, table: StoredTable, rows: DataFrame, expected_rows: int) -> None:
        """Merge rows with unique keys into the table. ``expected_rows`` is an estimate used to size the buckets.

        Existing rows are read only if buckets have to be split or layers compacted.
        """
        self._add(table, rows, expected_rows, self._buckets_after(table, expected_rows))

    def shared_buckets(self, tables: Sequence[StoredTable], expected_rows: int) -> int:
        """Return the bucket count that :meth:`add_together` will use for these tables."""
        return max(self._buckets_after(table, expected_rows) for table in tables)

    def add_together(
        self,
        updates: Sequence[tuple[StoredTable, DataFrame]],
        expected_rows: int,
        dealt_to: int | None = None,
    ) -> None:
        """:meth:`add` to several tables concurrently, with one bucket count so they can be joined without a shuffle.

        If the rows are already partitioned by their bucket columns, pass the partition count as ``dealt_to``.
        They are not shuffled again if it equals the bucket count.
        """
        num_buckets = self.shared_buckets(
            [table for table, _ in updates], expected_rows
        )
        writes = (
            partial(
                self._add, *update, expected_rows, num_buckets, dealt_to == num_buckets
            )
            for update in updates
        )
        run_concurrently(self.store.spark, *writes)

    def clear(self, table: StoredTable) -> None:
        self._layers(table).clear()
        self.modified = True

    def restart_stream(self) -> None:
        """Reset the stream's progress so that its next run reprocesses all input files."""
        self.manifest.generation += 1
        self.manifest.last_batch = -1
        self.modified = True

    def claim_batch(self, generation: int, batch_id: int) -> bool:
        """Record a micro-batch ID in this transaction. Return False if the batch was already committed."""
        if generation != self.manifest.generation:
            raise RuntimeError(
                "The store was reset while this stream was running; start the stream again."
            )
        if batch_id <= self.manifest.last_batch:
            return False
        self.manifest.last_batch = batch_id
        self.modified = True
        return True

    def _add(
        self,
        table: StoredTable,
        rows: DataFrame,
        expected_rows: int,
        num_buckets: int,
        prepartitioned: bool = False,
    ) -> None:
        layers = self._layers(table)
        bucketing = table.bucketing(num_buckets)
        if layers and layers[0].buckets != num_buckets:
            self._compact(table, len(layers), num_buckets)
        write_seq = self.manifest.writes[table.name] = (
            self.manifest.writes.get(table.name, 0) + 1
        )
        sequenced_df = rows.to(StructType.fromDDL(table.schema)).withColumn(
            _WRITE, F.lit(write_seq)
        )
        partitioned_df = (
            sequenced_df
            if prepartitioned
            else sequenced_df.repartition(num_buckets, *bucketing.columns)
        )
        new_layer = self._write(table, partitioned_df, bucketing, expected_rows)
        if new_layer.rows:
            layers.append(new_layer)
        if len(layers) > self.store.max_layers:
            self._compact(table, _count_layers_to_compact(layers), num_buckets)

    def _buckets_after(self, table: StoredTable, added_rows: int) -> int:
        return self.buckets_beside(
            table, added_rows + sum(layer.rows for layer in self._layers(table))
        )

    def _compact(self, table: StoredTable, count: int, num_buckets: int) -> None:
        """Compact the newest ``count`` layers into one. Each task reads one bucket and rewrites or splits it."""
        layers = self._layers(table)
        merged_df = _aggregate_by_key(table, self._scan(table, layers[-count:]))
        expected_rows = sum(layer.rows for layer in layers[-count:])
        layers[-count:] = [
            self._write(table, merged_df, table.bucketing(num_buckets), expected_rows)
        ]

    def _write(
        self,
        table: StoredTable,
        rows: DataFrame,
        bucketing: Bucketing,
        expected_rows: int,
    ) -> Layer:
        folder = f"{self.manifest.version + 1:010d}-{uuid.uuid4().hex}"
        observed_df, observation = observe_counts(rows, rows=F.lit(True))
        path = f"{self.store.root}/{table.name}/{folder}"
        bucketing.write(
            observed_df, path, expected_rows if table.bloom_filters else None
        )
        self.modified = True
        return Layer(folder, observation.get["rows"], bucketing.count)


def superseded_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List directories that the latest manifest does not reference. They may be deleted while no job is running."""
    unreferenced_paths = [
        [f"{store_dir}/{table}/{folder}"]
        for table, layers in Store(spark, store_dir).manifest().layers.items()
        for folder in set(files.list_names(spark, f"{store_dir}/{table}"))
        - {layer.folder for layer in layers}
    ]
    return create_literal_table(spark, sorted(unreferenced_paths), "path string")


def _count_layers_to_compact(layers: Sequence[Layer]) -> int:
    """Count the layers to compact: the newest two, extended while the next is no larger than all newer ones combined.

    This limits write amplification: a large layer is rewritten only once the table has grown by that layer's size.
    """
    count = 2
    while count < len(layers) and layers[-count - 1].rows <= sum(
        layer.rows for layer in layers[-count:]
    ):
        count += 1
    return count


def _merge_layers(
    table: StoredTable, rows: DataFrame, layers: Sequence[Layer]
) -> DataFrame:
    return _aggregate_by_key(table, rows) if table.merge and len(layers) > 1 else rows


def _aggregate_by_key(table: StoredTable, rows: DataFrame) -> DataFrame:
    aggregates = (
        table.merge.get(name, latest)(name).alias(name)
        for name in rows.columns
        if name not in table.key
    )
    return rows.groupBy(*table.key).agg(*aggregates).select(rows.columns)

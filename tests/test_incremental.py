"""Tests that the store, incremental loads and streams never lose or duplicate data, even when interrupted."""

import random
import re
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterwell.definitions import load_definition
from meterwell.operators import joins
from meterwell.operators.joins import KeyedBatch
from meterwell.plans.readings.incremental import (
    LEDGER,
    load_readings,
    record_new_readings,
    reset_ledger,
    read_stored_consumption,
)
from meterwell.sources import files
from meterwell.sources import store as stores
from meterwell.sources.buckets import Bucketing
from meterwell.sources.store import Store, StoredTable, superseded_folders
from meterwell.sources.tables import SCHEMAS, create_literal_table, read_table
from meterwell.streaming.flow import (
    STATION_DAYS,
    follow_flow,
    follow_flow_alerts,
    fit_fences,
    standing_alerts,
)
from meterwell.streaming.reviews import REVIEW_COUNTS, follow_reviews
from meterwell.streaming.runner import FileStreamSource
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, run_sql

TOTALS = StoredTable(
    "totals", "name string, amount bigint", key=("name",), merge={"amount": F.sum}
)
MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), max_layers=2)


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def load(spark, store):
    """Return a function that loads (id, year, volume, city) readings for a single object."""
    postcodes_df = create_literal_table(
        spark, [(1000, "North")], "postcode bigint, region string"
    )

    def run_load(*readings, run_date=MONDAY):
        rows = [
            (
                reading_id,
                "object",
                date(year, 3, 1),
                date(year, 3, 11),
                "N",
                volume,
                1000,
                city,
                "HHB",
                MONDAY,
            )
            for reading_id, year, volume, city in readings
        ]
        incoming_df = create_literal_table(spark, rows, SCHEMAS["meter_readings"])
        return load_readings(store, incoming_df, postcodes_df, run_date).counts[
            "new_readings"
        ]

    return run_load


@pytest.fixture
def stop_at_publishing(monkeypatch):
    """Return a function that makes the next commit fail just before or after publishing its manifest."""
    original_publish = files.publish_text

    def inject_failure(after: bool) -> None:
        def failing_publish(*args):
            monkeypatch.setattr(files, "publish_text", original_publish)
            if after:
                original_publish(*args)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(files, "publish_text", failing_publish)

    return inject_failure


def append_to_inbox(inbox: FileStreamSource, df, file_count: int = 1) -> None:
    df.repartition(file_count).write.mode("append").parquet(inbox.path)


def make_flow_samples_df(spark, *samples):
    return create_literal_table(
        spark,
        [(1, f"{day}T12:00:00Z", flow, None) for day, flow in samples],
        SCHEMAS["flow_samples"],
    )


def add_totals(store: Store, increments: list[tuple]) -> list[stores.Layer]:
    with store.change() as txn:
        txn.add(
            TOTALS,
            create_literal_table(store.spark, increments, TOTALS.schema),
            len(increments),
        )
    return store.manifest().layers["totals"]


def record_reading_ids(store: Store, ids: list[int]) -> None:
    with store.change() as txn:
        record_new_readings(
            txn,
            create_literal_table(store.spark, zip(ids), "reading_id bigint"),
            MONDAY,
        )


def make_ledger_batch(spark, ids: list[int]) -> KeyedBatch:
    return KeyedBatch.of(
        create_literal_table(spark, zip(ids), "processed_id bigint"), LEDGER.key
    )


def shuffled_scans(plan: str) -> list[str]:
    """Return "stored" or "batch" for each scan in the physical plan that feeds into a shuffle."""
    ancestors, shuffled = {}, []
    for line in plan.splitlines():
        depth = re.search(r"\w", line).start()
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "Scan" in line and any(
            re.search(r"\bExchange", node) for node in ancestors.values()
        ):
            shuffled.append("stored" if "FileScan" in line else "batch")
    return shuffled


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(stores, "MAX_BUCKET_ROWS", 50)


def test_compaction_preserves_merged_values(spark, store):
    for increments in (
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 5)],
        [("a", 4), ("c", 1)],
    ):
        layers = add_totals(store, increments)
    assert collect_sorted_rows(store.read(TOTALS)) == [("a", 7), ("b", 1), ("c", 6)]
    assert (store.manifest().version, [layer.rows for layer in layers]) == (4, [3, 2])
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.usefixtures("like_a_cluster", "small_buckets")
def test_small_batches_do_not_read_or_rewrite_large_layer(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_layers=4)
    other_rows = [(str(i), 1) for i in range(199)]
    (large_layer,) = add_totals(store, [*other_rows, ("ab", 1)])
    # Corrupt the large layer's files so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("totals/*/*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    for _ in range(20):
        layers = add_totals(store, [("ab", 1)])
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert (len(original_contents), layers[0], len(layers)) == (4, large_layer, 3)
    assert dict(collect_sorted_rows(store.read(TOTALS))) == {
        "ab": 21,
        **dict(other_rows),
    }
    superseded = {
        Path(path).name
        for (path,) in collect_sorted_rows(superseded_folders(spark, store.root))
    }
    assert superseded == {path.name for path in tmp_path.glob("totals/*")} - {
        layer.folder for layer in layers
    }
    assert len(superseded) == 24


@pytest.mark.usefixtures("like_a_cluster", "small_buckets")
def test_buckets_split_as_table_grows_without_shuffling_stored_rows(store, monkeypatch):
    original_write, plans = Bucketing.write, []

    def spy_write(self, df, *args):
        plans.append(physical_plan(df))
        original_write(self, df, *args)

    monkeypatch.setattr(Bucketing, "write", spy_write)
    buckets = [
        add_totals(store, [(str(name), 1) for name in range(size)])[0].buckets
        for size in (40, 50, 60, 9, 500)
    ]
    assert buckets == [1, 1, 4, 4, 16]
    assert sum("FileScan" in plan for plan in plans) == 3
    assert not any(
        "stored" in shuffled_scans(plan)
        for plan in [*plans, physical_plan(store.read(TOTALS))]
    )
    expected = {
        str(name): sum(name < size for size in (40, 50, 60, 9, 500))
        for name in range(500)
    }
    assert dict(collect_sorted_rows(store.read(TOTALS))) == expected
    for layer in store.manifest().layers["totals"]:
        assert (
            len(list(Path(store.root, "totals", layer.folder).glob("*.parquet"))) <= 16
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_sparse_ids_use_one_folder_and_only_incoming_ids_are_shuffled(spark, store):
    rng = random.Random(1)
    ids = [rng.getrandbits(64) - 2**63 for _ in range(101_000)]
    record_reading_ids(store, ids[:100_000])
    assert [
        len(list(folder.glob("*.parquet")))
        for folder in Path(store.root, "ledger").iterdir()
    ] == [2]

    new_ids_df = store.snapshot().absent(LEDGER, make_ledger_batch(spark, ids[50_000:]))
    assert shuffled_scans(physical_plan(new_ids_df)) == ["batch"]
    assert collect_sorted_rows(new_ids_df) == sorted(zip(ids[100_000:]))


@pytest.mark.usefixtures("small_buckets")
def test_small_lookup_uses_bucket_pruning_and_bloom_filter(spark, store, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    record_reading_ids(store, list(range(0, 800, 2)))
    new_ids_df = store.snapshot().absent(LEDGER, make_ledger_batch(spark, [400, 401]))
    assert re.search(
        r"PushedFilters: .*In\(processed_id.*SelectedBucketsCount: [12] out of 8",
        physical_plan(new_ids_df),
    )
    assert collect_sorted_rows(new_ids_df) == [(401,)]

    probe_sql = f"SELECT count_if(bloom_filter_excludes) FROM parquet_bloom_probe('{store.root}/*/*/*.parquet', ?, ?)"
    assert [
        duckdb.execute(probe_sql, ["processed_id", key]).fetchone()
        for key in (400, 401)
    ] == [(7,), (8,)]


@pytest.mark.usefixtures("like_a_cluster", "small_buckets")
def test_small_ledger_does_not_limit_parallelism_of_large_batch(spark, store):
    record_reading_ids(store, [1])
    new_ids_df = store.snapshot().absent(
        LEDGER, make_ledger_batch(spark, list(range(1000)))
    )
    assert (new_ids_df.count(), new_ids_df.rdd.getNumPartitions()) == (999, 8)


def test_missing_layer_or_unknown_manifest_format_raises(spark, tmp_path):
    # Both invalid manifests are synthetic.
    store = Store(spark, str(tmp_path / "it's a store"))
    add_totals(store, [("a", 1)])
    assert collect_sorted_rows(store.read(TOTALS)) == [("a", 1)]
    Path(store.root, "manifests/0000000002.json").write_text(
        '{"layers": {"totals": [["lost", 1, 1]]}}'
    )
    with pytest.raises(FileNotFoundError):
        store.read(TOTALS)
    Path(store.root, "manifests/0000000003.json").write_text('{"folders": {}}')
    with pytest.raises(ValueError, match="new store"):
        store.read(TOTALS)


def test_stale_writer_fails_after_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.add(
            TOTALS, create_literal_table(spark, [("slow", 1)], TOTALS.schema), 1
        )
        add_totals(store, [("fast", 1)])
    assert collect_sorted_rows(store.read(TOTALS)) == [("fast", 1)]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
@pytest.mark.usefixtures("like_a_cluster")
def test_loads_deduplicate_by_reading_id(store, load, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    assert load() == 0
    assert (
        load((5, 2018, 10, None), (6, 2018, 20, "Later"), (6, 2018, 20, "Later")) == 2
    )
    assert (
        load((6, 2018, 999, "Changed"), (1, 2012, 30, "Earlier"), run_date=TUESDAY) == 1
    )
    yearly_rows = collect_sorted_rows(
        read_stored_consumption(store), "year", "consumption", "city"
    )
    assert yearly_rows == [(2012, 30, "Earlier"), (2018, 30, "Earlier")]
    assert collect_sorted_rows(store.read(LEDGER)) == [
        (1, TUESDAY),
        (5, MONDAY),
        (6, MONDAY),
    ]

    paths_before = sorted(Path(store.root).rglob("*"))
    assert load((1, 2012, 30, "Earlier")) == 0
    assert sorted(Path(store.root).rglob("*")) == paths_before


def test_load_without_valid_readings_only_updates_ledger(spark, store):
    invalid_df = create_literal_table(
        spark, [(1, *[None] * 9)], SCHEMAS["meter_readings"]
    )
    job = load_readings(
        store,
        invalid_df,
        create_literal_table(spark, [], "postcode bigint, region string"),
        MONDAY,
    )
    assert (job.table.count(), collect_sorted_rows(store.read(LEDGER))) == (
        0,
        [(1, MONDAY)],
    )


def test_interrupted_load_commits_nothing_and_can_be_retried(
    store, load, stop_at_publishing
):
    stop_at_publishing(after=False)
    with pytest.raises(InterruptedError):
        load((1, 2018, 10, "Town"))
    assert store.read(LEDGER).isEmpty()
    assert load((1, 2018, 10, "Town")) == 1
    assert collect_sorted_rows(read_stored_consumption(store), "consumption") == [(10,)]


def test_ledger_reset_allows_reprocessing_without_double_counting(spark, store, load):
    load((1, 2018, 10, "Town"))
    reset_ledger(spark, store.root)
    assert store.read(LEDGER).isEmpty()
    assert store.read(LEDGER).dtypes == [
        ("processed_id", "bigint"),
        ("date_processed", "date"),
    ]
    assert load((1, 2018, 10, "Town")) == 1
    assert collect_sorted_rows(read_stored_consumption(store), "consumption") == [(10,)]


def test_streaming_review_counts_match_batch_query(spark, rough_tables, inbox, store):
    append_to_inbox(inbox, read_table(spark, rough_tables, "rental_reviews"), 3)
    follow_reviews(inbox, store, rough_tables).awaitTermination()
    assert_same_rows(
        store.read(REVIEW_COUNTS),
        run_sql(load_definition("review_counts"), rough_tables),
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_restarted_flow_stream_is_exactly_once(
    spark, rough_tables, inbox, store, stop_at_publishing, after_publishing
):
    append_to_inbox(inbox, read_table(spark, rough_tables, "flow_samples"), 2)
    stop_at_publishing(after_publishing)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        follow_flow(inbox, store).awaitTermination()
    follow_flow(inbox, store).awaitTermination()
    assert_same_rows(
        store.read(STATION_DAYS), run_sql(load_definition("station_days"), rough_tables)
    )


def test_streaming_alerts_match_batch_query(spark, rough_tables, inbox, store):
    append_to_inbox(inbox, read_table(spark, rough_tables, "flow_samples"), 2)
    follow_flow_alerts(inbox, store, rough_tables).awaitTermination()
    assert_same_rows(
        standing_alerts(store.snapshot()),
        run_sql(load_definition("standing_alerts"), rough_tables),
    )


def test_late_samples_retract_and_update_alert(spark, small_tables, inbox, store):
    history = [(1, date(2018, 1, 1) + timedelta(offset), 2.0) for offset in range(10)]
    fit_fences(
        store,
        create_literal_table(
            spark, history, "station_id bigint, day date, volume double"
        ),
    )
    for expected in ([(MONDAY, 1, "low")], [], [(MONDAY, 3, "high")]):
        append_to_inbox(
            inbox, make_flow_samples_df(spark, (MONDAY, 60), (date(2020, 6, 1), 6000))
        )
        follow_flow_alerts(inbox, store, small_tables).awaitTermination()
        assert (
            collect_sorted_rows(
                standing_alerts(store.snapshot()), "day", "volume", "direction"
            )
            == expected
        )

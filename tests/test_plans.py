"""Tests for the structure of the physical plans, which determines how jobs scale to large inputs."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from meterwell.catalog import REPORTS
from meterwell.operators.joins import KeyedBatch
from meterwell.scratch import checkpoint, shared_folder, shuffle_cleanup_enabled
from meterwell.sources.tables import write_table
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture
def plan(spark, small_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: physical_plan(REPORTS[name](spark, small_tables))


def scanned_columns(plan_text: str, table_name: str) -> list[set[str]]:
    scans = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]
    return [
        set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])) for scan in scans
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("monthly_reading_allocation", 0),
        ("conserving_allocation", 0),
        ("boundary_centroids", 0),
        ("supply_sheet_read", 0),
        ("dimension_grid", 0),
        ("allocation_reconciliation", 1),
        ("approx_object_counts", 1),
        ("estimated_reading_settlement", 3),
        ("consumption_restatements", 2),
        # One shuffle aggregates samples by day and one partitions by station; later steps reuse that partitioning.
        ("flow_calendar_features", 2),
        ("flow_gap_fill", 2),
        ("seasonal_outlier_fences", 2),
        ("seasonal_profiles", 2),
        ("month_box_stats", 2),
        ("decompose_classical", 2),
        ("demand_distribution", 2),
        ("demand_pacf", 2),
    ],
)
def test_relational_reports_run_in_jvm_with_expected_shuffle_count(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert plan_text.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython|InPandas", plan_text
    )


def test_scans_prune_unused_columns(plan):
    assert scanned_columns(plan("flow_monthly_volume"), "flow_samples") == [
        {"station_id", "datetime_utc", "demand_m3"}
    ]
    assert scanned_columns(plan("region_year_consumption"), "meter_readings") == [
        {"reading_id", "object_id", "start_date", "end_date", "volume", "postcode"}
    ]


@pytest.mark.parametrize(
    ("name", "parser"),
    [("flow_daily_volume", "RLIKE"), ("supply_sheet_read", "from_csv")],
)
def test_raw_text_is_parsed_once(plan, name, parser):
    assert plan(name).count(parser) == 1


def test_batch_key_range_is_pushed_down_to_scan(spark, tmp_path):
    df = write_table(spark.range(100), str(tmp_path / "ids"))
    matched_df = KeyedBatch.of(spark.range(40, 50, 3), ["id"]).matches_in(df)
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in physical_plan(
        matched_df
    )
    assert collect_sorted_rows(matched_df) == [(40,), (43,), (46,), (49,)]


def test_checkpoints_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


def test_overlapping_contexts_restore_cleanup_setting_only_after_last_exit(spark):
    def get_cleanup_setting():
        return spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")

    original_setting = get_cleanup_setting()
    first = ExitStack()
    second = ExitStack()
    for stack in (first, second):
        stack.enter_context(shuffle_cleanup_enabled(spark))
    first.close()
    assert (original_setting, get_cleanup_setting()) == ("false", "true")
    second.close()
    assert get_cleanup_setting() == original_setting


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))

import os
from functools import cache

import pytest

from meterwell.catalog import REPORTS
from meterwell.operators import joins
from meterwell.session import build_session
from tests.rough import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which do not benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure, monkeypatch):
    """Simulate large inputs: disable size-based broadcasts and partition coalescing, and lower the hot-key threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def _data_dir_for_scale(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory) -> str:
    return write_dirty_copy(small_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session", params=["sample_tables", "rough_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result(spark):
    """``result(name, data_dir, *sort_cols)`` returns a report as a sorted pandas DataFrame, cached per directory."""

    @cache
    def compute_report(name: str, data_dir: str):
        return REPORTS[name](spark, data_dir).toArrow()

    def get_sorted_report(name: str, data_dir: str, *sort_cols: str):
        return (
            compute_report(name, data_dir)
            .to_pandas()
            .sort_values(list(sort_cols), ignore_index=True)
        )

    return get_sorted_report

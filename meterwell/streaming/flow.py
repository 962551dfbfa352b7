"""Incrementally update daily demand and outlier alerts per station from a stream of flow samples."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwell.functions.calendar import utc_day
from meterwell.operators.joins import KeyedBatch
from meterwell.operators.outliers import DEFAULT_FENCES
from meterwell.plans.flow.cleaning import flag_outlier_days
from meterwell.plans.flow.volumes import (
    SAMPLES_PER_HOUR,
    flow_daily_volume,
    parse_samples,
)
from meterwell.scratch import checkpoint_with_metrics
from meterwell.sources.store import Change, Snapshot, Store, StoredTable, latest
from meterwell.streaming.runner import FileStreamSource, start_stream

# Sorting by day first lets a batch of recent days skip older row groups.
STATION_DAY = ("day", "station_id")
STATION_SEASON = ("day_of_year", "station_id")

STATION_DAYS = StoredTable(
    "station_days",
    "station_id bigint, day date, samples bigint, volume double, last_sample timestamp_ltz",
    key=STATION_DAY,
    merge={"samples": F.sum, "volume": F.sum, "last_sample": F.max},
)
FENCES = StoredTable(
    "fences",
    "station_id bigint, day_of_year int, fence_low double, fence_high double",
    key=STATION_SEASON,
)
# Resolved alerts are soft-deleted by setting their direction to null.
ALERTS = StoredTable(
    "alerts",
    "station_id bigint, day date, volume double, fence_low double, fence_high double, direction string",
    key=STATION_DAY,
    merge=dict.fromkeys(("volume", "fence_low", "fence_high", "direction"), latest),
)

# Outlier fences are fitted on data before this date; alerts are raised from this date onwards.
FIRST_MONITORED_DAY = date(2019, 1, 1)


def follow_flow(inbox: FileStreamSource, store: Store) -> StreamingQuery:
    """Start a stream that updates each station's daily totals, including arbitrarily late samples."""
    return start_stream(
        inbox,
        "flow_samples",
        store,
        lambda change, samples: _merge_daily_totals(
            change, _aggregate_daily_totals(samples)
        ),
    )


def fit_fences(
    store: Store, daily_volumes: DataFrame, cutoff: date = FIRST_MONITORED_DAY
) -> None:
    """Fit and store outlier fences per station and day of year, using the daily volumes before ``cutoff``."""
    flagged_df = flag_outlier_days(daily_volumes.filter(F.col("day") < cutoff))
    fences = flagged_df.groupBy(
        "station_id", F.dayofyear("day").alias("day_of_year")
    ).agg(
        F.first("fence_low").alias("fence_low"),
        F.first("fence_high").alias("fence_high"),
    )
    fences, metrics = checkpoint_with_metrics(fences, rows=F.count("*"))
    with store.change() as change:
        change.clear(FENCES)
        change.add(FENCES, fences, metrics["rows"])


def follow_flow_alerts(
    inbox: FileStreamSource,
    store: Store,
    data_dir: str,
    since: date = FIRST_MONITORED_DAY,
) -> StreamingQuery:
    """Start a stream that alerts on daily totals outside the stored fences and resolves alerts once back in range.

    If the store has no fences, they are first fitted on the flow samples in ``data_dir``.
    """
    if store.snapshot().is_blank(FENCES):
        fit_fences(store, flow_daily_volume(store.spark, data_dir), since)

    def process_batch(change: Change, samples: DataFrame) -> None:
        updates = _merge_daily_totals(
            change,
            _aggregate_daily_totals(samples).filter(utc_day("last_sample") >= since),
        )
        volume = F.col("volume")
        low = F.col("fence_low")
        high = F.col("fence_high")
        direction = F.when(
            DEFAULT_FENCES.is_outside(volume, low, high),
            F.when(volume < low, "low").otherwise("high"),
        )
        day_of_year = F.dayofyear("day").alias("day_of_year")
        fence_keys = KeyedBatch.of(
            updates.rows.select("station_id", day_of_year).distinct(), STATION_SEASON
        )
        active_alerts = change.find(ALERTS, updates).filter(F.isnotnull("direction"))
        evaluated_df = (
            change.find(STATION_DAYS, updates)
            .select("*", day_of_year)
            .join(change.find(FENCES, fence_keys), list(STATION_SEASON), "left")
            .withColumn("direction", direction)
            .join(
                active_alerts.select(*STATION_DAY, F.lit(True).alias("was_raised")),
                list(STATION_DAY),
                "left",
            )
        )
        change.add(
            ALERTS,
            evaluated_df.filter(F.isnotnull("direction") | F.col("was_raised")),
            len(updates),
        )

    return start_stream(inbox, "flow_samples", store, process_batch)


def standing_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the alerts that have not been resolved."""
    return snapshot.read(ALERTS).filter(F.isnotnull("direction"))


def _aggregate_daily_totals(samples: DataFrame) -> DataFrame:
    """Aggregate a batch by station and day. Invalid samples are filtered afterwards to parse each timestamp once."""
    measured_at = F.when(F.isnotnull("demand_m3"), F.col("sample_time"))
    totals = (
        parse_samples(samples)
        .groupBy("station_id", utc_day("sample_time").alias("day"))
        .agg(
            F.count(measured_at).alias("samples"),
            (F.sum("demand_m3") / SAMPLES_PER_HOUR).alias("volume"),
            F.max(measured_at).alias("last_sample"),
        )
    )
    return totals.filter(F.col("samples") > 0)


def _merge_daily_totals(change: Change, totals: DataFrame) -> KeyedBatch:
    batch = KeyedBatch.of(totals, STATION_DAY)
    change.add(STATION_DAYS, batch.rows, len(batch))
    return batch

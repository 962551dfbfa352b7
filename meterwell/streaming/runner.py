"""Read incoming files as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterwell.sources.store import Change, Store
from meterwell.sources.tables import SCHEMAS


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for incoming Parquet files.

    With a trigger ``interval``, such as ``"5 minutes"``, the stream keeps polling the directory. Without one it
    processes all available files and then stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None


def start_stream(
    inbox: FileStreamSource,
    table_name: str,
    store: Store,
    process_batch: Callable[[Change, DataFrame], object],
) -> StreamingQuery:
    """Start a streaming query for the named input table and call ``process_batch`` on each micro-batch.

    Spark replays the last batch after a restart. The batch ID is committed atomically with the batch's writes, so
    a replay is skipped if they were committed and reprocessed otherwise. The streaming checkpoint is kept
    inside the store, since neither is valid without the other.
    """
    generation = store.manifest().generation

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with Store(
            batch_df.sparkSession, store.root, store.max_layers
        ).change() as change:
            if change.claim_batch(generation, batch_id):
                process_batch(change, batch_df)

    reader = store.spark.readStream.schema(SCHEMAS[table_name])
    if inbox.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", inbox.files_per_batch)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    stream_df = reader.option("maxFileAge", "36500d").parquet(
        inbox.path, recursiveFileLookup=True
    )
    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{store.root}/progress/{generation}")
        .trigger(**trigger)
        .start()
    )

"""Incrementally update the object-year table from a stream of meter readings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterwell.plans.readings.incremental import merge_readings
from meterwell.sources.store import Change, Store
from meterwell.sources.tables import read_table
from meterwell.streaming.runner import FileStreamSource, start_stream


def follow_readings(
    inbox: FileStreamSource, store: Store, data_dir: str
) -> StreamingQuery:
    """Start a stream that updates the object-year table, deduplicating readings by ID and keeping the first to arrive.

    Use ``read_stored_consumption`` to read the result. Processed IDs are tracked in the same table that batch
    loads use, so both can write to the same store, one at a time.
    """
    postcodes = read_table(store.spark, data_dir, "postcode_regions")

    def process_batch(change: Change, readings: DataFrame) -> None:
        merge_readings(change, readings, postcodes, date.today())

    return start_stream(inbox, "meter_readings", store, process_batch)

"""Detection and repair of drift between an incrementally loaded object-year table and its source.

Incremental loads process each reading only once, so they miss updates to existing ids, deleted readings and changes
to the postcode lookup. Reconciling the store against a full export shows whether a repair is worth its cost.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.joins import KeyedBatch
from meterwell.operators.partitioning import has_hot_key, tasks_for_rows
from meterwell.plans.readings.incremental import (
    OBJECTS,
    YEARLY_SUMS,
    read_snapshot_consumption,
    replace_readings,
    read_stored_consumption,
    find_new_readings,
)
from meterwell.plans.readings.yearly import (
    ATTRIBUTES,
    MEASURES,
    summarise_objects,
    with_attributes,
)
from meterwell.reporting import JobResult, count_where, report
from meterwell.sources.delimited import COMMA, Dialect, read_readings_export
from meterwell.sources.files import check_not_exists
from meterwell.sources.lookups import POSTCODE_LOOKUP
from meterwell.sources.store import Store
from meterwell.sources.tables import write_table

MISSING = "missing"
SURPLUS = "surplus"
CHANGED = "changed"
COMPARED_COLUMNS = MEASURES | ATTRIBUTES
TOLERANCE = 1e-6


def find_drift(
    store: Store,
    readings: DataFrame,
    postcodes: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the object-years that a full reload of ``readings`` would change, with stored and recomputed consumption.

    ``status`` is ``missing`` (not in the store), ``surplus`` (only in the store) or ``changed``; for changed rows,
    ``changed_columns`` lists the columns that differ. Floating-point sums depend on summation order, so they are
    compared with a relative or absolute ``tolerance``. The store is not modified, and the recomputed rows are
    shuffled to match its bucketing.
    """
    ids, deduplicated = find_new_readings(store.snapshot(0), readings)
    num_tasks = tasks_for_rows(store.spark, len(ids))
    is_skewed = has_hot_key(readings, "object_id", len(ids))
    summaries = summarise_objects(deduplicated, postcodes, num_tasks, is_skewed).filter(
        F.col("usable") & (F.size("years") > 0)
    )
    attribute_values = (F.col(name).value.alias(name) for name in ATTRIBUTES)
    reloaded = KeyedBatch.of(
        summaries.select("object_id", "years", *attribute_values), ["object_id"]
    )
    snapshot = store.snapshot()
    stored = with_attributes(
        *(snapshot.read_beside(table, reloaded) for table in (YEARLY_SUMS, OBJECTS))
    )

    def to_entry(sums: Column) -> Column:
        return F.struct(
            sums["year"],
            F.struct(*(sums[name].alias(name) for name in MEASURES), *ATTRIBUTES),
        )

    by_year = reloaded.rows.select(
        "object_id",
        F.map_from_entries(F.transform("years", to_entry)).alias("reloaded"),
    )
    return _diff_object_years(
        _collect_years_by_object(stored, "stored"), by_year, tolerance
    )


def repair_store(
    store: Store,
    readings: DataFrame,
    postcodes: DataFrame,
    run_date: date,
    log_path: str,
    max_lost_share: float = 0.01,
) -> JobResult:
    """Rebuild the store from a full export, and write the diff to a new ``log_path`` in the :func:`find_drift` format.

    The new table is written and compared with the old one before it is published, so readers never see a partial
    update. If more than ``max_lost_share`` of the stored object-years would be dropped, the export or the lookup is
    assumed to be incomplete: the log is kept, the store is left unchanged and a ``ValueError`` is raised.

    The ledger retains its ids, so replaying an old delivery does not restore a deleted reading. The export must
    therefore be at least as recent as the last load.
    """
    check_not_exists(store.spark, log_path)
    with store.change() as change:
        stored = read_snapshot_consumption(store.snapshot(change.manifest.version))
        replace_readings(change, readings, postcodes, run_date)
        reloaded = _collect_years_by_object(
            read_snapshot_consumption(change), "reloaded"
        )
        drift = _diff_object_years(_collect_years_by_object(stored, "stored"), reloaded)
        counts = _count_statuses(write_table(drift, log_path, compression="zstd"))
        if counts[SURPLUS] and counts[SURPLUS] > max_lost_share * (
            row_count := stored.count()
        ):
            raise ValueError(
                f"The repair would drop {counts[SURPLUS]} of {row_count} object-years; see {log_path}"
            )
    return report("store repair", read_stored_consumption(store), counts)


def run_drift_check(
    spark: SparkSession,
    export_path: str,
    store_dir: str,
    output_path: str,
    dialect: Dialect = COMMA,
) -> JobResult:
    """Write the object-years that differ between a store and a full readings export to ``output_path``.

    ``store_dir`` is the recurring job's store directory, whose current postcode lookup is used. ``output_path`` must
    not exist yet.
    """
    check_not_exists(spark, output_path)
    drift = write_table(
        find_drift(*_load_inputs(spark, export_path, store_dir, dialect)), output_path
    )
    return report("drift check", drift, _count_statuses(drift))


def run_store_repair(
    spark: SparkSession,
    export_path: str,
    store_dir: str,
    log_path: str,
    run_date: date | None = None,
    max_lost_share: float = 0.01,
    dialect: Dialect = COMMA,
) -> JobResult:
    """Apply updates, deletions and postcode lookup changes to a store, using a full readings export.

    ``store_dir`` is the recurring job's store directory. Affected object-years are logged to ``log_path``, which must
    not exist yet. Nothing is published if more than ``max_lost_share`` of the stored object-years would be dropped.
    """
    inputs = _load_inputs(spark, export_path, store_dir, dialect)
    return repair_store(*inputs, run_date or date.today(), log_path, max_lost_share)


def _load_inputs(
    spark: SparkSession, export_path: str, store_dir: str, dialect: Dialect
) -> tuple[Store, DataFrame, DataFrame]:
    readings = read_readings_export(spark, export_path, dialect)
    postcodes = POSTCODE_LOOKUP.load(spark, f"{store_dir}/lookups/postcodes")
    return Store(spark, f"{store_dir}/consumption"), readings, postcodes


def _collect_years_by_object(object_years: DataFrame, output_column: str) -> DataFrame:
    """Build a year-to-values map per object, the store's bucket key. Map size is bounded by the number of years."""
    return object_years.groupBy("object_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("year", F.struct(*COMPARED_COLUMNS)))
        ).alias(output_column)
    )


def _diff_object_years(
    stored: DataFrame, reloaded: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    years = F.array_union(
        *(F.coalesce(F.map_keys(side), F.array()) for side in ("stored", "reloaded"))
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = (
        F.when(_values_differ(old[name], new[name], dtype, tolerance), name)
        for name, dtype in COMPARED_COLUMNS.items()
    )
    status = (
        F.when(old.isNull(), MISSING)
        .when(new.isNull(), SURPLUS)
        .when(F.col("changed_columns") != "", CHANGED)
    )
    return (
        stored.join(reloaded, "object_id", "full")
        .withColumn("year", F.explode(years))
        .withColumns(
            {
                "old": F.try_element_at("stored", "year"),
                "new": F.try_element_at("reloaded", "year"),
            }
        )
        .withColumn(
            "changed_columns",
            F.when(
                old.isNotNull() & new.isNotNull(), F.concat_ws(",", *changed_columns)
            ),
        )
        .withColumns(
            {
                "status": status,
                "stored_consumption": old["consumption"],
                "consumption": new["consumption"],
            }
        )
        .select(
            "object_id",
            "year",
            "status",
            "changed_columns",
            "stored_consumption",
            "consumption",
        )
        .filter(F.isnotnull("status"))
    )


def _values_differ(old: Column, new: Column, dtype: str, tolerance: float) -> Column:
    if dtype == "double":
        return F.abs(old - new) > tolerance * F.greatest(
            F.abs(old), F.abs(new), F.lit(1.0)
        )
    return ~old.eqNullSafe(new)


def _count_statuses(drift: DataFrame) -> dict[str, int]:
    return count_where(
        drift,
        **{status: F.col("status") == status for status in (MISSING, SURPLUS, CHANGED)},
    )

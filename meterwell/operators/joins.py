"""Joins between a large table and a much smaller one.

The small side is broadcast only if it passes a size check, which avoids shuffling the large side.
Otherwise both sides are shuffled, and each hot key is salted with a hash of the large side's ``spread_by``
column to distribute it across a number of tasks proportional to its row count.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterwell.operators.partitioning import tasks_for_rows
from meterwell.scratch import checkpoint, checkpoint_with_metrics
from meterwell.session import shuffle_partitions
from meterwell.sources.files import file_size

# Broadcasting this many keys or narrow summary rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 200_000

# Maximum number of keys to inline in an IN filter.
MAX_LISTED_KEYS = 256

# Keys at or below this row count are never worth salting, regardless of their share of the table.
MIN_HOT_ROWS = 10_000

# Bloom filters use one byte per key, up to this size, and are broadcast as rows of _FILTER_WORDS 64-bit words.
MAX_FILTER_BYTES = 64 << 20
_FILTER_WORDS = 16


def join_with_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    tasks: int = 0,
) -> DataFrame:
    """Inner or left join to a file-backed or local lookup table. Use :func:`join_summary` for derived lookups."""
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return join_salted(facts, lookup, key, how, spread_by=spread_by, tasks=tasks)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    tasks: int = 0,
) -> DataFrame:
    """Run a salted inner or left join to a lookup that is too large to broadcast. ``facts`` is read twice.

    The join sorts the facts in ``tasks`` partitions or the session's shuffle partition count, whichever is larger.
    """
    facts, lookup = _add_salt(
        facts, lookup, find_hot_keys(facts, [key], tasks), [key], spread_by
    )
    if tasks > shuffle_partitions(facts.sparkSession):
        facts, lookup = (
            side.repartition(tasks, key, "_salt") for side in (facts, lookup)
        )
    return facts.join(lookup, [key, "_salt"], how).drop("_salt")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join one summary row per group back to the detail rows, using null-safe key equality.

    Spark's size estimates for aggregates are unreliable, so the summary is materialized and counted first.
    """
    summary, metrics = checkpoint_with_metrics(summary, rows=F.count("*"))
    if metrics["rows"] <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, F.broadcast(summary), keys, how)
    rows, summary = _add_salt(rows, summary, find_hot_keys(rows, keys), keys, spread_by)
    return join_null_safe(rows, summary, [*keys, "_salt"], how).drop("_salt")


def join_with_key_counts(
    rows: DataFrame, summary: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Inner join to a summary that scales with the input and holds each key's row count in ``count``.

    The counts identify hot keys without another scan of ``rows``.
    """
    summary, metrics = checkpoint_with_metrics(
        summary, total=F.sum("count"), largest=F.zeroifnull(F.max("count"))
    )
    if metrics["largest"] <= MIN_HOT_ROWS:
        return rows.join(summary.drop("count"), key)
    hot_keys = _filter_hot_keys(
        summary.filter(F.col("count") > MIN_HOT_ROWS), [key], "count", metrics["total"]
    )
    rows, summary = _add_salt(rows, summary.drop("count"), hot_keys, [key], spread_by)
    return rows.join(summary, [key, "_salt"]).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class KeyedBatch:
    """A checkpointed batch of rows whose keys can be looked up in a potentially much larger table."""

    rows: DataFrame
    keys: Sequence[str]
    measures: dict

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> "KeyedBatch":
        # Collect bounds as strings, because very early dates do not round-trip through Python types.
        bounds = {
            f"range_of_{key}": F.array(F.min(key), F.max(key)).cast("array<string>")
            for key in keys
        }
        batch_df, metrics = checkpoint_with_metrics(
            df, rows=F.count("*"), **bounds, **aggregates
        )
        return cls(batch_df, keys, metrics)

    def __len__(self) -> int:
        return self.measures["rows"]

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter out as many non-matching rows as possible without a shuffle.

        Key range filters let Parquet skip most of a sorted table, and small key sets are broadcast. Very small sets
        also get an IN filter, which enables bucket pruning and row group skipping via Parquet Bloom filters.
        """
        if len(self) <= MAX_LISTED_KEYS:
            key_values = self.rows.agg(
                *(F.collect_set(F.col(key).cast("string")) for key in self.keys)
            ).first()
            for key, values in zip(self.keys, key_values, strict=True):
                data_type = table.schema[key].dataType
                table = table.filter(
                    F.col(key).isin([F.lit(value).cast(data_type) for value in values])
                )
        for key in self.keys:
            low, high = (
                F.lit(bound).cast(table.schema[key].dataType)
                for bound in self.measures[f"range_of_{key}"]
            )
            table = table.filter(F.col(key).between(low, high))
        keys_df = self.rows.select(*self.keys)
        return (
            table.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
            if self._is_small
            else table
        )

    def matches_in(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows of ``table`` whose keys are in this batch."""
        pruned_df = self.narrow(table)
        return (
            pruned_df
            if self._is_small
            else pruned_df.join(self.rows, [*self.keys], "left_semi")
        )

    def sift(self, table: DataFrame) -> DataFrame:
        """Like :meth:`matches_in`, but for unbucketed tables: scan several times to minimize shuffling.

        Bloom filter false positives are identified from the key columns alone and then removed. If there are too
        many to broadcast, a second Bloom filter selects the few rows that must be joined against them.
        """
        if self._is_small:
            return self.narrow(table)
        candidates_df = self.likely_in(self.narrow(table))
        false_positives = KeyedBatch.of(
            self._others_in(candidates_df.select(*self.keys), len(self)), self.keys
        )
        if false_positives._is_small:
            return candidates_df.join(
                F.broadcast(false_positives.rows), [*self.keys], "left_anti"
            )
        unconfirmed_df, confirmed_df = false_positives._split(candidates_df)
        return confirmed_df.unionByName(
            false_positives._others_in(unconfirmed_df, len(self))
        )

    def likely_in(self, table: DataFrame) -> DataFrame:
        """Apply a Bloom filter that keeps all matching rows, with a false positive rate of a few percent."""
        return self._split(table)[0]

    def _others_in(self, table: DataFrame, rows: int) -> DataFrame:
        """Anti join ``table`` against this batch's keys. ``rows`` is the table's estimated row count."""
        tasks = tasks_for_rows(table.sparkSession, max(rows, len(self)))
        table, keys_df = (
            side.repartition(tasks, *self.keys)
            for side in (table, self.rows.select(*self.keys))
        )
        # Spark would push an anti join below the repartition and run it with the session's fixed partition count.
        joined_df = table.join(
            keys_df.withColumn("_found", F.lit(True)).hint("merge"),
            [*self.keys],
            "left",
        )
        return joined_df.filter(F.isnull("_found")).drop("_found")

    def _split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into rows that pass a Bloom filter of this batch's keys and rows that do not."""
        num_blocks = max(
            math.ceil(min(len(self), MAX_FILTER_BYTES) / (8 * _FILTER_WORDS)), 1
        )
        key_hash = F.xxhash64(*self.keys).alias("_digest")
        digest = F.col("_digest")
        block_index = F.pmod(F.shiftright(digest, 24), F.lit(num_blocks))
        word_index = F.pmod(F.shiftright(digest, 18), F.lit(_FILTER_WORDS)).cast("int")
        offsets = (
            F.shiftright(digest, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        mask = reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", F.expr("1L"), bit) for bit in offsets),
        )
        words = F.array(
            *(
                F.bit_or(F.when(word_index == i, mask).otherwise(0))
                for i in range(_FILTER_WORDS)
            )
        )
        hashes_df = self.rows.select(key_hash).repartition(
            tasks_for_rows(table.sparkSession, len(self)), block_index
        )
        bloom_df = checkpoint(
            hashes_df.groupBy(block_index.alias("_block")).agg(words.alias("_words"))
        )
        might_contain = (block_index == F.col("_block")) & (
            F.get("_words", word_index).bitwiseAND(mask) == mask
        )
        probe_df, bloom_df = table.select("*", key_hash), F.broadcast(bloom_df)
        return tuple(
            probe_df.join(bloom_df, might_contain, how).drop("_digest")
            for how in ("left_semi", "left_anti")
        )

    @property
    def _is_small(self) -> bool:
        return len(self) <= MAX_BROADCAST_ROWS


def find_hot_keys(df: DataFrame, keys: Sequence[str], tasks: int = 0) -> DataFrame:
    """Return keys with more rows than an average partition; ``_shares`` is the number of partitions each would fill.

    There are always fewer hot keys than shuffle partitions (or ``tasks``, if larger), so they are safe to broadcast.
    """
    observation = Observation()
    key_counts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .observe(observation, F.sum("_rows").alias("rows"))
    )
    candidates_df = checkpoint(key_counts.filter(F.col("_rows") > MIN_HOT_ROWS))
    return _filter_hot_keys(
        candidates_df, keys, "_rows", observation.get["rows"], tasks
    )


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's input files or local rows fit within the session's broadcast threshold."""
    spark = lookup.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.search(r"(-?\d+)([kmgt]?)", threshold.lower()).groups()
    max_bytes = int(amount) * 1024 ** ("", "k", "m", "g", "t").index(unit)
    if lookup.isLocal():
        return lookup.toArrow().nbytes <= max_bytes
    paths = lookup.inputFiles()
    return bool(paths) and all(
        size <= max_bytes
        for size in accumulate(file_size(spark, path) for path in paths)
    )


def _filter_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], size: str, total: int, tasks: int = 0
) -> DataFrame:
    skew_factor = (
        F.col(size) * max(shuffle_partitions(key_counts.sparkSession), tasks) / total
    )
    return key_counts.select(*keys, F.ceil(skew_factor).alias("_shares")).filter(
        F.col("_shares") > 1
    )


def _add_salt(
    large_df: DataFrame,
    small_df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides. Non-hot keys get salt 0, so their rows stay co-located and are not replicated."""
    large_df, small_df = (
        join_null_safe(side, F.broadcast(hot_keys), keys, "left")
        for side in (large_df, small_df)
    )
    # Use several salts per required partition to balance the load when salts hash to the same partition.
    num_salts = F.coalesce(8 * F.col("_shares"), F.lit(1))
    return (
        large_df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts)).drop(
            "_shares"
        ),
        small_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("_shares"),
    )

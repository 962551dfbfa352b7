"""Uniform shuffle into exactly sized shards (Gustedt, "Efficient sampling of random permutations", 2008).

Under a uniform permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution. This communication matrix is sampled first, using only the partition sizes. Each
partition then permutes its rows and splits them according to its row of the matrix, and each shard permutes the
rows it receives. Rows are processed only by built-in Spark functions.

The number of matrix columns is independent of input size: inputs with very many partitions are coalesced into fewer
senders. Each column is a *receiver*, which serves multiple shards only when the shard count is large. A receiver
assigns its permuted rows to its shards round-robin, so the shuffle stays uniform and the sizes exact.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.llm.documents import pack, unpack
from meterwell.operators.joins import join_summary
from meterwell.scratch import checkpoint
from meterwell.session import shuffle_partitions
from meterwell.sources.tables import write_table

# Caps the size of the communication matrix, and therefore of its broadcast.
MAX_MATRIX_CELLS = 1 << 20

# Capped because each row is compared against one boundary per receiver.
MAX_RECEIVERS = 64


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 42) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a contiguous 0-based ``slot`` within it.

    Shard sizes differ by at most one row. Assignment ignores column values, so nulls and duplicates cause no skew.
    The result is deterministic for a given seed and input partitioning. Long texts get no special handling.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed")
    spark = docs.sparkSession
    num_receivers = min(num_shards, MAX_RECEIVERS)
    permuted_df = checkpoint(
        pack(docs)
        .coalesce(MAX_MATRIX_CELLS // num_receivers)
        .withColumn("draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("draw")
        .select(
            "doc",
            F.spark_partition_id().alias("sender"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    senders = sorted(
        permuted_df.groupBy("sender")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .collect()
    )
    matrix = communication_matrix(
        [sender.rows for sender in senders],
        num_shards,
        num_receivers,
        np.random.default_rng(seed),
    )
    boundaries = {
        sender.sender: (sender.first + counts.cumsum()).tolist()
        for sender, counts in zip(senders, matrix)
    }

    routed_df = permuted_df.join(
        F.broadcast(_build_shard_boundaries(spark, boundaries)), "sender"
    ).select(
        "doc",
        F.size(F.filter("cuts", lambda boundary: boundary <= F.col("row"))).alias(
            "receiver"
        ),
        F.xxhash64(F.lit(seed), F.lit("received"), "row").alias("draw"),
    )
    shuffled_df = _shuffle_to_receivers(routed_df, num_receivers)
    row_index = F.col("turn")
    shards_per_receiver = F.ceil((num_shards - F.col("receiver")) / num_receivers)
    shard = F.col("receiver") + num_receivers * (row_index % shards_per_receiver)
    return unpack(
        shuffled_df,
        shard=shard.cast("int"),
        slot=F.floor(row_index / shards_per_receiver),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard``, with each file sorted by ``slot``."""
    return write_table(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by="shard"
    )


def communication_matrix(
    partition_sizes: Sequence[int],
    num_shards: int,
    num_receivers: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample how many rows each partition sends to each receiver, given the receivers' remaining capacity.

    Each shard maps to receiver ``shard % num_receivers``.
    """
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    capacity = [
        sum(
            base_size + (shard < remainder)
            for shard in range(i, num_shards, num_receivers)
        )
        for i in range(num_receivers)
    ]
    matrix = np.zeros((len(partition_sizes), num_receivers), np.int64)
    for send_counts, remaining_rows in zip(matrix, partition_sizes, strict=True):
        other_capacity = sum(capacity)
        for receiver in range(num_receivers):
            other_capacity -= capacity[receiver]
            count = send_counts[receiver] = sample_hypergeometric(
                capacity[receiver], other_capacity, remaining_rows, rng
            )
            capacity[receiver] -= count
            remaining_rows -= count
    return matrix


def sample_hypergeometric(
    good: int, bad: int, sample_size: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``sample_size`` draws without replacement.

    NumPy's sampler is limited to a billion items. This uses inverse transform sampling over the counts around the
    mean whose probability is non-negligible in double precision.
    """
    low = max(sample_size - bad, 0)
    high = min(sample_size, good)
    if low == high:
        return low
    mean = sample_size * good // (good + bad)
    half_width = 10 * math.isqrt(mean) + 40
    counts = np.arange(
        max(low, mean - half_width), min(high, mean + half_width), dtype=np.float64
    )
    pmf_ratios = (
        (good - counts)
        * (sample_size - counts)
        / ((counts + 1) * (bad - sample_size + counts + 1))
    )
    log_weights = np.concatenate([[0], np.log(pmf_ratios).cumsum()])
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    return int(counts[0]) + int(
        np.searchsorted(cumulative_weights, rng.random() * cumulative_weights[-1])
    )


def _shuffle_to_receivers(routed_df: DataFrame, num_receivers: int) -> DataFrame:
    """Sort rows by ``receiver`` and ``draw``, and add ``turn``, the 0-based row index within each receiver.

    Blocks are fixed ranges of ``draw`` that spread a receiver across many tasks. Unlike sampled range boundaries,
    they are identical in every job, so the sorted rows can be numbered without being materialised.
    """
    block_bits = max(
        (shuffle_partitions(routed_df.sparkSession) - 1) // num_receivers, 1
    ).bit_length()
    local_block = F.shiftright("draw", 64 - block_bits) + (1 << (block_bits - 1))
    blocks_df = routed_df.withColumn(
        "block", (F.shiftleft("receiver", block_bits) + local_block).cast("int")
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("receiver").orderBy("block")
    ) - F.col("count")
    offsets_df = (
        blocks_df.groupBy("receiver", "block")
        .count()
        .select("block", block_offset.alias("before"))
    )
    return (
        join_summary(blocks_df, offsets_df, ["block"], spread_by="draw")
        .repartitionById(num_receivers << block_bits, "block")
        .withColumn(
            "turn",
            F.col("before")
            + F.row_number().over(Window.partitionBy("block").orderBy("draw"))
            - 1,
        )
    )


def _build_shard_boundaries(
    spark: SparkSession, cuts: dict[int, list[int]]
) -> DataFrame:
    """Build a lookup table of each sender's row boundaries. A single JSON literal avoids starting a Python worker."""
    boundaries_json = json.dumps(
        [{"sender": sender, "cuts": boundaries} for sender, boundaries in cuts.items()]
    )
    parsed = F.from_json(
        F.lit(boundaries_json), "array<struct<sender: int, cuts: array<long>>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))

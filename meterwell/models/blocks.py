"""Matrix statistics over the entities of a panel, computed and combined on the executors."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.scratch import checkpoint

# Tree aggregation merges about this many partial results at a time, regardless of the partition count.
FAN_IN = 64

# Singular values below this fraction of the largest do not count towards the rank of a design matrix.
RANK_TOLERANCE = 1e-6

Statistics = Sequence[np.ndarray]


def add(left: Statistics, right: Statistics) -> Statistics:
    return [np.add(a, b) for a, b in zip(left, right, strict=True)]


class EntityBlocks:
    """Panel rows grouped into one small matrix per entity and checkpointed for iterative fitting.

    A panel has one row per entity and period, so block size is bounded by the number of periods.
    """

    def __init__(self, panel: DataFrame, entity_col: str, columns: Sequence[str]):
        row = F.array(*columns).cast("array<double>")
        self.width = len(columns)
        self._blocks = checkpoint(
            panel.groupBy(entity_col)
            .agg(F.collect_list(row).alias("block"))
            .select("block")
        )
        self._partitions = self._blocks.rdd.getNumPartitions()

    def aggregate(
        self,
        compute_stats: Callable[[np.ndarray], Statistics],
        combine: Callable[[Statistics, Statistics], Statistics] = add,
    ) -> Statistics:
        """Apply ``compute_stats`` to each stack of blocks and merge the results with ``combine``, in one pass.

        A stack has the shape (entities, rows, columns); shorter blocks are padded with rows of zeros.
        """
        width = self.width

        def compute_batch_stats(batch: pa.RecordBatch) -> Statistics:
            return compute_stats(_stack_blocks(batch["block"], width))

        def merge_partials(batch: pa.RecordBatch) -> Statistics:
            return reduce(combine, map(pickle.loads, batch["partial"].to_pylist()))

        partials, n_partitions = (
            _aggregate_partitions(self._blocks, compute_batch_stats, combine),
            self._partitions,
        )
        while n_partitions > FAN_IN:
            n_partitions = -(-n_partitions // FAN_IN)
            partials = _aggregate_partitions(
                partials.repartition(n_partitions), merge_partials, combine
            )
        zero_value = compute_stats(np.empty((0, 1, width)))
        return reduce(
            combine,
            (pickle.loads(row.partial) for row in partials.collect()),
            zero_value,
        )


def _stack_blocks(blocks: pa.ListArray, width: int) -> np.ndarray:
    lengths = blocks.value_lengths().to_numpy()
    stack = np.zeros((len(lengths), lengths.max(), width))
    stack[np.arange(lengths.max()) < lengths[:, None]] = (
        blocks.flatten().flatten().to_numpy().reshape(-1, width)
    )
    return stack


def _aggregate_partitions(
    df: DataFrame, aggregate_batch: Callable, combine: Callable
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(aggregate_batch, batches)
        if first := next(results, None):
            yield pa.record_batch(
                {"partial": [pickle.dumps(reduce(combine, results, first))]}
            )

    return df.mapInArrow(reduce_partition, "partial binary")

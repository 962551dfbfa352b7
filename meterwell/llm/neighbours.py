"""Approximate nearest neighbour search by inner product, using binary quantization (Gao and Long, "RaBitQ", 2024).

Each vector is centred on the corpus mean, randomly rotated and quantized to its sign bits. With three scalars
per vector, those bits give an unbiased estimate of any inner product and an error bound. Queries get the same
rotation and are quantized to a few bits per component.

Codes are hash-partitioned by id into index blocks and query batches; each (block, batch) pair is a tile. A first pass
over the tiles computes each query's threshold: the k-th largest lower bound over the whole index. A second pass selects
candidates whose upper bound reaches it. Only those are reranked with exact scores, which shuffles the vectors once.
Each task then holds one shard of vectors in memory and streams the queries that have candidates in it.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.llm.documents import iter_values
from meterwell.scratch import checkpoint
from meterwell.session import shuffle_partitions

# Low-dimensional vectors get several bits per component, since each doubling more than halves the rerank candidates.
MIN_CODE_BITS = 512
QUERY_BITS = 4

# Limits task memory: each selected (query, entry) pair takes a byte or two, and near-duplicates are all selected.
MAX_TILE_PAIRS = 1 << 27

_RERANK_BATCH_SIZE = 2048
_TILE_KEYS = ("dimensions", "block", "batch")
_SHARD_KEYS = ("dimensions", "shard")
_INDEX_SCHEMA = "code binary, scale double, shift double, error double"
_QUERY_SCHEMA = "planes binary, low double, step double, radius double"
_CANDIDATE_SCHEMA = "query_id long, shard int, vec_ids binary"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorSpace:
    """Row count, mean and rotation seed for the vectors of one dimensionality."""

    rows: int
    centre: np.ndarray
    seed: int

    @property
    def bits(self) -> int:
        return max(MIN_CODE_BITS, 64 * math.ceil(len(self.centre) / 64))

    def rotation(self) -> np.ndarray:
        """Return an orthonormal map to ``bits`` dimensions (a multiple of 64) that preserves inner products."""
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.bits, len(self.centre))
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class CodeIndex:
    """Binary codes and scalars for all valid vectors, the original vectors, and their spaces by dimensionality."""

    codes: DataFrame
    vectors: DataFrame
    spaces: Mapping[int, VectorSpace]


def build_index(vectors: DataFrame, seed: int = 42) -> CodeIndex:
    """Build a quantized index from the ``vec_id`` and ``embedding`` columns.

    Rows are skipped if the id is null or the vector is null, zero, or has a null or non-finite component.
    Vectors of different dimensionality are never compared. Duplicate rows are indexed as separate entries.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    means = (
        valid_vectors.select(
            F.size("embedding").alias("dimensions"),
            F.posexplode("embedding").alias("axis", "value"),
        )
        .groupBy("dimensions", "axis")
        .agg(F.count("*").alias("rows"), F.avg("value").alias("mean"))
        .groupBy("dimensions")
        .agg(
            F.max("rows"),
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"],
        )
    )
    spaces = {
        dimensions: VectorSpace(num_rows, np.array(mean), seed)
        for dimensions, num_rows, mean in means.collect()
    }
    return CodeIndex(
        _encode_vectors(valid_vectors, spaces, _encode_entries, _INDEX_SCHEMA),
        valid_vectors,
        spaces,
    )


def search(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    block_values: int = 1 << 21,
    batch_queries: int = 1024,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

    ``queries`` has the same columns and validity rules as the indexed table, and is deduplicated by id, keeping the
    smallest vector. Entries with the query's own id are excluded, and ties go to the smaller ``vec_id``.
    ``confidence`` is the error bound in standard deviations: at 2.5, even a borderline top-k neighbour is
    missed less than 1% of the time.

    Each code block, query batch and vector shard holds up to about ``block_values`` 32-bit values. Tiles are split
    further for parallelism, down to the work of ``batch_queries`` queries against one full block.
    Tiles are capped at about ``MAX_TILE_PAIRS`` pairs. None of these sizes affects the result.
    """
    unique_queries = checkpoint(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    spaces = index.spaces
    num_tasks = shuffle_partitions(queries.sparkSession)
    query_counts = dict(unique_queries.groupBy(F.size("embedding")).count().collect())
    shards, blocks, batches = {}, {}, {}
    for dimensions in query_counts.keys() & spaces.keys():
        space = spaces[dimensions]
        num_queries = query_counts[dimensions]
        codes_per_block = 32 * block_values / space.bits
        min_tiles = min(
            num_tasks,
            math.ceil(space.rows / codes_per_block) * num_queries / batch_queries,
        )
        min_tiles = max(min_tiles, space.rows * num_queries / MAX_TILE_PAIRS)
        blocks[dimensions], batches[dimensions] = tile_counts(
            space.rows, num_queries * QUERY_BITS, codes_per_block, min_tiles
        )
        # Use a multiple of the block count so each shard maps to one block and receives each query at most once.
        shards[dimensions] = blocks[dimensions] * math.ceil(
            space.rows * dimensions / block_values / blocks[dimensions]
        )
    entries = _replicate_to_tiles(
        index.codes.withColumn("shard", _hash_partition_id(shards)),
        own=("block", blocks),
        other=("batch", batches),
    )

    def map_tiles(
        query_codes: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        # This stage is CPU-bound, so fix the partition count to stop AQE from coalescing partitions by size.
        sides = entries, _replicate_to_tiles(
            query_codes, own=("batch", batches), other=("block", blocks)
        )
        entry_groups, query_groups = (
            df.repartition(2 * num_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for df in sides
        )
        tiles = entry_groups.cogroup(query_groups)
        return tiles.applyInArrow(
            lambda block, batch: tile_func(block, batch, k, confidence), schema
        )

    query_codes = checkpoint(
        _encode_vectors(
            unique_queries.filter(F.size("embedding").isin(*batches)),
            spaces,
            _encode_queries,
            _QUERY_SCHEMA,
        )
    )
    lower_bounds = _select_top_k(
        map_tiles(query_codes, _top_k_lower_bounds, _RESULT_SCHEMA), k
    )
    thresholds = lower_bounds.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.min("score").alias("bar")
    )
    candidates = map_tiles(
        query_codes.join(thresholds, "vec_id"), _select_candidates, _CANDIDATE_SCHEMA
    )

    vectors = (
        _with_dimensions(index.vectors)
        .withColumn("shard", _hash_partition_id(shards))
        .filter(F.isnotnull("shard"))
    )
    candidate_lists = candidates.join(
        _with_dimensions(unique_queries).withColumnRenamed("vec_id", "query_id"),
        "query_id",
    )
    combined = vectors.unionByName(
        candidate_lists, allowMissingColumns=True
    ).repartition(max([num_tasks, *shards.values()]), *_SHARD_KEYS)
    rerank_input = combined.withColumn(
        "is_list", F.isnotnull("query_id")
    ).sortWithinPartitions(*_SHARD_KEYS, "is_list")
    return _select_top_k(
        rerank_input.mapInArrow(lambda rows: _rerank_shards(rows, k), _RESULT_SCHEMA), k
    )


def tile_counts(
    num_entry_codes: int, num_query_codes: int, codes_per_part: float, tiles: float
) -> tuple[int, int]:
    """Return block and batch counts that respect ``codes_per_part`` and produce at least ``tiles`` tiles.

    Each extra partition on one side replicates the other side, so always split the side with larger partitions.
    """
    num_blocks = math.ceil(num_entry_codes / codes_per_part)
    num_batches = math.ceil(num_query_codes / codes_per_part)
    while num_blocks * num_batches < tiles:
        if num_entry_codes / num_blocks >= num_query_codes / num_batches:
            num_blocks += 1
        else:
            num_batches += 1
    return num_blocks, num_batches


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    vectors_with_id = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    return vectors_with_id.filter(is_finite & is_nonzero)


def _with_dimensions(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("dimensions", F.size("embedding"))


def _parts(counts_by_dimensions: Mapping[int, int]) -> Column:
    counts = F.create_map(
        *(F.lit(number) for entry in counts_by_dimensions.items() for number in entry)
    )
    return F.try_element_at(counts.cast("map<int, int>"), "dimensions")


def _hash_partition_id(parts: Mapping[int, int]) -> Column:
    return F.pmod(F.hash("vec_id"), _parts(parts))


def _replicate_to_tiles(
    rows: DataFrame,
    own: tuple[str, Mapping[int, int]],
    other: tuple[str, Mapping[int, int]],
) -> DataFrame:
    """Hash each row to one partition of its ``own`` side and replicate it across all partitions of the ``other``."""
    other_partition_id = F.explode(F.sequence(F.lit(0), _parts(other[1]) - 1))
    return rows.select(
        "*",
        _hash_partition_id(own[1]).alias(own[0]),
        other_partition_id.alias(other[0]),
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _encode_vectors(
    vectors: DataFrame, spaces: Mapping[int, VectorSpace], encode: Callable, schema: str
) -> DataFrame:
    """Replace each vector with its dimensionality, a content hash (``digest``) and the columns from ``encode``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {
            dimensions: space.rotation() for dimensions, space in spaces.items()
        }
        for batch in batches:
            lengths = batch["dimensions"].to_numpy()
            for dimensions in np.unique(lengths):
                rows, centre = (
                    batch.filter(lengths == dimensions),
                    spaces[dimensions].centre,
                )
                residuals = _to_matrix(rows["embedding"], dimensions) - centre
                passthrough_cols = {
                    name: rows[name] for name in ("vec_id", "dimensions", "digest")
                }
                yield pa.record_batch(
                    passthrough_cols
                    | encode(residuals @ rotations[dimensions], residuals @ centre)
                )

    hashed_vectors = _with_dimensions(vectors).withColumn(
        "digest", F.xxhash64("embedding")
    )
    return hashed_vectors.mapInArrow(
        encode_batches, f"vec_id long, dimensions int, digest long, {schema}"
    )


def _encode_entries(rotated: np.ndarray, along_centre: np.ndarray) -> dict:
    """Encode entries to estimate ``<vector - centre, query>`` as ``scale * <signs, rotated (query - centre)> + shift``.

    The estimate's standard deviation is ``error`` times the query's distance from the centre.
    """
    num_bits = rotated.shape[1]
    squared_norms = (rotated**2).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scale = np.divide(
        squared_norms, l1_norms, out=np.zeros(len(rotated)), where=l1_norms > 0
    )
    return {
        "code": pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
        "scale": scale,
        "shift": along_centre,
        "error": np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        ),
    }


def _encode_queries(rotated: np.ndarray, _: np.ndarray) -> dict:
    """Scalar-quantize each rotated residual as ``low + step * level``, storing the levels as consecutive bit planes."""
    low = rotated.min(axis=1)
    step = np.ptp(rotated, axis=1) / (2**QUERY_BITS - 1)
    levels = np.rint(
        (rotated - low[:, None]) / np.where(step > 0, step, 1)[:, None]
    ).astype(np.uint8)
    planes = np.hstack(
        [np.packbits(levels >> bit & 1, axis=1) for bit in range(QUERY_BITS)]
    )
    radius = np.linalg.norm(rotated, axis=1)
    return {
        "planes": pa.array(map(bytes, planes), pa.binary()),
        "low": low,
        "step": step,
        "radius": radius,
    }


def _iter_score_bounds(
    block: pa.Table, batch: pa.Table, errors: float
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each query with its estimated scores for all entries, shifted by ``errors`` standard errors.

    Self-matches get ``-inf``. Estimates omit the query's inner product with the centre, which is the same for all
    entries. Inner products with a code's signs are computed by popcount against the query's bit planes.
    """
    if not len(block):
        return
    ids, scale, shift, error = (
        block[name].to_numpy() for name in ("vec_id", "scale", "shift", "error")
    )
    codes = (
        np.frombuffer(b"".join(block["code"].to_pylist()), np.uint64)
        .reshape(len(ids), -1)
        .T.copy()
    )
    sign_sums = 2 * np.bitwise_count(codes).sum(axis=0, dtype=np.int32) - 64 * len(
        codes
    )
    for query in batch.to_pylist():
        products = np.zeros(len(ids), np.int32)
        for plane in np.frombuffer(query["planes"], np.uint64).reshape(QUERY_BITS, -1)[
            ::-1
        ]:
            popcounts = np.zeros(len(ids), np.min_scalar_type(64 * len(codes)))
            for code_words, query_word in zip(codes, plane, strict=True):
                popcounts += np.bitwise_count(code_words & query_word)
            products = 2 * (products + popcounts) - int(np.bitwise_count(plane).sum())
        bounds = (
            scale * (query["step"] * products + query["low"] * sign_sums)
            + shift
            + errors * query["radius"] * error
        )
        yield query, np.where(ids == query["vec_id"], -np.inf, bounds)


def _top_k_lower_bounds(
    block: pa.Table, batch: pa.Table, k: int, confidence: float
) -> pa.Table:
    """Return the ``k`` entries with the largest lower bounds for each query, using the bound as the score."""
    ids, results = block["vec_id"].to_numpy(), []
    for query, bounds in _iter_score_bounds(block, batch, -confidence):
        top_indices = np.argpartition(bounds, -min(k, len(ids)))[-k:]
        top_indices = top_indices[bounds[top_indices] > -np.inf]
        results.append((query["vec_id"], ids[top_indices], bounds[top_indices]))
    return _to_result_table(results)


def _select_candidates(
    block: pa.Table, batch: pa.Table, k: int, confidence: float
) -> pa.Table:
    """Return, per query and shard, the ids whose upper bound reaches the query's threshold (``bar``)."""
    block = _drop_excess_duplicates(block, k + 1).sort_by("shard")
    ids = block["vec_id"].to_numpy()
    shards = block["shard"].to_numpy()
    rows = []
    for query, bounds in _iter_score_bounds(block, batch, confidence):
        # The tolerance prevents floating-point error from excluding vectors that tie with the k-th.
        candidate_indices = np.flatnonzero(
            bounds >= query["bar"] - 1e-12 * abs(query["bar"])
        )
        candidate_shards, starts = np.unique(
            shards[candidate_indices], return_index=True
        )
        for shard, candidate_ids in zip(
            candidate_shards, np.split(ids[candidate_indices], starts)[1:], strict=True
        ):
            rows.append(
                {
                    "query_id": query["vec_id"],
                    "shard": shard,
                    "vec_ids": _compress_ids(candidate_ids),
                }
            )
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {"query_id": pa.int64(), "shard": pa.int32(), "vec_ids": pa.binary()}
        ),
    )


def _compress_ids(ids: np.ndarray) -> bytes:
    """Deduplicate, sort, delta-encode and compress ids. Most deltas are small and compress to a byte or two."""
    return zlib.compress(np.diff(np.unique(ids), prepend=0).tobytes(), 1)


def _decompress_ids(ids: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(ids), np.int64).cumsum()


def _drop_excess_duplicates(block: pa.Table, kept: int) -> pa.Table:
    """Limit each distinct vector to its ``kept`` smallest ids. Duplicates tie, so the rest cannot reach the top k."""
    block = block.sort_by([("digest", "ascending"), ("vec_id", "ascending")])
    digests = block["digest"].to_numpy()
    ids = block["vec_id"].to_numpy()
    running_id_count = np.cumsum(ids != np.roll(ids, 1))
    return block.filter(
        running_id_count - running_id_count[np.searchsorted(digests, digests)] < kept
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever ``(dimensions, shard, is_list)`` changes, yielding each key and its slice."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_SHARD_KEYS, "is_list")
            ]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(keys[start]), batch.slice(start, end - start)


def _rerank_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Load one shard's vectors at a time and rerank the candidate lists that follow them in batches."""
    for (dimensions, _, is_list), group in groupby(
        _split_batches_by_key(batches), itemgetter(0)
    ):
        group_batches = map(itemgetter(1), group)
        if not is_list:
            shard = pa.Table.from_batches(group_batches).sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            vectors = _to_matrix(shard["embedding"].combine_chunks(), dimensions)
            continue
        for candidate_lists in group_batches:
            for start in range(0, len(candidate_lists), _RERANK_BATCH_SIZE):
                yield from _rerank(
                    ids, vectors, candidate_lists.slice(start, _RERANK_BATCH_SIZE), k
                ).to_batches()


def _rerank(
    ids: np.ndarray, vectors: np.ndarray, candidate_lists: pa.RecordBatch, k: int
) -> pa.Table:
    """Compute exact scores for each query's candidates in a shard and keep the top ``k``. ``ids`` must be sorted."""
    queries = _to_matrix(candidate_lists["embedding"], vectors.shape[1])
    results = []
    id_arrays = map(_decompress_ids, iter_values(candidate_lists["vec_ids"]))
    for query_id, query, candidate_ids in zip(
        candidate_lists["query_id"].to_numpy(), queries, id_arrays, strict=True
    ):
        starts, ends = (
            np.searchsorted(ids, candidate_ids, side) for side in ("left", "right")
        )
        row_indices = np.repeat(
            ends - np.cumsum(ends - starts), ends - starts
        ) + np.arange((ends - starts).sum())
        scores = (vectors[row_indices] * query).sum(axis=1)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        results.append((query_id, ids[row_indices[top_indices]], scores[top_indices]))
    return _to_result_table(results)


def _to_result_table(results: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    chunks = [
        (np.full(len(ids), query_id), ids, scores) for query_id, ids, scores in results
    ]
    columns = zip(
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)),
        *chunks,
        strict=True,
    )
    return pa.table(list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"])

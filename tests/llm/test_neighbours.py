import math
import re

import numpy as np
import pyarrow as pa
import pytest

from meterwell.llm import neighbours
from meterwell.llm.reports import nearest_neighbours
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import read_rows
from tests.support import physical_plan, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(results, rows, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    scores = {
        query_id: dict(zip(ids, vectors @ vector))
        for query_id, vector in zip(ids, vectors)
        if query_id % 20 == 0
    }
    assert all(
        score == pytest.approx(scores[query_id][vec_id], rel=1e-12)
        for query_id, _, vec_id, score in results
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, query_scores in scores.items()
        for vec_id in sorted(
            set(query_scores) - {query_id},
            key=lambda vec_id: (-query_scores[vec_id], vec_id),
        )[:k]
    }
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in sorted(scores) for rank in range(1, k + 1)
    ]
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(ground_truth)


def test_recall_against_brute_force(spark, sample_tables):
    rows = read_rows(sample_tables, "embeddings", "vec_id", "embedding")
    assert (
        recall_at_k(
            collect_sorted_rows(nearest_neighbours(spark, sample_tables)), rows, 20
        )
        >= 0.99
    )


def test_recall_across_blocks_with_varying_norms_and_nonzero_mean(
    spark, like_a_cluster
):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (
                rng.normal(size=(3000, 150)) * rng.lognormal(0, 0.3, (3000, 1)) + 1
            ).tolist()
        )
    )
    vectors = create_literal_table(spark, rows, SCHEMA)
    index = neighbours.build_index(vectors)
    queries = vectors.where("vec_id % 20 = 0")
    result = neighbours.search(
        index, queries, k=5, block_values=15_000, batch_queries=40
    )
    assert recall_at_k(collect_sorted_rows(result), rows, 5) >= 0.99


def test_estimates_are_unbiased_with_calibrated_errors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4000, 64)) + 0.5).astype(np.float32)
    index = neighbours.build_index(
        create_literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    codes = index.codes.orderBy("vec_id").toPandas()
    space = index.spaces[64]
    query = rng.normal(size=64)
    signs = (
        2.0
        * np.unpackbits(np.frombuffer(b"".join(codes["code"]), np.uint8)).reshape(
            4000, -1
        )
        - 1
    )
    estimates = (
        codes["scale"] * (signs @ ((query - space.centre) @ space.rotation()))
        + codes["shift"]
    )
    z_scores = (
        (estimates - (vectors - space.centre) @ query)
        / codes["error"]
        / np.linalg.norm(query - space.centre)
    )
    assert abs(z_scores.mean()) < 0.1
    assert 0.7 < z_scores.std() < 1.1


def test_search_skips_invalid_vectors_and_mismatched_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (2, [0.5, 9.0]),
        (1, [0.5, 1.0]),
        (None, [9.0, 9.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors = create_literal_table(
        spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA
    ).selectExpr("*", "1 block", "2 score")
    result = neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id != 2")
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 0.5),
        (0, 2, 2, 0.5),
        (1, 1, 2, 9.25),
        (1, 2, 0, 0.5),
        (1, 3, 0, 0.5),
    ]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = create_literal_table(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(600)], SCHEMA
    )
    result = neighbours.search(
        neighbours.build_index(vectors),
        vectors.where("vec_id = 1"),
        k=3,
        block_values=500,
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_results_are_independent_of_shuffle_partition_count(spark, configure):
    vectors = create_literal_table(
        spark,
        enumerate(np.random.default_rng(2).normal(size=(600, 32)).tolist()),
        SCHEMA,
    )
    index = neighbours.build_index(vectors)
    results = []
    for num_partitions in ("1", "24"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(
            collect_sorted_rows(
                neighbours.search(
                    index, vectors, k=3, block_values=10_000, batch_queries=10
                )
            )
        )
    assert len(results[0]) == 1800
    assert results[0] == results[1]


def test_tile_counts_partition_larger_side_and_replicate_smaller_side():
    assert neighbours.tile_counts(1000, 100, codes_per_part=5000, tiles=8) == (8, 1)
    assert neighbours.tile_counts(100, 1000, codes_per_part=5000, tiles=8) == (1, 8)
    assert neighbours.tile_counts(1000, 1000, codes_per_part=5000, tiles=9) == (3, 3)
    assert neighbours.tile_counts(1000, 100, codes_per_part=30, tiles=8) == (34, 4)


def test_only_quantised_codes_are_replicated_to_tiles(
    spark, sample_tables, like_a_cluster
):
    plan = physical_plan(nearest_neighbours(spark, sample_tables))
    explode_lines = re.findall(r"Generate explode\(sequence.*", plan)
    assert (
        ["code#" in line for line in explode_lines].count(True)
        == ["planes#" in line for line in explode_lines].count(True)
        == 2
    )
    assert not any("embedding" in line for line in explode_lines)


def test_search_handles_int64_boundary_ids(spark):
    ids = [-(2**63), -1, 2**63 - 1]
    vectors = create_literal_table(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in [0, *ids]], SCHEMA
    )
    result = neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id = 0")
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == list(
        enumerate(ids, start=1)
    )


def test_rerank_shards_consumes_query_batches_lazily():
    def make_batch(vec_ids, query_id):
        common_fields = {
            "dimensions": 2,
            "shard": 0,
            "query_id": query_id,
            "is_list": query_id is not None,
        }
        compressed_ids = neighbours._compress_ids(np.array([1, 2]))
        return pa.RecordBatch.from_pylist(
            [
                common_fields
                | {
                    "vec_id": vec_id,
                    "embedding": [float(vec_id), 1.0],
                    "vec_ids": compressed_ids,
                }
                for vec_id in vec_ids
            ]
        )

    batches = iter(
        [
            make_batch([3, 2], None),
            make_batch([1], None),
            *(make_batch([5], query_id) for query_id in range(100)),
        ]
    )
    first_result = next(neighbours._rerank_shards(batches, k=1))
    assert first_result.to_pylist() == [{"query_id": 0, "vec_id": 2, "score": 11.0}]
    assert len(list(batches)) == 99


def test_results_are_independent_of_tile_size_limit(spark, configure, monkeypatch):
    vectors = create_literal_table(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(200, 16)).tolist()),
        SCHEMA,
    )
    index = neighbours.build_index(vectors)
    expected = collect_sorted_rows(neighbours.search(index, vectors, k=3))
    monkeypatch.setattr(neighbours, "MAX_TILE_PAIRS", 2000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    assert collect_sorted_rows(neighbours.search(index, vectors, k=3)) == expected

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwell.llm import reports, sharding
from meterwell.llm.reports import shard_assignment
from meterwell.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import sort_rows, read_rows
from tests.support import to_sorted_pandas, physical_plan, collect_sorted_rows


def all_slots(num_rows, num_shards):
    return [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(len(range(shard, num_rows, num_shards)))
    ]


def test_every_document_gets_exactly_one_slot(spark, corpus):
    result = shard_assignment(spark, corpus)
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert sort_rows(result.drop("shard", "slot")) == sort_rows(expected)
    assert collect_sorted_rows(result, "shard", "slot") == all_slots(len(texts), 8)
    assert not any(node in physical_plan(result) for node in ("Python", "Arrow"))


def test_checksums_are_computed_after_shuffle(spark, odd_corpus, monkeypatch):
    def shuffle_and_corrupt(docs, shards):
        # Simulate data corruption during the shuffle.
        return shuffle_into_shards(docs, shards).withColumn(
            "text", F.concat_ws("", "text", F.lit("!"))
        )

    monkeypatch.setattr(reports, "shuffle_into_shards", shuffle_and_corrupt)
    texts = [
        (text or "").encode() + b"!"
        for (text,) in read_rows(odd_corpus, "documents", "text")
    ]
    checksums = shard_assignment(spark, odd_corpus).select("size", "text_crc32")
    assert sort_rows(checksums) == sort_rows(
        (len(text) + 1, zlib.crc32(text)) for text in texts
    )


def test_sampler_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = Counter(sample_hypergeometric(7, 5, 6, rng) for _ in range(20_000))
    for successes in range(7):
        probability = (
            math.comb(7, successes) * math.comb(5, 6 - successes) / math.comb(12, 6)
        )
        assert counts[successes] / 20_000 == pytest.approx(probability, abs=0.012)


def test_sampler_handles_tens_of_billions_of_rows():
    rng = np.random.default_rng(0)
    counts = np.array(
        [sample_hypergeometric(10**10, 3 * 10**10, 10**6, rng) for _ in range(1000)]
    )
    assert counts.mean() == pytest.approx(250_000, abs=50)
    assert counts.std() == pytest.approx(math.sqrt(10**6 * 3 / 16), rel=0.1)


@pytest.mark.parametrize("received", [[108, 108, 108, 107, 107], [323, 215], [538]])
def test_communication_matrix_has_exact_row_and_column_sums(received):
    matrix = communication_matrix(
        [0, 1, 500, 37], 5, len(received), np.random.default_rng(0)
    )
    assert matrix.sum(axis=1).tolist() == [0, 1, 500, 37]
    assert matrix.sum(axis=0).tolist() == received


def test_shuffle_randomises_order_and_is_deterministic_per_seed(spark, like_a_cluster):
    df = spark.range(8000, numPartitions=4)
    baseline, same_seed_result, other_seed_result = (
        to_sorted_pandas(shuffle_into_shards(df, 4, seed), "id") for seed in (1, 1, 2)
    )
    assert baseline.equals(same_seed_result)
    assert (baseline["shard"] == other_seed_result["shard"]).mean() == pytest.approx(
        0.25, abs=0.03
    )
    assert (baseline["shard"].diff() == 0).mean() == pytest.approx(0.25, abs=0.03)
    assert baseline.corr()["id"][["shard", "slot"]].abs().max() < 0.05


@pytest.mark.parametrize(("cells", "senders"), [(24, 3), (1 << 20, 12)])
def test_row_routing_matches_matrix_regardless_of_partition_count(
    spark, monkeypatch, cells, senders
):
    sampled_matrices = []

    def record_matrix(*args):
        sampled_matrices.append(communication_matrix(*args))
        return sampled_matrices[-1]

    monkeypatch.setattr(sharding, "MAX_MATRIX_CELLS", cells)
    monkeypatch.setattr(sharding, "communication_matrix", record_matrix)
    sharded = shuffle_into_shards(spark.range(1200, numPartitions=12), 8)
    row_counts = np.zeros((senders, 8), int)
    for row_id, shard in collect_sorted_rows(sharded, "id", "shard"):
        row_counts[row_id * senders // 1200, shard] += 1
    assert [matrix.tolist() for matrix in sampled_matrices] == [row_counts.tolist()]
    assert row_counts.std() > 2


def test_empty_table_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(shuffle_into_shards(spark.range(0), 3), str(tmp_path)).collect()
        == []
    )
    assert not list(tmp_path.glob("shard=*"))


def test_duplicate_rows_are_distributed_evenly_and_partitioned_by_shard(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "MAX_MATRIX_CELLS", 6)
    duplicates_df = spark.range(100, numPartitions=7).selectExpr("'the same' as text")
    assert collect_sorted_rows(
        write_shards(shuffle_into_shards(duplicates_df, 3), str(tmp_path)),
        "shard",
        "slot",
    ) == all_slots(100, 3)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]


@pytest.mark.parametrize("shards", [65, 1000, 2_000_000])
def test_shards_sharing_a_receiver_stay_balanced_and_shuffled(spark, shards):
    sharded = to_sorted_pandas(
        shuffle_into_shards(spark.range(8003, numPartitions=4), shards), "shard", "slot"
    )
    assert list(zip(sharded["shard"], sharded["slot"], strict=True)) == all_slots(
        8003, shards
    )
    assert sharded.corr()["id"][["shard", "slot"]].abs().max() < 0.05

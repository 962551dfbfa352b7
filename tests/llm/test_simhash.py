import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterwell.llm import golay, simhash
from meterwell.llm.components import connected_components
from meterwell.llm.reports import simhash_groups
from meterwell.llm.tables import read_corpus_table
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import sort_rows, read_rows
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(((fingerprint ^ other) % 2**64).bit_count() <= 4 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return groups


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_groups_match_brute_force(spark, corpus):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    expected, canonical_ids = [], []
    for group in reference_groups(fingerprint for _, fingerprint in rows):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in rows
            if fingerprint in group
        ]
        canonical_ids.append(
            min((doc_id for doc_id, _ in members if doc_id is not None), default=None)
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", canonical_ids[-1])
            for doc_id, fingerprint in members
        ]
    assert sort_rows(simhash_groups(spark, corpus)) == sort_rows(expected)
    deduplicated_df = simhash.drop_near_duplicates(
        read_corpus_table(spark, corpus, "documents")
    )
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        [canonical_id] for canonical_id in canonical_ids
    )


def test_every_word_has_one_or_six_nearby_codewords():
    indices = golay.FuzzyHasher(4).nearby_indices(np.arange(1 << golay.CHECK_BITS))
    assert np.bincount((indices >= 0).sum(axis=1)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize("distance", [0, 2, 4, 8])
def test_fingerprints_within_hamming_distance_always_share_a_key(distance):
    rng = random.Random(distance)
    hasher = golay.FuzzyHasher(distance)
    segments = (range(22), range(22, 43), range(43, 64))
    error_distributions = [
        errors
        for errors in product(range(distance + 1), repeat=3)
        if sum(errors) <= distance
    ]
    for errors in error_distributions * 10:
        fingerprint = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for bits, count in zip(segments, errors)
            for bit in rng.sample(bits, count)
        )
        left_keys, right_keys = (
            hasher.keys(np.array([to_signed_int64(value)]))[0]
            for value in (fingerprint, fingerprint ^ flip_mask)
        )
        assert set(left_keys) & set(right_keys)


@pytest.mark.parametrize(("part_size", "small_bucket"), [(40, 64), (1 << 15, 4)])
def test_edges_preserve_connectivity_in_dense_near_duplicate_cluster(
    spark, like_a_cluster, monkeypatch, part_size, small_bucket
):
    monkeypatch.setattr(simhash, "PART_SIZE", part_size)
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small_bucket)
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 26)
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(10)))
        )
        for _ in range(500)
    }
    edges = simhash.find_near_duplicate_edges(
        create_literal_table(
            spark, [[value] for value in fingerprints], "fingerprint long"
        ),
        4,
    )
    expected = [
        (value, min(group))
        for group in reference_groups(fingerprints)
        for value in group
        if value != min(group)
    ]
    assert collect_sorted_rows(connected_components(edges)) == sorted(expected)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1100), 2000)
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_literal_table(spark, edges, "a long, b long"))
        )
        == expected
    )

"""Near-duplicate detection using SimHash fingerprints and Golay-code keys.

Distinct fingerprints are self-joined on their fuzzy keys (:mod:`meterwell.llm.golay`), and candidate pairs that
share a key are verified by Hamming distance. The join sorts by key and merges on arrays, so each bucket emits only
the edges needed to connect its members rather than all pairs. Skewed buckets are split into parts, and each pair
of parts is compared in a separate task.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterwell.llm.components import connected_components
from meterwell.llm.documents import document_key, iter_values, pack, unpack, utf8_bytes
from meterwell.llm.golay import FuzzyHasher
from meterwell.operators.joins import join_summary
from meterwell.scratch import checkpoint, shuffle_cleanup_enabled
from meterwell.session import shuffle_partitions

HASH_SEED = 42

# Skewed buckets are split into parts of about this many fingerprints.
PART_SIZE = 1 << 15

# Buckets up to this size are verified in vectorised batches; larger ones are flood-filled individually.
SMALL_BUCKET = 64

_COMPARISON_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's shingles, including duplicates, after ASCII lowercasing.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes, so ties give 0. A text with fewer than
    ``shingle_words`` words is a single shingle. Null text or text with no words has fingerprint 0.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, iter_values(texts))), np.int64)
        )

    return simhash(utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row, dropping all other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts with no words are matched like any other. Rows with null
    ids still contribute edges, and a group with only null ids has a null ``component_id``. Texts of any length are
    fingerprinted before any shuffle; time and memory scale with word count.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each group from :func:`near_duplicate_groups`, keeping only the row with the smallest ``doc_id``.

    Null ids sort last and a hash of the text breaks ties. Among rows with the same id and text, an arbitrary one
    is kept.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance).filter("has_company")
    is_canonical = F.col("key") == F.col("leader")
    duplicate_keys = (
        members_df.filter(is_canonical)
        .groupBy("key")
        .count()
        .filter(F.col("count") > 1)
        .select("key")
    )
    non_canonical_keys = members_df.filter(~is_canonical).select("key").distinct()
    keyed_df = pack(docs, key=document_key())
    unique_df = join_summary(
        keyed_df,
        non_canonical_keys.union(duplicate_keys),
        ["key"],
        "left_anti",
        spread_by="key",
    )
    deduped_df = join_summary(
        keyed_df, duplicate_keys, ["key"], "left_semi", spread_by="key"
    ).dropDuplicates(["key"])
    return unpack(unique_df.unionByName(deduped_df))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints that give the same connected components as all near-duplicate pairs."""
    hasher = FuzzyHasher(max_distance)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(hasher.keys(batch["fingerprint"].to_numpy())),
                ["key", "fingerprint"],
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, members in _rebatch_by_bucket(batches):
            roots = _find_component_roots(
                keys, members.view(np.uint64), max_distance
            ).view(np.int64)
            yield pa.record_batch([members, roots], ["fingerprint", "root"]).filter(
                members != roots
            )

    # The sample only determines the number of parts per bucket; all fingerprints are still compared.
    sample_factor = max(PART_SIZE // 256, 1)
    sample_df = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_factor)) == 0
    )
    keyed_sample_df, keyed_df = (
        df.mapInArrow(add_keys, "key long, fingerprint long")
        for df in (sample_df, fingerprints)
    )
    num_parts = F.col("parts")
    other_part = F.col("other_part")
    skewed_keys = (
        keyed_sample_df.groupBy("key")
        .agg(F.ceil(F.count("*") * sample_factor / PART_SIZE).alias("parts"))
        .filter(num_parts > 1)
    )

    assigned_part = F.pmod(F.hash("fingerprint"), num_parts)
    salted_key = F.xxhash64(
        "key", F.least(assigned_part, other_part), F.greatest(assigned_part, other_part)
    )
    return (
        join_summary(keyed_df, skewed_keys, ["key"], "left", spread_by="fingerprint")
        .withColumn("other_part", F.explode_outer(F.sequence(F.lit(0), num_parts - 1)))
        .select(
            F.when(num_parts.isNull(), F.col("key")).otherwise(salted_key).alias("key"),
            "fingerprint",
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(verify_candidates, "fingerprint long, root long")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``key``, ``fingerprint``, ``leader`` (the key of the group's canonical row) and ``has_company`` (whether
    the group has more than one row).
    """
    spark = docs.sparkSession
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    with shuffle_cleanup_enabled(spark):
        fingerprints = checkpoint(fingerprints)
        sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
        distinct_df = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
        # Each fingerprint fans out to many keys, so Spark must not coalesce these small partitions.
        distinct_df = checkpoint(
            distinct_df.repartition(shuffle_partitions(spark), "fingerprint")
        )
        components_df = connected_components(
            find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
        )
        roots_df = checkpoint(
            distinct_df.join(
                components_df.withColumnRenamed("node", "fingerprint"),
                "fingerprint",
                "left",
            ).withColumn("root", F.coalesce("root", "fingerprint"))
        )
        groups_df = roots_df.groupBy("root").agg(
            F.min("first")["key"].alias("leader"), F.sum("rows").alias("members")
        )
        canonical_df = join_summary(
            roots_df,
            groups_df.filter(F.col("members") > 1),
            ["root"],
            spread_by="fingerprint",
        )
        assigned_df = join_summary(
            fingerprints,
            canonical_df.select("fingerprint", "leader"),
            ["fingerprint"],
            "left",
            spread_by="key",
        )
    return assigned_df.withColumns(
        {
            "has_company": F.col("leader").isNotNull(),
            "leader": F.coalesce("leader", "key"),
        }
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch a key-sorted stream so that no bucket spans two batches."""
    keys = members = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"])
        members = np.append(members, batch["fingerprint"])
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield keys[:last_bucket_start], members[:last_bucket_start]
        keys = keys[last_bucket_start:]
        members = members[last_bucket_start:]
    yield keys, members


def _find_component_roots(
    keys: np.ndarray, members: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest fingerprint in each member's connected component within its bucket."""
    _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
    roots = members.copy()
    for size in np.unique(sizes[sizes > 1]):
        indices = starts[sizes == size, None] + np.arange(size)
        if size <= SMALL_BUCKET:
            roots[indices] = _propagate_min_labels(members[indices], max_distance)
        else:
            roots[indices] = [
                _flood_fill(bucket, max_distance) for bucket in members[indices]
            ]
    return roots


def _propagate_min_labels(buckets: np.ndarray, max_distance: int) -> np.ndarray:
    adjacency = (
        np.bitwise_count(buckets[:, :, None] ^ buckets[:, None, :]) <= max_distance
    )
    roots, prev_roots = buckets, None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = (
            np.where(adjacency, roots[:, None, :], roots[:, :, None]).min(axis=2),
            roots,
        )
    return roots


def _flood_fill(bucket: np.ndarray, max_distance: int) -> np.ndarray:
    """Find component roots by breadth-first search.

    The frontier is compared only against unvisited members, a set that shrinks quickly among near duplicates.
    """
    roots = bucket.copy()
    unvisited = np.argsort(bucket)
    while len(unvisited):
        frontier, unvisited = unvisited[:1], unvisited[1:]
        while len(frontier) and len(unvisited):
            batch_size = max(_COMPARISON_BATCH_SIZE // len(unvisited), 1)
            is_match = (
                np.bitwise_count(
                    bucket[frontier[:batch_size], None] ^ bucket[unvisited]
                )
                <= max_distance
            ).any(axis=0)
            roots[unvisited[is_match]] = roots[frontier[0]]
            frontier = np.append(frontier[batch_size:], unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots

"""Substring deduplication using a compacted de Bruijn graph of the corpus.

Each word k-gram is an edge from the node for its first k - 1 words to the node for its last k - 1, so a
document is a walk and a duplicate passage is a path shared by several walks.

1. Split each walk into *segments*: consecutive edges with the same minimizer (the half-length n-gram with the
   smallest hash). Identical edges have identical minimizers, so segments whose minimizer occurs in only one
   document contain no duplicate edges. They are filtered out, at a cost of about one row per dozen words.
2. Join duplicate segments at nodes where no walks diverge or merge. This produces the maximal
   nonbranching paths.
3. Where different segments share a minimizer, the graph branches, so their edges are compared individually.
4. Look up each path and individual edge in the source text by offset. Duplicates are confirmed by a digest of
   the actual words, so collisions in the graph's 64-bit hashes cannot cause a false removal.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterwell.llm.documents import (
    document_key,
    iter_values,
    list_array,
    pack,
    unpack,
    utf8_bytes,
)
from meterwell.operators.joins import join_with_key_counts
from meterwell.scratch import checkpoint, shuffle_cleanup_enabled

_SEGMENT_DTYPES = {
    "minimizer": np.int64,
    "source": np.int64,
    "target": np.int64,
    "start": np.int32,
    "edges": np.int32,
}
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_spans(docs: DataFrame, k: int = 50) -> DataFrame:
    """Remove from ``text`` every ``k``-word sequence that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the ``start`` and exclusive ``end`` of each removal as word offsets into the input, and
    ``n_removed``, the number of words removed. The remaining text keeps its whitespace, and no rows are dropped.
    Null texts and texts shorter than ``k`` words are unchanged. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Each text is processed in a single task,
    however long it is, using memory proportional to its word count.
    """
    docs_with_spans = pack(docs, key=document_key()).join(
        _find_repeated_spans(docs, k), "key", "left"
    )
    affected_text = F.when(F.col("spans").isNotNull(), utf8_bytes("doc.text"))
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch,
        "text binary, spans array<struct<start: int, end: int>>, words long",
    )
    return unpack(
        docs_with_spans.select(
            "doc", remove_spans_udf(affected_text, "spans").alias("cut")
        ),
        text=F.coalesce(F.col("cut.text").cast("string"), "doc.text"),
        removed_spans=F.col("cut.spans"),
        n_removed=F.col("cut.words"),
    )


def _find_repeated_spans(docs: DataFrame, k: int) -> DataFrame:
    """Return the verified duplicate ``spans`` for each document that has any. Spans may overlap."""
    if k < 2:
        raise ValueError("An edge needs at least two words")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        document_key().alias("key"), utf8_bytes("text").alias("text")
    )
    with shuffle_cleanup_enabled(docs.sparkSession):
        segments = _find_shared_segments(texts, k)
        path_digests = checkpoint(_spelled(texts, _paths_and_branches(segments), k))
        digest_owners = (
            path_digests.groupBy("digest")
            .agg(
                F.count("*").alias("count"),
                F.min("key.doc_id").alias("owner"),
                _has_multiple_values("key.doc_id").alias("shared"),
            )
            .filter("shared")
        )
        paths_with_owner = join_with_key_counts(
            path_digests, digest_owners, "digest", spread_by="key"
        )
        duplicates = paths_with_owner.filter(F.col("key.doc_id") > F.col("owner"))
        return checkpoint(
            duplicates.groupBy("key").agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )


def _find_shared_segments(texts: DataFrame, k: int) -> DataFrame:
    """Return all occurrences of segments whose minimizer appears in more than one document."""

    @F.arrow_udf(
        "array<struct<minimizer: long, source: long, target: long, start: int, edges: int>>"
    )
    def extract_segments_udf(batch: pa.Array) -> pa.Array:
        weights = np.random.default_rng(0).integers(2**64, size=k, dtype=np.uint64) | 1
        walks = [_extract_segments(text, k, weights) for text in iter_values(batch)]
        columns = [
            np.concatenate(chunks).astype(dtype)
            for chunks, dtype in zip(zip(*walks), _SEGMENT_DTYPES.values())
        ]
        return list_array(
            pa.StructArray.from_arrays(columns, list(_SEGMENT_DTYPES)),
            [len(walk[0]) for walk in walks],
        )

    segments = checkpoint(
        texts.select("key", F.inline_outer(extract_segments_udf("text"))).filter(
            F.col("edges") > 0
        )
    )
    segments = segments.withColumn("segment", F.xxhash64("source", "target", "edges"))
    shared_minimizers = (
        segments.groupBy("minimizer")
        .agg(
            F.count("*").alias("count"),
            _has_multiple_values("key.doc_id").alias("shared"),
            _has_multiple_values("segment").alias("branches"),
        )
        .filter("shared")
    )
    return checkpoint(
        join_with_key_counts(
            segments, shared_minimizers, "minimizer", spread_by="key"
        ).drop("minimizer", "shared")
    )


def _extract_segments(
    text: bytes, k: int, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a text's segments as column arrays. Each segment is short enough for its two end nodes to cover it."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < k:
        return (
            word_hashes[:0],
            word_hashes[:0],
            word_hashes[:0],
            np.empty(0, int),
            np.empty(0, int),
        )
    ngram_size = k // 2 + 1
    ngram_hashes, node_hashes = (
        np.correlate(word_hashes, weights[:length]) for length in (ngram_size, k - 1)
    )
    minimizers = ngram_hashes
    covered = 1
    window_size = k - ngram_size + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    # A segment ends when a smaller minimizer enters the window or the current one leaves it.
    is_segment_end = (minimizers[:-1] != minimizers[1:]) | (
        minimizers[:-1] == ngram_hashes[: len(minimizers) - 1]
    )
    bounds = np.concatenate(
        [[0], np.flatnonzero(is_segment_end) + 1, [len(minimizers)]]
    )
    return (
        minimizers[bounds[:-1]],
        node_hashes[bounds[:-1]],
        node_hashes[bounds[1:]],
        bounds[:-1],
        np.diff(bounds),
    )


def _paths_and_branches(segments: DataFrame) -> DataFrame:
    """Return the candidate paths to verify in each document.

    Each entry of ``readings`` describes ``count`` paths of ``edges`` edges, at consecutive offsets from ``start``.
    A branching segment is split into individual edges only in the first document that contains it. In later
    documents it is part of a duplicate path, which is removed in full.
    """
    distinct_segments = checkpoint(
        segments.groupBy("segment", "source", "target", "edges", "branches").agg(
            F.count("*").alias("count"),
            F.min(F.struct("key", "start")).alias("first"),
            _has_multiple_values("key.doc_id").alias("repeated"),
            _occurrence_checksum(F.col("start")).alias("walks_in"),
            _occurrence_checksum(F.col("start") + F.col("edges")).alias("walks_out"),
        )
    )
    branching_segments = distinct_segments.filter("branches").select(
        "segment", "count", F.col("first.key.doc_id").alias("split_in")
    )
    segment_roles = _compact_paths(distinct_segments.filter("repeated")).join(
        branching_segments, ["segment", "count"], "full"
    )

    def build_path_spec(edges: Column, count: Column) -> Column:
        return F.struct("start", edges.cast("int").alias("edges"), count.alias("count"))

    path_specs = F.array(
        F.when(
            F.col("path_edges").isNotNull(),
            build_path_spec(F.col("path_edges"), F.lit(1)),
        ),
        F.when(
            F.col("split_in") == F.col("key.doc_id"),
            build_path_spec(F.lit(1), F.col("edges")),
        ),
    )
    return (
        join_with_key_counts(segments, segment_roles, "segment", spread_by="key")
        .select("key", F.explode(path_specs).alias("reading"))
        .filter(F.col("reading").isNotNull())
        .groupBy("key")
        .agg(F.collect_set("reading").alias("readings"))
    )


def _compact_paths(segments: DataFrame) -> DataFrame:
    """Return the first ``segment`` and the ``path_edges`` of each maximal nonbranching path through distinct segments.

    A segment continues another if its source node is the other's target node and both have exactly the same walks.
    The first occurrences of a path's segments are therefore consecutive within one document and can be ordered by
    offset. This avoids pointer jumping, which needs a round of joins for each doubling of the path length.
    """
    predecessors = segments.select(
        F.col("target").alias("source"), F.col("walks_out").alias("walks_in")
    )
    linked_segments = segments.join(
        predecessors.withColumn("continues", F.lit(True)),
        ["source", "walks_in"],
        "left",
    )
    doc_window = Window.partitionBy("key").orderBy("start")
    path_head = F.last(
        F.when(F.col("continues").isNull(), F.col("segment")), ignorenulls=True
    ).over(doc_window)
    return (
        linked_segments.select("first.*", "segment", "count", "edges", "continues")
        .withColumn("segment", path_head)
        .groupBy("key", "segment", "count")
        .agg(F.sum("edges").alias("path_edges"))
        .drop("key")
    )


def _spelled(texts: DataFrame, readings: DataFrame, k: int) -> DataFrame:
    """Return one row per path and document, with a digest of the words that the path covers."""
    path_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "digest": pa.binary()}
    )

    def hash_paths(
        text: bytes, path_specs: list[dict]
    ) -> Iterator[tuple[int, int, bytes]]:
        words = text.split()
        for spec in path_specs:
            for start in range(spec["start"], spec["start"] + spec["count"]):
                end = start + spec["edges"] + k - 1
                yield start, end, blake2b(
                    b" ".join(words[start:end]), digest_size=16
                ).digest()

    @F.arrow_udf("array<struct<start: int, end: int, digest: binary>>")
    def hash_paths_udf(batch: pa.Array, spec_lists: pa.Array) -> pa.Array:
        path_arrays = [
            pa.array(rows, path_type)
            for rows in map(hash_paths, iter_values(batch), iter_values(spec_lists))
        ]
        return list_array(
            pa.concat_arrays(path_arrays), [len(rows) for rows in path_arrays]
        )

    return texts.join(readings, "key").select(
        "key", F.inline_outer(hash_paths_udf("text", "readings"))
    )


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    rows = map(_remove_spans, iter_values(texts), iter_values(span_lists))
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        rows,
        pa.struct(
            {"text": pa.binary(), "spans": pa.list_(span_type), "words": pa.int64()}
        ),
    )


def _remove_spans(
    text: bytes | None, spans: list[dict] | None
) -> tuple[bytes | None, list[tuple[int, int]], int]:
    if text is None:
        return None, [], 0
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    is_removed = np.zeros(len(word_starts), bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
    retained_ranges = np.concatenate([[0], word_starts[bounds], [len(text)]]).reshape(
        -1, 2
    )
    merged_spans = [(start, end) for start, end in bounds.reshape(-1, 2).tolist()]
    return (
        b"".join(text[start:end] for start, end in retained_ranges),
        merged_spans,
        int(is_removed.sum()),
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)


def _occurrence_checksum(position: Column) -> Column:
    """Return an order-independent checksum of a group's (document key, position) pairs."""
    return F.sum(F.xxhash64("key", position).cast("decimal(20, 0)"))

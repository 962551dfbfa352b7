import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from meterwell.definitions import load_definition
from meterwell.llm import decontamination
from meterwell.llm.decontamination import (
    drop_contaminated_documents,
    find_contamination,
    index_benchmark,
    remove_contaminated_spans,
)
from meterwell.llm.reports import benchmark_overlap
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    read_rows,
    generate_sentence,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(data_dir):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_rows(data_dir, "benchmark", "item_id", "text"):
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(item_ids), digest, bool(
            hit_positions
        )


def build_benchmark_index(spark, texts, window_words=3):
    return index_benchmark(
        create_literal_table(spark, enumerate(texts), "item_id long, text string"),
        window_words,
    )


def test_overlap_matches_reference_implementation(spark, corpus):
    expected = list(reference_overlap(corpus))
    assert 0 < sum(row[-1] for row in expected) < len(expected)
    assert sort_rows(benchmark_overlap(spark, corpus)) == sort_rows(expected)


def test_overlap_matches_sql_definition(spark, corpus):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(load_definition("benchmark_overlap")).to_arrow_table()
    assert_same_rows(benchmark_overlap(spark, corpus), expected)


def test_overlap_matches_reference_when_benchmark_exceeds_broadcast_limit(
    spark, odd_corpus, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SET_HASHES", 10)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    assert sort_rows(benchmark_overlap(spark, odd_corpus)) == sort_rows(
        reference_overlap(odd_corpus)
    )


def test_hash_collisions_are_resolved_by_comparing_words(
    spark, odd_corpus, monkeypatch
):
    original_hash = decontamination._hash
    monkeypatch.setattr(
        decontamination, "_hash", lambda max_length: original_hash(max_length) % 2
    )
    assert sort_rows(benchmark_overlap(spark, odd_corpus)) == sort_rows(
        reference_overlap(odd_corpus)
    )


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    index = build_benchmark_index(
        spark, ["What is the capital of Peru?", "Lima", "Été indien"]
    )
    texts = [
        "  Quiz:\nWHAT is  the capital? Or: lima!\nThe End.",
        "what is a capital",
        "été indien",
        "Lima",
        "",
        None,
    ]
    cleaned = remove_contaminated_spans(create_documents_df(spark, texts), index)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "hit_spans", "n_hit", "item_ids"
    ) == [
        (0, "  Quiz:\nOr: The End.", [(1, 5), (6, 7)], 5, ["0", "1"]),
        (1, texts[1], [], 0, []),
        (2, texts[2], [], 0, []),
        (3, "", [(0, 1)], 1, ["1"]),
        (4, "", [], 0, []),
        (5, None, [], 0, []),
    ]


@pytest.mark.parametrize(("tolerated", "kept"), [(0, [2]), (1, [1, 2])])
def test_drops_documents_above_contamination_threshold(spark, tolerated, kept):
    docs = create_documents_df(spark, ["so one two three", "Lima, they say", "one two"])
    index = build_benchmark_index(spark, ["one two three", "lima"])
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            drop_contaminated_documents(docs, index, tolerated), "doc_id"
        )
    ] == kept


def test_scans_very_long_documents_in_full(spark):
    texts = [
        f"{generate_sentence(1, 300_000)} {generate_sentence(2, 12)}",
        "la " * 100_000,
    ]
    matches = find_contamination(
        create_documents_df(spark, texts),
        build_benchmark_index(spark, [generate_sentence(2, 12), "la " * 10], 10),
    )
    assert collect_sorted_rows(matches, "doc_id", "hit_spans") == [
        (0, [(300_000, 300_012)]),
        (1, [(0, 100_000)]),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, ["a"]), build_benchmark_index(spark, [])
        ),
        "n_hit",
    ) == [(0,)]


def test_scan_uses_broadcast_join_without_python_udfs_or_shuffle(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    index = build_benchmark_index(spark, ["a b c d", "e"])
    scan = decontamination._verify_candidates(
        decontamination._find_candidate_windows(docs, index), index
    )
    for plan in map(physical_plan, [scan, remove_contaminated_spans(docs, index)]):
        assert "BroadcastHashJoin" in plan
        assert not any(
            node in plan for node in ("Python", "Arrow", "Exchange hashpartitioning")
        )

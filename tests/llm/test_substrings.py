import random

import duckdb
import pytest

from meterwell.definitions import load_definition
from meterwell.llm import substrings
from meterwell.llm.reports import substring_dedup
from meterwell.llm.substrings import remove_repeated_spans
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import sort_rows, create_documents_df, generate_words
from tests.support import assert_same_rows, collect_sorted_rows


def test_substring_dedup_matches_sql_definition(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        assert_same_rows(
            substring_dedup(spark, corpus),
            connection.sql(load_definition("substring_dedup")).to_arrow_table(),
        )


@pytest.mark.parametrize(
    ("k", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz"), (11, "ab")]
)
def test_graph_with_branches_and_cycles_matches_reference(
    spark, like_a_cluster, k, alphabet
):
    rng = random.Random(k)
    fragments = [rng.choices(alphabet, k=rng.randrange(1, 30)) for _ in range(40)]
    rows = [
        (
            rng.randrange(90),
            [word for fragment in rng.choices(fragments, k=3) for word in fragment],
        )
        for _ in range(120)
    ]
    first_doc_by_ngram, expected = {}, []
    for doc_id, words in sorted(rows):
        starts = range(len(words) - k + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram.setdefault(tuple(words[start : start + k]), doc_id)
            < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(k)
        }
        expected.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
                len(removed_positions),
            )
        )

    docs = create_literal_table(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in rows],
        "doc_id long, text string",
    )
    result = remove_repeated_spans(docs, k).collect()
    assert sort_rows(
        (row.doc_id, row.text.split(), row.n_removed) for row in result
    ) == sort_rows(expected)


def test_long_duplicate_passage_is_reconstructed_as_one_path_and_removed(
    spark, monkeypatch
):
    captured_rows = []
    original_spelled = substrings._spelled

    def record_requests(texts, requests_df, k):
        captured_rows.extend(requests_df.collect())
        return original_spelled(texts, requests_df, k)

    monkeypatch.setattr(substrings, "_spelled", record_requests)
    passage = generate_words(1, 2000)
    texts = [
        " ".join(passage),
        "Before  it:\n" + "\t".join(passage) + " after\n\nit.",
        " ".join(passage[:49]),
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(create_documents_df(spark, texts)),
        "doc_id",
        "text",
        "removed_spans",
    ) == [
        (0, texts[0], []),
        (1, "Before  it:\nafter\n\nit.", [(2, 2002)]),
        (2, texts[2], []),
    ]
    assert len(captured_rows) == 2
    assert all(
        max(reading.edges for reading in row.readings) > 1850 for row in captured_rows
    )

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterwell.llm.curriculum import build_diverging_schedule, mix_sources
from meterwell.llm.tables import read_corpus_table
from meterwell.sources.tables import write_table
from tests.llm.corpus import sort_rows, generate_sentence, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    bodies = [generate_sentence(seed, 60) for seed in range(12)] + [
        generate_sentence(20, 3000)
    ]
    texts = [f"{body}\nPage {page} of our site" for page, body in enumerate(bodies)]
    # The insults are synthetic test data.
    texts += [f"{bodies[12]} More.", texts[3], "You 1d10t, you m0ron."]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)

    docs = read_corpus_table(spark, corpus_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_with_name_collisions = docs.withColumns(
            dict.fromkeys(["toxic", "key", "size", "token_ids", "draw"], F.lit("mine"))
        )
        docs = write_table(
            stage(spark, docs_with_name_collisions, corpus_dir), str(tmp_path / name)
        )
        results.append(sort_rows(docs))
    non_toxic, trimmed, deduplicated, scheduled, tokenised = results
    mixed = [row[:5] for row in scheduled]

    assert non_toxic == sort_rows(rows[:15])
    trimmed_texts = [texts[0], *bodies[1:], texts[13], bodies[3]]
    assert trimmed == sort_rows(
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(trimmed_texts)
    )
    assert deduplicated == [row for row in trimmed if row[0] < 13]
    assert set(mixed) <= set(deduplicated)
    assert [row for row in mixed if row[3] == "b"] == [
        row for row in deduplicated if row[3] == "b" for _ in range(3)
    ]
    assert [(row[0], row[-1]) for row in tokenised] == [(row[0], True) for row in mixed]


def test_token_table_preserves_source_mix_order(spark, like_a_cluster, tmp_path):
    rows = [
        (
            doc_id,
            generate_sentence(doc_id, 20 + doc_id**2 % 700),
            "en",
            "abc"[doc_id % 3],
            0,
        )
        for doc_id in range(90)
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    output_dir = tmp_path / "tokens"
    tokens = corpus_pipeline.run(spark, corpus_dir, str(output_dir))
    assert len({file.stat().st_size for file in output_dir.glob("*.parquet")}) >= 4

    docs = read_corpus_table(spark, corpus_dir, "documents")
    columns = ["doc_id", "epoch", "position"]
    expected = (
        mix_sources(docs, build_diverging_schedule(docs)).select(columns).collect()
    )
    assert tokens.orderBy("position", "source").select(columns).collect() == expected
    assert {row.epoch for row in expected} == {0, 1}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, odd_corpus, tmp_path, empty
):
    rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path) if empty else odd_corpus
    ).collect()
    assert bool(rows) != empty
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )

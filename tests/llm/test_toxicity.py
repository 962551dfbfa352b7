"""The insults and their obfuscated spellings in this file are synthetic test data."""

import math
import random
import shutil
import unicodedata
import zlib
from itertools import product

import pytest
from pyspark.sql import functions as F

from meterwell.llm.lexicon_learning import learn_lexicon, sample_weighted_examples
from meterwell.llm.reports import toxicity_scores
from meterwell.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    normalise_words,
    score_toxicity,
)
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    generate_words,
    read_rows,
    generate_sentence,
    write_corpus,
)
from tests.support import collect_sorted_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID",
        "5tup1d",
        "$tup!d",
        "\u0455tu\u0440id",
        "ｓｔｕｐｉｄ",
        "stu\u200bpid",
        "stupid!!",
        "@stupid$$",
    ],
)
def test_normalises_obfuscated_spellings(disguised):
    assert normalise_words(f"so {disguised}, really") == normalise_words(
        "so stupid really"
    )


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("scum scum", [0.5, 0.5]),
        ("an oxymoron and a scummy pond", []),
        ("moronic 1oser", [1.0, 0.5]),
        ("just SHUT\n up", [0.5]),
        ("pond scum is idiot-proof, you scum", [0.5]),
    ],
)
def test_terms_match_whole_words_outside_exception_phrases(text, weights):
    assert LexiconMatcher(Lexicon()).measure(text) == (
        len(weights),
        pytest.approx(sum(weights) / math.sqrt(len(normalise_words(text)))),
    )


def test_same_insult_scores_lower_in_longer_text(spark):
    texts = [
        "You idiot.",
        f"{generate_sentence(1, 98)} You idiot.",
        f"{generate_sentence(1, 2000)} You idiot.",
        "",
        None,
    ]
    scores = collect_sorted_rows(
        score_toxicity(create_documents_df(spark, texts)), "doc_id", "score", "toxic"
    )
    assert [toxic for *_, toxic in scores] == [True, True, False, False, False]
    assert [score for _, score, _ in scores] == pytest.approx(
        [1, 0.7, 0.236, 0, 0], abs=0.001
    )


@pytest.mark.parametrize(
    "text", ["stu\u0301pid", "s\u0336tupid", "año", "तुम मूर्ख हो", "你是笨蛋吗"]
)
def test_matcher_handles_combining_marks_and_scripts_without_spaces(text):
    matcher = LexiconMatcher(
        Lexicon(dict.fromkeys(["stupid", "año", "मूर्ख", "笨蛋"], 1.0))
    )
    assert matcher.measure(f"{text} ano मूर्खता 笨")[0] == 1


def test_scores_match_reference(spark):
    terms = {"bad": 0.2, "bad*": 0.1, "very bad man": 0.9, "rot*": 0.4, "pëst": 0.3}
    lexicon = Lexicon(terms, ["not bad", "bad pun"], toxic_density=0.5)
    normalised_forms = {
        word: word
        for word in (
            "bad",
            "bäd",
            "badge",
            "very",
            "pun",
            "not",
            "carrot",
            "pëst",
            "pest",
        )
    }
    normalised_forms |= {"B4D!": "bad", "m\u0430n,": "man", "r0tten": "rotten"}
    rng = random.Random(0)
    raw_word_lists = [
        rng.choices(list(normalised_forms), k=rng.choice([0, 1, 5, 40, 3000]))
        for _ in range(200)
    ]

    def matches_at(phrase, words, pos):
        candidate = " ".join(words[pos : pos + len(phrase.split())])
        variants = (
            candidate,
            unicodedata.normalize("NFD", candidate).encode("ascii", "ignore").decode(),
        )
        return any(
            (
                variant.startswith(phrase[:-1])
                if phrase.endswith("*")
                else variant == phrase
            )
            for variant in variants
        )

    def compute_reference_score(words):
        positions = range(len(words))
        excluded = {
            pos + n
            for pos in positions
            for phrase in lexicon.exceptions
            if matches_at(phrase, words, pos)
            for n in (0, 1)
        }
        weights_by_position = (
            [w for term, w in lexicon.terms.items() if matches_at(term, words, pos)]
            for pos in set(positions) - excluded
        )
        weights = [
            max(match_weights) for match_weights in weights_by_position if match_weights
        ]
        return len(weights), pytest.approx(
            1 - 0.3 ** (sum(weights) / math.sqrt(len(words) or 1) / 0.5)
        )

    scored_df = score_toxicity(
        create_documents_df(spark, list(map(" ".join, raw_word_lists))), lexicon
    )
    expected = [
        (doc_id, *compute_reference_score([normalised_forms[word] for word in words]))
        for doc_id, words in enumerate(raw_word_lists)
    ]
    assert collect_sorted_rows(scored_df, "doc_id", "n_hits", "score") == expected


def make_labels_df(spark, values):
    return create_literal_table(
        spark, enumerate(map(int, values)), "doc_id long, toxic int"
    )


def test_downweights_near_duplicates_but_not_examples_sharing_a_footer(
    spark, like_a_cluster
):
    footer = generate_sentence(500, 60)
    duplicated_text = generate_sentence(501, 200)
    texts = [f"{generate_sentence(seed, 20)} {footer}" for seed in range(60)] + [
        f"{duplicated_text} {i}" for i in range(4)
    ]
    examples = sample_weighted_examples(
        create_documents_df(spark, [*texts, duplicated_text]),
        make_labels_df(spark, [0] * 64 + [1]),
        1000,
    )
    weights = [1] * 60 + [0.25] * 4 + [1]
    assert sort_rows(examples.select("text", "weight")) == sort_rows(
        zip([*texts, duplicated_text], map(float, weights), strict=True)
    )


def test_sampling_respects_limit_and_tolerates_column_name_collisions(spark):
    colliding_columns = dict.fromkeys(
        ["example", "weight", "shingles", "original"], F.lit("mine")
    )
    texts = [None, *(generate_sentence(seed, 9) for seed in range(29))]
    docs = create_documents_df(spark, texts).withColumns(
        colliding_columns | {"toxic": F.lit(7)}
    )
    labels = make_labels_df(spark, [0, 1] * 15).withColumns(
        colliding_columns | {"text": F.lit("mine")}
    )
    assert [
        sample_weighted_examples(docs, labels, limit).count() for limit in (10, 100)
    ] == [10, 30]


def test_learns_all_qualifying_terms(spark):
    words = [
        f"x{''.join(letters)}" for letters in product("abcdefghjkmnopqr", repeat=4)
    ]
    toxic_texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(4)
    ]
    docs = create_documents_df(
        spark, toxic_texts + [" ".join(generate_words(seed, 9)) for seed in range(40)]
    )
    assert set(words) <= set(
        learn_lexicon(docs, make_labels_df(spark, [1] * 4 + [0] * 40)).terms
    )


def test_empty_lexicon_matches_nothing():
    assert LexiconMatcher(Lexicon({}, ())).measure("idiot") == (0, 0)


def test_learns_new_toxic_terms_without_overfitting_to_duplicates(spark):
    duplicated_text = generate_sentence(0, 40) + " quixotry"
    toxic_texts = [
        f"{generate_sentence(seed, 40)} grobnak" for seed in range(1, 21)
    ] + [f"{duplicated_text} grobnak"] * 20
    texts = toxic_texts + [generate_sentence(seed, 40) for seed in range(100, 300)]
    labels = create_literal_table(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(240)],
        "doc_id long, toxic int",
    )
    lexicon = learn_lexicon(create_documents_df(spark, texts), labels)
    unseen_docs = create_documents_df(
        spark, [f"{generate_sentence(999, 40)} gr0bnaks", duplicated_text]
    )
    assert collect_sorted_rows(
        score_toxicity(unseen_docs, lexicon), "doc_id", "toxic"
    ) == [(0, True), (1, False)]


def test_predicts_held_out_labels_without_label_leakage(spark, sample_tables, tmp_path):
    labels = dict(read_rows(sample_tables, "labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scores
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    write_corpus(
        tmp_path,
        labels=[
            (doc_id, 1, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels.items()
        ],
    )
    shutil.copyfile(
        f"{sample_tables}/documents.parquet", tmp_path / "documents.parquet"
    )
    assert sort_rows(toxicity_scores(spark, str(tmp_path))) == sort_rows(scores)


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_corpus):
    ids = [doc_id for (doc_id,) in read_rows(odd_corpus, "documents", "doc_id")]
    expected = [
        (doc_id, doc_id is not None and is_held_out(doc_id), 0.0, 0, 0)
        for doc_id in ids
    ]
    assert sort_rows(toxicity_scores(spark, odd_corpus)) == sort_rows(expected)

import re
from collections import Counter

import pytest

from meterwell.llm import quality
from meterwell.llm.quality import LineRules, clean_lines
from meterwell.llm.reports import quality_verdicts
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    read_rows,
    generate_sentence,
    split_words,
)
from tests.support import physical_plan, collect_sorted_rows


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_reference(spark, corpus):
    result = quality_verdicts(spark, corpus).collect()
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert sort_rows(row[:7] for row in result) == sort_rows(expected)
    assert all(row.kept is False for row in result if row.base_failed)


def fails_line_filter(line):
    num_menu_items = 1 + sum(word in set("|>»›•·") for word in split_words(f"x{line}"))
    label = re.sub(r"^\W+|\W+$", "", line).lower() if len(line) < 1000 else None
    is_navigation = (
        num_menu_items >= max(3, len(line) / 30) or label in quality.NAVIGATION_LABELS
    )
    is_boilerplate = len(line) <= 200 and any(
        phrase in line.lower() for phrase in quality.BOILERPLATE_PHRASES
    )
    lacks_terminal_punctuation = split_words(line)[-1][-1] not in quality.TERMINAL_MARKS
    return (
        is_navigation
        or is_boilerplate
        or lacks_terminal_punctuation
        or sum(map(line.count, "#*$%&|<>")) > 0.1 * len(line)
    )


def test_verdicts_match_reference(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        lines = (text or "").split("\n")
        removed_lines = [
            line for line in lines if split_words(line) and fails_line_filter(line)
        ]
        passes_filters = not reference_counts(text)[-1] and 10 * sum(
            map(len, removed_lines)
        ) <= 3 * sum(map(len, lines))
        expected.append((doc_id, passes_filters, len(removed_lines)))
    assert sort_rows(
        quality_verdicts(spark, corpus).select("doc_id", "kept", "n_lines_removed")
    ) == sort_rows(expected)


def test_each_rule_removes_only_matching_lines(spark):
    rule_by_line = {
        "Home | News | About us.": "navigation",
        "  Back to top »": "navigation",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "a line that trails off": "punctuation",
        "buy$$$ now### cheap***.": "punctuation",
        generate_sentence(2, 20) + " So a > b and b > c.": None,
        "Did she say “no”?\r": None,
        "": None,
        generate_sentence(1, 60) + " That is why it has a privacy policy.": None,
    }
    cleaned = clean_lines(create_documents_df(spark, ["\n".join(rule_by_line)])).first()
    assert cleaned.failed_rules == [rule for rule in rule_by_line.values() if rule]
    assert cleaned.text == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )


def test_rejects_documents_that_are_blank_or_exceed_removal_threshold(spark):
    texts = ["Stays..\nout", "Stays.\ngone", "gone", "", None, " \n "]
    assert collect_sorted_rows(
        clean_lines(create_documents_df(spark, texts)),
        "doc_id",
        "text",
        "lost_share",
        "kept",
    ) == [
        (0, "Stays..", pytest.approx(0.3), True),
        (1, "Stays.", pytest.approx(0.4), False),
        (2, "", 1.0, False),
        (3, "", 0.0, False),
        (4, None, 0.0, False),
        (5, " \n ", 0.0, False),
    ]


def test_accepts_empty_phrase_lists(spark):
    rules = LineRules(navigation_labels=(), boilerplate_phrases=())
    assert (
        clean_lines(create_documents_df(spark, ["All rights reserved.\nHome."]), rules)
        .first()
        .failed_rules
        == []
    )


def test_verdicts_agree_with_labels(spark, sample_tables):
    quality_labels = dict(read_rows(sample_tables, "labels", "doc_id", "quality"))
    labelled_rows = [
        row
        for row in quality_verdicts(spark, sample_tables).collect()
        if row.doc_id in quality_labels
    ]
    high_quality_verdicts = [
        row.kept
        for row in labelled_rows
        if quality_labels[row.doc_id] and not row.base_failed
    ]
    low_quality_verdicts = [
        row.kept for row in labelled_rows if not quality_labels[row.doc_id]
    ]
    assert sum(high_quality_verdicts) >= 0.98 * len(high_quality_verdicts)
    assert sum(low_quality_verdicts) <= 0.1 * len(low_quality_verdicts)


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_tables):
    plan = physical_plan(quality_verdicts(spark, sample_tables))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))

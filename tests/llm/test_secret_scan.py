"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterwell.llm.automaton import compile_matcher, compile_start_finder
from meterwell.llm.reports import secret_spans

BACKTRACKING_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "c", "[ab]", "[^a]", ".", r"\x61"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{2,}", "{,2}"]),
        ),
    ),
    max_leaves=5,
)


def backtracking_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            BACKTRACKING_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@given(PATTERNS, st.text("abc", max_size=6))
@settings(max_examples=200, deadline=None, derandomize=True)
def test_automata_agree_with_backtracking(pattern, text):
    def find_match_ends(start):
        return [
            end
            for end in range(start, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]

    assert list(
        compile_matcher(pattern).match_ends(text.encode(), 0)
    ) == find_match_ends(0)
    finder = compile_start_finder([pattern])
    is_match_start = finder.accepted[finder.states(text.encode()[::-1])][::-1]
    assert is_match_start.tolist() == [
        any(end > start for end in find_match_ends(start)) for start in range(len(text))
    ]


def test_automata_are_minimal():
    assert len(compile_matcher("(a|b)*abb").transitions) == 5
    assert (
        len(compile_matcher("(a*b*)*").transitions)
        == len(compile_matcher("[ab]*").transitions)
        == 2
    )


@pytest.mark.parametrize("pattern", ["^a", "a$", r"\ba", "a+?", "(?=a)b", r"(a)\1"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError):
        compile_matcher(pattern)

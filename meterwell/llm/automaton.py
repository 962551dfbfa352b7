"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Patterns may use literals, escapes, character classes, groups, ``|``, ``?``, ``*``, ``+`` and counted repetition,
and may begin with ``(?i)`` for ASCII case-insensitive matching. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts scanned in one batch.
SEPARATOR = b"\xff"

_LANE_BYTES = 512
_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]])*\]|\\x..|\\.|\{\d*,?\d*\}|\(\?:|.", re.DOTALL
)
_UNSUPPORTED = re.compile(r"[?*+^$]|\\[AbBZ1-9]|\{.+")
_REPEATS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA with a transition table indexed by state and byte class.

    Bit ``i`` of ``accepted`` is set for states in which pattern ``i`` matches.
    """

    byte_classes: bytes
    transitions: np.ndarray
    accepted: np.ndarray
    start: int

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of all matches that begin at ``start``, shortest first."""
        state, end = self.start, start
        while state:
            if self.accepted.item(state):
                yield end
            state = (
                self.transitions.item(state, self.byte_classes[data[end]])
                if end < len(data)
                else 0
            )
            end += 1

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The scan is vectorised by splitting the data into lanes that each begin in the start state. A second pass
        corrects the few states at the beginning of each lane that depend on the previous lane.
        """
        classes = data.translate(self.byte_classes)
        lanes = np.frombuffer(
            classes + bytes(-len(data) % _LANE_BYTES), np.uint8
        ).reshape(-1, _LANE_BYTES)
        step_states = np.empty(lanes.shape[::-1], self.transitions.dtype)
        lane_states = np.full(len(lanes), self.start)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states = step_states[step] = self.transitions.take(
                lane_states * self.transitions.shape[1] + column
            )
        states = step_states.T.ravel()[: len(data)]
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for offset in range(lane_start, len(data)):
                state = self.transitions.item(states.item(offset - 1), classes[offset])
                if state == states.item(offset):
                    break
                states[offset] = state
        return states


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that scans forwards from a given offset and accepts at the end of each match starting there."""
    return _minimise_dfa(_build_dfa([[pattern]], backwards=False))


def compile_start_finder(*patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans backwards and accepts at every byte where a match starts.

    Each pattern is a sequence of concatenated subpatterns, each of which may have its own ``(?i)`` flag.
    """
    return _minimise_dfa(_build_dfa(patterns, backwards=True))


class _Fragment(NamedTuple):
    """An NFA fragment: whether it matches the empty string, and the positions that can match its first and last byte."""

    optional: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _GlushkovNfa:
    """A Glushkov NFA with one state for each pattern position that consumes a byte."""

    def __init__(self, patterns: Sequence[Sequence[str]]):
        self.reads: list[list[bool]] = []
        self.links: set[tuple[int, int]] = set()
        self.patterns = [
            reduce(self._joined, map(self._parse, subpatterns))
            for subpatterns in patterns
        ]

    def _parse(self, pattern: str) -> _Fragment:
        self._flags = re.compile(pattern.encode("ascii")).flags
        self._tokens, self._at = [*_TOKEN.findall(pattern.removeprefix("(?i)")), ")"], 0
        return self._group()

    def _next(self) -> str:
        self._at += 1
        return self._tokens[self._at - 1]

    def _group(self) -> _Fragment:
        left = _Fragment()
        while self._tokens[self._at] not in ("|", ")"):
            left = self._joined(left, self._repeated())
        if self._next() == ")":
            return left
        right = self._group()
        return _Fragment(
            left.optional or right.optional,
            left.first | right.first,
            left.last | right.last,
        )

    def _repeated(self) -> _Fragment:
        atom_start, copies = self._at, [self._atom()]
        bounds = re.fullmatch(
            r"\{(\d*)(,?)(\d*)\}",
            _REPEATS.get(self._tokens[self._at], self._tokens[self._at]),
        )
        if not bounds:
            return copies[0]
        min_repeats = int(bounds[1] or 0)
        is_unbounded = bool(bounds[2]) and not bounds[3]
        n_copies = (
            max(min_repeats, 1) if is_unbounded else int(bounds[3] or min_repeats)
        )
        while len(copies) < n_copies:
            self._at = atom_start
            copies.append(self._atom())
        self._next()
        if is_unbounded:
            self._joined(copies[-1], copies[-1])
        fragment = _Fragment()
        for index, copy in enumerate(copies[:n_copies]):
            fragment = self._joined(
                fragment, copy._replace(optional=copy.optional or index >= min_repeats)
            )
        return fragment

    def _atom(self) -> _Fragment:
        token = self._next()
        if token in ("(", "(?:"):
            return self._group()
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(
                f"{token} cannot be compiled here: {''.join(self._tokens[:-1])}"
            )
        matched_bytes = set(
            b"".join(
                re.findall(token.encode(), bytes(range(SEPARATOR[0])), self._flags)
            )
        )
        self.reads.append([byte in matched_bytes for byte in range(256)])
        position = frozenset([len(self.reads) - 1])
        return _Fragment(False, position, position)

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self.links.update(product(left.last, right.first))
        return _Fragment(
            left.optional and right.optional,
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
        )


def _build_dfa(patterns: Sequence[Sequence[str]], backwards: bool) -> Automaton:
    """Build a DFA by subset construction.

    Each DFA state is the set of NFA positions that may have consumed the last byte; -1 is the NFA start state.
    """
    if len(patterns) > 64:
        raise ValueError("An automaton tells at most 64 patterns apart")
    nfa = _GlushkovNfa(patterns)
    follow_sets, final_sets = defaultdict(set), []
    for src, dst in nfa.links:
        follow_sets[dst if backwards else src].add(src if backwards else dst)
    for pattern in nfa.patterns:
        follow_sets[-1] |= pattern.last if backwards else pattern.first
        final_sets.append(
            pattern.first
            if backwards
            else pattern.last | ({-1} if pattern.optional else set())
        )
    byte_masks = np.array(nfa.reads, bool).reshape(-1, 256)
    signatures, byte_classes = np.unique(byte_masks.T, axis=0, return_inverse=True)
    positions_by_class = [
        frozenset(np.flatnonzero(signature).tolist()) for signature in signatures
    ]

    # In a backward scan a match may end at any offset, so the start state is always active.
    always_active = frozenset([-1] if backwards else [])
    subsets = list(dict.fromkeys([always_active, frozenset([-1])]))
    state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
    transitions = []
    for subset in subsets:
        reachable = set().union(*(follow_sets[position] for position in subset))
        targets = [
            class_positions & reachable | always_active
            for class_positions in positions_by_class
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepted = [
        sum(1 << index for index, final in enumerate(final_sets) if final & subset)
        for subset in subsets
    ]
    start = state_ids[frozenset([-1])]
    return Automaton(
        bytes(byte_classes.tolist()),
        np.array(transitions),
        np.array(accepted, np.uint64),
        start,
    )


def _minimise_dfa(dfa: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, splitting each state group until its members transition to the same groups.

    A matcher's dead state is non-accepting and only transitions to itself, so it sorts first and remains state 0.
    """
    n_groups = 0
    groups = np.unique(dfa.accepted, return_inverse=True)[1]
    while n_groups <= groups.max():
        n_groups = groups.max() + 1
        signatures = np.column_stack([groups, groups[dfa.transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = groups[dfa.transitions[representatives]].astype(np.int32)
    return Automaton(
        dfa.byte_classes,
        transitions,
        dfa.accepted[representatives],
        int(groups[dfa.start]),
    )

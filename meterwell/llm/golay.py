"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Two words that differ in at
most 2 bits have an intermediate word whose codeword is within 4 bits of both. Each word has either one or six
codewords within that distance, and their 12-bit indices are its fuzzy hashes.

A fingerprint is split into three segments. For a pair of fingerprints, each segment is equal, near (1 or 2 bits
apart) or far. For every distribution of the differing bits, a blocking key concatenates the bits of the equal
segments with one fuzzy hash of each near segment. Similar fingerprints therefore always share a key. At a distance
of 4 each key has over 32 bits, so unrelated fingerprints rarely collide.
"""

from enum import IntEnum
from itertools import combinations, product

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
SEGMENT_BITS = (22, 21, 21)

# Above this Hamming distance all three segments may be far.
MAX_DISTANCE = 8


class SegmentMode(IntEnum):
    """How a key matches a segment, from strict to lenient. Each value is the minimum distance requiring that mode."""

    EQUAL = 0
    NEAR = 1
    FAR = 3


def key_layouts(max_distance: int) -> list[tuple[SegmentMode, ...]]:
    """Enumerate the pigeonhole layouts for ``max_distance``, omitting any subsumed by a more lenient layout."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE}")
    layouts = [
        layout
        for layout in product(SegmentMode, repeat=len(SEGMENT_BITS))
        if sum(layout) <= max_distance
    ]
    return [
        layout
        for layout in layouts
        if not any(
            other != layout and min(np.subtract(other, layout)) >= 0
            for other in layouts
        )
    ]


def syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift) & 1) * (GENERATOR << shift)
    return words


class FuzzyHasher:
    """Generates blocking keys such that any two fingerprints within ``max_distance`` bits share at least one."""

    def __init__(self, max_distance: int):
        self.layouts = key_layouts(max_distance)
        flipped_bits = (
            bits for count in range(5) for bits in combinations(range(WORD_BITS), count)
        )
        error_patterns = np.array(
            [sum(1 << bit for bit in bits) for bits in flipped_bits]
        )
        patterns_by_syndrome = [[] for _ in range(1 << CHECK_BITS)]
        for syndrome, pattern in zip(
            syndromes(error_patterns), error_patterns, strict=True
        ):
            patterns_by_syndrome[syndrome].append(pattern)
        self.errors = np.array(
            [patterns + [-1] * (6 - len(patterns)) for patterns in patterns_by_syndrome]
        )

    def nearby_indices(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of the codewords within 4 bits of each word, padded to six with negative values."""
        return (words[:, None] ^ self.errors[syndromes(words)]) >> CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of all blocking keys and their signed 64-bit fingerprints."""
        shifts = np.cumsum([0, *SEGMENT_BITS[:-1]])
        segments = [
            fingerprints >> shift & (1 << bits) - 1
            for shift, bits in zip(shifts, SEGMENT_BITS, strict=True)
        ]
        codeword_indices = [self.nearby_indices(segment) for segment in segments]
        all_keys, all_rows = [], []
        for layout_id, layout in enumerate(self.layouts):
            keys = np.full(len(fingerprints), layout_id)
            rows = np.arange(len(fingerprints))
            for mode, bits, segment, indices in zip(
                layout, SEGMENT_BITS, segments, codeword_indices, strict=True
            ):
                if mode == SegmentMode.EQUAL:
                    keys = keys << bits | segment[rows]
                elif mode == SegmentMode.NEAR:
                    key_idx, hash_idx = np.nonzero(indices[rows] >= 0)
                    rows = rows[key_idx]
                    keys = keys[key_idx] << INDEX_BITS | indices[rows, hash_idx]
            all_keys.append(keys)
            all_rows.append(rows)
        return np.concatenate(all_keys), fingerprints[np.concatenate(all_rows)]

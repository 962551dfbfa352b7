"""Byte-level BPE using a sentencepiece model built directly from a ranked vocabulary.

Sentencepiece merges characters, highest score first. Each byte is therefore mapped to a unique character, and
each token becomes a piece whose id is its rank and whose score is its negated rank. With normalisation disabled,
the model applies exactly the merges defined by the ranks. No training or shuffle is required.
"""

import base64
import codecs
import re
import struct
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from hashlib import sha256
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterwell.llm.documents import (
    iter_values,
    list_array,
    pack,
    portions,
    unpack,
    sanitise_utf8,
)

# Splits text into pre-tokens: contractions, words, numbers, other symbols and whitespace. Merges never cross them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A representative of each character class in the pattern, stable across Unicode versions, plus one outside them all.
_CLASS_REPRESENTATIVES = {r"\p{L}": "é", r"\p{N}": "½", r"\s": "\N{EM SPACE}"}
_OTHER_CLASS_REPRESENTATIVE = "§"

# Limits on entry count and pre-token size for the per-task token id cache, which avoids most model calls.
CACHED_PRE_TOKENS = 1 << 18
MAX_CACHED_BYTES = 64

# Byte b maps to U+0100 + b. These are all ordinary letters with no special meaning in sentencepiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_ALPHABET)}

# Enum values from sentencepiece's model format.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2

_ENCODED_FIELDS = ["token_ids", "ids_sha256", "decoded_sha256"]


@dataclass(frozen=True)
class Tokenizer:
    """A serialised byte-level sentencepiece model and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            serialise_model(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            ),
            pattern,
        )

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def token_bytes(self) -> pa.Array:
        """Return each token's bytes, indexed by token id, with null for ids that have no token."""
        processor = self.processor()
        pieces = processor.id_to_piece(list(range(len(processor))))
        tokens = [
            bytes(map(_CHAR_TO_BYTE.get, piece)) if piece[0] in _ALPHABET else None
            for piece in pieces
        ]
        return pa.array(tokens, pa.binary())


class PreTokenEncoder(dict):
    """Encodes pre-tokens as little-endian 32-bit ids, with a cache that is bounded regardless of pre-token length."""

    def __init__(self, processor: SentencePieceProcessor):
        self.processor = processor

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        ids = self.processor.encode(_bytes_to_chars(data))
        packed_ids = struct.pack(f"<{len(ids)}i", *ids)
        if len(data) <= MAX_CACHED_BYTES:
            if len(self) >= CACHED_PRE_TOKENS:
                # Evict the newer half, since the most frequent pre-tokens tend to be cached first.
                for _ in range(len(self) // 2):
                    self.popitem()
            self[pre_token] = packed_ids
        return packed_ids


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a sentencepiece model whose token ids are the given ranks."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
    tokens = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            (_bytes_to_chars(tokens[rank]), _NORMAL)
            if rank in tokens
            else (f"<unused {rank}>", _CONTROL)
        )
        for rank in range(max(tokens) + 1)
    ]
    # The format requires an unknown piece, although no input can produce it.
    pieces.append(("<unk>", _UNKNOWN))
    entries = (
        _encode_protobuf_message({1: piece.encode(), 2: float(-rank), 3: kind})
        for rank, (piece, kind) in enumerate(pieces)
    )
    trainer_spec = _encode_protobuf_message({3: _BPE_MODEL_TYPE})
    # Disable the character map, dummy prefix, whitespace trimming and whitespace escaping.
    normaliser_spec = _encode_protobuf_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    return b"".join(
        _encode_protobuf_message({1: entry}) for entry in entries
    ) + _encode_protobuf_message({2: trainer_spec, 3: normaliser_spec})


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``token_ids`` and two checksums for verification.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` hashes the decoded bytes,
    so it matches the hash of the input text. Null or empty text produces no ids. There are no special tokens:
    ``<|endoftext|>`` is ordinary text. Rows are encoded independently, regardless of document id or duplicates.
    Time and memory are linear in text length.
    """
    token_bytes = tokenizer.token_bytes()
    substitutions = _build_unicode_substitutions()

    @F.arrow_udf("token_ids array<int>, ids_sha256 string, decoded_sha256 string")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenize = _make_pre_tokenizer(tokenizer.pattern, substitutions)
        encode_pre_token = PreTokenEncoder(tokenizer.processor()).__getitem__
        for texts in chain.from_iterable(map(portions, batches)):
            packed_ids = [
                b"".join(map(encode_pre_token, pre_tokenize(text))) for text in texts
            ]
            id_lists = list_array(
                np.frombuffer(b"".join(packed_ids), "<i4"),
                [len(ids) // 4 for ids in packed_ids],
            )
            digests = _sha256_digests(packed_ids), _sha256_digests(
                iter_values(_decode_token_ids(id_lists, token_bytes))
            )
            yield pa.StructArray.from_arrays([id_lists, *digests], _ENCODED_FIELDS)

    encoded_docs = pack(docs).withColumn(
        "encoded", encode_udf(sanitise_utf8("doc.text"))
    )
    return unpack(
        encoded_docs, **{name: F.col("encoded")[name] for name in _ENCODED_FIELDS}
    )


def decode(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is null if the list is null or contains an unknown id.

    The column is binary because a slice of a document's ids may end in the middle of a multi-byte character.
    """
    token_bytes = tokenizer.token_bytes()

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, token_bytes)

    return encoded_docs.withColumn("decoded", decode_udf("token_ids"))


@cache
def _build_unicode_substitutions() -> dict[int, str]:
    """Map each code point that ``regex`` and tiktoken classify differently to a representative of tiktoken's class.

    The libraries use different Unicode versions, and rank files assume tiktoken's pre-tokenization.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only = {}
    tiktoken_only = {}
    for pattern, representative in _CLASS_REPRESENTATIVES.items():
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(matcher.decode(matcher.encode_ordinary(all_chars)))
        regex_chars = set("".join(regex.findall(f"{pattern}+", all_chars)))
        regex_only |= dict.fromkeys(
            map(ord, regex_chars - tiktoken_chars), _OTHER_CLASS_REPRESENTATIVE
        )
        tiktoken_only |= dict.fromkeys(
            map(ord, tiktoken_chars - regex_chars), representative
        )
    return regex_only | tiktoken_only


def _make_pre_tokenizer(
    pattern: str, substitutions: Mapping[int, str]
) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that finds boundaries in the substituted text and splits the original text at them."""
    # By default the GIL is released and reacquired for every match.
    split = partial(regex.compile(pattern).findall, concurrent=False)
    range_starts, range_ends = (
        [
            chr(code)
            for code in sorted(substitutions)
            if code + step not in substitutions
        ]
        for step in (-1, 1)
    )
    substitution_regex = re.compile(
        f"[{''.join(map('{}-{}'.format, range_starts, range_ends))}]"
        if substitutions
        else "(?!)"
    )

    def pre_tokenize(text: str) -> list[str]:
        if text.isascii() or not substitution_regex.search(text):
            return split(text)
        offsets = accumulate(map(len, split(text.translate(substitutions))), initial=0)
        return [text[start:end] for start, end in pairwise(offsets)]

    return pre_tokenize


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    token_lists = list_array(
        token_bytes.take(valid_ids), id_lists.value_lengths().fill_null(0).to_numpy()
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def _sha256_digests(values: Iterable[bytes]) -> pa.Array:
    return pa.array([sha256(value).hexdigest() for value in values], pa.string())


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _ALPHABET)[0]


def _encode_protobuf_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

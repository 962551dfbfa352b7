import base64
import hashlib
import os
import random
import struct
import sys
from itertools import batched
from pathlib import Path

import pytest
import tiktoken

from meterwell.llm import bpe
from meterwell.llm.reports import VOCABULARY_FILE, corpus_tokenizer, token_digests
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import sort_rows, create_documents_df, read_rows
from tests.support import collect_sorted_rows


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_digests_match_tiktoken(spark, corpus):
    encoding = build_tiktoken_encoding(VOCABULARY_FILE)
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = encoding.encode_ordinary(text or "")
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert sort_rows(token_digests(spark, corpus)) == sort_rows(expected)


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_for_all_tokens_and_characters(spark, name):
    encoding = build_tiktoken_encoding(name)
    rng = random.Random(0)
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [token.decode(errors="ignore") for token in encoding.token_byte_values()]
    texts += [
        "".join(f"a{char}1 {char} {char}'s" for char in chunk)
        for chunk in batched(characters, 512)
    ]
    rng.shuffle(texts)
    texts += ["".join(rng.choices("aab  \n\t'sl1.=-é", k=60)) for _ in range(500)]
    tokenizer = bpe.Tokenizer.from_rank_file(Path(os.environ["TOKENIZER_DIR"], name))
    for row in (
        bpe.decode(bpe.encode(create_documents_df(spark, texts), tokenizer), tokenizer)
        .toArrow()
        .to_pylist()
    ):
        assert row["token_ids"] == encoding.encode_ordinary(row["text"])
        assert row["decoded"] == row["text"].encode()


def test_lower_ranks_merge_first_and_ranks_may_have_gaps(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 300,
    }
    encoded = bpe.encode(
        create_documents_df(spark, ["abc", "aaa"]),
        bpe.Tokenizer(bpe.serialise_model(ranks)),
    )
    assert collect_sorted_rows(encoded, "doc_id", "token_ids") == [
        (0, [97, 256]),
        (1, [300, 97]),
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        bpe.serialise_model({b"a": 0})


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[64, 65], [], None, [64, None], [-1], [50256], [10**6]]
    decoded = bpe.decode(
        create_literal_table(
            spark, enumerate(id_lists), "row int, token_ids array<int>"
        ),
        corpus_tokenizer(),
    )
    assert collect_sorted_rows(decoded, "row", "decoded") == list(
        enumerate([b"ab", b"", None, None, None, None, None])
    )


def test_decode_handles_empty_dataframe(spark):
    decoded = bpe.decode(
        create_literal_table(spark, [], "token_ids array<int>"), corpus_tokenizer()
    )
    assert (decoded.columns, decoded.collect()) == (["token_ids", "decoded"], [])


def test_pre_token_cache_is_bounded_and_skips_long_entries(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PRE_TOKENS", 3)
    encoding = build_tiktoken_encoding(VOCABULARY_FILE)
    cache = bpe.PreTokenEncoder(corpus_tokenizer().processor())
    for pre_token in [" one", " two", " three", " four", "gattaca" * 1000, " one"]:
        ids = encoding.encode_ordinary(pre_token)
        assert cache[pre_token] == struct.pack(f"<{len(ids)}I", *ids)
    assert list(cache) == [" one", " two", " four"]

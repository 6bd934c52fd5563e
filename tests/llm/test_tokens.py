import json
import random
import string
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronlens.llm.tokens.counts import TokenCounter, count_tokens
from patronlens.llm.tokens.encoding import TokenEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents, tokenizer_path
from tests.support import collect_sorted_values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\0'\u0301",
    *"stdm",
    "re",
    "ll",
    "aa",
    "The",
    "Σ",
    "12",
    "٣",
    "!",
    "日本",
    "😀",
]
texts = st.lists(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
        | st.characters(codec="utf-8")
    ).map("".join),
    min_size=1,
)


@cache
def definition(name: str) -> str:
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


def reference_token_ids(name: str, text: str) -> list[int]:
    return library(name).encode(text, add_special_tokens=False).ids


@cache
def counter() -> TokenCounter:
    return TokenCounter(json.loads(definition(BYTE_LEVEL)))


@cache
def encoder(name: str) -> TokenEncoder:
    return TokenEncoder(definition(name))


@settings(max_examples=500)
@given(texts)
def test_token_counts_match_reference_tokenizer(batch):
    assert counter().count(pa.array(batch)).tolist() == [
        len(reference_token_ids(BYTE_LEVEL, text)) for text in batch
    ]


def test_counts_tokens_in_contractions_repeated_characters_and_long_words():
    long_word = "".join(random.Random(6).choices(string.ascii_letters, k=50_000))
    batch = [
        "it's we'll ''s 's\n'd x'r",
        "e",
        "a" * 10_001,
        "=" * 999,
        " " * 77 + "x ",
        "1" * 333,
        long_word,
    ]
    assert counter().count(pa.array(batch)).tolist() == [
        len(reference_token_ids(BYTE_LEVEL, text)) for text in batch
    ]


def test_counter_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.loads(definition(WORD_LEVEL)))


@settings(max_examples=300)
@given(texts, st.sampled_from([BYTE_LEVEL, WORD_LEVEL]))
def test_token_ids_match_reference_tokenizer(batch, name):
    token_ids, offsets = encoder(name).encode(pa.array(batch))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(name, text) for text in batch
    ]


def test_uses_vectorized_merges_only_when_ids_match_reference():
    assert (encoder(WORD_LEVEL).works_by_word, encoder(BYTE_LEVEL).works_by_word) == (
        True,
        False,
    )
    rng = random.Random(7)
    text = " ".join(
        "".join(map(chr, rng.choices(range(0x540), k=3))) for _ in range(20_000)
    )
    assert encoder(WORD_LEVEL).encode(pa.array([text]))[
        0
    ].tolist() == reference_token_ids(WORD_LEVEL, text)


def test_handles_edge_case_rows():
    counts_df = count_tokens(make_edge_case_documents(), tokenizer_path(BYTE_LEVEL))
    input_texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = [
        (len(text.encode()), len(reference_token_ids(BYTE_LEVEL, text)))
        for text in input_texts
    ]
    assert collect_sorted_values(counts_df, "n_bytes", "n_tokens") == sorted(expected)

"""Count tokens per document with a byte-level BPE tokenizer, in a single scan with no shuffle."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.support.ragged import (
    from_binary,
    lengths_to_offsets,
    segment_sums,
    to_binary,
)
from patronlens.llm.support.tasks import BroadcastModel, map_texts, sanitise_text
from patronlens.llm.tokens.merging import MergeTable
from patronlens.llm.tokens.pretokens import PreTokenizer

# Unsupported: these options make an added token match only in some contexts or consume adjacent whitespace.
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. Counts match the tokenizers library.

    No special tokens are added; one that appears literally in a text counts as a single token. Texts are never
    truncated; null and empty texts have zero bytes and tokens. Null ids and duplicate rows are processed normally,
    empty input returns no rows, and other columns are ignored. The tokenizer file is only needed on the driver.
    """
    counter = BroadcastModel(
        documents.sparkSession,
        TokenCounter(json.loads(Path(tokenizer_path).read_bytes())),
    )
    return documents.select(
        "doc_id",
        F.octet_length(sanitise_text()).cast("bigint").alias("n_bytes"),
        map_texts(
            lambda texts: pa.array(counter.value.count(texts)), "bigint", "text"
        ).alias("n_tokens"),
    )


class TokenCounter:
    """Token counter built from a parsed tokenizer file. BPE runs once per distinct pre-token in a batch."""

    def __init__(self, config: dict):
        _validate_byte_level_tokenizer(config)
        self._merges = MergeTable(config["model"])
        self._pretokenizer = PreTokenizer()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = "|".join(map(re.escape, special_tokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._special:
            return self._count_ordinary(texts)
        fragments = pc.split_pattern_regex(texts, self._special)
        n_fragments = fragments.value_lengths().to_numpy()
        return (
            segment_sums(
                self._count_ordinary(fragments.flatten()),
                lengths_to_offsets(n_fragments),
            )
            + n_fragments
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = from_binary(texts)
        bounds = np.append(
            np.flatnonzero(self._pretokenizer.starts(data, offsets)), len(data)
        )
        pretokens = to_binary(data, bounds).dictionary_encode()
        token_counts = np.diff(
            self._merges.encode(*from_binary(pretokens.dictionary))[1]
        )
        return segment_sums(
            token_counts[pretokens.indices.to_numpy()], np.searchsorted(bounds, offsets)
        )


def _validate_byte_level_tokenizer(config: dict) -> None:
    pretokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pretokenizer.get("type") != "ByteLevel"
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError("only plain byte-level byte-pair tokenizers can be counted")

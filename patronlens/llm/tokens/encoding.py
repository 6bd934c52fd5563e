"""Encode text to the same ids as the tokenizers library, several times faster for word-by-word tokenizers."""

import json
from contextlib import suppress
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patronlens.llm.support.ragged import from_binary, lengths_to_offsets, to_binary
from patronlens.llm.support.words import NOT_SPACE, split_words
from patronlens.llm.tokens.merging import MergeTable

TOKEN_ID_DTYPE = np.dtype("<u4")

# Latin, Greek and Cyrillic letters. No two of these compose under Unicode normalisation.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = " It's Zoë’s\t\n\v\f\r 42nd<|endoftext|>re-run, (ΟΔΟΣ) cafe\N{COMBINING ACUTE ACCENT} x1 y_z..."


class TokenEncoder:
    """Encoder matching the tokenizer in ``tokenizer_json``, without adding special tokens, padding or truncating.

    A fast path handles tokenizers that lowercase, drop whitespace and encode each run of letters independently. Each
    word's alphabetic prefix is encoded with vectorised BPE, and only the distinct suffixes are passed to the library.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.works_by_word = False
        with suppress(ValueError):
            self._merges = MergeTable(json.loads(tokenizer_json)["model"])
            self._letters = self._plain_letters()
            probe = pa.array([_PROBE_TEXT])
            self.works_by_word = (
                self._by_word(probe)[0].tolist() == self._by_library(probe)[0].tolist()
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        return self._by_word(texts) if self.works_by_word else self._by_library(texts)

    def _by_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, encoded)))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, NOT_SPACE, fold_case=False)
        prefixes, suffixes = (
            part.dictionary_encode()
            for part in self._heads_and_rests(words.vocabulary.view(pa.string()))
        )
        suffix_tokens = to_binary(*self._by_library(suffixes.dictionary)).take(
            suffixes.indices
        )
        word_tokens = pc.binary_join_element_wise(
            self._merged(prefixes.dictionary).take(prefixes.indices), suffix_tokens, b""
        )
        data, byte_offsets = from_binary(word_tokens.take(words.codes))
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[words.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _heads_and_rests(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each word into a lowercased alphabetic prefix and the remaining suffix.

        The prefix is empty unless the leading letters are followed by an ASCII character or the end of the word.
        """
        data, offsets = from_binary(words)
        prefix_ends = (
            offsets[1:]
            - pc.binary_length(pc.utf8_ltrim(words, self._letters)).to_numpy()
        )
        can_split = (prefix_ends == offsets[1:]) | (
            np.append(data, np.uint8(0))[prefix_ends] < 0x80
        )
        bounds = np.append(
            np.column_stack(
                [offsets[:-1], np.where(can_split, prefix_ends, offsets[:-1])]
            ),
            len(data),
        )
        parts = to_binary(data, bounds).view(pa.string())
        prefix_indices = np.arange(0, len(parts), 2)
        return pc.utf8_lower(parts.take(prefix_indices)), parts.take(prefix_indices + 1)

    def _merged(self, letter_runs: pa.Array) -> pa.Array:
        ids, offsets = self._merges.encode(*from_binary(letter_runs))
        return to_binary(ids.astype(TOKEN_ID_DTYPE), offsets)

    def _plain_letters(self) -> str:
        """Return the letters that the library leaves unchanged within a word, apart from lowercasing."""
        probes = pa.array([f"a{letter}a" for letter in _LETTERS])
        matches_library = pc.equal(
            self._merged(pc.utf8_lower(probes)), to_binary(*self._by_library(probes))
        )
        return "".join(pa.array(_LETTERS).filter(matches_library).to_pylist())

"""Vectorised pre-tokenisation of text batches for byte-level tokenizers.

A pre-token is an English contraction; a run of letters, digits or other symbols with an optional leading space; or a
run of whitespace, excluding its last character when more text follows.
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LOOKAHEAD = max(map(len, _CONTRACTIONS))


class PreTokenizer:
    """Pre-tokenizer that derives character classes from the tokenizers library, to match it in any Unicode version."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, dtype=np.uint8)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking the first byte of each pre-token in a ragged array of UTF-8 texts."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        n_chars = len(char_offsets)
        codepoints = np.frombuffer(
            (str(data, "utf-8") + "\0" * _LOOKAHEAD).encode("utf-32-le"), "<u4"
        )
        char_classes = self._kinds_of(codepoints)
        is_text_start = np.zeros(len(codepoints), dtype=bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True

        is_start = is_text_start.copy()
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        is_leading_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_start[:-1] |= is_leading_space
        is_start[1:] &= ~(is_leading_space & (codepoints[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
        for contraction in _CONTRACTIONS:
            positions = apostrophes
            for step, letter in enumerate(contraction[1:], start=1):
                positions = positions[
                    (codepoints[positions + step] == ord(letter))
                    & ~is_text_start[positions + step]
                ]
            is_start[positions + 1] = False
            is_start[positions + len(contraction)] = True

        is_start_byte = np.zeros(len(data), dtype=bool)
        is_start_byte[char_offsets] = is_start[:n_chars]
        return is_start_byte

    def _kinds_of(self, codepoints: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(codepoints)
        cache_misses = np.flatnonzero(char_classes == _UNSEEN)
        for codepoint in np.unique(codepoints[cache_misses]).tolist():
            self._kinds[codepoint] = _classify_character(chr(codepoint))
        char_classes[cache_misses] = self._kinds[codepoints[cache_misses]]
        return char_classes


def _classify_character(char: str) -> int:
    """Return the class of the example that forms a single pre-token with ``char``, defaulting to whitespace."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
    return next(
        (
            char_class
            for char_class, example in examples.items()
            if len(split(example + char)) == 1
        ),
        _SPACE,
    )

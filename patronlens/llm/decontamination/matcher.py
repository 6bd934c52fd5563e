"""Convert suffix automaton matches into matched text spans and the ids of the matching benchmark items."""

import numpy as np
import pyarrow as pa

from patronlens.llm.decontamination.automaton import ROOT, SuffixAutomaton
from patronlens.llm.support.ragged import segment_ids, segment_ids_at, to_lists
from patronlens.llm.support.words import ALPHANUMERIC, split_words

MATCH_RESULT_SCHEMA = """struct<n_words:bigint, longest_match:bigint,
    spans:array<struct<first_word:bigint, words:bigint, start:bigint, end:bigint>>, items:array<string>>"""


class ItemMatcher:
    """Match texts against benchmark windows: ``window_words`` consecutive words of an item, or a whole shorter item.

    Each window maps to a unique automaton state. The windows ending at a given word are found by following suffix
    links from the state reached at that word and keeping those no longer than the current match.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = split_words(texts, ALPHANUMERIC)
        self._item_ids = item_ids
        self._vocabulary = words.vocabulary
        encoded_items = (
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        )
        self._automaton = automaton = SuffixAutomaton(
            encoded_items, len(words.vocabulary)
        )

        states, match_lengths = automaton.stream(words.codes, words.offsets)
        item_idx = segment_ids(words.offsets)
        item_width = np.minimum(np.diff(words.offsets), window_words)[item_idx]
        ends_window = match_lengths >= item_width
        ends_short_item = ends_window & (item_width < window_words)
        has_full_window = (automaton.longest[automaton.link] < window_words) & (
            automaton.longest >= window_words
        )
        self._width = np.where(has_full_window, window_words, 0)
        self._width[states[ends_short_item]] = item_width[ends_short_item]
        self._nearest_window = np.where(
            self._width > 0, np.arange(len(self._width)), automaton.link
        )
        while (
            (ancestors := self._nearest_window[self._nearest_window])
            != self._nearest_window
        ).any():
            self._nearest_window = ancestors
        windows, window_items = _distinct_pairs(
            self._nearest_window[states[ends_window]], item_idx[ends_window]
        )
        self._items_of = to_lists(pa.array(window_items), windows, len(self._width))

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return a ``MATCH_RESULT_SCHEMA`` struct for each text, merging new spans with ``previous_spans``."""
        words = split_words(texts, ALPHANUMERIC)
        states, match_lengths = self._automaton.stream(
            words.numbered_by(self._vocabulary), words.offsets
        )
        last_word_idx, windows = self._occurrences(states, match_lengths)

        previous_flat = previous_spans.flatten()
        text_starts = np.repeat(
            words.offsets[:-1], previous_spans.value_lengths().fill_null(0)
        )
        previous_starts = text_starts + previous_flat.field("first_word").to_numpy()
        text_idx, starts, ends = _merge(
            np.concatenate([last_word_idx + 1 - self._width[windows], previous_starts]),
            np.concatenate(
                [
                    last_word_idx + 1,
                    previous_starts + previous_flat.field("words").to_numpy(),
                ]
            ),
            words.offsets,
        )
        spans = pa.StructArray.from_arrays(
            [
                starts - words.offsets[text_idx],
                ends - starts,
                *words.character_spans(starts, ends),
            ],
            ["first_word", "words", "start", "end"],
        )
        longest_match = np.zeros(len(texts), dtype=np.int64)
        np.maximum.at(longest_match, segment_ids(words.offsets), match_lengths)
        matched_items = self._items(
            segment_ids_at(words.offsets, last_word_idx), windows, len(texts)
        )
        return pa.StructArray.from_arrays(
            [
                np.diff(words.offsets),
                longest_match,
                to_lists(spans, text_idx, len(texts)),
                matched_items,
            ],
            ["n_words", "longest_match", "spans", "items"],
        )

    def _occurrences(self, states: np.ndarray, match_lengths: np.ndarray) -> np.ndarray:
        """Return the last word index and the window state of every window occurrence."""
        matches = [np.zeros((2, 0), dtype=np.int64)]
        positions = np.arange(len(states))
        windows = self._nearest_window[states]
        while (active := windows != ROOT).any():
            positions = positions[active]
            windows = windows[active]
            matches.append(
                np.stack([positions, windows])[
                    :, match_lengths[positions] >= self._width[windows]
                ]
            )
            windows = self._nearest_window[self._automaton.link[windows]]
        return np.concatenate(matches, axis=1)

    def _items(
        self, text_idx: np.ndarray, windows: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_idx, windows = _distinct_pairs(text_idx, windows)
        items = self._items_of.take(windows)
        text_idx, item_idx = _distinct_pairs(
            np.repeat(text_idx, items.value_lengths()), items.flatten().to_numpy()
        )
        return to_lists(self._item_ids.take(item_idx), text_idx, num_texts)


def _merge(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent word spans within each text, returning their text indices, starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_idx = segment_ids_at(offsets, starts)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return (
        text_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left * 2**32 + right), 2**32)

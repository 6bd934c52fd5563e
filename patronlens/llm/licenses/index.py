"""An inverted index of winnowed template fingerprints (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``WINNOW_WINDOW`` consecutive trigram hashes is indexed. A text is therefore guaranteed an index
hit if it shares six consecutive words with a template, or contains the whole of a shorter template.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from patronlens.llm.support.ragged import segment_ids_at, find_in_sorted, mix64

NGRAM_WORDS = 3
WINNOW_WINDOW = 4
# Maximum net words inserted or deleted in one alignment. Short templates are limited to a quarter of their length.
MAX_DRIFT = 48
# A text must contain this fraction of a template's fingerprints. A candidate region must meet the same threshold or
# contain a passage: a run of fingerprints long and dense enough to rule out scattered boilerplate phrases.
_MIN_SHARED_FINGERPRINTS = 0.15
_PASSAGE_FINGERPRINTS, _PASSAGE_GAP_WORDS = 8, 16
# Number of extra template words to align on either side of the shared fingerprints.
_SEARCH_MARGIN_WORDS = 128


class Candidate(NamedTuple):
    """A possible match of a template ``part``, with the template's start offset between ``lowest`` and ``highest``."""

    text: int
    template: int
    lowest: int
    highest: int
    part: slice


class FingerprintIndex:
    """An inverted index over templates, given as arrays of word ids below 2 ** 21."""

    def __init__(self, templates: list[np.ndarray]):
        postings = defaultdict(list)
        self._drift, self._needed = [], []
        for template_id, word_ids in enumerate(templates):
            if len(word_ids) < NGRAM_WORDS:
                raise ValueError(
                    f"template {template_id} has fewer than {NGRAM_WORDS} words"
                )
            _, hashes = _hash_ngrams(word_ids, np.array([0, len(word_ids)]))
            fingerprint_positions = winnow(hashes).tolist()
            for position in fingerprint_positions:
                postings[int(hashes[position])].append((template_id, position))
            self._drift.append(min(MAX_DRIFT, len(word_ids) // 4))
            self._needed.append(_MIN_SHARED_FINGERPRINTS * len(fingerprint_positions))
        self._fingerprints = np.array(sorted(postings), dtype=np.uint64)
        self._postings = [
            postings[fingerprint] for fingerprint in self._fingerprints.tolist()
        ]

    def candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Candidate]:
        """Yield regions where enough fingerprints agree on a template's start offset, grouped by text, then template.

        Words outside the template vocabulary must be encoded as -1.
        """
        positions, hashes = _hash_ngrams(word_ids, offsets)
        fingerprint_ids = find_in_sorted(self._fingerprints, hashes)
        positions = positions[fingerprint_ids >= 0]
        fingerprint_ids = fingerprint_ids[fingerprint_ids >= 0]
        text_ids = segment_ids_at(offsets, positions)
        for text_id, hits in groupby(
            zip(
                text_ids.tolist(),
                (positions - offsets[text_ids]).tolist(),
                fingerprint_ids.tolist(),
            ),
            itemgetter(0),
        ):
            hits_by_template = defaultdict(list)
            for _, text_position, fingerprint_id in hits:
                for template_id, template_position in self._postings[fingerprint_id]:
                    hits_by_template[template_id].append(
                        (text_position - template_position, template_position)
                    )
            for template_id, template_hits in hits_by_template.items():
                yield from self._places(text_id, template_id, template_hits)

    def _places(
        self, text_id: int, template_id: int, hits: list[tuple[int, int]]
    ) -> Iterator[Candidate]:
        drift = self._drift[template_id]
        min_shared = self._needed[template_id]
        if len({position for _, position in hits}) < min_shared:
            return
        for cluster in _cluster_by_offset(sorted(hits), drift):
            positions = sorted({position for _, position in cluster})
            for passage in (
                [positions]
                if len(positions) >= min_shared
                else _find_passages(positions)
            ):
                part = slice(
                    max(0, passage[0] - _SEARCH_MARGIN_WORDS),
                    passage[-1] + _SEARCH_MARGIN_WORDS,
                )
                yield Candidate(
                    text_id,
                    template_id,
                    cluster[0][0] - drift,
                    cluster[-1][0] + drift,
                    part,
                )


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    min_indices = sliding_window_view(hashes, min(WINNOW_WINDOW, len(hashes))).argmin(
        axis=1
    )
    return np.unique(min_indices + np.arange(len(min_indices)))


def _hash_ngrams(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every run of ``NGRAM_WORDS`` in-vocabulary words within a text."""
    starts = np.flatnonzero(word_ids[: max(0, len(word_ids) - NGRAM_WORDS + 1)] >= 0)
    for step in range(1, NGRAM_WORDS):
        starts = starts[word_ids[starts + step] >= 0]
    starts = starts[
        starts + NGRAM_WORDS <= offsets[segment_ids_at(offsets, starts) + 1]
    ]
    return starts, mix64(
        sum(word_ids[starts + step] << 21 * step for step in range(NGRAM_WORDS))
    )


def _cluster_by_offset(
    hits: list[tuple[int, int]], drift: int
) -> list[list[tuple[int, int]]]:
    clusters = []
    for offset, position in hits:
        if not clusters or offset - clusters[-1][0][0] > drift:
            clusters.append([])
        clusters[-1].append((offset, position))
    return clusters


def _find_passages(positions: list[int]) -> list[np.ndarray]:
    runs = np.split(
        np.array(positions), 1 + np.flatnonzero(np.diff(positions) > _PASSAGE_GAP_WORDS)
    )
    return [run for run in runs if len(run) >= _PASSAGE_FINGERPRINTS]

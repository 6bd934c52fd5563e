"""Banded local alignment of a template against a text (Smith and Waterman, 1981).

An inserted or deleted section shifts the remaining text out of the band, so partial alignments are chained afterwards.
"""

from collections.abc import Iterable, Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_MATCH, _MISMATCH, _GAP, _JUMP = 2, 1, 1, 16
_MIN_PART_WORDS = 16


class Alignment(NamedTuple):
    """An alignment score and the positions of the matched words, in ascending order."""

    score: int
    in_template: np.ndarray
    in_text: np.ndarray

    @property
    def matched(self) -> int:
        return len(self.in_text)


def align(
    template: np.ndarray,
    text: np.ndarray,
    min_offset: int,
    max_offset: int,
    part: slice = slice(None),
) -> Alignment:
    """Return the best alignment, pairing template word ``i`` with text words ``i + min_offset`` to ``i + max_offset``.

    Template word ids must be non-negative. Runtime is proportional to the length of ``part`` times the band width.
    """
    width = max_offset - min_offset + 1
    template_positions = np.arange(len(template))[part]
    template = template[part]
    text_positions = template_positions[:, None] + np.arange(min_offset, max_offset + 1)
    is_match = (
        (text_positions >= 0)
        & (text_positions < len(text))
        & (text.take(text_positions, mode="clip") == template[:, None])
    )
    match_scores = np.where(is_match, _MATCH, -_MISMATCH)
    gap_penalties = np.arange(width) * _GAP
    # Row i + 1 is template word i. Each column is a diagonal, and the last one stays 0 as the band boundary.
    scores = np.zeros((len(template) + 1, width + 1), dtype=np.int64)
    for row, previous_row in enumerate(scores[:-1]):
        candidate_scores = np.maximum(
            np.maximum(previous_row[:-1] + match_scores[row], previous_row[1:] - _GAP),
            0,
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(candidate_scores + gap_penalties) - gap_penalties
        )

    row, column = divmod(int(scores.argmax()), width + 1)
    best_score, matches = int(scores[row, column]), []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                matches.append((template_positions[row], text_positions[row, column]))
        elif score == scores[row - 1, column + 1] - _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(
        best_score, *np.array(matches[::-1], dtype=np.int64).reshape(-1, 2).T
    )


def chain_alignments(parts: Iterable[Alignment], max_gap: int) -> Iterator[Alignment]:
    """Yield the best chain ending at each partial alignment of one template, with gaps of at most ``max_gap`` words."""
    active_chains = []
    for part in sorted(
        (part for part in parts if part.matched), key=lambda part: part.in_text[0]
    ):
        active_chains = [
            chain
            for chain in active_chains
            if part.in_text[0] - chain.in_text[-1] <= max_gap
        ]
        best = max(
            [part, *(_extend_alignment(chain, part) for chain in active_chains)],
            key=attrgetter("score"),
        )
        if best.matched >= _MIN_PART_WORDS:
            active_chains.append(best)
        yield best


def _extend_alignment(chain: Alignment, part: Alignment) -> Alignment:
    """Append ``part`` to ``chain`` if enough matches follow it in both template and text, otherwise return ``part``."""
    follows_chain = (part.in_template > chain.in_template[-1]) & (
        part.in_text > chain.in_text[-1]
    )
    if np.count_nonzero(follows_chain) < _MIN_PART_WORDS:
        return part
    return Alignment(
        chain.score + part.score - _MATCH * np.count_nonzero(~follows_chain) - _JUMP,
        np.concatenate([chain.in_template, part.in_template[follows_chain]]),
        np.concatenate([chain.in_text, part.in_text[follows_chain]]),
    )

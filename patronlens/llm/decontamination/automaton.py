"""A generalized suffix automaton: the minimal such automaton accepting every contiguous word sequence of any item.

It is built incrementally, one item at a time (Blumer et al., 1987), then stored in arrays for vectorized matching
across many text segments.
"""

from collections.abc import Iterable

import numpy as np

from patronlens.llm.support.ragged import find_in_sorted

ROOT = 0
_LANE_WORDS = 256


class SuffixAutomaton:
    """Suffix automaton over items given as sequences of word ids less than ``vocab_size``.

    Each state represents the word sequences that share the same end positions in the items. ``longest`` holds the
    length of each state's longest sequence, and ``link`` its suffix link to the state of the next shorter suffixes.
    """

    def __init__(self, items: Iterable[list[int]], vocab_size: int):
        builder = _Builder()
        for item in items:
            state = ROOT
            for word in item:
                state = builder.extend(state, word)
        self.link = np.array([ROOT, *builder.link[1:]])
        self.longest = np.array(builder.longest)
        self._alphabet = vocab_size
        keys = np.fromiter(
            (
                i * vocab_size + word
                for i, edges in enumerate(builder.moves)
                for word in edges
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for edges in builder.moves for target in edges.values()), np.int32
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._targets = targets[order]

    def stream(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word in a batch of texts.

        An out-of-vocabulary word (-1) ends every match, so the segments between such words are processed together
        as independent vector lanes. Long segments are split across several lanes. A lane continues into the next
        lane's range, overwriting its results, as long as the current match started before that range.
        """
        in_vocab = words >= 0
        continues_segment = np.zeros(len(words) + 1, dtype=bool)
        continues_segment[1:-1] = in_vocab[1:] & in_vocab[:-1]
        continues_segment[offsets] = False
        is_lane_start = ~continues_segment[:-1]
        is_lane_start[::_LANE_WORDS] = True
        pos = np.flatnonzero(in_vocab & is_lane_start)
        lane_end = pos - pos % _LANE_WORDS + _LANE_WORDS
        state, length = np.zeros((2, len(pos)), dtype=np.int64)
        states, lengths = np.zeros((2, len(words)), dtype=np.int64)
        while len(pos):
            self._advance(state, length, words[pos])
            states[pos], lengths[pos] = state, length
            pos += 1
            is_active = continues_segment[pos] & (pos - length < lane_end)
            pos = pos[is_active]
            lane_end = lane_end[is_active]
            state = state[is_active]
            length = length[is_active]
        return states, lengths

    def _advance(self, state: np.ndarray, length: np.ndarray, word: np.ndarray) -> None:
        """Advance each match in place, following suffix links until a transition on its next word exists.

        The root has a transition for every word in the vocabulary.
        """
        pending = np.arange(len(state))
        while len(pending):
            edge_index = find_in_sorted(
                self._keys, state[pending] * self._alphabet + word[pending]
            )
            matched = pending[edge_index >= 0]
            pending = pending[edge_index < 0]
            state[matched] = self._targets[edge_index[edge_index >= 0]]
            length[matched] += 1
            state[pending] = self.link[state[pending]]
            length[pending] = self.longest[state[pending]]


class _Builder:
    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link: list[int | None] = [None]
        self.longest = [0]

    def extend(self, last_state: int, word: int) -> int:
        """Extend the item prefix at ``last_state`` with ``word`` and return the resulting state."""
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state is not None and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state is not None:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state reached on ``word``, cloning it first if it also represents longer sequences."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state is not None and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        self.moves.append(edges)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

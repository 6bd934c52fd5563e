"""Vectorised byte-pair encoding over a batch: each pass merges the lowest-ranked pair in every sequence."""

import numpy as np
import pyarrow as pa

from patronlens.llm.support.ragged import lengths_to_offsets, find_in_sorted

_BYTE_VOCAB_SIZE = 256
# Model options that change tokenisation in ways plain BPE merging does not reproduce.
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class MergeTable:
    """BPE merge rules for the byte-level ``model`` in a tokenizer file.

    Symbol ids are assigned to the bytes first, then to their end-of-word variants if the model has them, and finally
    to the result of each merge in rank order.
    """

    def __init__(self, model: dict):
        byte_chars = _bytes_to_unicode()
        end_suffix = model.get("end_of_word_suffix")
        if (
            model.get("type") != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or not model["vocab"].keys() >= set(byte_chars)
        ):
            raise ValueError("this is not a plain byte-level byte-pair model")
        alphabet = [
            *byte_chars,
            *(char + end_suffix for char in byte_chars if end_suffix),
        ]
        symbols = {token: symbol for symbol, token in enumerate(alphabet)}
        self._alphabet_size = len(alphabet)
        self._no_merge = len(model["merges"])
        self._joinable = np.zeros(_BYTE_VOCAB_SIZE**2, dtype=bool)
        pairs = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"a merge must make a new token out of two earlier ones: {left!r} {right!r}"
                )
            pairs.append(symbols[left] << 32 | symbols[right])
            symbols[left + right] = len(symbols)
            self._joinable[symbols[left[-1]] * _BYTE_VOCAB_SIZE + symbols[right[0]]] = (
                True
            )
        self._ids = np.array(
            [model["vocab"][token] for token in symbols], dtype=np.int32
        )
        self._pairs = np.sort(pairs)
        self._ranks = np.append(np.argsort(pairs), self._no_merge).astype(np.int32)
        self._first_ranks = self._rank(
            *np.divmod(np.arange(len(alphabet) ** 2), len(alphabet))
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ragged byte sequences, returning the concatenated token ids and the offsets of each sequence."""
        symbols = data.astype(np.int32)
        is_start = np.zeros(len(data) + 1, dtype=bool)
        is_start[offsets] = True
        symbols[is_start[1:]] += self._alphabet_size - _BYTE_VOCAB_SIZE
        # Split between adjacent bytes that no merge rule joins, since no token can span them. Otherwise a very long
        # word would need a full pass for each of thousands of merge ranks.
        is_start[1:-1] |= ~self._joinable.take(
            data[:-1].astype(np.uint16) * _BYTE_VOCAB_SIZE + data[1:]
        )
        merged = self._merge(symbols, np.diff(np.flatnonzero(is_start)))
        token_starts = np.flatnonzero(merged >= 0)
        return self._ids[merged[token_starts]], np.searchsorted(token_starts, offsets)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges, returning each final symbol at the position of its first byte and -1 elsewhere.

        Sequences with no merges left are excluded from later passes.
        """
        merged = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), self._no_merge, dtype=np.int32)
        ranks[:-1] = self._first_ranks.take(
            symbols[:-1] * self._alphabet_size + symbols[1:]
        )
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != self._no_merge
            merge_mask = _drop_overlapping_pairs(is_active & (ranks == target_ranks))
            lengths = (lengths - np.add.reduceat(merge_mask, offsets[:-1]))[
                min_ranks != self._no_merge
            ]

            left_idx = np.flatnonzero(merge_mask)
            merged[positions[left_idx]], merged[positions[left_idx + 1]] = (
                ranks[left_idx] + self._alphabet_size,
                -1,
            )
            is_active[left_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            is_new = merge_mask[active_idx]
            stale_idx = np.flatnonzero(is_new[:-1] | is_new[1:])
            ranks[stale_idx] = self._rank(
                merged[positions[stale_idx]], merged[positions[stale_idx + 1]]
            )
        return merged

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Most pairs are duplicates, so each distinct pair is looked up only once."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        return self._ranks[
            find_in_sorted(self._pairs, pairs.dictionary.to_numpy())
        ].take(pairs.indices.to_numpy())


def _bytes_to_unicode() -> list[str]:
    """Map bytes to tokenizer-file characters: visible Latin-1 bytes to themselves, the rest in order from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(_BYTE_VOCAB_SIZE))
    ]


def _drop_overlapping_pairs(merge_mask: np.ndarray) -> np.ndarray:
    """Resolve overlapping merges in runs like ``aaaa`` by keeping every other pair from the left, in place."""
    if (merge_mask[1:] & merge_mask[:-1]).any():
        indices = np.flatnonzero(merge_mask)
        run_start = np.maximum.accumulate(
            np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
        )
        merge_mask[indices[(indices - run_start) % 2 == 1]] = False
    return merge_mask

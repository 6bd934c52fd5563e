import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronlens.llm.packing.differencing import partition_balanced, pack_windows
from patronlens.llm.packing.sequences import (
    SequenceFormat,
    pack_documents,
    build_piece_manifest,
)
from tests.llm.corpora import (
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    tokenizer_path,
)
from tests.support import collect_rows, collect_sorted_values

VOCABULARY = "word_bpe_49k.json"


def test_differencing_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    totals = [
        sorted(
            sum(sizes[i] for i in partition)
            for partition in partition_balanced(sizes, n_partitions)
        )
        for n_partitions in (2, 3)
    ]
    assert totals == [[14, 16], [8, 11, 11]]


@given(st.lists(st.integers(1, 40)), st.integers(1, 16), st.sampled_from([0, 0.02, 1]))
def test_packs_every_token_once_within_window_capacity(lengths, capacity, max_growth):
    windows = pack_windows(lengths, capacity, max_growth)
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    positions = [
        (item, start + offset)
        for window in windows
        for item, start, length in window
        for offset in range(length)
    ]
    assert sorted(positions) == [
        (item, offset)
        for item, length in enumerate(lengths)
        for offset in range(length)
    ]


def test_adds_windows_when_capacity_is_exceeded():
    assert [len(window) for window in pack_windows([6, 6, 6], 10, 0.02)] == [1, 1, 1]


def test_rebalancing_only_overfull_windows_keeps_fill_rate_high():
    rng = random.Random(3)
    lengths = [1 + int(rng.lognormvariate(6.5, 1)) for _ in range(4000)]
    windows = pack_windows(lengths, 4096, 0.03)
    assert sum(lengths) / (4096 * len(windows)) > 0.992
    assert sum(map(len, windows)) == sum(-(-length // 4096) for length in lengths)


def test_splits_poorly_fitting_items_instead_of_padding():
    assert len(pack_windows([51] * 200, 100, 0.02)) <= 105


def test_packed_documents_round_trip_with_bounded_padding():
    rng = random.Random(8)
    texts = [prose(rng, int(rng.lognormvariate(3, 1))) for _ in range(800)]
    sequence_format = SequenceFormat(
        capacity=256, end_id=2, pad_id=1, max_growth=0.02, pool_sequences=128
    )
    sequences_df = pack_documents(
        make_numbered_documents(texts), tokenizer_path(VOCABULARY), sequence_format
    )

    pieces_by_doc = defaultdict(dict)
    checksums = []
    padding_tokens = 0
    total_tokens = 0
    for sequence in collect_rows(sequences_df):
        token_ids = np.frombuffer(sequence["token_ids"], "<u4")
        offset = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            pieces_by_doc[piece["doc_id"]][piece["start"]] = piece_tokens = token_ids[
                offset : offset + piece["length"]
            ]
            checksums.append(
                (sequence["sequence_id"], offset, zlib.crc32(piece_tokens))
            )
            offset += piece["length"]
        assert offset == sequence["n_tokens"] and (token_ids[offset:] == 1).all()
        padding_tokens = padding_tokens + len(token_ids) - offset
        total_tokens = total_tokens + len(token_ids)

    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    for doc_id, text in enumerate(texts):
        restored_ids = np.concatenate(
            [piece_tokens for _, piece_tokens in sorted(pieces_by_doc[doc_id].items())]
        )
        assert restored_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]
    assert (
        padding_tokens / total_tokens
        < sequence_format.max_growth + 2 / sequence_format.pool_sequences
    )
    assert collect_sorted_values(
        build_piece_manifest(sequences_df), "sequence_id", "offset", "ids_crc32"
    ) == sorted(checksums)


def test_power_of_two_lengths_need_no_padding():
    assert [
        SequenceFormat(4096, 2).padding(n_tokens) for n_tokens in (1, 1023, 1024, 4096)
    ] == [0, 3073, 0, 0]


def test_handles_edge_case_rows():
    manifest_df = build_piece_manifest(
        pack_documents(
            make_edge_case_documents(),
            tokenizer_path(VOCABULARY),
            SequenceFormat(4096, 2),
        )
    )
    packed_counts = Counter()
    expected_counts = Counter()
    for doc_id, start, length, doc_tokens in collect_sorted_values(
        manifest_df, "doc_id", "start", "length", "doc_tokens"
    ):
        packed_counts[doc_id] += length
        expected_counts[doc_id] += doc_tokens * (start == 0)
    assert packed_counts == expected_counts
    assert [packed_counts[doc_id] for doc_id in (1, 2, 3, 5, None)] == [1, 1, 1, 8, 7]
    assert packed_counts[7] > 400_000

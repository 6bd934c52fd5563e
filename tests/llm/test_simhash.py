import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from patronlens.llm.dedup.components import connected_components
from patronlens.llm.dedup.hamming import build_block_masks, find_near_duplicate_edges
from patronlens.llm.dedup.simhash import find_near_duplicates
from tests.llm.corpora import (
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    table,
)
from tests.support import collect_sorted_values


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def components_of(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_fingerprints_and_components_match_brute_force():
    rng = random.Random(2)
    texts = ["", "One", "ONE  two\nÉ", "one two é", "a b c d e", "a\xa0b c\x1cd"]
    for _ in range(8):
        words = prose(rng, 300).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = {
        doc_id: min(component)
        for component in components_of(edges)
        for doc_id in component
    }
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 4
        for doc_id, component_id in component_ids.items()
    )

    rows = collect_sorted_values(
        find_near_duplicates(make_numbered_documents(texts)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [
        (fingerprint % 2**64, component_id) for _, fingerprint, component_id in rows
    ] == [
        (fingerprint, component_ids.get(doc_id, doc_id))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([10, 10**9, 10**11]))
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(
    flipped_bits, corpus_size
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(difference & mask == 0 for mask in build_block_masks(4, corpus_size))


def test_larger_corpora_use_wider_join_keys():
    assert [
        min(map(int.bit_count, build_block_masks(4, size)))
        for size in (10**6, 10**9, 10**11)
    ] == [20, 27, 32]


@pytest.mark.parametrize("cell_size", [8, 1024])
def test_skewed_buckets_preserve_connected_components(cell_size):
    rng = random.Random(3)
    base_fingerprint = -rng.getrandbits(63)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(0, 60, 3), rng.randint(4, 9)))
        for _ in range(150)
    }
    edges_df = find_near_duplicate_edges(
        table({"fingerprint": pa.int64()}, zip(fingerprints)), 4, cell_size
    )
    expected = components_of(
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    )
    assert len(expected) > 1
    assert components_of(collect_sorted_values(edges_df, "a", "b")) == expected


def test_finds_components_too_large_for_one_task():
    edges = [
        *pairwise(range(60)),
        *((1000, leaf) for leaf in range(100, 140)),
        (-5, -6),
        (-6, -5),
    ]
    edges_df = table({"a": pa.int64(), "b": pa.int64()}, [*edges, (7000, 7000)])
    nodes_by_component = defaultdict(set)
    for node, component_id in collect_sorted_values(
        connected_components(edges_df, links_per_task=3), "node", "leader"
    ):
        nodes_by_component[component_id].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == components_of(edges)


def test_handles_edge_case_rows():
    assert collect_sorted_values(
        find_near_duplicates(make_edge_case_documents()),
        "doc_id",
        "component_id",
        "component_size",
    ) == [
        (None, None, 1),
        *((doc_id, 1, 4) for doc_id in (None, 1, 2, 3)),
        (5, 5, 2),
        (5, 5, 2),
        (6, 6, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]

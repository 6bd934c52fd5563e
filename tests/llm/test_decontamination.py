import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm.decontamination.matcher import ItemMatcher
from patronlens.llm.decontamination.overlap import (
    compute_benchmark_overlap,
    decontaminate,
)
from tests.llm.corpora import (
    benchmark,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_rows, collect_sorted_values

PASSAGE = "Which planet of our sun has the most moons, and who first saw one of them"


def reference_contamination(
    text: str, items: list[str], ngram_size: int
) -> tuple[int, set[int], set[str], int]:
    words = re.findall(r"\w+", text.lower())
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in enumerate(re.findall(r"\w+", item.lower()) for item in items):
        for start in range(len(words)):
            for end in range(start + 1, len(words) + 1):
                if f" {' '.join(words[start:end])} " not in f" {' '.join(item)} ":
                    break
                longest_match = max(longest_match, end - start)
                if end - start == min(ngram_size, len(item)):
                    hit_positions |= set(range(start, end))
                    matched_ids.add(str(item_id))
    return len(words), hit_positions, matched_ids, longest_match


def digest(found: dict) -> tuple[int, set[int], set[str], int]:
    hit_positions = {
        span["first_word"] + offset
        for span in found["spans"]
        for offset in range(span["words"])
    }
    return found["n_words"], hit_positions, set(found["items"]), found["longest_match"]


def scan(texts: list[str], items: list[str], ngram_size: int) -> list[tuple]:
    matcher = ItemMatcher(
        pa.array(map(str, range(len(items))), pa.string()),
        pa.array(items, pa.string()),
        ngram_size,
    )
    null_spans = pa.nulls(
        len(texts), pa.list_(pa.struct({"first_word": pa.int64(), "words": pa.int64()}))
    )
    return list(map(digest, matcher.scan(pa.array(texts), null_spans).to_pylist()))


def sentences(vocabulary: str, max_words: int):
    return st.lists(st.sampled_from(vocabulary.split()), max_size=max_words).map(
        ", ".join
    )


@settings(max_examples=300)
@given(
    st.lists(sentences("a B c x", 25), min_size=1),
    st.lists(sentences("A b c", 8), max_size=5),
    st.integers(1, 5),
)
def test_matches_agree_with_brute_force(texts, items, ngram_size):
    assert scan(texts, items, ngram_size) == [
        reference_contamination(text, items, ngram_size) for text in texts
    ]


def test_match_spans_lane_boundaries():
    item = " ".join(random.Random(4).choices("ab", k=1500))
    assert scan([f"x {item} x"], [item], 1400) == [
        (1502, set(range(1, 1501)), {"0"}, 1500)
    ]


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_overlap_is_independent_of_benchmark_block_size(block_bytes):
    rng = random.Random(5)
    items = [prose(rng, n_words) for n_words in (3, 13, 14, 20, 30, 40)]
    texts = [
        " ".join(item[rng.choice([0, 20]) :] for item in rng.sample(items, 3))
        for _ in range(20)
    ] * 2
    rows = collect_rows(
        compute_benchmark_overlap(
            make_numbered_documents(texts),
            benchmark(enumerate(items)),
            block_bytes=block_bytes,
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert digest(row) == reference_contamination(texts[row["doc_id"]], items, 13)
        assert row["n_hit"] == len(digest(row)[1])


def test_contamination_threshold_is_five_percent_and_item_ids_sort_as_strings():
    texts = [f"{PASSAGE} {'word ' * n_filler_words}" for n_filler_words in (304, 305)]
    benchmark_df = benchmark(
        [
            (9, PASSAGE),
            (10, PASSAGE),
            (10, PASSAGE),
            (None, PASSAGE),
            (11, None),
            (12, "?!"),
        ]
    )
    overlap_df = compute_benchmark_overlap(make_numbered_documents(texts), benchmark_df)
    assert collect_sorted_values(
        overlap_df, "n_words", "n_hit", "contaminated", "items"
    ) == [
        (320, 16, True, ["10", "9"]),
        (321, 16, False, ["10", "9"]),
    ]


def test_removes_long_spans_from_retained_documents():
    filler = "émé " * 400
    texts = [
        PASSAGE,
        f"{filler}({PASSAGE.upper()})? {filler}{PASSAGE}",
        f"{filler}short item",
        None,
    ]
    cleaned_df = decontaminate(
        make_numbered_documents(texts), benchmark([(1, PASSAGE), (2, "short item")])
    )
    assert collect_sorted_values(cleaned_df, "doc_id", "text") == [
        (1, f"{filler}()? {filler}"),
        (2, texts[2]),
        (3, None),
    ]


def test_handles_edge_case_rows():
    overlap_df = compute_benchmark_overlap(
        make_edge_case_documents(), benchmark([(1, "ROW twice"), (2, "without")])
    )
    assert overlap_df.count() == 10
    assert collect_sorted_values(
        overlap_df.filter("contaminated"), "doc_id", "n_hit"
    ) == [(None, 1), (5, 2), (5, 2)]
    assert collect_sorted_values(overlap_df.filter("n_words = 0"), "doc_id") == [
        None,
        1,
        2,
        3,
    ]


def test_empty_benchmark_produces_no_matches():
    assert collect_sorted_values(
        compute_benchmark_overlap(make_numbered_documents([PASSAGE]), benchmark([])),
        "n_words",
        "n_hit",
    ) == [(16, 0)]

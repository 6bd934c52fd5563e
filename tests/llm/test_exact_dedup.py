import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from patronlens.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from patronlens.llm.dedup.survivors import deduplicate_by_group, row_key
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
)
from tests.support import collect_sorted_values


@pytest.mark.parametrize("bitmap_words", [1, 2**21])
def test_groups_match_brute_force_regardless_of_bitmap_size(bitmap_words):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé \t\n\x0b\x0c\r\xa0", k=rng.randint(0, 6)))
        for _ in range(600)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", text)].append(doc_id)
    duplicates_df = find_exact_duplicates(
        make_numbered_documents(texts), prefix_characters=2, bitmap_words=bitmap_words
    )
    assert collect_sorted_values(
        duplicates_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sorted(
        (doc_id, group[0], len(group), doc_id == group[0])
        for group in groups.values()
        for doc_id in group
    )


def test_computes_digest_only_for_rows_sharing_length_and_prefix():
    duplicates_df = find_exact_duplicates(
        make_numbered_documents(["abc1", "abc2", "xyz1", "abc12", "abc1"]),
        prefix_characters=3,
    )
    assert collect_sorted_values(
        duplicates_df.filter(F.col("digest").isNotNull()), "doc_id"
    ) == [0, 1, 4]


def test_handles_edge_case_rows():
    assert collect_sorted_values(
        find_exact_duplicates(make_edge_case_documents()),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (5, 5, 2, True),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]


def test_keeps_one_row_per_group_when_ids_tie():
    deduplicated_df = drop_exact_duplicates(
        documents([(4, "a  b"), (4, "a b"), (9, "a\tb"), (8, "c"), (None, "c")])
    )
    assert collect_sorted_values(deduplicated_df, "doc_id") == [4, 8]


@pytest.mark.parametrize("limit", [0, 100])
def test_keeps_same_rows_with_and_without_broadcast(limit):
    docs_df = make_numbered_documents(["a", "b", "a", "c", "b", "d"])
    members_df = docs_df.filter(F.col("text") < "c").select(
        row_key(), F.col("text").alias("group")
    )
    assert collect_sorted_values(
        deduplicate_by_group(docs_df, members_df, limit), "doc_id"
    ) == [0, 1, 3, 5]

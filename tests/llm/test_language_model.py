import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronlens.llm.language_model import scoring
from patronlens.llm.language_model.mixture import (
    fit_bucket,
    build_surprisal_histogram,
    weight_table,
)
from patronlens.llm.language_model.scoring import score_documents
from patronlens.llm.language_model.varints import pack, unpack
from tests.llm.corpora import make_numbered_documents, make_edge_case_documents
from tests.support import collect_rows, collect_sorted_values

END = " end"


def generate_markov_text(rng: random.Random) -> str:
    """Generate text in which each word is usually determined by the previous two."""
    words = [rng.randrange(12), rng.randrange(12)]
    for _ in range(rng.randrange(60)):
        words.append(
            (words[-1] + 5 * words[-2]) % 12
            if rng.random() < 0.85
            else int(rng.paretovariate(0.7))
        )
    return " ".join(f"W{word}" for word in words)


def ngrams(text: str) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [None, None, *text.lower().split(), END]
    return [
        [tuple(tokens[i - context_size : i + 1]) for context_size in range(3)]
        for i in range(2, len(tokens))
    ]


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2000, "ngrams_per_shard": 300}])
def test_scores_match_brute_force_and_beat_unigram_baseline(sizes, monkeypatch):
    rng, weight_tables = random.Random(9), []
    texts = [generate_markov_text(rng) for _ in range(300)]
    monkeypatch.setattr(
        scoring,
        "weight_table",
        lambda *args: weight_tables.append(weight_table(*args)) or weight_tables[0],
    )
    scored_rows = collect_rows(
        score_documents(
            make_numbered_documents(texts), held_out=F.col("doc_id") < 50, **sizes
        )
    )

    train_ngrams = [
        ngram
        for text in texts[50:]
        for token_ngrams in ngrams(text)
        for ngram in token_ngrams
    ]
    ngram_counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts) + 1

    def interpolate_probability(token_ngrams: list[tuple]) -> float:
        usable_ngrams = [ngram for ngram in token_ngrams if context_counts[ngram[:-1]]]
        bucket = 64 * len(usable_ngrams) + (
            context_counts[usable_ngrams[-1][:-1]].bit_length()
            if len(usable_ngrams) > 1
            else 0
        )
        weights = weight_tables[0][bucket, : len(usable_ngrams) + 1]
        assert weights.sum() == pytest.approx(1)
        return weights @ [
            1 / vocab_size,
            *(
                ngram_counts[ngram] / context_counts[ngram[:-1]]
                for ngram in usable_ngrams
            ),
        ]

    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        doc_ngrams = ngrams(texts[row["doc_id"]])
        unigram_counts = [ngram_counts[token_ngrams[0]] for token_ngrams in doc_ngrams]
        assert (row["n_tokens"], row["n_known"]) == (
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
        )
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] < 50,
            context_counts[()],
        )
        base_score = sum(
            math.log10((count + 0.5) / (context_counts[()] + vocab_size / 2))
            for count in unigram_counts
        )
        assert row["base_score"] == pytest.approx(base_score)
        assert row["score"] == pytest.approx(
            sum(
                math.log10(interpolate_probability(token_ngrams))
                for token_ngrams in doc_ngrams
            )
        )
    held_out_rows = [row for row in scored_rows if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > 0.6 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_expectation_maximisation_recovers_known_mixture_weights():
    component_probs = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.5, 0.5, 0, 0], [1, 0, 0, 0]]
    )
    tokens = np.random.default_rng(1).choice(
        4, 200_000, p=[0.2, 0.3, 0.5] @ component_probs
    )
    fitted = fit_bucket(
        build_surprisal_histogram(
            np.full(len(tokens), 130), list(component_probs[:, tokens])
        )
    )
    assert fitted["weights"][0].as_py() == pytest.approx([0.2, 0.3, 0.5], abs=0.01)


@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_encoding_round_trips(sequences):
    offsets = np.cumsum([0, *map(len, sequences)])
    packed = pack(np.array(sum(sequences, []), dtype=np.int64), offsets)
    assert [unpack(pa.array([binary])).tolist() for binary in packed] == sequences


def test_handles_edge_case_rows():
    scored_df = score_documents(
        make_edge_case_documents(), held_out=F.col("doc_id") == 5
    )
    rows = collect_sorted_values(
        scored_df, "doc_id", "held_out", "n_tokens", "n_known", "score"
    )
    assert [row[:4] for row in rows[:7]] == [
        (None, False, 1, 1),
        (None, False, 6, 6),
        *((doc_id, False, 1, 1) for doc_id in (1, 2, 3)),
        *[(5, True, 4, 2)] * 2,
    ]
    assert len(rows) == 10 and all(-math.inf < row[4] < 0 for row in rows)


def test_scores_are_zero_without_training_documents():
    scored_df = score_documents(
        make_numbered_documents(["a b", None]), held_out=True, order=2
    )
    assert (
        collect_sorted_values(
            scored_df, "train_tokens", "n_known", "base_score", "score"
        )
        == [(0, 0, 0.0, 0.0)] * 2
    )

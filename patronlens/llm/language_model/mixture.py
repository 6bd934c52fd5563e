"""Deleted interpolation (Jelinek and Mercer, 1980): a mixture of the maximum-likelihood estimates of all orders.

Order 0 is uniform over the vocabulary plus one unknown token. The weights depend on a token's bucket, which combines
its longest context seen in training with the log2 of that context's count. Orders beyond that context get zero weight,
so every mixture is a proper distribution.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronlens.llm.language_model.blocks import Block

_LEVELS = 64
# Held-out tokens are grouped by surprisal, quantised to a quarter of a bit, which bounds the rows per bucket.
_STEPS_PER_DOUBLING = 4
_ZERO_PROBABILITY_SURPRISAL = 2**13
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6


class CorpusSize(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int


def estimate_probabilities(
    block: Block, counts: list[np.ndarray], size: CorpusSize
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under each order, starting from order 0."""
    context_counts = [
        size.tokens,
        *(block.preceding(lower_order, size.documents) for lower_order in counts[:-1]),
    ]
    buckets = np.full(len(counts[0]), _LEVELS if size.tokens else 0, dtype=np.int32)
    for order, context_count in enumerate(context_counts[1:], start=2):
        np.copyto(
            buckets,
            order * _LEVELS + np.frexp(context_count)[1],
            where=context_count > 0,
        )
    uniform = np.broadcast_to(1 / (size.vocabulary + 1), len(buckets))
    return buckets, [
        uniform,
        *(
            count / np.maximum(context_count, 1)
            for count, context_count in zip(counts, context_counts)
        ),
    ]


def surprisal_columns(order: int) -> list[str]:
    return [f"surprise_{n}" for n in range(order + 1)]


def build_surprisal_histogram(
    buckets: np.ndarray, probabilities: list[np.ndarray]
) -> pa.Table:
    """Count ``tokens`` grouped by bucket and by quantised surprisal under each order."""
    columns = {"bucket": buckets}
    for name, probability in zip(
        surprisal_columns(len(probabilities) - 1), probabilities
    ):
        with np.errstate(divide="ignore"):
            surprisal = np.rint(np.log2(probability) * -_STEPS_PER_DOUBLING)
        columns[name] = np.minimum(surprisal, _ZERO_PROBABILITY_SURPRISAL).astype(
            np.int16
        )
    histogram = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return histogram.rename_columns({"count_all": "tokens"})


def fit_bucket(held_out: pa.Table) -> pa.Table:
    """Fit ``weights`` to one bucket's rows from :func:`build_surprisal_histogram` by expectation-maximisation.

    Each usable order gets a pseudocount of one token, so no order has zero weight in a sparse bucket.
    """
    bucket = held_out["bucket"][0].as_py()
    surprisals = np.column_stack(
        [held_out[name] for name in surprisal_columns(bucket // _LEVELS)]
    )
    likelihoods = np.exp2(surprisals / -_STEPS_PER_DOUBLING)
    token_counts = held_out["tokens"].to_numpy()
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = 1 + weights * (
            token_counts / (likelihoods @ weights) @ likelihoods
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return pa.table({"bucket": pa.array([bucket], pa.int32()), "weights": [weights]})


def weight_table(fitted_weights: dict[int, list[float]], order: int) -> np.ndarray:
    """Build a row of weights per bucket. Unfitted buckets fall back to the next rarer bucket, or to uniform weights."""
    table = np.zeros(((order + 1) * _LEVELS, order + 1))
    for max_order in range(order + 1):
        weights = 1 / (max_order + 1)
        for bucket in range(max_order * _LEVELS, (max_order + 1) * _LEVELS):
            table[bucket, : max_order + 1] = weights = fitted_weights.get(
                bucket, weights
            )
    return table

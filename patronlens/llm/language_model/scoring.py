"""Train an interpolated n-gram model on a subset of the documents and score all of them."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.llm.language_model.blocks import (
    BLOCK_BYTES,
    DELETED,
    RETAINED,
    SCORED_ONLY,
    Block,
    encode_blocks,
)
from patronlens.llm.language_model.counts import (
    NGRAMS_PER_SHARD,
    count_ngrams,
    map_counted_blocks,
)
from patronlens.llm.language_model.mixture import (
    CorpusSize,
    estimate_probabilities,
    fit_bucket,
    surprisal_columns,
    build_surprisal_histogram,
    weight_table,
)
from patronlens.llm.support.ragged import segment_sums
from patronlens.llm.support.tasks import sanitise_text
from patronlens.operators.grouping import union_by_name

ORDER = 3
# One fold of the training documents is excluded from the counts while the weights are fitted on it.
DELETED_INTERPOLATION_FOLDS = 8

_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    documents: DataFrame,
    *,
    held_out: Column | bool = False,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
) -> DataFrame:
    """Train an n-gram model on all rows except those where ``held_out`` is true, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Text is split on ASCII whitespace, with A to Z lower-cased and an end-of-sequence (EOS) token appended. ``score`` is
    the log10 probability of the whole text, regardless of length. ``base_score`` is a unigram baseline with add-0.5
    smoothing. ``n_known`` is the number of in-vocabulary tokens. Training documents contribute to the counts, so their
    scores are comparable with each other but not with those of held-out documents.

    Null or empty text is scored as a single EOS token. A null ``held_out`` is treated as false. Null ids and duplicate
    rows are counted and scored normally. Without training data, both scores are 0. Empty input returns no rows, and
    extra columns are ignored.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1: {order}")
    is_deleted = F.pmod(F.xxhash64("doc_id"), DELETED_INTERPOLATION_FOLDS) == 0
    role = (
        F.when(F.lit(held_out), SCORED_ONLY)
        .when(is_deleted, DELETED)
        .otherwise(RETAINED)
    )
    input_df = documents.select(
        F.col("doc_id").cast("bigint"),
        sanitise_text().alias("text"),
        role.alias("role"),
    )
    blocks_df = encode_blocks(input_df, block_bytes)

    sizes = np.zeros((3, 2), dtype=np.int64)
    for role, *size in blocks_df.groupBy("role").sum("documents", "tokens").collect():
        sizes[role] = size
    responses_by_order = [
        count_ngrams(blocks_df, n, int(sizes[:, 1].sum()), ngrams_per_shard)
        for n in range(1, order + 1)
    ]
    shard_sizes_df = (
        responses_by_order[0]
        .groupBy("shard")
        .agg(F.max("distinct_in_shard").alias("words"))
    )
    vocab_size = shard_sizes_df.select(F.sum("words")).first()[0] or 0
    responses_df = union_by_name(*responses_by_order)

    weights = _fit_weights(
        blocks_df,
        responses_df,
        order,
        CorpusSize(*sizes[RETAINED].tolist(), vocab_size),
    )
    train_size = CorpusSize(*(sizes[RETAINED] + sizes[DELETED]).tolist(), vocab_size)
    scores_df = map_counted_blocks(
        blocks_df,
        responses_df,
        "totals",
        partial(_score_block, size=train_size, weights=weights),
        _SCORES_SCHEMA,
    )
    train_tokens = F.lit(train_size.tokens).cast("bigint").alias("train_tokens")
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _fit_weights(
    blocks_df: DataFrame, responses_df: DataFrame, order: int, retained: CorpusSize
) -> np.ndarray:
    """Fit the mixture weights on the DELETED documents, using counts from the RETAINED documents."""

    def build_histogram(block: Block, counts: list[np.ndarray]) -> pa.Table:
        return build_surprisal_histogram(
            *estimate_probabilities(block, counts, retained)
        )

    surprisal_cols = surprisal_columns(order)
    schema = ", ".join(
        [
            "bucket int",
            *(f"{name} smallint" for name in surprisal_cols),
            "tokens bigint",
        ]
    )
    block_histograms_df = map_counted_blocks(
        blocks_df.filter(F.col("role") == DELETED),
        responses_df,
        "retained",
        build_histogram,
        schema,
    )
    histogram_df = block_histograms_df.groupBy("bucket", *surprisal_cols).agg(
        F.sum("tokens").alias("tokens")
    )
    weights_df = histogram_df.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket int, weights array<double>"
    )
    return weight_table(dict(weights_df.collect()), order)


def _score_block(
    block: Block, counts: list[np.ndarray], size: CorpusSize, weights: np.ndarray
) -> pa.Table:
    buckets, probabilities = estimate_probabilities(block, counts, size)
    interpolated_probs = sum(
        weight[buckets] * probability
        for weight, probability in zip(weights.T, probabilities)
    )
    baseline_probs = (counts[0] + 0.5) / (size.tokens + 0.5 * (size.vocabulary + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(block.doc_ids), block.role == SCORED_ONLY),
            "n_tokens": np.diff(block.offsets),
            "n_known": segment_sums(counts[0] > 0, block.offsets),
            "base_score": np.add.reduceat(np.log10(baseline_probs), block.offsets[:-1]),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.offsets[:-1]),
        }
    )

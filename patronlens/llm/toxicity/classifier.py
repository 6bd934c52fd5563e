"""Sparse logistic regression on word and stem term-frequency scores, trained on soft labels.

Training starts from a seed lexicon and uses greedy forward selection to add the term that best explains the residuals.
This keeps the feature set small and interpretable, and stops long texts from accumulating thousands of small weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from patronlens.llm.support.tasks import text_slices
from patronlens.llm.toxicity.terms import (
    FITTING_SLICE_BYTES,
    Lexicon,
    count_terms,
    term_frequency_score,
    lexicon_scores,
    extract_repeated_terms,
)

MAX_TERMS = 200
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50
# Damps the gain of rare terms, so a term must correct several predictions to be selected.
_MIN_CURVATURE = 0.25


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic model whose toxicity log-odds are ``bias`` plus the weighted sum of term-frequency scores."""

    features: tuple[Lexicon, ...]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(self.bias + lexicon_scores(texts, self.features) @ self.weights)
        )


def fit_classifier(
    texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray, seed: Lexicon
) -> LinearClassifier:
    """Fit a classifier to soft ``labels`` (toxicity probabilities). With no training texts, it always scores 0.5."""
    if not len(texts):
        return LinearClassifier((seed,), np.zeros(1), 0.0)
    terms = extract_repeated_terms(texts.filter(labels >= 0.5))
    candidates = _TermMatrix(texts, terms)
    features = [seed]
    seed_scores = np.vstack(
        [
            lexicon_scores(texts[batch], features)
            for batch in text_slices(texts, FITTING_SLICE_BYTES)
        ]
    )
    design = np.column_stack([np.ones(len(texts)), seed_scores])
    weights = _maximise_likelihood(design, labels, sample_weights, np.zeros(2))
    unused = np.ones(len(terms), dtype=bool)
    while len(features) <= MAX_TERMS:
        probs = _sigmoid(design @ weights)
        gradient = candidates.weighted_sums(sample_weights * (labels - probs), power=1)
        curvature = candidates.weighted_sums(
            sample_weights * probs * (1 - probs), power=2
        )
        gain = (
            (unused & (gradient > 0)) * gradient**2 / (2 * (curvature + _MIN_CURVATURE))
        )
        # Stop at roughly the gain that the best of this many uninformative terms would reach by chance.
        if gain.max(initial=0) <= np.log(len(terms) + 1):
            break
        best_idx = np.argmax(gain)
        unused[best_idx] = False
        features.append((terms[best_idx].as_py(),))
        design = np.column_stack([design, candidates.column(best_idx)])
        weights = _maximise_likelihood(
            design, labels, sample_weights, np.append(weights, 0)
        )
    return LinearClassifier(tuple(features), weights[1:], float(weights[0]))


class _TermMatrix:
    """Sparse document-term matrix of term-frequency scores, stored as batches in coordinate (COO) format."""

    def __init__(self, texts: pa.Array, terms: pa.Array):
        self._texts = len(texts)
        self._terms = len(terms)
        self._parts = []
        for batch in text_slices(texts, FITTING_SLICE_BYTES):
            rows, cols, term_counts, word_counts = count_terms(texts[batch], terms)
            values = term_frequency_score(term_counts, word_counts[rows]).astype(
                np.float32
            )
            self._parts.append(
                ((rows + batch.start).astype(np.int32), cols.astype(np.int32), values)
            )

    def weighted_sums(self, row_weights: np.ndarray, power: int) -> np.ndarray:
        return sum(
            np.bincount(cols, row_weights[rows] * values**power, self._terms)
            for rows, cols, values in self._parts
        )

    def column(self, term_idx: int) -> np.ndarray:
        return sum(
            np.bincount(rows, values * (cols == term_idx), self._texts)
            for rows, cols, values in self._parts
        )


def _maximise_likelihood(
    design: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run Newton's method from the initial ``weights``, halving each step until the loss does not increase."""

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _L2_PENALTY * coefs @ coefs / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = (sample_weights * (labels - probs)) @ design - _L2_PENALTY * weights
        hessian = design.T * (
            sample_weights * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

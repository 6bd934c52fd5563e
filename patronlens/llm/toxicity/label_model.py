"""A generative model of labeling function (LF) errors, fitted on mostly unlabeled texts.

The latent class determines how likely each LF is to fire. To avoid double-counting LFs that are correlated within a
class, each may also depend on one parent LF, forming a forest of the strongest dependencies (Chow and Liu, 1968).
Expectation-maximization (EM) alternates between computing posteriors and estimating the vote rates and forest edges.
"""

from dataclasses import dataclass

import numpy as np

# Prior with a pseudocount of one text: an LF rarely fires on clean texts and often fires on toxic ones.
_PRIOR_VOTE_RATES = np.array([0.01, 0.3])
# EM initialization: the probability that a text with no votes is clean, and the multiplier applied per vote.
_CLEAN_IF_SILENT, _CLEAN_PER_VOTE = 0.99, 0.3
_ITERATIONS = 50


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[c, j, p]`` is the probability that LF ``j`` fires given class ``c`` and vote ``p`` from LF ``parents[j]``.
    Class 1 is toxic. Root LFs have parent -1, which is treated as an LF that always abstains. ``accuracies`` is each
    LF's precision, smoothed by adding one true positive.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    @property
    def is_reliable(self) -> np.ndarray:
        """Boolean mask of the LFs whose vote at least doubles the odds of a text being toxic."""
        return self.accuracies >= 2 * self.toxic_share / (1 + self.toxic_share)

    def likelihoods(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each class and each vote bitmask from :meth:`Voters.vote`."""
        vote_matrix = _unpack_votes(votes, len(self.parents))
        rates = self.rates[
            :,
            np.arange(len(self.parents)),
            _get_parent_votes(vote_matrix, self.parents),
        ]
        return np.where(vote_matrix, rates, 1 - rates).prod(axis=2) * [
            [1 - self.toxic_share],
            [self.toxic_share],
        ]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the toxicity probability given the votes."""
        p_clean, p_toxic = self.likelihoods(votes)
        return p_toxic / (p_clean + p_toxic)


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, num_lfs: int
) -> LabelModel:
    """Fit the model to text ``counts`` grouped by vote bitmask and label. A label is 0, 1, or NaN if unknown.

    Both dependency edges and the latent class can explain agreement between LFs, so one model is fitted per edge count.
    Models are ranked by agreement with the initial estimate of which LFs are reliable, then by log-likelihood with a
    complexity penalty.
    """
    vote_matrix = _unpack_votes(votes, num_lfs)

    def m_step(posteriors: np.ndarray, num_edges: int) -> LabelModel:
        posteriors = np.where(np.isnan(labels), posteriors, labels)
        return _estimate_parameters(
            vote_matrix, np.stack([1 - posteriors, posteriors]) * counts, num_edges
        )

    def run_em(num_edges: int) -> LabelModel:
        model = m_step(initial_posteriors, num_edges)
        for _ in range(_ITERATIONS):
            model = m_step(model.posterior(votes), num_edges)
        return model

    def score_model(model: LabelModel) -> tuple[int, float]:
        likelihood = (model.likelihoods(votes) * [labels != 1, labels != 0]).sum(axis=0)
        penalty = np.count_nonzero(model.parents >= 0) * np.log(counts.sum() + 2)
        return (
            np.count_nonzero(model.is_reliable == initially_reliable),
            counts @ np.log(likelihood) - penalty,
        )

    initial_posteriors = _initialise_posteriors(votes, labels, counts)
    initially_reliable = m_step(initial_posteriors, num_edges=0).is_reliable
    return max(map(run_em, range(num_lfs)), key=score_model)


def _initialise_posteriors(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the toxic rate among labeled texts with the same votes, smoothed by one pseudocount based on vote count."""
    _, pattern_idx = np.unique(votes, return_inverse=True)
    num_toxic, num_labeled = (
        np.bincount(pattern_idx, counts * mask)[pattern_idx]
        for mask in (labels == 1, ~np.isnan(labels))
    )
    return (
        num_toxic + 1 - _CLEAN_IF_SILENT * _CLEAN_PER_VOTE ** np.bitwise_count(votes)
    ) / (num_labeled + 1)


def _estimate_parameters(
    vote_matrix: np.ndarray, class_counts: np.ndarray, num_edges: int
) -> LabelModel:
    """Estimate model parameters from the expected text counts per class and vote pattern."""
    parents = _build_dependency_forest(vote_matrix, class_counts, num_edges)
    parent_one_hot = np.eye(2)[_get_parent_votes(vote_matrix, parents)]
    total_counts = np.einsum("cr,rjp->cjp", class_counts, parent_one_hot)
    vote_counts = np.einsum(
        "cr,rjp->cjp", class_counts, parent_one_hot * vote_matrix[:, :, None]
    )
    false_positives, true_positives = vote_counts.sum(axis=2)
    return LabelModel(
        toxic_share=float((class_counts[1].sum() + 1) / (class_counts.sum() + 2)),
        parents=parents,
        rates=(vote_counts + _PRIOR_VOTE_RATES[:, None, None]) / (total_counts + 1),
        accuracies=(true_positives + 1) / (false_positives + true_positives + 1),
    )


def _build_dependency_forest(
    vote_matrix: np.ndarray, class_counts: np.ndarray, num_edges: int
) -> np.ndarray:
    """Return each LF's parent in the Chow-Liu tree, keeping the top ``num_edges`` by conditional mutual information."""
    num_lfs = vote_matrix.shape[1]
    outcomes = np.hstack([1 - vote_matrix, vote_matrix]).astype(float)
    gain = np.zeros((num_lfs, num_lfs))
    for counts in class_counts:
        joint_counts = outcomes.T * counts @ outcomes
        expected_counts = np.outer(
            joint_counts.diagonal(), joint_counts.diagonal()
        ) / max(counts.sum(), 1e-9)
        mutual_info = joint_counts * np.log(
            (joint_counts + 1e-9) / (expected_counts + 1e-9)
        )
        gain += mutual_info.reshape(2, num_lfs, 2, num_lfs).sum(axis=(0, 2))

    parents = np.full(num_lfs, -1)
    best_gain = np.zeros(num_lfs)
    unvisited = np.ones(num_lfs, dtype=bool)
    for _ in range(num_lfs):
        node = np.argmax(np.where(unvisited, best_gain, -1))
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    parents[np.argsort(-best_gain)[num_edges:]] = -1
    return parents


def _unpack_votes(votes: np.ndarray, num_lfs: int) -> np.ndarray:
    return votes[:, None] >> np.arange(num_lfs) & 1


def _get_parent_votes(vote_matrix: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return vote_matrix[:, parents] * (parents >= 0)

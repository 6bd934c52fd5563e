"""Beta distribution utilities for Thompson sampling: deterministic samples and per-arm win probabilities."""

import sys
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors can run its UDFs without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ShapeParams = Sequence[tuple[float, float]]
PairwiseWinTables = dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_DRAW_STEPS = 256
_SCORE_DIFF_STEPS = 1024
_CHUNK_ROWS = 512
_CDF_POINTS = 4001

# Smallest win probability the numerical integration can distinguish from zero.
MIN_PROBABILITY = 0.5 / _DRAW_STEPS


def beta_draws(seeds: Column, shapes: ShapeParams) -> Column:
    """Return an array with one sample per (alpha, beta) in ``shapes``, given an equally long array of bigint seeds.

    Each sample depends only on its seed, so row order and task retries do not affect it.
    """

    def sample_batch(batch: pa.Array) -> pa.Array:
        columns = zip(_to_matrix(batch, len(shapes)).T, shapes)
        return _to_list_array(
            np.column_stack([sample_beta(column, *shape) for column, shape in columns])
        )

    return F.arrow_udf(sample_batch, "array<double>")(seeds)


def win_probabilities(scores: Column, shapes: ShapeParams) -> Column:
    """Return the probability that each score in the array is the highest after adding each arm's Beta sample."""

    def integrate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        win_tables = build_pairwise_win_tables(shapes)
        for batch in batches:
            yield _to_list_array(
                integrate_win_probabilities(_to_matrix(batch, len(shapes)), win_tables)
            )

    return F.arrow_udf(integrate_batches, "array<double>")(scores)


def sample_beta(seeds: np.ndarray, alpha: float, beta: float) -> np.ndarray:
    """Sample X / (X + Y) for Gamma variates X and Y, in log space to avoid underflow with very small shapes."""
    rng_state = seeds.astype(np.uint64)
    log_x = _sample_log_gamma(rng_state, alpha)
    log_y = _sample_log_gamma(rng_state, beta)
    return np.exp(log_x - np.logaddexp(log_x, log_y))


def build_cdf_table(alpha: float, beta: float) -> tuple[np.ndarray, np.ndarray]:
    """Return grid points in (0, 1) and the Beta CDF at each point.

    The density is integrated in log-odds space, where it is smooth and unimodal for all parameters.
    """
    peak_width = min(1.0, np.sqrt(1 / alpha + 1 / beta))
    grid_limit = np.arcsinh(10 + 20 / (min(alpha, beta) * peak_width))
    log_odds = np.log(alpha / beta) + peak_width * np.sinh(
        np.linspace(-grid_limit, grid_limit, _CDF_POINTS)
    )
    log_x = -np.logaddexp(0, -log_odds)
    log_one_minus_x = -np.logaddexp(0, log_odds)
    log_density = alpha * log_x + beta * log_one_minus_x
    density = np.exp(log_density - log_density.max())
    cumulative_mass = np.append(
        0, np.cumsum((density[1:] + density[:-1]) * np.diff(log_odds))
    )
    return np.exp(log_x), cumulative_mass / cumulative_mass[-1]


def build_pairwise_win_tables(shapes: ShapeParams) -> PairwiseWinTables:
    """Tabulate the probability that each arm beats each other arm, by score difference and the arm's sample.

    Samples are evenly spaced quantiles of the arm's distribution. Score differences are evenly spaced quantiles of
    the difference between the two arms' samples. Each table includes bin edges for looking up the nearest one.
    """
    cdf_tables = [build_cdf_table(*shape) for shape in shapes]
    samples = [
        np.interp((np.arange(_DRAW_STEPS) + 0.5) / _DRAW_STEPS, cdf, points)
        for points, cdf in cdf_tables
    ]
    win_tables = {}
    for arm, other_arm in permutations(range(len(shapes)), 2):
        diffs = np.sort(np.subtract.outer(samples[other_arm], samples[arm]), axis=None)
        diff_quantiles = diffs[
            np.linspace(0, diffs.size - 1, 2 * _SCORE_DIFF_STEPS + 1).astype(int)
        ]
        pair_probs = np.interp(
            np.add.outer(diff_quantiles[::2], samples[arm]), *cdf_tables[other_arm]
        )
        win_tables[arm, other_arm] = diff_quantiles[1::2], pair_probs.astype(np.float32)
    return win_tables


def integrate_win_probabilities(
    scores: np.ndarray, win_tables: PairwiseWinTables
) -> np.ndarray:
    """Compute each arm's probability of beating all other arms, averaged over its samples.

    The probability is non-decreasing in the sample and in each score difference, and both are discretized in
    equal-probability steps. For any shapes, the error is therefore at most half a step of each (0.004 for five arms).
    """
    win_probs = np.empty(scores.shape)
    for start in range(0, len(scores), _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        joint_probs = np.ones(
            (scores.shape[1], len(scores[rows]), _DRAW_STEPS), np.float32
        )
        for (arm, other_arm), (bin_edges, pair_probs) in win_tables.items():
            joint_probs[arm] *= pair_probs[
                np.searchsorted(bin_edges, scores[rows, arm] - scores[rows, other_arm])
            ]
        win_probs[rows] = joint_probs.mean(axis=2).T
    return win_probs / win_probs.sum(axis=1, keepdims=True)


def _sample_log_gamma(rng_state: np.ndarray, shape: float) -> np.ndarray:
    """Sample log Gamma variates by Marsaglia-Tsang (2000) rejection sampling at shape + 1, scaled to ``shape``."""
    d = shape + 2 / 3
    rows = np.arange(len(rng_state))
    log_samples = np.log(_next_uniform(rng_state, rows)) / shape
    while rows.size:
        radius = np.sqrt(-2 * np.log(_next_uniform(rng_state, rows)))
        normal = radius * np.cos(2 * np.pi * _next_uniform(rng_state, rows))
        cube = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100) ** 3
        accepted = np.log(_next_uniform(rng_state, rows)) < normal**2 / 2 + d * (
            1 - cube + np.log(cube)
        )
        log_samples[rows[accepted]] += np.log(d * cube[accepted])
        rows = rows[~accepted]
    return log_samples


def _next_uniform(rng_state: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Advance the RNG state of ``rows`` and return one uniform sample per row in the open interval (0, 1)."""
    increment, first_multiplier, second_multiplier = map(np.uint64, _SPLITMIX)
    rng_state[rows] += increment
    bits = rng_state[rows]
    bits = (bits ^ (bits >> 30)) * first_multiplier
    bits = (bits ^ (bits >> 27)) * second_multiplier
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2.0**52


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

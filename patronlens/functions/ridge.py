"""Ridge regression from sufficient statistics, which reduce any number of observations to one small row per model."""

import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors can run its UDFs without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

L2_PENALTY = 1.0


def moments(feature_cols: Sequence[str], target_col: str, weight_col: str) -> Column:
    """Aggregate the columns into an array holding the upper triangle of X'WX in row-major order, then X'Wy."""
    pairs = [
        *combinations_with_replacement(feature_cols, 2),
        *((feature, target_col) for feature in feature_cols),
    ]
    return F.array(
        *(F.expr(f"sum({weight_col} * {left} * {right})") for left, right in pairs)
    )


def fit_ridge_weights(moment_sums: Column, num_features: int) -> Column:
    """Fit the weights of ``num_features`` features from an array produced by :func:`moments`."""

    def fit_batch(batch: pa.Array) -> pa.Array:
        weights = solve(batch.flatten().to_numpy(zero_copy_only=False), num_features)
        return pa.FixedSizeListArray.from_arrays(weights.ravel(), num_features).cast(
            pa.list_(pa.float64())
        )

    return F.arrow_udf(fit_batch, "array<double>")(moment_sums)


def solve(moment_sums: np.ndarray, num_features: int) -> np.ndarray:
    """Solve (X'WX + penalty * I) w = X'Wy from each model's moments, returning one row of weights per model.

    Feature scales differ by orders of magnitude, so the system is first scaled to a unit diagonal. A model with
    non-finite moments gets NaN weights without affecting the others.
    """
    rows, columns = np.triu_indices(num_features)
    moment_sums = moment_sums.reshape(-1, len(rows) + num_features)
    is_finite = np.isfinite(moment_sums).all(axis=1, keepdims=True)
    upper_triangle, rhs = np.split(
        np.where(is_finite, moment_sums, 0.0), [len(rows)], axis=1
    )
    gram = np.empty((len(moment_sums), num_features, num_features))
    gram[:, rows, columns] = gram[:, columns, rows] = upper_triangle
    gram += L2_PENALTY * np.eye(num_features)
    scale = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
    inverse = np.linalg.pinv(
        gram / scale[:, :, None] / scale[:, None, :], hermitian=True
    )
    return np.where(
        is_finite, np.einsum("mij,mj->mi", inverse, rhs / scale) / scale, np.nan
    )

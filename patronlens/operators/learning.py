"""Bandit training: fit each arm's Beta parameters and ridge regression weights from rewards.

``rewards`` must contain current rewards, one row per decision.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patronlens.domain import DECISION_KEY, MODEL_FEATURES
from patronlens.functions import ridge
from patronlens.functions.columns import all_of, evaluate_once, or_default
from patronlens.functions.json_text import parse_numeric_fields
from patronlens.functions.numbers import exact_sum, is_finite
from patronlens.functions.times import timestamp_literal
from patronlens.operators.arms import Arm, fill_missing_arms
from patronlens.operators.decisions import choose_greedily
from patronlens.operators.joins import splittable_join
from patronlens.sources.scratch import materialize

PRIOR = 1.0
MIN_OBSERVATIONS = 2

# Residuals of observations logged within RECENCY_WINDOW are multiplied by RECENCY_WEIGHT before squaring.
RECENCY_WINDOW = timedelta(hours=24)
RECENCY_WEIGHT = 2.0

# Fitted weights below this magnitude are treated as rounding error.
NEGLIGIBLE_WEIGHT = 1e-9

_REPLAY_SCHEMA = pa.schema(
    {
        "week_start": pa.date32(),
        "arm": pa.string(),
        "accepted": pa.int64(),
        "alpha": pa.float64(),
        "beta": pa.float64(),
    }
)


def alpha_gain(reward: Column) -> Column:
    """Return the alpha (success) increment: the reward if positive, otherwise null."""
    return F.when(reward > 0, reward)


def beta_gain(reward: Column) -> Column:
    """Return the beta (failure) increment: the magnitude of a negative reward, 1 for zero (no response), else null."""
    return F.when(reward < 0, -reward).when(reward == 0, 1.0)


def beta_parameters(rewards: DataFrame, arms: Sequence[Arm]) -> DataFrame:
    """Compute each arm's reward count and posterior ``alpha`` and ``beta``, starting from the uniform prior."""
    gains = rewards.groupBy("arm_chosen").agg(
        F.count("*").alias("rewards"), *_gain_aggregates()
    )
    return fill_missing_arms(gains, arms).select(
        "arm",
        or_default("rewards", 0).alias("rewards"),
        (PRIOR + or_default("alpha_gain", 0)).alias("alpha"),
        (PRIOR + or_default("beta_gain", 0)).alias("beta"),
    )


def arm_statistics(rewards: DataFrame, arms: Sequence[Arm]) -> DataFrame:
    """Extend :func:`beta_parameters` with each arm's ``expected`` success rate and share of total ``alpha``."""
    alpha = F.col("alpha")
    return beta_parameters(rewards, arms).withColumns(
        {
            "expected": alpha / (alpha + F.col("beta")),
            "alpha_share": alpha / F.sum(alpha).over(Window.partitionBy()),
        }
    )


def parse_decisions(decisions: DataFrame) -> DataFrame:
    """Deduplicate logged decisions and extract the numeric model features from their snapshots.

    Snapshots are parsed before the shuffle, so a hash is shuffled in place of the raw JSON.
    """
    features = [f"snapshot.{name}" for name in MODEL_FEATURES]
    return (
        decisions.withColumn(
            "snapshot",
            evaluate_once(parse_numeric_fields("feature_snapshot", MODEL_FEATURES)),
        )
        .select(
            *DECISION_KEY, F.xxhash64("feature_snapshot").alias("text_hash"), *features
        )
        .distinct()
        .drop("text_hash")
    )


def has_all_features() -> Column:
    return or_default(all_of(is_finite(F.col(name)) for name in MODEL_FEATURES), False)


def observations(decisions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Inner-join rewards to the deduplicated decisions whose snapshots contain all eight features."""
    return splittable_join(
        parse_decisions(decisions).filter(has_all_features()), rewards, DECISION_KEY
    )


def recency_weighted_moments(
    training_df: DataFrame, as_of: datetime, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``observations`` count and recency-weighted regression ``moments`` per key and arm."""
    weight = F.when(
        F.col("logged_at") > timestamp_literal(as_of - RECENCY_WINDOW),
        RECENCY_WEIGHT**2,
    ).otherwise(1.0)
    return (
        training_df.withColumn("emphasis", weight)
        .groupBy(*keys, "arm_chosen")
        .agg(*_fit_aggregates())
    )


def refit_weights(
    training_df: DataFrame,
    arms: Sequence[Arm],
    as_of: datetime,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Refit ``weights`` per key and arm, with the ``observations`` count and the L2 change in ``weight_delta``.

    Arms with too few observations keep their current weights.
    """
    fits = recency_weighted_moments(training_df, as_of, keys).withColumn(
        "fitted", ridge.fit_ridge_weights(F.col("moments"), len(MODEL_FEATURES))
    )
    is_valid_fit = (F.col("observations") >= MIN_OBSERVATIONS) & F.forall(
        "fitted", is_finite
    )
    weights = F.when(is_valid_fit, F.col("fitted")).otherwise(F.col("weights"))
    distance = F.aggregate(
        F.zip_with(weights, "weights", lambda new, old: new - old),
        F.lit(0.0),
        lambda acc, x: F.hypot(acc, x),
    )
    return fill_missing_arms(fits.drop("moments"), arms, keys).select(
        *keys,
        "arm",
        "arm_order",
        weights.alias("weights"),
        or_default("observations", 0).alias("observations"),
        distance.alias("weight_delta"),
    )


def explode_weights(fits: DataFrame) -> DataFrame:
    """Explode ``weights`` into one row per fit and ``feature``, with its ``weight``."""
    weights_by_feature = F.map_from_arrays(F.lit(list(MODEL_FEATURES)), "weights")
    return fits.select(
        "*", F.explode(weights_by_feature).alias("feature", "weight")
    ).drop("weights")


def refit_per_account(
    training_df: DataFrame, arms: Sequence[Arm], as_of: datetime
) -> DataFrame:
    """Fit a separate model for each merchant with observations, returning one row per merchant, arm and feature."""
    weight = F.when(F.abs("weight") < NEGLIGIBLE_WEIGHT, 0.0).otherwise(F.col("weight"))
    fits = explode_weights(refit_weights(training_df, arms, as_of, ["account_id"]))
    return fits.select(
        "account_id", "arm", "feature", weight.alias("weight"), "observations"
    )


def weekly_replay(training_df: DataFrame, arms: Sequence[Arm]) -> DataFrame:
    """Backtest weekly retraining, returning the ``accepted`` count and updated parameters per week and arm.

    The greedy policy trains only on logged decisions that match its own choice (Li et al., 2011). Weeks run
    sequentially because each depends on the previous week's model. Each week reads its own partition of the
    observations and collects one row of statistics per arm. The statistics are additive, so no week is read twice.
    """
    by_week = materialize(
        training_df.select(
            F.col("arm_chosen").alias("logged_arm"),
            *MODEL_FEATURES,
            "reward",
            F.lit(1.0).alias("emphasis"),
            F.trunc(F.col("decided_at").cast("date"), "week").alias("week_start"),
        ),
        "week_start",
    )
    arm_states = [_ArmReplayState(arm) for arm in arms]
    aggregates = [*_fit_aggregates(), *_gain_aggregates()]
    history = []
    for (week,) in sorted(by_week.select("week_start").distinct().collect()):
        decisions = choose_greedily(
            by_week.filter(F.col("week_start") == week),
            [state.arm for state in arm_states],
        )
        matched = decisions.filter(F.col("arm_chosen") == F.col("logged_arm"))
        stats_by_arm = {
            stats.arm_chosen: stats
            for stats in matched.groupBy("arm_chosen").agg(*aggregates).collect()
        }
        for state in arm_states:
            stats = stats_by_arm.get(state.arm.name)
            arm = state.learn(stats) if stats else state.arm
            row_values = (
                week,
                arm.name,
                stats.observations if stats else 0,
                arm.alpha,
                arm.beta,
            )
            history.append(dict(zip(_REPLAY_SCHEMA.names, row_values)))
    return training_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(history, _REPLAY_SCHEMA)
    )


@dataclass
class _ArmReplayState:
    """An arm's current parameters and cumulative training statistics during replay."""

    arm: Arm
    observations: int = 0
    moments: np.ndarray | float = 0.0

    def learn(self, stats: Row) -> Arm:
        self.observations += stats.observations
        self.moments += np.array(stats.moments)
        (weights,) = ridge.solve(self.moments, len(MODEL_FEATURES))
        if self.observations >= MIN_OBSERVATIONS and np.isfinite(weights).all():
            self.arm = replace(self.arm, weights=tuple(weights))
        self.arm = replace(
            self.arm,
            alpha=self.arm.alpha + stats.alpha_gain,
            beta=self.arm.beta + stats.beta_gain,
        )
        return self.arm


def _gain_aggregates() -> list[Column]:
    reward = F.col("reward")
    return [
        exact_sum(alpha_gain(reward)).alias("alpha_gain"),
        exact_sum(beta_gain(reward)).alias("beta_gain"),
    ]


def _fit_aggregates() -> list[Column]:
    return [
        F.count("*").alias("observations"),
        ridge.moments(MODEL_FEATURES, "reward", "emphasis").alias("moments"),
    ]

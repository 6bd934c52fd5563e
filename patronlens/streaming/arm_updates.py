"""Update each arm's Beta parameters from the reward stream."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import DECISION_KEY
from patronlens.functions.columns import or_default
from patronlens.functions.numbers import from_fixed_point, to_fixed_point
from patronlens.operators.joins import KeyFilter
from patronlens.operators.learning import alpha_gain, beta_gain
from patronlens.operators.rewards import VERSION_ORDER, current_rewards
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import BANDIT_ARMS, REWARD_LOG, Table
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.runner import MicroBatch, start_query

# Every reward version applied to the arm state. Each batch also records the ``replaced_reward`` it retracted.
COUNTED_REWARDS = replace(REWARD_LOG, name="counted_rewards")
ARM_STATE = Table("arm_state", f"{BANDIT_ARMS.schema}, rewards bigint")


def start(
    rewards: DataFrame,
    bandit_arms: DataFrame,
    output: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that writes the arm state after each batch: ``bandit_arms`` plus each decision's current reward.

    Each batch is compared with the rewards already counted for the months its decisions fall in. Duplicates and
    stale versions are ignored, and a correction retracts the reward it replaces.
    """

    def update_arm_state(batch: MicroBatch) -> None:
        changes = batch.append(
            output,
            COUNTED_REWARDS,
            _get_reward_changes(current_rewards(batch.rows), output),
        )
        output.replace(
            ARM_STATE,
            _apply_reward_changes(arm_state(output, bandit_arms), changes),
            batch.label,
        )

    return start_query("arm-updates", rewards, update_arm_state, checkpoint, every)


def arm_state(output: Warehouse, bandit_arms: DataFrame) -> DataFrame:
    """Return the latest arm state, falling back to ``bandit_arms`` if none has been written yet."""
    if output.exists(ARM_STATE):
        return output.read(ARM_STATE)
    return bandit_arms.withColumn("rewards", F.lit(0).cast("bigint"))


def _get_reward_changes(incoming: DataFrame, output: Warehouse) -> DataFrame:
    """Return incoming rewards that are new or supersede a counted version, with ``replaced_reward`` (null if new)."""
    if not output.exists(COUNTED_REWARDS):
        return incoming.withColumn("replaced_reward", F.lit(None).cast("double"))
    incoming = materialize(incoming)
    (earliest,) = incoming.select(F.min("decided_at")).first()
    existing = KeyFilter(incoming.select(*DECISION_KEY)).prefilter(
        output.read(COUNTED_REWARDS, since=earliest)
    )
    version = F.struct(*VERSION_ORDER)
    return (
        incoming.join(
            current_rewards(existing).select(*DECISION_KEY, version.alias("counted")),
            DECISION_KEY,
            "left",
        )
        .filter(or_default(version > F.col("counted"), True))
        .select(*incoming.columns, F.col("counted.reward").alias("replaced_reward"))
    )


def _apply_reward_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    def to_fixed_or_zero(gain: Column) -> Column:
        return or_default(to_fixed_point(gain), 0)

    reward = F.col("reward")
    replaced = F.col("replaced_reward")
    deltas = changes.groupBy(F.col("arm_chosen").alias("arm")).agg(
        F.count_if(replaced.isNull()).alias("new_rewards"),
        F.sum(
            to_fixed_or_zero(alpha_gain(reward))
            - to_fixed_or_zero(alpha_gain(replaced))
        ).alias("alpha_units"),
        F.sum(
            to_fixed_or_zero(beta_gain(reward)) - to_fixed_or_zero(beta_gain(replaced))
        ).alias("beta_units"),
    )
    updated = {
        name: from_fixed_point(to_fixed_point(name) + or_default(f"{name}_units", 0))
        for name in ("alpha", "beta")
    }
    return (
        state.join(deltas, "arm", "left")
        .withColumns(
            {**updated, "rewards": F.col("rewards") + or_default("new_rewards", 0)}
        )
        .select(*state.columns)
    )

"""Reward attribution and per-arm performance reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import decision_reports, rewards
from patronlens.plans.bandit_cycle import finalize_rewards
from patronlens.queries.inputs import SAMPLE_AS_OF, IncrementalInputs, Inputs
from patronlens.sources.tables import DECISION_LOG


def pending_decisions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Return decisions with no logged reward, and whether their attribution window is still open."""
    inputs = Inputs(spark, data_dir)
    return rewards.pending(inputs.decisions(), inputs.rewards(), as_of)


def reward_closure_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Append a reward log entry for each pending decision whose 72-hour attribution window has closed."""
    inputs = IncrementalInputs(spark, data_dir, "closure", output)
    outcomes = rewards.all_outcomes(inputs.events(), inputs.counters())
    return finalize_rewards(
        inputs.follow(DECISION_LOG), inputs.rewards(), outcomes, inputs.output, as_of
    ).rows


def reward_attribution(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute the outcomes and reward of every historical decision, alongside its logged reward."""
    inputs = Inputs(spark, data_dir)
    decisions = rewards.with_logged_reward(inputs.decisions(), inputs.rewards())
    return rewards.attribute_outcomes(
        decisions, rewards.all_outcomes(inputs.events(), inputs.counters()), as_of
    )


def arm_performance_history(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF, days: int = 7
) -> DataFrame:
    """Report selections, conversions and mean reward per merchant and arm over the last ``days`` days."""
    inputs = Inputs(spark, data_dir)
    return decision_reports.arm_performance(
        inputs.decisions(), inputs.rewards(), as_of, days
    )


def segment_arm_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rewards per segment and arm, using segment membership as of each decision."""
    inputs = Inputs(spark, data_dir)
    return decision_reports.rewards_by_segment(inputs.rewards(), inputs.membership())

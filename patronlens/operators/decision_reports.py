"""Reports on the decision log and on rewards per arm."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import DECISION_KEY, PROFILE_KEY
from patronlens.functions.times import EPOCH, timestamp_literal
from patronlens.operators.grouping import aggregate, global_top_n, top_per_group
from patronlens.operators.rewards import (
    current_rewards,
    reward_aggregates,
    with_logged_reward,
)
from patronlens.operators.segments import join_segments_as_of


def last_decision() -> Column:
    """Aggregate to a struct with the latest ``decided_at`` and its ``arm_chosen``, breaking ties by lowest arm name."""
    newest_first = timestamp_literal(EPOCH) - F.col("decided_at")
    return F.min(F.struct(newest_first, "arm_chosen", "decided_at"))


def recent_contact(decisions: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Flag whether each profile in the log had a decision in the last ``days``, and if so include the latest one."""
    was_contacted = F.col("last.decided_at") >= timestamp_literal(
        as_of - timedelta(days=days)
    )
    return aggregate(decisions, PROFILE_KEY, last_decision().alias("last")).select(
        *PROFILE_KEY,
        was_contacted.alias("contacted"),
        F.when(was_contacted, F.col("last.decided_at")).alias("last_contact_at"),
        F.when(was_contacted, F.col("last.arm_chosen")).alias("arm_used"),
    )


def get_latest_decisions(decisions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` rows of the whole log, with row numbers. Duplicates count toward the limit."""
    return global_top_n(
        decisions,
        [F.desc("decided_at"), *PROFILE_KEY, "arm_chosen", "feature_snapshot"],
        limit,
    )


def history(decisions: DataFrame, rewards: DataFrame, limit: int = 20) -> DataFrame:
    """Return each profile's latest ``limit`` distinct decisions, with their rewards where available."""
    sort_order = [F.desc("decided_at"), "arm_chosen", "feature_snapshot"]
    return (
        top_per_group(decisions.distinct(), PROFILE_KEY, sort_order, limit)
        .join(current_rewards(rewards), DECISION_KEY, "left")
        .select(
            *PROFILE_KEY,
            "row_no",
            "arm_chosen",
            "decided_at",
            "feature_snapshot",
            "reward",
        )
    )


def arm_performance(
    decisions: DataFrame, rewards: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Aggregate selection counts and rewards by merchant and arm for decisions in the last ``days``."""
    is_recent = F.col("decided_at").between(
        timestamp_literal(as_of - timedelta(days=days)), timestamp_literal(as_of)
    )
    return (
        with_logged_reward(decisions.filter(is_recent), rewards.filter(is_recent))
        .withColumnRenamed("logged_reward", "reward")
        .groupBy("account_id", "arm_chosen")
        .agg(F.count("*").alias("selections"), *reward_aggregates())
        .withColumn("mean_reward", F.try_divide("total_reward", "rewarded"))
        .withColumn("win_rate", F.try_divide("conversions", "rewarded"))
    )


def rewards_by_segment(rewards: DataFrame, membership: DataFrame) -> DataFrame:
    """Aggregate rewards by segment and arm, using each profile's segment membership at decision time."""
    return (
        join_segments_as_of(current_rewards(rewards), membership, "decided_at")
        .groupBy("segment_name", "arm_chosen")
        .agg(
            *reward_aggregates(), F.count_if(F.col("reward") < 0).alias("unsubscribes")
        )
        .select(
            "segment_name",
            "arm_chosen",
            F.col("rewarded").alias("rewards"),
            "conversions",
            "unsubscribes",
            "total_reward",
            F.try_divide("total_reward", "rewarded").alias("mean_reward"),
        )
    )

"""Update each decision's reward from the decision and event streams."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import ATTRIBUTION_WINDOW, DECISION_KEY
from patronlens.functions.times import timestamp_literal
from patronlens.operators import rewards
from patronlens.operators.grouping import aggregate, union_by_name
from patronlens.operators.rewards import TIME_BUCKET_KEY, TimeBucketFilter
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import REWARD_LOG
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.clock import Clock, wall_clock
from patronlens.streaming.runner import MicroBatch, start_query

# Same schema as the reward log, but stored separately because it includes rewards for open attribution windows.
DECISION_REWARDS = replace(REWARD_LOG, name="decision_rewards")


def start(
    decisions: DataFrame,
    events: DataFrame,
    counters: DataFrame,
    output: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """After each batch, append a reward version for every decision that is new or whose reward has changed.

    A stream-stream join would buffer every event and match it to every decision in range. Instead, the state holds
    two timestamps per outcome type for each profile and 72-hour bucket, and only the key of each decision. A row
    from either stream, in any order and however late, updates its bucket. That bucket's decisions are then looked up
    in the output table and their rewards recomputed. Unsubscribes are read from the static ``counters`` once at startup.
    """
    decision_and_marker = F.array(F.struct("arm_chosen", "decided_at"), F.lit(None))
    decision_rows = decisions.select("*", rewards.decision_time_bucket()).select(
        *TIME_BUCKET_KEY, F.inline(decision_and_marker)
    )
    state_updates = (
        union_by_name(
            decision_rows, rewards.bucket_outcomes(rewards.event_outcomes(events))
        )
        .groupBy(*DECISION_KEY, "slice")
        .agg(*rewards.outcome_bucket_aggregates(["purchases", "opens"]))
    )
    unsubscribes = materialize(
        rewards.bucket_outcomes(rewards.unsubscribe_outcomes(counters))
        .groupBy(*TIME_BUCKET_KEY)
        .agg(*rewards.outcome_bucket_aggregates(["unsubscribes"]))
    )

    def write_rewards(batch: MicroBatch) -> None:
        updates = materialize(batch.rows)
        updated_buckets = updates.filter(F.col("decided_at").isNull()).drop(
            "arm_chosen", "decided_at"
        )
        stored = TimeBucketFilter(updated_buckets).decided_in(
            output.read(DECISION_REWARDS, missing_ok=True)
        )
        affected_decisions = union_by_name(
            stored,
            updates.filter(F.col("decided_at").isNotNull()).select(*DECISION_KEY),
        )
        changed_rewards = (
            aggregate(
                affected_decisions,
                DECISION_KEY,
                F.max_by("reward", "logged_at").alias("so_far"),
            )
            .select("*", rewards.decision_time_bucket())
            .join(
                materialize(
                    updated_buckets.join(unsubscribes, TIME_BUCKET_KEY, "left")
                ),
                TIME_BUCKET_KEY,
            )
            .withColumn("reward", rewards.reward_from_bucketed_outcomes())
            .filter(~F.col("reward").eqNullSafe(F.col("so_far")))
        )
        versions = changed_rewards.select(
            *DECISION_KEY, "reward", batch.version.alias("logged_at")
        )
        output.append(DECISION_REWARDS, versions, batch.label)

    return start_query(
        "reward-updates", state_updates, write_rewards, checkpoint, every, clock
    )


def read_closed_rewards(output: Warehouse, as_of: datetime) -> DataFrame:
    """Return the current reward for each decision whose attribution window has closed by ``as_of``."""
    is_closed = F.col("decided_at") <= timestamp_literal(as_of - ATTRIBUTION_WINDOW)
    return rewards.current_rewards(
        output.read(DECISION_REWARDS, missing_ok=True).filter(is_closed)
    ).drop("logged_at")

"""Streaming jobs that run until all available input has been processed.

When rerun with the same ``output`` and ``checkpoint``, a job reads only the files added since its last run.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlens.domain import COUNTER_KEY, PROFILE_KEY
from patronlens.queries.inputs import SAMPLE_AS_OF, IncrementalInputs
from patronlens.sources import tables
from patronlens.streaming import (
    account_totals,
    arm_updates,
    cart_decisions,
    checkout_timeouts,
    customer_counters,
    event_archive,
    event_dedup,
    hourly_counts,
    reward_updates,
    segment_updates,
)
from patronlens.streaming.runner import await_queries


def customer_aggregation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Aggregate broker messages into versioned, windowed counters per customer."""
    inputs = IncrementalInputs(spark, data_dir, "customer-counters", output, checkpoint)
    customer_counters.CounterStream(inputs.output, inputs.checkpoint).catch_up(
        inputs.follow(tables.EVENT_FRAMES), as_of
    )
    return customer_counters.counters(inputs.output)


def stream_live_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    hours_before: Sequence[int] = (48, 24, 1, 0),
) -> DataFrame:
    """Advance the stream's clock through several timestamps and return the versions written for changed counters."""
    inputs = IncrementalInputs(spark, data_dir, "live-counters", output, checkpoint)
    stream = customer_counters.CounterStream(
        inputs.output,
        inputs.checkpoint,
        "live-counters",
        awaits_arrival=True,
        writes_zeros=False,
    )
    stream.catch_up(
        inputs.follow(tables.EVENT_FRAMES),
        *(as_of - timedelta(hours=hours) for hours in hours_before),
    )
    return inputs.output.read(tables.CUSTOMER_COUNTERS).select(
        *COUNTER_KEY, "computed_at", "metric_value"
    )


def account_aggregation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Aggregate broker messages into versioned running totals per merchant."""
    inputs = IncrementalInputs(spark, data_dir, "account-totals", output, checkpoint)
    await_queries(
        account_totals.start(
            inputs.follow(tables.EVENT_FRAMES),
            inputs.output,
            inputs.checkpoint,
            clock=as_of,
        )
    )
    return account_totals.totals(inputs.output)


def stream_event_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Archive broker messages to the events table to preserve them beyond the broker's retention period."""
    inputs = IncrementalInputs(spark, data_dir, "event-archive", output, checkpoint)
    await_queries(
        event_archive.start(
            inputs.follow(tables.EVENT_FRAMES), inputs.output, inputs.checkpoint
        )
    )
    return event_archive.read_archived_events(inputs.output)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Deduplicate events, keeping the first arrival, and quarantine those with no ID or too late for any window."""
    inputs = IncrementalInputs(spark, data_dir, "event-dedup", output, checkpoint)
    await_queries(
        *event_dedup.start(inputs.follow_events(), inputs.output, inputs.checkpoint)
    )
    deduplicated = event_dedup.unique_events(inputs.output)
    return deduplicated.select(
        "event_id", *PROFILE_KEY, "event_type", "event_ms", "amount", "arrived_at"
    )


def stream_rolling_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Maintain hourly event counts per customer and return counts for rolling windows that end on the hour."""
    inputs = IncrementalInputs(spark, data_dir, "hourly-counts", output, checkpoint)
    await_queries(
        hourly_counts.start(
            inputs.follow_events(), inputs.output, inputs.checkpoint, as_of
        )
    )
    hourly_counts.expire_hourly_counts(inputs.output, as_of)
    return hourly_counts.get_window_counts(inputs.output, as_of)


def stream_checkout_timeout(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Emit an abandoned cart event for each checkout with no order within an hour."""
    inputs = IncrementalInputs(spark, data_dir, "checkout-timeouts", output, checkpoint)
    checkout_timeouts.catch_up(
        inputs.follow(tables.WEBHOOK_DELIVERIES),
        inputs.output,
        inputs.checkpoint,
        as_of,
    )
    return checkout_timeouts.abandoned_carts(inputs.output)


def stream_segment_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Update segment membership as counter versions arrive and return the current members."""
    inputs = IncrementalInputs(spark, data_dir, "segment-updates", output, checkpoint)
    await_queries(
        segment_updates.start(
            inputs.follow(tables.CUSTOMER_COUNTERS),
            inputs.output,
            inputs.checkpoint,
            clock=as_of,
        )
    )
    return segment_updates.members(inputs.output)


def stream_reward_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Update rewards as decisions and events arrive and return those whose attribution window has closed."""
    inputs = IncrementalInputs(spark, data_dir, "reward-updates", output, checkpoint)
    decisions = inputs.follow(tables.DECISION_LOG)
    events = inputs.follow_events()
    await_queries(
        reward_updates.start(
            decisions,
            events,
            inputs.counters(),
            inputs.output,
            inputs.checkpoint,
            clock=as_of,
        )
    )
    return reward_updates.read_closed_rewards(inputs.output, as_of)


def stream_cart_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Select an arm on cart abandonment, at most once per customer in seven days, excluding churned customers."""
    inputs = IncrementalInputs(spark, data_dir, "cart-decisions", output, checkpoint)
    await_queries(
        cart_decisions.start(
            inputs.follow_events(),
            inputs.profiles(as_of),
            inputs.arms(),
            inputs.output,
            inputs.checkpoint,
        )
    )
    return cart_decisions.decisions(inputs.output).select(
        *PROFILE_KEY, "decided_at", "arm_chosen"
    )


def stream_arm_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Update each arm's Beta parameters as rewards and reward corrections arrive."""
    inputs = IncrementalInputs(spark, data_dir, "arm-updates", output, checkpoint)
    bandit_arms = inputs.read(tables.BANDIT_ARMS)
    await_queries(
        arm_updates.start(
            inputs.follow(tables.REWARD_LOG),
            bandit_arms,
            inputs.output,
            inputs.checkpoint,
        )
    )
    return arm_updates.arm_state(inputs.output, bandit_arms).select(
        "arm", "rewards", "alpha", "beta"
    )

"""Bandit jobs: log decisions, finalize rewards and retrain the model."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.domain import (
    ATTRIBUTION_WINDOW,
    DECISION_KEY,
    DEFAULT_SEED,
    PROFILE_KEY,
)
from patronlens.functions.times import timestamp_literal, millis
from patronlens.operators import learning
from patronlens.operators.arms import Arm
from patronlens.operators.decisions import (
    choose_by_sampling,
    chosen_probability,
    decision_time,
    feature_snapshot,
)
from patronlens.operators.feature_store import with_model_features
from patronlens.operators.grouping import with_global_row_number, union_by_name
from patronlens.operators.rewards import (
    TimeBucketFilter,
    current_rewards,
    decision_time_bucket,
    final_rewards,
    pending,
)
from patronlens.plans.increments import run_incrementally
from patronlens.plans.runs import JobResult, finish_run, run_label
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import (
    BANDIT_ARMS,
    DECISION_LOG,
    DECISION_PROPENSITIES,
    REWARD_LOG,
    Table,
)
from patronlens.sources.warehouse import Warehouse

OPEN_DECISIONS = Table(
    "open_decisions",
    "account_id string, customer_id string, arm_chosen string, decided_at timestamp_ntz",
)


def decide(
    profiles: DataFrame,
    arms: Sequence[Arm],
    output: Warehouse,
    as_of: datetime,
    seed: int = DEFAULT_SEED,
    context: str | None = None,
) -> JobResult:
    """Log one Thompson-sampled decision per unexpired profile, with its features, score and reasoning.

    Sampling is deterministic for a given seed and profile, so successive cycles need different seeds to explore.
    """
    label = run_label("decide", as_of, seed, context)
    logged = output.append(
        DECISION_LOG, _build_decisions(profiles, arms, as_of, seed, context), label
    )
    return finish_run(label, logged, decisions=logged)


def decide_for_audience(
    audience: DataFrame,
    profiles: DataFrame,
    arms: Sequence[Arm],
    output: Warehouse,
    as_of: datetime,
    seed: int = DEFAULT_SEED,
    context: str | None = None,
) -> JobResult:
    """Like :func:`decide`, but for exactly the ``audience`` members. ``has_features`` flags unexpired profiles.

    The settings and audience form the idempotency key, so a retry is a no-op but a different audience is logged.
    """
    members = materialize(audience.select(*PROFILE_KEY).distinct())
    label = run_label(
        "audience",
        as_of,
        seed,
        context,
        members.select(F.bit_xor(F.xxhash64(*PROFILE_KEY))).first()[0],
    )
    candidates = members.join(
        profiles.withColumn("has_features", F.lit(True)), PROFILE_KEY, "left"
    )
    decisions = _build_decisions(
        candidates.fillna({"has_features": False}),
        arms,
        as_of,
        seed,
        context,
        "has_features",
    )
    logged = output.append(DECISION_LOG, decisions, label)
    return finish_run(label, logged, decisions=logged)


def decide_with_propensities(
    profiles: DataFrame,
    arms: Sequence[Arm],
    output: Warehouse,
    as_of: datetime,
    seed: int = DEFAULT_SEED,
    context: str | None = None,
) -> JobResult:
    """Like :func:`decide`, but also log and return each decision's propensity for off-policy evaluation.

    Decisions that :func:`decide` has already logged with the same model and settings are not logged again. Entry IDs
    continue from the highest stored ID, so runs should not execute concurrently.
    """
    label = run_label("propensities", as_of, seed, context)
    decision_result = decide(profiles, arms, output, as_of, seed, context)
    max_entry_id = (
        output.read(DECISION_PROPENSITIES, missing_ok=True)
        .select(F.max("entry_id"))
        .first()[0]
        or 0
    )
    propensities = materialize(
        decision_result.rows.select(
            *DECISION_KEY, chosen_probability(arms).alias("propensity")
        )
    )
    entries = with_global_row_number(propensities, DECISION_KEY).select(
        (F.col("row_no") + max_entry_id).alias("entry_id"),
        *propensities.columns,
        F.lit(None).cast("string").alias("campaign_id"),
    )
    logged = output.append(DECISION_PROPENSITIES, entries, label)
    return finish_run(label, logged, propensities=logged, **decision_result.reported)


def _build_decisions(
    profiles: DataFrame,
    arms: Sequence[Arm],
    as_of: datetime,
    seed: int,
    context: str | None,
    *passthrough_columns: str,
) -> DataFrame:
    return choose_by_sampling(with_model_features(profiles), arms, seed).select(
        *PROFILE_KEY,
        "arm_chosen",
        feature_snapshot().alias("feature_snapshot"),
        decision_time(as_of),
        "score",
        F.lit(context).cast("string").alias("context"),
        "reasoning",
        *passthrough_columns,
    )


def finalize_rewards(
    decisions: DataFrame,
    rewards: DataFrame,
    outcomes: DataFrame,
    output: Warehouse,
    as_of: datetime,
    wait: timedelta = ATTRIBUTION_WINDOW,
) -> JobResult:
    """Log a reward for each decision that is at least ``wait`` old and has none in ``rewards`` or ``output``.

    A wait shorter than the attribution window gives feedback sooner but misses later outcomes. If ``decisions`` is a
    stream, each decision is read once, however late it arrives, and buffered in a table until it is due. Rewards and
    outcomes are read only for the profiles and time buckets of due decisions.
    """

    def process_batch(batch: DataFrame, batch_time: datetime, label: str) -> JobResult:
        if decisions.isStreaming:
            batch = materialize(
                union_by_name(
                    batch.select(*DECISION_KEY),
                    output.read(OPEN_DECISIONS, missing_ok=True),
                )
            )
        is_due = F.col("decided_at") <= timestamp_literal(batch_time - wait)
        bucket_filter = TimeBucketFilter(
            batch.filter(is_due).select(*PROFILE_KEY, decision_time_bucket())
        )
        due_decisions = pending(
            batch.filter(is_due),
            bucket_filter.decided_in(_union_finalized_rewards(rewards, output)),
            batch_time,
        )
        new_rewards = final_rewards(
            due_decisions,
            outcomes.filter(F.col("at_ms") <= millis(batch_time)),
            bucket_filter,
        )
        finalized = output.append(
            REWARD_LOG,
            new_rewards.withColumn("logged_at", timestamp_literal(batch_time)),
            label,
        )
        if decisions.isStreaming:
            output.replace(OPEN_DECISIONS, batch.filter(~is_due), label)
        return finish_run(
            label, finalized.select(*rewards.columns), decisions_closed=finalized
        )

    return run_incrementally(
        f"closure-{wait.total_seconds():.0f}s", decisions, output, as_of, process_batch
    )


def learn(
    decisions: DataFrame,
    rewards: DataFrame,
    outcomes: DataFrame,
    arms: Sequence[Arm],
    output: Warehouse,
    as_of: datetime,
) -> JobResult:
    """Finalize rewards for due decisions, retrain on all rewards, then store and return the model.

    The model is rebuilt from the log rather than updated incrementally, so no reward is double-counted.
    """
    label = run_label("learn", as_of)
    existing_rewards = _union_finalized_rewards(rewards, output)
    reward_result = finalize_rewards(decisions, rewards, outcomes, output, as_of)
    latest_rewards = materialize(
        current_rewards(existing_rewards.unionByName(reward_result.rows))
    )
    fitted_weights = learning.refit_weights(
        learning.observations(decisions, latest_rewards), arms, as_of
    )
    model = fitted_weights.join(
        learning.beta_parameters(latest_rewards, arms), "arm"
    ).select("arm", "arm_order", "weights", "alpha", "beta", "observations")
    return finish_run(
        label, output.replace(BANDIT_ARMS, model, label), **reward_result.reported
    )


def _union_finalized_rewards(rewards: DataFrame, output: Warehouse) -> DataFrame:
    """Union ``rewards`` with the rewards finalized by earlier runs, unless both are the same table."""
    finalized = output.read(REWARD_LOG, missing_ok=True)
    return (
        rewards if rewards.sameSemantics(finalized) else rewards.unionByName(finalized)
    )

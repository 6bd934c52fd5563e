"""Audit scheduled campaign actions against the campaign planning rules."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.domain import NO_SEND, PROFILE_KEY, UNKNOWN
from patronlens.functions.columns import or_default
from patronlens.operators.arms import Arm
from patronlens.operators.audiences import is_suppressed
from patronlens.operators.goals import with_intent
from patronlens.operators.grouping import union_by_name
from patronlens.operators.joins import splittable_join
from patronlens.operators.rewards import is_unsubscribe
from patronlens.operators.timelines import BUSY_KEY_ROWS, as_of_join, find_busy_keys
from patronlens.sources.scratch import materialize

_CAMPAIGN_KEY = ["campaign_id", "account_id"]
_RECIPIENT_KEY = ["campaign_id", *PROFILE_KEY]
_ACTION_KEY = [*_RECIPIENT_KEY, "arm", "scheduled_at"]
# Decision timestamps have second precision, so a time bucket holds at most 604,800 distinct values per key.
_DECISION_BUCKET_WIDTH = timedelta(days=7)
_DAY_SECONDS = 86_400


def audit_actions(
    actions: DataFrame,
    campaigns: DataFrame,
    decisions: DataFrame,
    profiles: DataFrame,
    counters: DataFrame,
    arms: Sequence[Arm],
    busy_rows: int = BUSY_KEY_ROWS,
) -> DataFrame:
    """Return each distinct action with its ``violations`` and a ``suppressed_now`` flag for its customer.

    An action flagged ``unknown_campaign`` reports no other violations. The rest are checked for an invalid arm
    (``bad_arm``), no decision for that arm since the campaign was created (``no_decision``), a prior unsubscribe
    (``unsubscribed``), contact within the goal's exclusion period (``too_soon``), and an earlier action for the same
    customer in the campaign (``repeated``).

    Only the latest decision before a given time matters, so as-of joins are used to avoid pairing an action with every
    decision of a skewed profile. Only profiles with more than ``busy_rows`` actions and decisions are split into time
    buckets for these joins.
    """
    is_skewed = find_busy_keys(
        union_by_name(actions.select(*PROFILE_KEY), decisions.select(*PROFILE_KEY)),
        PROFILE_KEY,
        busy_rows,
    )
    normalized_actions = actions.fillna(UNKNOWN, ["arm"]).select(*_ACTION_KEY)
    campaign_settings = with_intent(campaigns).select(
        *_CAMPAIGN_KEY, "created_at", "exclusion_days"
    )
    arm_decisions = decisions.withColumnRenamed("arm_chosen", "arm")
    enriched = union_by_name(
        _enrich_unskewed_actions(
            normalized_actions.filter(~is_skewed),
            campaign_settings,
            arm_decisions.filter(~is_skewed),
        ),
        _enrich_skewed_actions(
            normalized_actions.filter(is_skewed),
            campaign_settings,
            arm_decisions.filter(is_skewed),
        ),
    )
    flagged = splittable_join(
        _flag_timing_violations(enriched),
        _get_suppression_status(profiles, counters),
        PROFILE_KEY,
        "left",
    )

    rules = {
        "bad_arm": ~F.col("arm").isin(
            [arm.name for arm in arms if arm.name != NO_SEND]
        ),
        "no_decision": F.col("no_decision"),
        "unsubscribed": F.col("unsubscribed_at") <= F.col("scheduled_at"),
        "too_soon": F.col("too_soon"),
        "repeated": F.col("repeated"),
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    violations = F.when(
        F.col("unknown_campaign"), F.lit(["unknown_campaign"])
    ).otherwise(violated_rules)
    suppressed = or_default("suppressed", False)
    return flagged.select(
        *_ACTION_KEY, violations.alias("violations"), suppressed.alias("suppressed_now")
    )


def _flag_timing_violations(actions: DataFrame) -> DataFrame:
    """Replace the joined timestamps with boolean violation flags to reduce shuffle size."""
    scheduled_at = F.col("scheduled_at")
    exclusion_days = F.col("exclusion_days").cast("decimal(19,0)")
    seconds_since_contact = (scheduled_at - F.col("last_contact_at")).cast(
        "decimal(20,6)"
    )
    return actions.select(
        *_ACTION_KEY,
        F.col("created_at").isNull().alias("unknown_campaign"),
        (~or_default(F.col("decided_at") >= F.col("created_at"), False)).alias(
            "no_decision"
        ),
        (
            (exclusion_days > 0)
            & (seconds_since_contact <= exclusion_days * _DAY_SECONDS)
        ).alias("too_soon"),
        (F.col("first_scheduled_at") < scheduled_at).alias("repeated"),
    )


def _enrich_unskewed_actions(
    actions: DataFrame, campaign_settings: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Deduplicate actions, add the latest decision, and compute the :func:`_summarize_recipients` columns inline."""
    window_spec = Window.partitionBy(*_RECIPIENT_KEY).orderBy(
        F.asc_nulls_last("scheduled_at"), "arm"
    )
    first_time = F.min("scheduled_at").over(window_spec)
    is_duplicate = F.row_number().over(window_spec) > F.rank().over(window_spec)
    deduped = (
        actions.withColumns({"first_scheduled_at": first_time, "_copy": is_duplicate})
        .filter(~F.col("_copy"))
        .drop("_copy")
    )
    # An action with a null customer_id has no recipient, so its campaign is treated as unknown.
    created_at = F.when(F.col("customer_id").isNotNull(), F.col("created_at"))
    with_campaign = deduped.join(campaign_settings, _CAMPAIGN_KEY, "left").withColumn(
        "created_at", created_at
    )
    with_contact = _with_last_contact(with_campaign, decisions, busy=False)
    return _with_last_decision(
        with_contact, decisions, "scheduled_at", "arm", busy=False
    )


def _enrich_skewed_actions(
    actions: DataFrame, campaign_settings: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Enrich actions like :func:`_enrich_unskewed_actions`, but join the per-recipient columns from a summary.

    A skewed recipient's actions may not fit in a single task.
    """
    with_decision = _with_last_decision(
        actions.distinct(), decisions, "scheduled_at", "arm", busy=True
    )
    return splittable_join(
        with_decision,
        _summarize_recipients(actions, campaign_settings, decisions),
        _RECIPIENT_KEY,
        "left",
    )


def _summarize_recipients(
    actions: DataFrame, campaign_settings: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the first action time, campaign settings and last pre-campaign contact per known campaign and profile."""
    first_actions = actions.groupBy(*_RECIPIENT_KEY).agg(
        F.min("scheduled_at").alias("first_scheduled_at")
    )
    return _with_last_contact(
        materialize(first_actions.join(campaign_settings, _CAMPAIGN_KEY)),
        decisions,
        busy=True,
    )


def _with_last_contact(df: DataFrame, decisions: DataFrame, *, busy: bool) -> DataFrame:
    with_decision = _with_last_decision(
        df, decisions, "created_at", busy=busy, strict=True
    )
    return with_decision.withColumnRenamed("decided_at", "last_contact_at")


def _with_last_decision(
    df: DataFrame,
    decisions: DataFrame,
    time_col: str,
    *extra_keys: str,
    busy: bool,
    strict: bool = False,
) -> DataFrame:
    join_keys = [*PROFILE_KEY, *extra_keys]
    decision_times = decisions.select(*join_keys, "decided_at")
    # Duplicates don't affect the result, so deduplication is only worth a shuffle where they could overload a bucket.
    lookup = (decision_times.distinct() if busy else decision_times).withColumn(
        time_col, F.col("decided_at")
    )
    return as_of_join(
        df,
        lookup,
        join_keys,
        time_col,
        slice_width=_DECISION_BUCKET_WIDTH,
        strict=strict,
        busy=F.lit(busy),
    )


def _get_suppression_status(profiles: DataFrame, counters: DataFrame) -> DataFrame:
    """Return profiles that are ``suppressed`` or have unsubscribed, with the earliest unsubscribe time."""
    suppressed = profiles.filter(is_suppressed()).select(
        *PROFILE_KEY, F.lit(True).alias("suppressed")
    )
    return (
        union_by_name(suppressed, counters.filter(is_unsubscribe()))
        .groupBy(*PROFILE_KEY)
        .agg(
            F.bool_or("suppressed").alias("suppressed"),
            F.min("computed_at").alias("unsubscribed_at"),
        )
    )

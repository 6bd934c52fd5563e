"""Campaign audience selection, exclusion rules and arm assignment."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import MODEL_FEATURES, NO_SEND, PROFILE_KEY
from patronlens.functions.columns import or_default
from patronlens.functions.numbers import ceil_div, parse_number
from patronlens.functions.times import DAY_MS, millis, to_millis
from patronlens.operators.arms import Arm
from patronlens.operators.decisions import choose_by_sampling, feature_snapshot
from patronlens.operators.feature_store import STORED_FIELDS, with_model_features
from patronlens.operators.goals import (
    INTENT_FIELDS,
    PURCHASER_SEGMENT,
    resolve_target_segments,
)
from patronlens.operators.joins import salted_join
from patronlens.operators.segment_rules import STANDARD_RULES
from patronlens.operators.segments import members_of_any

EXCLUSIONS = ("suppressed", "recent_contact", "recent_purchaser")


@dataclass(frozen=True)
class Audience:
    """Members of any of the ``segments``, excluding those contacted within ``quiet_days`` or failing a filter.

    Each filter is a SQL predicate that starts with the name of a stored field, such as ``churn_risk_score >= 0.2`` or
    ``clv_tier IN ('high', 'vip')``. A missing or unparseable value fails the filter; no default is applied.
    """

    segments: Sequence[str]
    quiet_days: int = 7
    skip_purchasers: bool = False
    filters: Sequence[str] = ()

    def failed_filters(self) -> Column:
        """Return the field names of the filters a prospect fails. Numeric fields must already be parsed."""
        failures = []
        for condition in self.filters:
            field = re.match(r"\s*(\w*)", condition)[1]
            if field not in STORED_FIELDS:
                raise ValueError(
                    f"a filter must begin with one of {', '.join(STORED_FIELDS)}: {condition!r}"
                )
            failures.append(
                F.when(
                    F.col(field).isNull() | ~or_default(F.expr(condition), False), field
                )
            )
        return F.array_compact(F.array(*failures).cast("array<string>"))


def is_suppressed() -> Column:
    return F.col("lifecycle_state") == "churned"


def suppression_list(
    profiles: DataFrame, unsubscribed: DataFrame | None = None
) -> DataFrame:
    """Return churned live profiles and any ``unsubscribed`` profiles, with the suppressed count per account."""
    suppressed = profiles.filter(is_suppressed()).select(*PROFILE_KEY)
    if unsubscribed is not None:
        suppressed = suppressed.union(unsubscribed.select(*PROFILE_KEY)).distinct()
    counts = suppressed.groupBy("account_id").agg(
        F.count("*").alias("suppressed_count")
    )
    return salted_join(suppressed, counts, ["account_id"], spread_by="customer_id")


def build_prospects(
    membership: DataFrame,
    profiles: DataFrame,
    decisions: DataFrame,
    as_of: datetime,
    segment_names: Iterable[str] = STANDARD_RULES,
) -> DataFrame:
    """Return one row per current member of any of the segments, with the inputs for exclusions and decisions.

    Each row has its ``segments``, its stored fields if the profile is live, and ``days_since_contact``, rounded up.
    """
    days_since_contact = ceil_div(
        millis(as_of) - to_millis(F.max("decided_at")), DAY_MS
    )
    contacts = decisions.groupBy(*PROFILE_KEY).agg(
        days_since_contact.alias("days_since_contact")
    )
    members = members_of_any(membership, [*segment_names, PURCHASER_SEGMENT])
    return members.join(profiles, PROFILE_KEY, "left").join(
        contacts, PROFILE_KEY, "left"
    )


def exclusion(exclusion_days: Column, skip_purchasers: Column) -> Column:
    """Return the first reason in ``EXCLUSIONS`` that applies to a prospect, or null if none does."""
    conditions = (
        is_suppressed(),
        (exclusion_days > 0) & (F.col("days_since_contact") <= exclusion_days),
        skip_purchasers & F.array_contains("segments", PURCHASER_SEGMENT),
    )
    return F.coalesce(
        *(
            F.when(condition, reason)
            for condition, reason in zip(conditions, EXCLUSIONS)
        )
    )


def select_audiences(
    prospects: DataFrame, audiences: Mapping[str, Audience]
) -> DataFrame:
    """Return one row per ``audience`` and prospect in its segments, with ``failed_filters`` and any ``exclusion``."""
    numeric_cols = {
        name: parse_number(name)
        for name, (dtype, _) in STORED_FIELDS.items()
        if dtype != "string"
    }
    audience_checks = [
        F.struct(
            F.lit(name).alias("audience"),
            F.arrays_overlap("segments", F.lit(list(audience.segments))).alias(
                "is_member"
            ),
            audience.failed_filters().alias("failed_filters"),
            exclusion(
                F.lit(audience.quiet_days), F.lit(audience.skip_purchasers)
            ).alias("exclusion"),
        )
        for name, audience in audiences.items()
    ]
    reason = F.coalesce(
        "exclusion", F.when(F.size("failed_filters") > 0, "feature_filter")
    )
    return (
        prospects.withColumns(numeric_cols)
        .select(*PROFILE_KEY, F.inline(F.array(*audience_checks)))
        .filter("is_member")
        .select(
            "audience",
            *PROFILE_KEY,
            "failed_filters",
            reason.alias("exclusion"),
            reason.isNull().alias("eligible"),
        )
    )


def campaign_targets(
    intents: DataFrame, prospects: DataFrame, arms: Sequence[Arm], seed: int
) -> DataFrame:
    """Return one row per campaign and prospect in its target segments, with an ``exclusion`` or a sampled ``arm``.

    Campaigns are matched to prospects with a salted join on account and segment. A prospect in several target
    segments is kept only for the first match, which avoids a deduplication shuffle.
    """
    campaign_segments = intents.withColumn(
        "target_segments", resolve_target_segments()
    ).select(
        "campaign_id",
        "account_id",
        *INTENT_FIELDS,
        F.explode("target_segments").alias("segment_name"),
    )
    prospect_segments = with_model_features(prospects).withColumn(
        "segment_name", F.explode("segments")
    )
    targeted = (
        salted_join(
            prospect_segments,
            campaign_segments,
            ["account_id", "segment_name"],
            spread_by="customer_id",
        )
        .filter(
            F.col("segment_name")
            == F.get(F.array_intersect("target_segments", "segments"), 0)
        )
        .select(
            "campaign_id",
            *PROFILE_KEY,
            "objective",
            *MODEL_FEATURES,
            exclusion(
                F.col("exclusion_days"), F.col("exclude_recent_purchasers")
            ).alias("exclusion"),
            (F.col("exclude_vip") & F.col("clv_tier").eqNullSafe("vip")).alias(
                "no_discount"
            ),
        )
    )
    decisions = choose_by_sampling(
        targeted,
        arms,
        seed,
        draw_by=["campaign_id", *PROFILE_KEY],
        no_discount=F.col("no_discount"),
    )
    is_eligible = F.col("exclusion").isNull() & F.col("arm_chosen").isNotNull()
    return decisions.select(
        "campaign_id",
        *PROFILE_KEY,
        "objective",
        "exclusion",
        F.when(is_eligible, F.col("arm_chosen")).alias("arm"),
        (is_eligible & (F.col("arm_chosen") != NO_SEND)).alias("scheduled"),
        F.when(is_eligible, F.col("score")).alias("score"),
        F.when(is_eligible, feature_snapshot()).alias("feature_snapshot"),
    )


def target_summary(
    campaigns: DataFrame, targets: DataFrame, arms: Sequence[Arm]
) -> DataFrame:
    """Add counts of :func:`campaign_targets` rows to each campaign: overall, by exclusion reason and by arm.

    Every targeted prospect is either excluded, scheduled or assigned ``no_send``.
    """
    target_counts = targets.groupBy(
        "campaign_id", "exclusion", "arm", "scheduled"
    ).count()

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def count_by_value(column: str, values: Sequence[str]) -> Column:
        return F.map_from_arrays(
            F.lit(list(values)),
            F.array(*(count_where(F.col(column) == v) for v in values)),
        )

    return (
        campaigns.join(target_counts, "campaign_id", "left")
        .groupBy(*campaigns.columns)
        .agg(
            count_where(F.col("count").isNotNull()).alias("targeted_count"),
            count_where(F.col("exclusion").isNotNull()).alias("excluded_count"),
            count_where(F.col("scheduled")).alias("scheduled_count"),
            count_by_value("exclusion", EXCLUSIONS).alias("exclusion_counts"),
            count_by_value("arm", [arm.name for arm in arms]).alias("arm_counts"),
        )
    )

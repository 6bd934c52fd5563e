"""Run planned campaigns: select audiences from their intent, apply exclusions, log decisions and schedule actions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.domain import DEFAULT_SEED, PROFILE_KEY
from patronlens.functions.times import timestamp_literal
from patronlens.operators.arms import Arm
from patronlens.operators.audiences import campaign_targets, target_summary
from patronlens.operators.decisions import decision_time
from patronlens.operators.goals import with_intent
from patronlens.plans.runs import run_label
from patronlens.sources.tables import CAMPAIGN_ACTIONS, CAMPAIGNS, DECISION_LOG, Table
from patronlens.sources.warehouse import Warehouse

CAMPAIGN_PLANS = Table("campaign_plans", "campaign_id string")
CAMPAIGN_TARGETS = Table("campaign_targets")
CAMPAIGN_SUMMARIES = Table(
    "campaign_summaries",
    """campaign_id string, account_id string, objective string, targeted_count bigint, excluded_count bigint,
    scheduled_count bigint, exclusion_counts map<string, bigint>, arm_counts map<string, bigint>""",
)


@dataclass(frozen=True)
class CampaignRun:
    """Run output: one target row per campaign and customer, and one summary row per campaign with its plan and counts."""

    targets: DataFrame
    summaries: DataFrame


def run_campaigns(
    campaigns: DataFrame,
    prospects: DataFrame,
    arms: Sequence[Arm],
    output: Warehouse,
    as_of: datetime,
    seed: int = DEFAULT_SEED,
    planner: Callable[[DataFrame], DataFrame] = with_intent,
) -> CampaignRun:
    """Run all campaigns in status ``planning``. ``planner`` adds the intent to rows with a ``goal``.

    The first write stores the plans, which claims their campaigns for this run. Other runs skip claimed campaigns,
    so no action is scheduled twice. To resume an interrupted run, rerun it with the same ``as_of`` and ``seed``.
    """
    label = run_label("campaigns", as_of, seed)
    pending_campaigns = campaigns.filter(F.col("status") == "planning").select(
        "campaign_id", "account_id", "goal"
    )
    unclaimed = pending_campaigns.join(
        output.read(CAMPAIGN_PLANS, missing_ok=True), "campaign_id", "left_anti"
    )
    plans = output.append(CAMPAIGN_PLANS, planner(unclaimed).drop("goal"), label)
    targets = output.append(
        CAMPAIGN_TARGETS, campaign_targets(plans, prospects, arms, seed), label
    )

    decisions = targets.filter(F.col("arm").isNotNull()).select(
        *PROFILE_KEY,
        F.col("arm").alias("arm_chosen"),
        "feature_snapshot",
        decision_time(as_of),
        "score",
        F.col("campaign_id").alias("context"),
    )
    output.append(DECISION_LOG, decisions, label)
    actions = targets.filter("scheduled").select("campaign_id", *PROFILE_KEY, "arm")
    output.append(
        CAMPAIGN_ACTIONS,
        actions.withColumn("scheduled_at", timestamp_literal(as_of)),
        label,
    )

    summaries = output.append(
        CAMPAIGN_SUMMARIES, target_summary(plans, targets, arms), label
    )
    output.replace(
        CAMPAIGNS,
        _mark_completed(campaigns, output.read(CAMPAIGN_SUMMARIES)),
        label,
        instead_of=campaigns,
    )
    return CampaignRun(targets.drop("score", "feature_snapshot"), summaries)


def _mark_completed(campaigns: DataFrame, summaries: DataFrame) -> DataFrame:
    completed_campaigns = summaries.select(
        "campaign_id", F.col("excluded_count").alias("excluded")
    )
    status = F.when(F.col("excluded").isNotNull(), "completed").otherwise(
        F.col("status")
    )
    return (
        campaigns.join(completed_campaigns, "campaign_id", "left")
        .withColumns(
            {
                "status": status,
                "excluded_count": F.coalesce("excluded", "excluded_count"),
            }
        )
        .drop("excluded")
    )

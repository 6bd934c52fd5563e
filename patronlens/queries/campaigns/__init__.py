"""Campaign goals, audiences, runs and results."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlens.domain import ATTRIBUTION_WINDOW, DEFAULT_SEED
from patronlens.functions.conversation import LanguageModel
from patronlens.operators import audiences, campaign_reports, goals
from patronlens.operators.audiences import Audience
from patronlens.operators.campaign_audit import audit_actions
from patronlens.operators.decision_reports import arm_performance
from patronlens.operators.rewards import unsubscribe_outcomes
from patronlens.plans.campaign_agent import planning_tools, run_with_reports
from patronlens.plans.campaign_run import run_campaigns
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs, open_output

EXAMPLE_AUDIENCES = {
    "worth_saving": Audience(
        ["at_risk", "vip_lapsed"],
        filters=[
            "clv_tier IN ('high', 'vip')",
            "churn_risk_score >= 0.2",
            "email_open_rate_30d > 0.1",
        ],
    ),
    "full_price_browsers": Audience(
        ["active_browsers", "cart_abandoners"],
        filters=[
            "lifecycle_state != 'new'",
            "discount_sensitivity < 0.6",
            "days_since_last_purchase BETWEEN 7 AND 90",
        ],
    ),
}


def goal_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the objective, target segments and exclusion rules from each campaign's goal text."""
    intents = goals.with_intent(Inputs(spark, data_dir).campaigns())
    return intents.select(
        "campaign_id", *goals.INTENT_FIELDS, goals.intent_summary().alias("summary")
    )


def suppression_list(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    with_unsubscribed: bool = False,
) -> DataFrame:
    """Return each merchant's do-not-contact list: churned and, optionally, unsubscribed customers."""
    inputs = Inputs(spark, data_dir)
    unsubscribed = (
        unsubscribe_outcomes(inputs.counters()) if with_unsubscribed else None
    )
    return audiences.suppression_list(inputs.profiles(as_of), unsubscribed)


def campaign_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    segments: Sequence[str] = ("at_risk", "vip_lapsed"),
    quiet_days: int = 14,
    skip_purchasers: bool = True,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Build each merchant's audience for the given segments (win-back by default), with exclusion reasons."""
    audience_specs = {"": Audience(segments, quiet_days, skip_purchasers, filters)}
    return feature_filtered_audience(
        spark, data_dir, as_of=as_of, wanted=audience_specs
    ).drop("audience", "failed_filters")


def feature_filtered_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    wanted: Mapping[str, Audience] = EXAMPLE_AUDIENCES,
) -> DataFrame:
    """Build multiple audiences filtered on stored features, listing the filters that each customer fails."""
    inputs = Inputs(spark, data_dir)
    segments = [
        segment for audience in wanted.values() for segment in audience.segments
    ]
    prospects = audiences.build_prospects(
        inputs.membership(), inputs.profiles(as_of), inputs.decisions(), as_of, segments
    )
    return audiences.select_audiences(prospects, wanted)


def campaign_run_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run all planned campaigns from goal text to scheduled actions; return every targeted customer."""
    inputs = Inputs(spark, data_dir)
    prospects = audiences.build_prospects(
        inputs.membership(), inputs.profiles(as_of), inputs.decisions(), as_of
    )
    return run_campaigns(
        inputs.campaigns(),
        prospects,
        inputs.arms(),
        open_output(spark, output),
        as_of,
        seed,
    ).targets


def campaign_agent_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    seed: int = DEFAULT_SEED,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Plan, run and report on all planned campaigns with a language ``model``, or with rules if none is given."""
    inputs = Inputs(spark, data_dir)
    prospects = audiences.build_prospects(
        inputs.membership(), inputs.profiles(as_of), inputs.decisions(), as_of
    )
    performance = arm_performance(inputs.decisions(), inputs.rewards(), as_of)
    arms = inputs.arms()
    tools = planning_tools(inputs.membership(), performance, arms)
    warehouse = open_output(spark, output)
    return run_with_reports(
        inputs.campaigns(),
        prospects,
        performance,
        arms,
        warehouse,
        as_of,
        seed,
        model,
        tools,
    ).rows


def campaign_action_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Audit each scheduled action for planning rule violations, and flag customers who are now suppressed."""
    inputs = Inputs(spark, data_dir)
    return audit_actions(
        inputs.actions(),
        inputs.campaigns(),
        inputs.decisions(),
        inputs.profiles(as_of),
        inputs.counters(),
        inputs.arms(),
    )


def campaign_arm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's targeted, scheduled and excluded customers, and its actions by arm."""
    inputs = Inputs(spark, data_dir)
    return campaign_reports.arm_report(inputs.campaigns(), inputs.actions())


def campaign_outcomes(
    spark: SparkSession, data_dir: str, *, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute conversions and mean reward per campaign and action, for decisions within ``window`` of its start."""
    inputs = Inputs(spark, data_dir)
    return campaign_reports.rewards_by_campaign_arm(
        inputs.campaigns(), inputs.actions(), inputs.rewards(), window
    )


def campaign_revenue_attribution(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute last-touch revenue per campaign and action, attributing each purchase to the latest prior send."""
    inputs = Inputs(spark, data_dir)
    return campaign_reports.last_touch_revenue(inputs.actions(), inputs.events(), as_of)


def campaign_engagement(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute each campaign's funnel from open to click to purchase."""
    return campaign_reports.engagement_funnel(Inputs(spark, data_dir).events(), as_of)

"""Campaign reports on scheduled actions, rewards, revenue attribution and engagement."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.domain import (
    ATTRIBUTION_WINDOW,
    EMAIL_OPENED,
    LINK_CLICKED,
    NO_SEND,
    PROFILE_KEY,
    PURCHASE_MADE,
    UNKNOWN,
)
from patronlens.functions.columns import or_default
from patronlens.functions.numbers import from_fixed_point, to_fixed_point
from patronlens.functions.times import from_millis
from patronlens.operators.events import is_type, purchase_amount, filter_as_of
from patronlens.operators.grouping import aggregate, union_by_name
from patronlens.operators.joins import splittable_join
from patronlens.operators.rewards import current_rewards, reward_aggregates
from patronlens.operators.timelines import as_of_join
from patronlens.sources.scratch import materialize

_CAMPAIGN_ARM_KEY = ["campaign_id", "arm"]


def _fill_null_arm(actions: DataFrame) -> DataFrame:
    return actions.withColumn("arm", or_default("arm", UNKNOWN))


def arm_report(campaigns: DataFrame, actions: DataFrame) -> DataFrame:
    """Return campaign totals and action counts by arm. A campaign with no actions gets one row with arm ``none``."""
    action_counts = (
        _fill_null_arm(actions)
        .groupBy(*_CAMPAIGN_ARM_KEY)
        .agg(F.count("*").alias("action_count"))
    )
    campaign_window = Window.partitionBy("campaign_id")
    scheduled_count = F.col("scheduled_count")
    return (
        campaigns.join(action_counts, "campaign_id", "left")
        .fillna({"arm": "none", "action_count": 0})
        .withColumn("scheduled_count", F.sum("action_count").over(campaign_window))
        .select(
            *_CAMPAIGN_ARM_KEY,
            "account_id",
            "status",
            "action_count",
            scheduled_count,
            "excluded_count",
            F.try_add(scheduled_count, "excluded_count").alias("targeted_count"),
            (100 * F.col("action_count") / F.greatest(scheduled_count, F.lit(1))).alias(
                "percentage"
            ),
            F.row_number()
            .over(campaign_window.orderBy(F.desc("action_count"), "arm"))
            .alias("arm_rank"),
        )
    )


def rewards_by_campaign_arm(
    campaigns: DataFrame,
    actions: DataFrame,
    rewards: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Aggregate rewards by campaign and arm, using each recipient's first decision in the campaign's ``window``."""
    recipients = (
        _fill_null_arm(actions)
        .select(*_CAMPAIGN_ARM_KEY, *PROFILE_KEY)
        .distinct()
        .join(
            campaigns.select("campaign_id", F.col("created_at").alias("at")),
            "campaign_id",
        )
    )
    decisions = current_rewards(rewards).select(
        *PROFILE_KEY,
        F.col("arm_chosen").alias("arm"),
        F.col("decided_at").alias("at"),
        "decided_at",
        "reward",
    )
    return (
        as_of_join(
            recipients,
            decisions,
            [*PROFILE_KEY, "arm"],
            "at",
            slice_width=timedelta(days=7),
            forward=True,
        )
        .withColumn(
            "reward",
            F.when(F.col("decided_at") <= F.col("at") + window, F.col("reward")),
        )
        .groupBy(*_CAMPAIGN_ARM_KEY)
        .agg(F.count("*").alias("recipients"), *reward_aggregates())
        .withColumn("conversion_rate", F.col("conversions") / F.col("recipients"))
        .withColumn("mean_reward", F.try_divide("total_reward", "rewarded"))
    )


def last_touch_revenue(
    actions: DataFrame,
    events: DataFrame,
    as_of: datetime,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each purchase to the last send in the preceding ``window``, then aggregate by campaign and arm."""
    sends = _fill_null_arm(actions).filter(F.col("arm") != NO_SEND)
    touch_tiebreaker = F.min(F.struct(*_CAMPAIGN_ARM_KEY, "scheduled_at")).alias(
        "touch"
    )
    touches = aggregate(
        sends.withColumn("at", F.col("scheduled_at")),
        [*PROFILE_KEY, "at"],
        touch_tiebreaker,
    )
    purchases = (
        filter_as_of(events, as_of)
        .filter(is_type(PURCHASE_MADE))
        .groupBy(*PROFILE_KEY, from_millis("event_ms").alias("at"))
        .agg(
            F.count("*").alias("purchases"),
            F.sum(to_fixed_point("amount")).alias("revenue"),
        )
    )
    attributed_purchases = (
        as_of_join(
            materialize(purchases),
            touches,
            PROFILE_KEY,
            "at",
            slice_width=timedelta(hours=1),
            strict=True,
        )
        .filter(F.col("at") <= F.col("touch.scheduled_at") + window)
        .select("touch.campaign_id", "touch.arm", *PROFILE_KEY, "purchases", "revenue")
    )
    return (
        union_by_name(
            attributed_purchases, sends.select(*_CAMPAIGN_ARM_KEY, *PROFILE_KEY)
        )
        .groupBy(*_CAMPAIGN_ARM_KEY, *PROFILE_KEY)
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
        .groupBy(*_CAMPAIGN_ARM_KEY)
        .agg(
            F.count("*").alias("recipients"),
            or_default(F.sum("purchases"), 0).alias("purchases"),
            F.count("purchases").alias("buyers"),
            from_fixed_point(or_default(F.sum("revenue"), 0)).alias("revenue"),
        )
    )


def engagement_funnel(events: DataFrame, as_of: datetime) -> DataFrame:
    """Count each campaign's opens, clicks and purchases, and the customers who reached those stages in order.

    A customer completes the funnel if any click falls between their first open and last purchase. The first and
    last click are almost always enough to determine this, so other clicks are joined only for unresolved customers.
    """
    campaign_key = ["account_id", "campaign_id"]
    visitor_key = [*campaign_key, "customer_id"]
    campaign_events = filter_as_of(events, as_of).filter(F.col("campaign_id") != "")

    def get_event_time(event_type: str) -> Column:
        return F.when(is_type(event_type), F.col("event_ms"))

    def completes_funnel(click_col: str) -> Column:
        return F.col(click_col).between(F.col("first_open"), F.col("last_purchase"))

    visitors = campaign_events.groupBy(*visitor_key).agg(
        F.count(get_event_time(EMAIL_OPENED)).alias("opens"),
        F.count(get_event_time(LINK_CLICKED)).alias("clicks"),
        F.count(get_event_time(PURCHASE_MADE)).alias("purchases"),
        F.sum(to_fixed_point(purchase_amount())).alias("revenue"),
        F.min(get_event_time(EMAIL_OPENED)).alias("first_open"),
        F.min(get_event_time(LINK_CLICKED)).alias("first_click"),
        F.max(get_event_time(LINK_CLICKED)).alias("last_click"),
        F.max(get_event_time(PURCHASE_MADE)).alias("last_purchase"),
    )
    visitors = materialize(visitors)
    unresolved = visitors.filter(
        (F.col("first_click") < F.col("first_open"))
        & (F.col("last_purchase") < F.col("last_click"))
    )
    clicks = campaign_events.filter(is_type(LINK_CLICKED)).select(
        *visitor_key, "event_ms"
    )
    by_intermediate_click = (
        splittable_join(clicks, unresolved, visitor_key)
        .filter(completes_funnel("event_ms"))
        .select(*visitor_key)
        .distinct()
    )
    by_boundary_click = visitors.withColumn(
        "completed", completes_funnel("first_click") | completes_funnel("last_click")
    )
    return (
        union_by_name(
            by_boundary_click,
            by_intermediate_click.withColumn("completed", F.lit(True)),
        )
        .groupBy(*campaign_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("opens", "clicks", "purchases")),
            from_fixed_point(or_default(F.sum("revenue"), 0)).alias("revenue"),
            F.count("first_open").alias("openers"),
            F.count_if(F.col("last_click") >= F.col("first_open")).alias("clickers"),
            F.count_if("completed").alias("buyers"),
        )
    )

"""KPIs and profile listings for the operator dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.domain import PROFILE_KEY, UNKNOWN, WINDOWS
from patronlens.functions.columns import or_default
from patronlens.functions.numbers import ceil_div, exact_sum
from patronlens.functions.times import timestamp_literal, is_in_window
from patronlens.operators.counter_store import current_counters
from patronlens.operators.decision_reports import last_decision
from patronlens.operators.events import purchase_amount
from patronlens.operators.feature_store import KEY_PREFIX, is_unexpired, stored_number
from patronlens.operators.grouping import (
    aggregate,
    with_global_row_number,
    union_by_name,
)
from patronlens.operators.rewards import distinct_decisions
from patronlens.operators.segments import (
    current_members,
    current_membership,
    is_member,
    segment_lists,
)

MAX_PAGE_SIZE = 200


def stored_stats(
    feature_store: DataFrame,
    membership: DataFrame,
    counters: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Estimate the four dashboard KPIs from the stored tables, without reading events.

    These are cheap but approximate: ``events_24h`` counts counter writes, and ``revenue_7d`` sums every revenue
    counter regardless of its window. Use :func:`kpis` for exact values.
    """
    name = F.col("metric_name")
    revenue = current_counters(
        counters.filter(name.like("%purchase%amount%") | name.contains("revenue"))
    )
    profiles = feature_store.filter(
        F.col("feature_key").startswith(KEY_PREFIX) & is_unexpired(as_of)
    )
    recent_writes = counters.filter(
        F.col("computed_at") > timestamp_literal(as_of - WINDOWS["24h"])
    )
    stats = union_by_name(
        profiles.select(F.count("*").alias("total_profiles")),
        current_members(membership).select(
            F.count_distinct("segment_name").alias("active_segments")
        ),
        recent_writes.select(F.count("*").alias("events_24h")),
        revenue.select(exact_sum("metric_value").alias("revenue_7d")),
    )
    return stats.select(*(F.max(column).alias(column) for column in stats.columns))


def kpis(
    profiles: DataFrame, membership: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute live profile, active segment and 24-hour event counts and 7-day revenue, per merchant and overall."""
    member_segment = F.when(is_member(), F.col("segment_name")).alias("segment_name")
    active_segments = (
        current_membership(membership).select("account_id", member_segment).distinct()
    )
    event_stats = (
        events.filter(is_in_window(WINDOWS["7d"], as_of))
        .groupBy("account_id")
        .agg(
            F.count_if(is_in_window(WINDOWS["24h"], as_of)).alias("events"),
            exact_sum(purchase_amount()).alias("revenue"),
        )
    )
    profile_counts = profiles.groupBy("account_id").agg(F.count("*").alias("profiles"))
    account_stats = union_by_name(
        profile_counts,
        active_segments,
        event_stats,
        events.select("account_id").distinct(),
    )
    scopes = F.create_map(
        F.lit("account"), F.col("account_id"), F.lit("all"), F.lit("")
    )
    scoped_stats = account_stats.select(
        F.explode(scopes).alias("scope", "account_id"), *account_stats.columns[1:]
    )
    # Ensure the overall row exists even when all input tables are empty.
    overall_row = events.sparkSession.sql("SELECT 'all' AS scope, '' AS account_id")
    return (
        union_by_name(scoped_stats, overall_row)
        .groupBy("scope", "account_id")
        .agg(
            or_default(F.sum("profiles"), 0).alias("total_profiles"),
            F.count_distinct("segment_name").alias("active_segments"),
            or_default(F.sum("events"), 0).alias("events_24h"),
            exact_sum("revenue").alias("revenue_7d"),
        )
    )


def search_profiles(
    profiles: DataFrame, search: str = "", page_size: int = 50
) -> DataFrame:
    """Return live profiles whose customer ID contains ``search`` (case-insensitive), with row and page numbers.

    Rows are numbered by customer ID, then account ID.
    """
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")
    matches = profiles.filter(
        F.lower("customer_id").contains(F.lower(F.lit(search)))
    ).select(
        *PROFILE_KEY,
        or_default("lifecycle_state", UNKNOWN).alias("lifecycle_state"),
        or_default("clv_tier", UNKNOWN).alias("clv_tier"),
        stored_number("churn_risk_score").alias("churn_risk_score"),
        or_default("updated_at", "").alias("updated_at"),
    )
    return with_global_row_number(matches, ["customer_id", "account_id"]).select(
        *PROFILE_KEY,
        "row_no",
        ceil_div("row_no", page_size).alias("page_no"),
        "total",
        *matches.drop(*PROFILE_KEY).columns,
    )


def profile_view(
    profiles: DataFrame, membership: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Join features, segments and decision summaries. Each input is reduced to one row per profile before the join."""
    decision_summary = aggregate(
        distinct_decisions(decisions),
        PROFILE_KEY,
        F.count("*").alias("decisions"),
        last_decision().alias("last"),
    )
    return (
        profiles.join(segment_lists(membership), PROFILE_KEY, "full")
        .join(decision_summary, PROFILE_KEY, "full")
        .select(
            *PROFILE_KEY,
            *(
                or_default(name, UNKNOWN).alias(name)
                for name in ("lifecycle_state", "clv_tier")
            ),
            *(
                stored_number(name).alias(name)
                for name in ("churn_risk_score", "discount_sensitivity")
            ),
            F.coalesce("member_of", F.array()).alias("segments"),
            or_default("decisions", 0).alias("decisions"),
            F.col("last.decided_at").alias("last_decided_at"),
            F.col("last.arm_chosen").alias("last_arm"),
        )
    )

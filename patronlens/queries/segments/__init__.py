"""Segment rule evaluation and membership reports."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import segments
from patronlens.operators.counter_store import LOOK_BACK
from patronlens.operators.segment_rules import (
    Rule,
    RuleSet,
    any_metric,
    evaluate_rules,
    metric,
)
from patronlens.plans.segment_evaluation import evaluate_all, evaluate_changed
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs, open_output

EXAMPLE_RULES = (
    RuleSet()
    .register(
        "window_shoppers",
        (metric("page_viewed_30d") >= 10) & ~(metric("purchase_made_30d") >= 1),
    )
    .register(
        "big_spenders",
        (metric("purchase_amount_30d") > 500) | (metric("clv_tier") >= 3),
    )
    .register("campaign_fans", any_metric("email_opened_campaign_", "_30d") >= 2)
    .register("lamp_browsers", metric("page_viewed_category_lamps_30d") >= 2)
)


def segment_evaluation_full(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Evaluate the seven standard segments for every profile and append the flags to the membership table."""
    return evaluate_all(
        Inputs(spark, data_dir).counters(), open_output(spark, output), as_of
    ).rows


def segment_evaluation_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Evaluate only recently changed profiles and return the resulting membership."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_output(spark, output)
    recent = inputs.counters(since=as_of - look_back)
    return evaluate_changed(
        inputs.counters(),
        inputs.membership(),
        warehouse,
        as_of,
        look_back,
        recent=recent,
    ).rows


def custom_segment_rules(
    spark: SparkSession, data_dir: str, *, rules: Mapping[str, Rule] = EXAMPLE_RULES
) -> DataFrame:
    """Evaluate user-defined segment rules for every profile."""
    return evaluate_rules(Inputs(spark, data_dir).counters(), rules)


def segment_membership_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest evaluation and its timestamp per customer and segment, including non-members."""
    return segments.current_membership(Inputs(spark, data_dir).membership())


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's member count, share of customers, rank and rule."""
    return segments.sizes(Inputs(spark, data_dir).membership())


def segment_newest_members(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the most recently evaluated members of each segment."""
    return segments.get_latest_members(Inputs(spark, data_dir).membership(), limit)


def customer_segment_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's evaluated segments, split by whether the customer is a member."""
    return segments.segment_lists(Inputs(spark, data_dir).membership())


def segment_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry and exit times for each customer and segment."""
    return segments.membership_intervals(Inputs(spark, data_dir).membership())


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of a merchant's segments."""
    return segments.compute_overlap(Inputs(spark, data_dir).membership())

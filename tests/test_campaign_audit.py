"""Tests that the scheduled-action audit returns the same results regardless of which profiles are time-sliced."""

import re

import pytest
from pyspark.sql import functions as F

from patronlens.operators.campaign_audit import audit_actions
from patronlens.sources.tables import (
    CAMPAIGN_ACTIONS,
    CAMPAIGNS,
    CUSTOMER_COUNTERS,
    DECISION_LOG,
    FEATURE_HASHES,
)
from tests.builders import (
    DAY,
    T,
    action,
    campaign,
    make_counter,
    make_decision,
    make_feature_hash,
    make_df,
)
from tests.support import physical_plan, collect_sorted_values


def run_audit(source, **options):
    inputs = {
        "actions": source.actions(),
        "campaigns": source.campaigns(),
        "decisions": source.decisions(),
        "profiles": source.profiles(T),
        "counters": source.counters(),
        "arms": source.arms(),
    }
    return audit_actions(**inputs | options)


def test_summarises_time_slices_only_when_a_profile_is_skewed(shop):
    shop.add(CAMPAIGN_ACTIONS, action("k"))
    shop.add(DECISION_LOG, make_decision(), make_decision())
    unskewed_plan = physical_plan(run_audit(shop))
    assert (
        unskewed_plan.count("Window [last("),
        unskewed_plan.count("SortAggregate"),
    ) == (2, 0)
    assert unskewed_plan.count("Exchange hashpartitioning") <= 8
    summary_window_pattern = re.compile(r"Window \[last\(.*_slice#\d+L ASC")
    assert [
        len(summary_window_pattern.findall(plan))
        for plan in (unskewed_plan, physical_plan(run_audit(shop, busy_rows=2)))
    ] == [0, 2]


def test_skips_recipient_join_for_unskewed_profiles(shop):
    shop.add(CAMPAIGNS, campaign("k", None))
    shop.add(CAMPAIGN_ACTIONS, action("k"))
    shop.add(DECISION_LOG, make_decision())
    plan = physical_plan(run_audit(shop))
    assert not re.search("FileScan.*first_scheduled_at", plan)
    assert plan.count("Window ") == 3


def test_timestamp_checks_run_before_final_join(shop):
    shop.add(CAMPAIGN_ACTIONS, action("k"))
    shop.add(CUSTOMER_COUNTERS, make_counter("unsubscribed_count", 1))
    post_join_plan = physical_plan(run_audit(shop)).partition("Join")[0]
    assert set(re.findall(r"(\w+_at)#", post_join_plan)) == {
        "scheduled_at",
        "unsubscribed_at",
    }


@pytest.mark.parametrize("options", [{"busy_rows": 0}, {}], ids=["busy", "quiet"])
def test_deduplicates_actions_and_flags_only_strictly_later_ones_as_repeated(
    shop, options
):
    shop.add(CAMPAIGNS, campaign("k", None, at=T - DAY))
    actions = [
        action("k", arm, at=scheduled_at)
        for arm in (None, "unknown", "sms_nudge")
        for scheduled_at in (None, T, T + DAY)
    ]
    shop.add(CAMPAIGN_ACTIONS, *actions * 2)
    audit_df = run_audit(shop, **options).withColumn(
        "repeated", F.array_contains("violations", "repeated")
    )
    assert collect_sorted_values(audit_df, "arm", "scheduled_at", "repeated") == [
        (arm, scheduled_at, scheduled_at == T + DAY)
        for arm in ("sms_nudge", "unknown")
        for scheduled_at in (None, T, T + DAY)
    ]


@pytest.mark.parametrize(
    "options",
    [{"busy_rows": 0}, {"busy_rows": 6}, {}],
    ids=["all-busy", "one-busy", "none-busy"],
)
def test_handles_duplicate_rows_with_null_keys_and_timestamps(shop, options):
    shop.add(
        CAMPAIGNS,
        campaign("k", "Skip those contacted in the last 40 days", at=T - 20 * DAY),
    )
    shop.add(
        CAMPAIGNS,
        campaign("unlimited", None, at=T - 20 * DAY),
        campaign("undated", at=None),
    )
    shop.add(CUSTOMER_COUNTERS, make_counter("unsubscribed_count", 1, customer=""))
    shop.add(FEATURE_HASHES, make_feature_hash(lifecycle_state="churned"))
    actions = [
        action(campaign_id) for campaign_id in (None, "k", "unlimited", "undated")
    ]
    actions += [action("k", None), action("k", at=None), action("k", account=None)]
    actions += [action("k", customer=customer_id) for customer_id in (None, "")]
    decisions = [
        make_decision(decided_at) for decided_at in (None, T - 40 * DAY, T - 20 * DAY)
    ]
    decisions += [
        make_decision(arm=None),
        make_decision(customer=None),
        make_decision(account=None),
    ]
    shop.add(CAMPAIGN_ACTIONS, *actions * 2)

    audit_df = run_audit(
        shop, decisions=make_df(DECISION_LOG, decisions * 2), **options
    )
    assert collect_sorted_values(audit_df, *audit_df.columns) == [
        (None, "a", "c", "sms_nudge", T, ["unknown_campaign"], True),
        ("k", None, "c", "sms_nudge", T, ["unknown_campaign"], False),
        ("k", "a", None, "sms_nudge", T, ["unknown_campaign"], False),
        ("k", "a", "", "sms_nudge", T, ["no_decision", "unsubscribed"], False),
        ("k", "a", "c", "sms_nudge", None, ["no_decision"], True),
        ("k", "a", "c", "sms_nudge", T, ["too_soon"], True),
        ("k", "a", "c", "unknown", T, ["bad_arm", "no_decision", "too_soon"], True),
        ("undated", "a", "c", "sms_nudge", T, ["unknown_campaign"], True),
        ("unlimited", "a", "c", "sms_nudge", T, [], True),
    ]

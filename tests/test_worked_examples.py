"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from patronlens.operators.arms import Arm
from patronlens.sources.tables import (
    CAMPAIGN_ACTIONS,
    CAMPAIGNS,
    CUSTOMER_COUNTERS,
    CUSTOMER_EVENTS,
    DECISION_LOG,
    DECISION_PROPENSITIES,
    FEATURE_HASHES,
    REWARD_LOG,
    SEGMENT_MEMBERSHIP,
    WEBHOOK_DELIVERIES,
)
from tests import builders
from tests.builders import (
    DAY,
    HOUR,
    MS,
    SECOND,
    T,
    action,
    campaign,
    make_counter,
    make_decision,
    make_feature_hash,
    event,
    make_membership,
    reward,
)
from tests.support import collect_sorted_values

WEEK = 7 * DAY


def assert_result_rows(result, *expected_rows):
    assert collect_sorted_values(result, *result.columns) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected_rows
    ]


def test_lifecycle_distribution(shop):
    active_features = [
        make_feature_hash(customer_id, lifecycle_state="active", churn_risk_score=risk)
        for customer_id, risk in (("c", 0.6), ("d", "n/a"))
    ]
    shop.add(
        FEATURE_HASHES,
        *active_features,
        make_feature_hash("e", churn_risk_score=1),
        make_feature_hash("gone", expires=T, lifecycle_state="new"),
    )
    assert_result_rows(
        shop.run("lifecycle_distribution"),
        ("a", "active", 2, 2 / 3, 0.3),
        ("a", "unknown", 1, 1 / 3, 1),
    )


def test_lifecycle_transitions_and_projection(shop):
    # Customer c is active in five weekly snapshots and lapsed in two. Customer d is active in the last three.
    shop.add(
        CUSTOMER_EVENTS,
        event("purchase_made", T - 6 * WEEK),
        event("purchase_made", T - 2 * WEEK, "d"),
    )
    assert_result_rows(
        shop.run("lifecycle_transitions"),
        ("a", "active", "active", 6, 6 / 7),
        ("a", "active", "lapsed", 1, 1 / 7),
        ("a", "lapsed", "lapsed", 1, 1),
    )
    projection = shop.run("lifecycle_projection")
    assert projection.count() == 14 * 5
    assert_result_rows(
        projection.filter("week_no IN (0, 2) AND expected_customers > 0"),
        ("a", 0, "active", 1),
        ("a", 0, "lapsed", 1),
        ("a", 2, "active", 36 / 49),
        ("a", 2, "lapsed", 1 + 13 / 49),
    )


@pytest.fixture
def busy_shop(shop):
    shop.add(
        CUSTOMER_EVENTS,
        *[event("email_opened", T - HOUR)] * 2,
        event("email_opened", T - 18 * HOUR - MS, "d"),
        event("purchase_made", T - WEEK, "e", amount=10.1),
        event("purchase_made", T - WEEK - MS, "f", amount=5.0),
        event("page_viewed", T + MS, account="quiet"),
    )
    return shop


def test_account_metrics_windowed(busy_shop):
    metric_names = [
        "active_customers_7d",
        "events_per_hour",
        "revenue_7d",
        "sends_today",
    ]
    values_by_account = {"a": [3, 2, 10.1, 2], "quiet": [0, 0, 0, 0]}
    expected_rows = [
        (account, *metric)
        for account, values in values_by_account.items()
        for metric in zip(metric_names, values)
    ]
    assert_result_rows(busy_shop.run("account_metrics_windowed"), *expected_rows)


def test_account_metrics_daily(busy_shop):
    assert_result_rows(
        busy_shop.run("account_metrics_daily"),
        ("a", date(2025, 6, 23), 2, 1, 0, 2, 15.1),
        ("a", date(2025, 6, 29), 1, 1, 1, 3, 15.1),
        ("a", date(2025, 6, 30), 2, 2, 2, 2, 0),
    )


def test_event_mix_profile(busy_shop):
    assert_result_rows(
        busy_shop.run("event_mix_profile"),
        ("a", "email_opened", 3, 0.6, 4, 0.75, 0.4, 1.875),
        ("a", "purchase_made", 2, 0.4, 4, 0.5, 0.05, 10.0),
        ("quiet", "page_viewed", 1, 1, 1, 1, 3, 1 / 3),
    )


def test_dashboard_stored_stats_and_kpis(busy_shop):
    busy_shop.add(
        FEATURE_HASHES,
        make_feature_hash(),
        make_feature_hash("gone", expires=T),
        {"feature_key": "customer:orphan"},
    )
    exited_membership = make_membership("vip_lapsed", 1, T - DAY), make_membership(
        "vip_lapsed", 0
    )
    busy_shop.add(
        SEGMENT_MEMBERSHIP,
        make_membership("at_risk"),
        make_membership("at_risk", account="b"),
        *exited_membership,
    )
    spend_counters = [
        make_counter("purchase_amount_7d", 9, T - DAY),
        *(make_counter(f"purchase_amount_{w}", 4) for w in ("7d", "30d")),
    ]
    busy_shop.add(
        CUSTOMER_COUNTERS,
        *spend_counters,
        make_counter("imported_revenue", 0.5),
        make_counter("page_viewed_7d", 100),
    )
    assert_result_rows(busy_shop.run("dashboard_stats_stored"), (2, 1, 4, 8.5))
    assert_result_rows(
        busy_shop.run("dashboard_kpis"),
        ("account", "a", 1, 1, 3, 10.1),
        ("account", "b", 0, 1, 0, 0),
        ("account", "quiet", 0, 0, 0, 0),
        ("all", "", 1, 1, 3, 10.1),
    )


@pytest.fixture
def mailing_shop(shop):
    campaign_time = T - WEEK
    shop.add(
        CAMPAIGNS,
        campaign(
            "k",
            "Skip those contacted in the last 2 days",
            "completed",
            at=campaign_time,
            excluded=2,
        ),
    )
    shop.add(CAMPAIGNS, campaign("idle"))
    actions = [
        action("k", at=campaign_time + SECOND, customer=customer_id)
        for customer_id in "ccd"
    ]
    shop.add(
        CAMPAIGN_ACTIONS,
        *actions,
        action("k", None, campaign_time + HOUR, "d"),
        action("stray", at=campaign_time + DAY),
    )
    return shop


def test_campaign_arm_report(mailing_shop):
    assert_result_rows(
        mailing_shop.run("campaign_arm_report"),
        ("idle", "none", "a", "planning", 0, 0, 0, 0, 0, 1),
        ("k", "sms_nudge", "a", "completed", 3, 4, 2, 6, 75, 1),
        ("k", "unknown", "a", "completed", 1, 4, 2, 6, 25, 2),
    )


def test_campaign_outcomes(mailing_shop):
    campaign_time = T - WEEK
    reward_versions = reward(0.1, campaign_time, logged=T - DAY), reward(
        1, campaign_time
    )
    mailing_shop.add(
        REWARD_LOG,
        *reward_versions,
        reward(-0.5, campaign_time + DAY),
        reward(1, campaign_time - SECOND, customer="d"),
    )
    outcomes = mailing_shop.run("campaign_outcomes")
    assert_result_rows(
        outcomes,
        ("k", "sms_nudge", 2, 1, 1, 1, 0.5, 1),
        ("k", "unknown", 1, 0, 0, 0, 0, None),
    )


def test_campaign_revenue_attribution(mailing_shop):
    campaign_time = T - WEEK
    purchase_specs = [
        (SECOND, "c", 1),
        (DAY, "c", 2),
        (2 * DAY, "c", 4),
        (73 * HOUR, "d", 8),
        (73 * HOUR + MS, "d", 16),
    ]
    purchases = [
        event("purchase_made", campaign_time + delay, customer_id, amount=amount)
        for delay, customer_id, amount in purchase_specs
    ]
    mailing_shop.add(CUSTOMER_EVENTS, *purchases)
    assert_result_rows(
        mailing_shop.run("campaign_revenue_attribution"),
        ("k", "sms_nudge", 2, 1, 1, 2),
        ("k", "unknown", 1, 1, 1, 8),
        ("stray", "sms_nudge", 1, 1, 1, 4),
    )


def test_campaign_action_audit(mailing_shop):
    campaign_time = T - WEEK
    mailing_shop.add(
        DECISION_LOG,
        make_decision(campaign_time),
        make_decision(campaign_time + SECOND - 2 * DAY, customer="d"),
    )
    mailing_shop.add(
        CUSTOMER_COUNTERS,
        make_counter("unsubscribed_count", 1, campaign_time + HOUR, "d"),
    )
    mailing_shop.add(FEATURE_HASHES, make_feature_hash(lifecycle_state="churned"))
    assert_result_rows(
        mailing_shop.run("campaign_action_audit").drop("account_id", "scheduled_at"),
        ("k", "c", "sms_nudge", [], True),
        ("k", "d", "sms_nudge", ["no_decision", "too_soon"], False),
        (
            "k",
            "d",
            "unknown",
            ["bad_arm", "no_decision", "unsubscribed", "repeated"],
            False,
        ),
        ("stray", "c", "sms_nudge", ["unknown_campaign"], True),
    )


def test_expected_conversion(shop):
    engaged_features = make_feature_hash(
        email_open_rate_7d=0.6,
        churn_risk_score=0,
        avg_order_value=300,
        cart_abandon_rate_30d=3,
    )
    shop.add(FEATURE_HASHES, engaged_features)
    assert_result_rows(
        shop.run("expected_conversion").drop("account_id", "customer_id"),
        ("email_10pct_discount", 0.09, True),
        ("email_free_shipping", 0.11, True),
        ("email_no_offer", 0.11, False),
        ("no_send", 0, False),
        ("sms_nudge", 0.06, False),
    )


def test_segment_overlap(shop):
    members_by_segment = {"x": "cde", "y": "def", "z": "g"}
    memberships = [
        make_membership(segment, at=T - DAY, customer=customer_id)
        for segment, customer_ids in members_by_segment.items()
        for customer_id in customer_ids
    ]
    shop.add(
        SEGMENT_MEMBERSHIP,
        *memberships,
        make_membership("y", 0, customer="e"),
        make_membership("z", account="other"),
    )
    assert_result_rows(shop.run("segment_overlap"), ("a", "x", "y", 1, 4, 0.25))


def test_webhook_unmapped_fields(shop):
    body = {
        "id": 1,
        "token": "t",
        "note": None,
        "line_items": [{"product_id": 5, "sku": "s"}, {"vendor": "v"}],
    }
    shop.add(
        WEBHOOK_DELIVERIES,
        *(
            builders.make_delivery(*row)
            for row in enumerate([body, {"note": "n"}, '{"cut": 1'])
        ),
    )
    assert_result_rows(
        shop.run("webhook_unmapped_fields").drop("topic"),
        ("line_items", 1, False),
        ("line_items[].sku", 1, True),
        ("note", 2, True),
        ("token", 1, False),
    )


def test_off_policy_value(shop):
    logged_decisions = [
        ("sms_nudge", 1, 0.5),
        ("sms_nudge", 0, 0.25),
        ("no_send", 0.1, 1.0),
        ("sms_nudge", 1, 0.0),
    ]
    for index, (arm, reward_value, propensity) in enumerate(logged_decisions):
        decision = make_decision(
            T, arm, f"c{index}", features=builders.snapshot(*[0] * 8)
        )
        shop.add(DECISION_LOG, decision)
        shop.add(REWARD_LOG, reward(reward_value, T, arm, f"c{index}"))
        shop.add(
            DECISION_PROPENSITIES,
            {**decision, "entry_id": index, "propensity": propensity},
        )
    policy_values = shop.run(
        "policy_off_policy_value",
        models={"always sms": [Arm("sms_nudge", 1, (0,) * 8)]},
    )
    # The importance weights are 2, 4 and 0, and the mean reward of the SMS arm is 0.5.
    expected_metrics = (
        3,
        2,
        1.1 / 3,
        2 / 3,
        2 / 3,
        2 / 6,
        36 / 20,
        (1.5 - 1.5 + 0.5) / 3,
    )
    assert_result_rows(
        policy_values,
        ("always sms", "account", "a", *expected_metrics),
        ("always sms", "all", "", *expected_metrics),
    )

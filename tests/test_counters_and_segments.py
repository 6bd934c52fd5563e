"""Example-based tests for counters, sketches and segment rules."""

import pytest
from patronlens.operators import accounts, counter_store, segments
from patronlens.operators.counters import compute_windowed_counters
from patronlens.operators.segment_rules import (
    STANDARD_RULES,
    RuleSet,
    any_metric,
    evaluate_rules,
    metric,
)
from patronlens.queries.accounts import active_customers_approx
from patronlens.queries.features import feature_quantiles_approx
from patronlens.sources.tables import (
    CUSTOMER_COUNTERS,
    DECISION_LOG,
    SEGMENT_MEMBERSHIP,
)
from tests.builders import (
    DAY,
    HOUR,
    MS,
    SECOND,
    T,
    make_counter,
    make_decision,
    event,
    make_events_df,
    make_membership,
    make_df,
)
from tests.support import collect_sorted_values


def compute_counter_values(*events, **options):
    return dict(
        collect_sorted_values(
            compute_windowed_counters(make_events_df(list(events)), T, **options),
            "metric_name",
            "metric_value",
        )
    )


def members(rules, *counters):
    membership_df = evaluate_rules(make_df(CUSTOMER_COUNTERS, list(counters)), rules)
    return collect_sorted_values(
        membership_df.filter("in_segment = 1"), "customer_id", "segment_name"
    )


def test_recent_event_with_campaign_and_category_updates_twenty_counters():
    counters = compute_counter_values(
        event("link_clicked", campaign_id="k", product_category="shoes")
    )
    assert len(counters) == 20
    assert (
        counters["link_clicked_campaign_k_1h"]
        == counters["link_clicked_category_shoes_30d"]
        == 1
    )


def test_events_age_out_of_windows():
    assert compute_counter_values(event(at=T - 30 * DAY)) == {
        "page_viewed_30d": 1,
        "total_events_30d": 1,
    }
    assert compute_counter_values(event(at=T - 30 * DAY - MS), event(at=T + MS)) == {}


def test_counters_support_future_events_and_custom_windows():
    counters = compute_counter_values(
        event(at=T + DAY),
        event(at=T - 3 * HOUR),
        windows={"2h": 2 * HOUR},
        include_future=True,
    )
    assert counters == {"page_viewed_2h": 1, "total_events_2h": 1}


def test_refund_offsets_purchases_exactly():
    purchases = [
        event("purchase_made", amount=amount) for amount in (0.1, 0.2, -0.3, None)
    ]
    counters = compute_counter_values(*purchases, event("cart_abandoned", amount=99.0))
    assert (counters["purchase_made_1h"], counters["purchase_amount_1h"]) == (4, 0)


def test_activity_feed_pagination():
    counters_df = make_df(
        CUSTOMER_COUNTERS,
        [make_counter(f"m{age}", 1, T - age * SECOND) for age in range(5)] * 2,
    )
    page_df = counter_store.paginate_counters(counters_df, page=2, page_size=3)
    assert collect_sorted_values(page_df, "row_no", "metric_name", "total") == [
        (4, "m3", 5),
        (5, "m4", 5),
    ]
    with pytest.raises(ValueError):
        counter_store.paginate_counters(counters_df, page=0)


def test_active_customer_estimates_are_within_tolerance_for_large_account():
    events = [
        event(at=T - day * DAY, customer=f"c{day * 10_000 + n}")
        for day in range(3)
        for n in range(20_000)
    ]
    estimates_df = accounts.approximate_active_customers(make_events_df(events), T)
    assert collect_sorted_values(estimates_df, "active_7d") == pytest.approx(
        [20_000, 30_000, 40_000], rel=0.05
    )


def test_vip_lapsed_requires_vip_tier_and_over_sixty_days_since_purchase():
    profiles = {"lapsed": (4, 61), "not_yet": (4, 60), "only_high": (3, 61)}
    counters = [
        make_counter(name, value, customer=customer_id)
        for customer_id, values in profiles.items()
        for name, value in zip(("clv_tier", "days_since_last_purchase"), values)
    ]
    assert members({"vip_lapsed": STANDARD_RULES["vip_lapsed"]}, *counters) == [
        ("lapsed", "vip_lapsed")
    ]


def test_comparison_on_missing_metric_is_false_and_its_negation_is_true():
    rules = {
        "few": metric("x") < 1,
        "at_most": metric("x") <= 1,
        "not_many": ~(metric("x") >= 1),
    }
    assert members(rules, make_counter("other", 5)) == [("c", "not_many")]


def test_pattern_rules_use_only_latest_counter_versions():
    counters = [
        make_counter("open_a_30d", 5, T - SECOND, "fell"),
        make_counter("open_a_30d", 1, T, "fell"),
        make_counter("open_a_30d", 1, T, "fan"),
        make_counter("open_b_30d", 2, T - SECOND, "fan"),
        make_counter("openXb_30d", 9, T, "unrelated"),
    ]
    pattern_rule = any_metric("open_", "_30d") >= 2
    expected = [("fan", "fans"), ("fell", "others"), ("unrelated", "others")]
    assert (
        members({"fans": pattern_rule, "others": ~pattern_rule}, *counters) == expected
    )


def test_registering_a_rule_does_not_modify_existing_rules():
    extended_rules = STANDARD_RULES.register("a.strange `name`", any_metric() > 0)
    assert len(STANDARD_RULES) == 7
    assert members(extended_rules, make_counter("page_viewed_7d", 5)) == [
        ("c", "a.strange `name`"),
        ("c", "active_browsers"),
    ]
    with pytest.raises(ValueError, match="already"):
        extended_rules.register("at_risk", metric("x") > 0)


def test_rules_render_as_text_and_reject_bool_conversion():
    or_rule = (metric("a") > 1) | any_metric("b_", "_7d").equals(2)
    assert (
        ~or_rule & (metric("c") <= 3)
    ).text == "not (a > 1 or any b_*_7d = 2) and c <= 3"
    with pytest.raises(TypeError):
        bool(or_rule)
    with pytest.raises(ValueError):
        members(RuleSet())


@pytest.mark.parametrize("max_columns", [44, 45])
def test_segment_as_of_join_within_and_above_column_limit(max_columns):
    segment_names = [f"s{i:02}" for i in range(45)]
    memberships = [
        make_membership(name, 1, T - (20 + age) * DAY)
        for age, name in enumerate(segment_names)
    ] + [make_membership("s44", 0), make_membership("s00", 0)]
    decisions_df = make_df(
        DECISION_LOG,
        [make_decision(T), make_decision(T - SECOND), make_decision(T - 99 * DAY)],
    )
    joined_df = segments.join_segments_as_of(
        decisions_df,
        make_df(SEGMENT_MEMBERSHIP, memberships),
        "decided_at",
        max_columns,
    )
    expected = [(T - SECOND, name) for name in segment_names] + [
        (T, name) for name in segment_names[1:-1]
    ]
    assert collect_sorted_values(joined_df, "decided_at", "segment_name") == expected


def test_membership_intervals_span_time_slices_and_ties_resolve_to_in_segment():
    history = [(60, 1), (40, 1), (40, 0), (20, 1), (10, 0), (9, 0), (1, 1)]
    membership_df = make_df(
        SEGMENT_MEMBERSHIP,
        [
            make_membership("s", in_segment, T - age * DAY)
            for age, in_segment in history
        ],
    )
    intervals = collect_sorted_values(
        segments.membership_intervals(membership_df),
        "entered_at",
        "exited_at",
        "evaluations",
    )
    assert intervals == [(T - 60 * DAY, T - 10 * DAY, 3), (T - DAY, None, 1)]

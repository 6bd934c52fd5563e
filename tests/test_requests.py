"""Tests for on-demand lookups, audiences and decisions, and the planning model's tools. Model responses are stubbed."""

import json
import re

import pytest

from patronlens import cli
from patronlens.functions.conversation import MAX_TOOL_CALLS
from patronlens.operators.feature_lookup import Request, look_up_features
from patronlens.sources.tables import (
    CAMPAIGNS,
    DECISION_LOG,
    DECISION_PROPENSITIES,
    FEATURE_HASHES,
    REWARD_LOG,
    SEGMENT_MEMBERSHIP,
)
from tests.builders import (
    DAY,
    T,
    campaign,
    make_decision,
    make_feature_hash,
    make_membership,
    reward,
)
from tests.support import physical_plan, collect_rows, collect_sorted_values


def test_lookups_with_and_without_account(shop):
    shop.add(
        FEATURE_HASHES,
        make_feature_hash("c", "b", clv_tier="VIP"),
        make_feature_hash("x:c", "a", churn_risk_score="n/a"),
        make_feature_hash("%"),
    )
    shop.add(
        FEATURE_HASHES,
        {"feature_key": "customer:orphan"},
        make_feature_hash("c", "b", discount_sensitivity=" .5"),
    )
    requests = [
        Request("c", "b"),
        Request("c"),
        Request("c", "a"),
        Request("C"),
        Request("orphan"),
        Request("_"),
    ]
    results = [
        list(row.values())
        for row in collect_rows(
            look_up_features(shop.feature_store(), requests).orderBy("request_no")
        )
    ]
    assert results == [
        [1, True, "customer:b:c", [("discount_sensitivity", " .5")], "unknown", 0, 0.5],
        [2, True, "customer:a:x:c", [("churn_risk_score", "n/a")], "unknown", 0, 0],
        *(
            [request_no, False, None, None, None, None, None]
            for request_no in range(3, 7)
        ),
    ]


def test_lookup_with_account_pushes_down_key_filter_and_skips_expired_entries(shop):
    shop.add(FEATURE_HASHES, make_feature_hash(expires=T))
    shop.spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    result_df = shop.run("customer_feature_lookup", customers=["c"], account="a")
    plan = physical_plan(result_df)
    shop.spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert (
        plan.count("EqualTo(feature_key,customer:a:c)") == plan.count("FileScan") == 3
    )
    assert collect_sorted_values(result_df, "found") == [False]


def test_propensities_are_logged_once_and_used_in_off_policy_estimate(shop):
    shop.add(FEATURE_HASHES, *(make_feature_hash(f"c{n}") for n in range(20)))
    shop.run("thompson_decision_job")
    for as_of in (T, T, T - DAY):
        shop.run("decision_propensity_logging", as_of=as_of)
    propensities_df = shop.read(DECISION_PROPENSITIES)
    assert shop.decisions().count() == 40
    assert collect_sorted_values(propensities_df, "entry_id") == list(range(1, 41))
    assert collect_sorted_values(propensities_df, "propensity") == pytest.approx(
        [1 / 5] * 40, abs=0.004
    )

    shop.run("reward_closure_job", as_of=T + 4 * DAY)
    estimates_df = shop.run("policy_off_policy_value", models={"even": shop.arms()})
    assert collect_sorted_values(
        estimates_df.filter("scope = 'all'"), "observations"
    ) == [40]


def test_decisions_are_limited_to_audience_and_logged_once(shop):
    shop.add(FEATURE_HASHES, *(make_feature_hash(f"c{n}") for n in range(20)))
    members = [
        make_membership(segment, customer=f"c{n}")
        for n in (*range(10), 99)
        for segment in ("at_risk", "cart_abandoners")
    ]
    shop.add(SEGMENT_MEMBERSHIP, *members)
    for _ in range(2):
        decisions_df = shop.run("audience_decision_job")
    assert shop.decisions().count() == 11
    assert collect_sorted_values(
        decisions_df.filter("NOT has_features"), "customer_id", "linear_score"
    ) == [("c99", 0)]

    audience_choices = set(
        collect_sorted_values(decisions_df, "customer_id", "arm_chosen", "score")
    )
    single_customer_df = shop.run(
        "audience_decision_job", account="a", customers=["c3", "c3"], context="other"
    )
    assert (
        set(
            collect_sorted_values(
                single_customer_df, "customer_id", "arm_chosen", "score"
            )
        )
        < audience_choices
    )
    arm_scores_df = shop.run("thompson_decision_job", audience=single_customer_df)
    assert (arm_scores_df.count(), shop.decisions().count()) == (5, 13)
    all_choices = collect_sorted_values(
        shop.run("thompson_decision_job").filter("chosen"), "customer_id", "arm"
    )
    assert len({row[:2] for row in audience_choices} & set(all_choices)) == 10


def test_cli_rejects_where_option_for_write_jobs():
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(
            ["thompson_decision_job", "data", "--where", "customer_id = 'c'"]
        )


def test_feature_filters_do_not_impute_missing_or_invalid_values(shop):
    order_values = {"high": "1e3", "low": "99", "unreadable": "nan", "absent": None}
    shop.add(
        FEATURE_HASHES,
        *(
            make_feature_hash(name, avg_order_value=value)
            for name, value in order_values.items()
        ),
    )
    shop.add(
        SEGMENT_MEMBERSHIP,
        *(
            make_membership("at_risk", customer=name)
            for name in [*order_values, "unscored"]
        ),
    )
    for condition, matching_customer in (
        ("avg_order_value > 100", "high"),
        ("avg_order_value < 100", "low"),
    ):
        exclusions = dict(
            collect_sorted_values(
                shop.run("campaign_audience", filters=[condition]),
                "customer_id",
                "exclusion",
            )
        )
        assert exclusions == dict.fromkeys(
            [*order_values, "unscored"], "feature_filter"
        ) | {matching_customer: None}
    with pytest.raises(ValueError, match="must begin with"):
        shop.run("campaign_audience", filters=["order_value > 100"])


def test_goal_excluding_purchasers_targets_objective_segment(shop):
    shop.add(CAMPAIGNS, campaign("k", "Retain, but exclude recent purchasers"))
    shop.add(
        SEGMENT_MEMBERSHIP,
        make_membership("at_risk"),
        make_membership("recent_purchasers", customer="buyer"),
    )
    targets = collect_sorted_values(
        shop.run("campaign_run_job"), "customer_id", "exclusion"
    )
    assert targets == [("buyer", "recent_purchaser"), ("c", None)]


def test_planning_model_uses_account_scoped_metrics_and_tool_calls_are_stored(shop):
    def stub_response(prompt):
        sizes_match = re.search("Result of segment_sizes: (.*)", prompt)
        if "goal: dither" in prompt or not sizes_match:
            return '{"tool": "segment_sizes"}'
        if "Result of arm_performance" not in prompt:
            return 'First: {"tool": "arm_performance"}'
        largest_segment = max(
            json.loads(sizes_match[1]), key=lambda segment: segment["members"]
        )
        return json.dumps(
            {
                "objective": "upsell",
                "target_segments": [largest_segment["segment_name"]],
            }
        )

    shop.add(
        CAMPAIGNS,
        campaign("k", "sell more"),
        campaign("undecided", "dither", account="new"),
    )
    shop.add(
        SEGMENT_MEMBERSHIP,
        make_membership("at_risk"),
        *(make_membership("high_engagers", customer=name) for name in "cd"),
    )
    shop.add(
        SEGMENT_MEMBERSHIP,
        *(make_membership("at_risk", customer=name, account="other") for name in "cde"),
    )
    shop.add(DECISION_LOG, make_decision(T - DAY))
    shop.add(REWARD_LOG, reward(1, T - DAY))
    reports_df = shop.run(
        "campaign_agent_job", model=lambda prompts: list(map(stub_response, prompts))
    )
    model_report, fallback_report = collect_rows(reports_df.orderBy("campaign_id"))

    assert (model_report["planned_by"], model_report["target_segments"]) == (
        "model",
        ["high_engagers"],
    )
    assert model_report["targeted_count"] == 2
    sizes, (performance,) = (
        json.loads(call["result"]) for call in model_report["tool_calls"]
    )
    assert sizes == [
        {"segment_name": "at_risk", "members": 1},
        {"segment_name": "high_engagers", "members": 2},
    ]
    assert (performance["arm_chosen"], performance["mean_reward"]) == ("sms_nudge", 1)
    assert fallback_report["planned_by"] == "rules"
    assert (
        fallback_report["tool_calls"]
        == [{"tool": "segment_sizes", "result": "[]"}] * MAX_TOOL_CALLS
    )

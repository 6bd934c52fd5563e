"""Tests for campaign goal parsing, action scheduling and reporting. Goals and model responses are synthetic."""

import json
from collections import Counter

import numpy as np
import pytest

from patronlens.domain import ARMS, DISCOUNT_ARMS
from patronlens.operators import audiences
from patronlens.operators.arms import Arm
from patronlens.operators.campaign_reports import engagement_funnel
from patronlens.operators.decision_reports import arm_performance
from patronlens.operators.goals import INTENT_FIELDS, with_intent
from patronlens.plans import campaign_agent
from patronlens.plans.campaign_run import run_campaigns
from patronlens.queries.campaigns import campaign_agent_job, campaign_run_job
from patronlens.sources.tables import (
    CAMPAIGN_ACTIONS,
    CAMPAIGNS,
    DECISION_LOG,
    REWARD_LOG,
    SEGMENT_MEMBERSHIP,
)
from tests import builders
from tests.builders import (
    DAY,
    HOUR,
    SECOND,
    T,
    campaign,
    make_decision,
    make_feature_hash,
    event,
    make_membership,
    make_df,
    make_profiles_df,
)
from tests.support import Stopped, FailingWarehouse, collect_sorted_values

UNIFORM_ARMS = [Arm(name, order, (0,) * 8) for order, name in enumerate(ARMS)]


def prospects(memberships, feature_hashes=(), decisions=()):
    membership_df = make_df(SEGMENT_MEMBERSHIP, memberships)
    decisions_df = make_df(DECISION_LOG, list(decisions))
    return audiences.build_prospects(
        membership_df, make_profiles_df(list(feature_hashes)), decisions_df, T
    )


def test_parses_intent_from_goal_text():
    cases = {
        "Win back AT-RISK buyers. Skip anyone contacted in the last 14 days.": (
            "win_back",
            ["at_risk"],
            14,
        ),
        "Re-engage old friends, skip those just messaged": (
            "win_back",
            ["at_risk", "vip_lapsed"],
            7,
        ),
        "Skip the list that we\ncontacted about churn": (
            "retention",
            ["at_risk"],
            None,
        ),
        "Each abandoned cart, but exclude the past 3 days": (
            "cart_recovery",
            ["cart_abandoners"],
            3,
        ),
        "Don’t message those contacted within 5 days": ("engagement", [], None),
        f"Skip the last {'9' * 30} days": ("engagement", [], 2**63 - 1),
        "Retain, but exclude recent purchasers": (
            "retention",
            ["recent_purchasers"],
            None,
        ),
        "": ("engagement", [], None),
    }
    intents_df = with_intent(
        make_df(CAMPAIGNS, [campaign("k", goal) for goal in cases])
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_values(intents_df, "goal", *INTENT_FIELDS[:3])
    } == cases


def test_excludes_vip_discounts_only_on_request_and_samples_campaigns_independently():
    customer_ids = [f"c{i}" for i in range(1500)]
    prospects_df = prospects(
        [make_membership("at_risk", customer=c) for c in customer_ids],
        [make_feature_hash(c, clv_tier="vip") for c in customer_ids],
    )
    goals = {"strict": "retain, no discount for vip", "one": "retain", "two": "retain"}
    intents_df = with_intent(
        make_df(CAMPAIGNS, [campaign(*goal) for goal in goals.items()])
    )
    targets = collect_sorted_values(
        audiences.campaign_targets(intents_df, prospects_df, UNIFORM_ARMS, 1),
        "campaign_id",
        "customer_id",
        "arm",
    )
    arms_by_campaign = {
        name: [arm for campaign_id, _, arm in targets if campaign_id == name]
        for name in goals
    }
    assert Counter(arms_by_campaign["strict"]) == pytest.approx(
        {arm: 500 for arm in ARMS if arm not in DISCOUNT_ARMS}, abs=70
    )
    assert Counter(arms_by_campaign["one"]) == pytest.approx(
        dict.fromkeys(ARMS, 300), abs=60
    )
    assert np.equal(
        arms_by_campaign["one"], arms_by_campaign["two"]
    ).mean() == pytest.approx(0.2, abs=0.04)


def test_campaign_run_writes_exactly_once_across_restarts(output):
    goal = "Retain those at risk. Skip people contacted in the last 2 days. Exclude recent purchasers."
    campaigns_df = make_df(
        CAMPAIGNS,
        [campaign("k", goal), campaign("nobody"), campaign("paused", goal, "paused")],
    )
    customer_ids = ["churned", "contacted", "buyer", *(f"c{i}" for i in range(30))]
    prospects_df = prospects(
        [
            make_membership("recent_purchasers", customer="buyer"),
            *(
                make_membership("at_risk", customer=customer_id)
                for customer_id in customer_ids
            ),
        ],
        [make_feature_hash("churned", lifecycle_state="churned")],
        [
            make_decision(T - 2 * DAY, customer="contacted"),
            make_decision(T - 2 * DAY - SECOND, customer="c0"),
        ],
    )
    with pytest.raises(Stopped):
        run_campaigns(
            campaigns_df,
            prospects_df,
            UNIFORM_ARMS,
            FailingWarehouse(output, CAMPAIGN_ACTIONS),
            T,
        )
    run = run_campaigns(campaigns_df, prospects_df, UNIFORM_ARMS, output, T)
    assert (
        run_campaigns(
            campaigns_df, prospects_df, UNIFORM_ARMS, output, T + HOUR
        ).targets.count()
        == 0
    )

    decision_counts = Counter(
        collect_sorted_values(output.read(DECISION_LOG), "arm_chosen")
    )
    action_counts = Counter(collect_sorted_values(output.read(CAMPAIGN_ACTIONS), "arm"))
    assert decision_counts.total() == 30
    assert list(decision_counts - action_counts) == ["no_send"]
    summary_counts = collect_sorted_values(
        run.summaries,
        "campaign_id",
        "targeted_count",
        "excluded_count",
        "scheduled_count",
    )
    assert summary_counts == [("k", 33, 3, action_counts.total()), ("nobody", 0, 0, 0)]
    summary = run.summaries.filter("campaign_id = 'k'").first()
    assert Counter(summary.arm_counts) == decision_counts
    assert summary.exclusion_counts == dict.fromkeys(audiences.EXCLUSIONS, 1)
    stored_campaigns = collect_sorted_values(
        output.read(CAMPAIGNS), "campaign_id", "status", "excluded_count"
    )
    assert stored_campaigns == [
        ("k", "completed", 3),
        ("nobody", "completed", 0),
        ("paused", "paused", 0),
    ]


def test_model_plan_is_used_only_if_valid_and_cannot_relax_exclusions():
    plan = {
        "objective": "upsell",
        "target_segments": ["high_engagers"] * 2,
        "exclusion_days": 1,
        "exclude_vip": True,
    }
    responses = {
        "good": f"```json\n{json.dumps(plan)}\n```",
        "invented": json.dumps({**plan, "target_segments": ["everyone"]}),
        "null-segment": json.dumps({**plan, "target_segments": [None]}),
        "prose": "No plan.",
        "silent": None,
    }
    campaigns_df = make_df(
        CAMPAIGNS,
        [campaign(name, f"retain, skip the last 9 days {name}") for name in responses],
    )
    plans_df = campaign_agent.plan_campaigns(
        campaigns_df,
        lambda prompts: [responses[prompt.split()[-1]] for prompt in prompts],
    )
    plans = {
        row[0]: row[1:]
        for row in collect_sorted_values(
            plans_df, "campaign_id", "planned_by", *INTENT_FIELDS
        )
    }
    assert plans.pop("good") == ("model", "upsell", ["high_engagers"], 9, True, False)
    assert (
        list(plans.values())
        == [("rules", "retention", ["at_risk"], 9, False, False)] * 4
    )


def test_report_prompt_contains_aggregates_but_no_customer_ids(output):
    def echo_model(prompts):
        return prompts

    performance_df = arm_performance(
        make_df(DECISION_LOG, [make_decision()]),
        make_df(REWARD_LOG, [builders.reward(0.1)]),
        T,
    )
    prospects_df = prospects([make_membership("at_risk", customer="x@mail.example")])
    campaigns_df = make_df(CAMPAIGNS, [campaign("k", "retain")])
    result = campaign_agent.run_with_reports(
        campaigns_df,
        prospects_df,
        performance_df,
        UNIFORM_ARMS,
        output,
        T,
        model=echo_model,
    )
    ((written_by, prompt),) = collect_sorted_values(result.rows, "written_by", "report")
    assert written_by == "model"
    assert "Targeted 1 customer(s)" in prompt and "sms_nudge has paid best" in prompt
    assert "mail.example" not in prompt


def test_suppression_list_can_include_unsubscribed_profiles():
    profiles_df = make_profiles_df(
        [
            make_feature_hash("both", lifecycle_state="churned"),
            make_feature_hash("left"),
            make_feature_hash("stays"),
        ]
    )
    suppressed_df = audiences.suppression_list(
        profiles_df, unsubscribed=profiles_df.filter("customer_id != 'stays'")
    )
    assert collect_sorted_values(suppressed_df, "customer_id", "suppressed_count") == [
        ("both", 2),
        ("left", 2),
    ]


def test_funnel_counts_only_steps_completed_in_order():
    event_types = {"o": "email_opened", "c": "link_clicked", "p": "purchase_made"}
    expected = {
        "opc": (1, 1, 0),
        "cop": (1, 0, 0),
        "ocp": (1, 1, 1),
        "copc": (1, 1, 0),
        "coccpc": (1, 1, 1),
    }
    events = [
        event(event_types[step], T - DAY + position * HOUR, campaign_id=path)
        for path in expected
        for position, step in enumerate(path)
    ]
    funnel_df = engagement_funnel(builders.make_events_df(events), T)
    assert {
        row[0]: row[1:]
        for row in collect_sorted_values(
            funnel_df, "campaign_id", "openers", "clickers", "buyers"
        )
    } == expected

"""Tests for batch job output, reported counts and failure recovery."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronlens.domain import DECISION_KEY, MODEL_FEATURES
from patronlens.operators.arms import load_arms, initialize_arms
from patronlens.operators.counter_store import current_counters
from patronlens.operators.events import encode_messages
from patronlens.operators.feature_store import typed_vectors
from patronlens.operators.rewards import all_outcomes
from patronlens.operators.segments import current_members
from patronlens.plans import (
    bandit_cycle,
    counter_maintenance,
    event_intake,
    feature_refresh,
    segment_evaluation,
)
from patronlens.plans.policy_comparison import POLICY_ARM_MIX, compare_policies
from patronlens.sources import tables
from patronlens.sources.tables import (
    CUSTOMER_COUNTERS,
    DECISION_LOG,
    FEATURE_HASHES,
    REWARD_LOG,
    SEGMENT_MEMBERSHIP,
)
from tests import builders, plain_avro
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    MS,
    T,
    make_counter,
    make_decision,
    make_feature_hash,
    event,
    make_events_df,
    make_membership,
    make_df,
    reward,
)
from tests.support import (
    Stopped,
    FailingWarehouse,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)


def current_metrics(output):
    return dict(
        collect_sorted_values(
            current_counters(output.read(CUSTOMER_COUNTERS)),
            "metric_name",
            "metric_value",
        )
    )


def test_validation_splits_valid_and_quarantined_events(output):
    events_df = make_events_df(
        [
            event(campaign_id=""),
            event(event_id=""),
            event("sms"),
            event(at=0),
            event(customer="b:c"),
        ]
    )
    assert event_intake.validate_and_store(events_df, output, T).counts == {
        "valid": 1,
        "quarantined": 4,
    }
    valid_df = event_intake.read_valid_events(output, event_intake.VALIDATED_EVENTS)
    assert collect_sorted_values(valid_df, "event_time", "campaign_id") == [(T, None)]
    errors = collect_sorted_values(
        event_intake.read_quarantined_rows(output, event_intake.VALIDATED_EVENTS),
        "error",
    )
    assert errors == ["account_mismatch", "bad_time", "missing_id", "unknown_type"]


def test_published_messages_round_trip_and_quarantine_keeps_raw_bytes(output):
    published = event_intake.publish(
        make_events_df([event(amount=0.0), event("sms")]), output, T
    )
    assert published.counts == {"published": 1, "failed": 1}
    assert collect_sorted_values(
        output.read(event_intake.UNPUBLISHED_EVENTS), "event_type"
    ) == ["sms"]

    frames_df = make_df(
        tables.EVENT_FRAMES,
        [*collect_rows(output.read(event_intake.TOPIC_MESSAGES)), {"payload": b"\1\2"}],
    )
    assert event_intake.decode(frames_df, output, T).counts == {
        "decoded": 1,
        "quarantined": 1,
    }
    assert collect_sorted_values(
        event_intake.read_valid_events(output, event_intake.DECODED_FRAMES),
        "message_key",
        "amount",
    ) == [("c", 0)]
    assert collect_sorted_values(
        event_intake.read_quarantined_rows(output, event_intake.DECODED_FRAMES),
        "payload",
    ) == [b"\1\2"]


def test_publishing_reads_each_event_once(spark, output):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    events_df = make_events_df([event(), event(), event("sms")]).filter(
        count_reads_udf()
    )
    assert event_intake.publish(events_df, output, T).counts == {
        "published": 2,
        "failed": 1,
    }
    assert read_count.value == 3


@pytest.mark.parametrize(
    "stop_at", [event_intake.TOPIC_MESSAGES, event_intake.UNPUBLISHED_EVENTS]
)
def test_publish_retry_preserves_duplicate_and_incomplete_events(output, stop_at):
    valid_events = [
        event(),
        event(),
        event(event_id="", customer="", arrived=None, campaign_id=""),
    ]
    incomplete_events = [
        event(None),
        event(at=None),
        event(customer=None),
        event(account=None),
        event(event_id=None),
    ]
    invalid_events = [
        *incomplete_events,
        *[event("sms", amount=2.5, campaign_id="k", product_id="")] * 2,
    ]
    events_df = make_events_df([*valid_events, *invalid_events]).coalesce(1)
    with pytest.raises(Stopped):
        event_intake.publish(events_df, FailingWarehouse(output, stop_at), T)
    assert event_intake.publish(events_df, output, T).counts == {
        "published": 3,
        "failed": 7,
    }

    expected_messages = [
        {
            "event_id": row["event_id"],
            "message_key": row["customer_id"],
            "payload": plain_avro.encode(row),
        }
        for row in valid_events
    ]
    assert_same_rows(
        collect_rows(output.read(event_intake.TOPIC_MESSAGES)), expected_messages
    )
    assert_same_rows(collect_rows(encode_messages(events_df)), expected_messages)
    assert_same_rows(
        collect_rows(output.read(event_intake.UNPUBLISHED_EVENTS)),
        collect_rows(make_events_df(invalid_events)),
    )


@pytest.mark.parametrize("rows", [[], [{}]], ids=["no-event", "all-null"])
def test_topic_is_created_even_if_nothing_is_published(output, rows):
    assert event_intake.publish(make_events_df(rows), output, T).counts == {
        "published": 0,
        "failed": len(rows),
    }
    assert output.read(event_intake.TOPIC_MESSAGES).isEmpty()


def test_recount_is_idempotent(output):
    existing_counters = [
        make_counter("page_viewed_30d", 9),
        make_counter("page_viewed_1h", 9),
        make_counter("emails_sent_7d", 9),
    ]
    output.append(
        CUSTOMER_COUNTERS, make_df(CUSTOMER_COUNTERS, existing_counters), "stored"
    )
    for as_of in (T, T + MINUTE):
        counter_maintenance.recount(
            output.read(CUSTOMER_COUNTERS),
            make_events_df([event(at=T - 9 * DAY)]),
            output,
            as_of,
        )
        expected = {
            "page_viewed_30d": 1,
            "total_events_30d": 1,
            "page_viewed_1h": 0,
            "emails_sent_7d": 9,
        }
        assert current_metrics(output) == expected


def test_write_back_replaces_tied_version_and_keeps_other_rows(output):
    existing_counters = [
        make_counter("clv_tier", 4),
        make_counter("clv_tier", 3, T - DAY),
        *[make_counter("other", 7)] * 2,
    ]
    profiles_df = builders.make_profiles_df([make_feature_hash(clv_tier="medium")])
    counter_maintenance.write_back(
        make_df(CUSTOMER_COUNTERS, existing_counters), profiles_df, output, T
    )
    written_df = output.read(CUSTOMER_COUNTERS).filter(
        "metric_name IN ('clv_tier', 'other')"
    )
    assert collect_sorted_values(written_df, "metric_value") == [2, 3, 7, 7]
    assert current_metrics(output)["clv_tier"] == 2


def test_full_refresh_keeps_unexpired_entries_without_counters(output):
    output.append(
        FEATURE_HASHES,
        make_df(
            FEATURE_HASHES,
            [
                make_feature_hash(),
                make_feature_hash("imported"),
                make_feature_hash("gone", expires=T),
            ],
        ),
        "old",
    )
    feature_refresh.refresh_all(
        make_df(CUSTOMER_COUNTERS, [make_counter("page_viewed_7d", 1)]), output, T
    )
    states = collect_sorted_values(
        output.read(FEATURE_HASHES), "feature_key", "lifecycle_state"
    )
    assert states == [("customer:a:c", "new"), ("customer:a:imported", None)]


def test_refresh_is_not_triggered_by_its_own_write_back(output):
    existing_counters = [
        make_counter("page_viewed_7d", 1, T - 9 * MINUTE),
        make_counter("page_viewed_7d", 1, T - 10 * MINUTE, "idle"),
    ]
    output.append(
        CUSTOMER_COUNTERS, make_df(CUSTOMER_COUNTERS, existing_counters), "stored"
    )
    output.append(
        FEATURE_HASHES,
        make_df(
            FEATURE_HASHES,
            [
                make_feature_hash(),
                make_feature_hash("idle"),
                make_feature_hash("gone", expires=T),
            ],
        ),
        "stored",
    )

    def run_refresh(as_of, target=output):
        counters_df = output.read(CUSTOMER_COUNTERS)
        features_df = output.read(FEATURE_HASHES)
        return feature_refresh.refresh_changed(
            counters_df, features_df, target, as_of
        ).counts["profiles_updated"]

    with pytest.raises(Stopped):
        run_refresh(T, FailingWarehouse(output, FEATURE_HASHES))
    assert [run_refresh(T), run_refresh(T + 5 * MINUTE)] == [1, 0]
    states = collect_sorted_values(
        output.read(FEATURE_HASHES), "feature_key", "lifecycle_state"
    )
    assert states == [("customer:a:c", "new"), ("customer:a:idle", None)]
    assert output.read(CUSTOMER_COUNTERS).count() == 2 + 4


def test_segment_evaluation_writes_only_changed_profiles_but_reads_all_their_counters(
    output,
):
    existing_counters = [
        make_counter("other", 1),
        make_counter("page_viewed_7d", 5, T - DAY),
        make_counter("page_viewed_7d", 5, T - DAY, "idle"),
    ]
    existing_memberships = [
        make_membership("at_risk", at=T - DAY),
        make_membership("at_risk", at=T - DAY, customer="idle"),
    ]
    output.append(
        SEGMENT_MEMBERSHIP, make_df(SEGMENT_MEMBERSHIP, existing_memberships), "stored"
    )
    for _ in range(2):
        membership_df = output.read(SEGMENT_MEMBERSHIP)
        result = segment_evaluation.evaluate_changed(
            make_df(CUSTOMER_COUNTERS, existing_counters), membership_df, output, T
        )
        assert result.counts == {"changed_profiles": 1, "rows_written": 7}
    assert output.read(SEGMENT_MEMBERSHIP).count() == 2 + 7
    members = collect_sorted_values(
        current_members(output.read(SEGMENT_MEMBERSHIP)), "customer_id", "segment_name"
    )
    assert members == [("c", "active_browsers"), ("idle", "at_risk")]


def test_decision_is_logged_once_with_features_and_context(output):
    profiles_df = builders.make_profiles_df(
        [make_feature_hash(avg_order_value=12.5, churn_risk_score="n/a")]
    )
    for _ in range(2):
        (decision,) = collect_rows(
            bandit_cycle.decide(
                profiles_df, initialize_arms(), output, T, 7, "spring sale"
            ).rows
        )
    assert output.read(DECISION_LOG).count() == 1
    assert json.loads(decision["feature_snapshot"]) == {
        **dict.fromkeys(MODEL_FEATURES, 0),
        "avg_order_value": 12.5,
    }
    assert decision["score"] == round(
        max(option["combined_score"] for option in decision["reasoning"]), 4
    )
    assert (decision["context"], decision["month_key"]) == ("spring sale", "202506")


@pytest.fixture
def logs():
    """Return decisions, rewards and outcomes: a three-day-old decision per outcome type, one recent, one already rewarded."""
    decided_at = T - 3 * DAY
    customers = ("bought", "opened", "left", "nothing", "rewarded")
    decisions = [
        *(make_decision(decided_at, customer=name) for name in customers),
        make_decision(T - HOUR, customer="young"),
    ]
    events = [event("purchase_made", T, name) for name in ("bought", "left")]
    events += [event("email_opened", T, name) for name in ("bought", "opened", "young")]
    events += [
        event("purchase_made", decided_at, "nothing"),
        event("purchase_made", T + MS, "young"),
    ]
    counters_df = make_df(
        CUSTOMER_COUNTERS, [make_counter("unsubscribed_count", 1, T, "left")]
    )
    outcomes_df = all_outcomes(make_events_df(events), counters_df)
    return (
        make_df(DECISION_LOG, decisions * 2),
        make_df(REWARD_LOG, [reward(1, decided_at, customer="rewarded")]),
        outcomes_df,
    )


def test_rewards_are_finalized_once_per_decision(logs, output):
    first_run = bandit_cycle.finalize_rewards(*logs, output, T)
    expected = [("bought", 1), ("left", -0.5), ("nothing", 0), ("opened", 0.1)]
    assert collect_sorted_values(first_run.rows, "customer_id", "reward") == expected
    bandit_cycle.finalize_rewards(*logs, output, T)
    assert bandit_cycle.finalize_rewards(*logs, output, T + HOUR).counts == {
        "decisions_closed": 0
    }
    later_run = bandit_cycle.finalize_rewards(*logs, output, T + 3 * DAY)
    assert collect_sorted_values(later_run.rows, "customer_id", "reward") == [
        ("young", 1)
    ]
    finalized_keys = collect_sorted_values(output.read(REWARD_LOG), *DECISION_KEY)
    assert len(finalized_keys) == len(set(finalized_keys)) == 5


def test_early_finalization_ignores_future_outcomes(logs, output):
    rewards_df = bandit_cycle.finalize_rewards(*logs, output, T, wait=MINUTE).rows
    assert collect_sorted_values(
        rewards_df.filter("customer_id = 'young'"), "reward"
    ) == [0.1]


def test_retraining_does_not_double_count_rewards(logs, output):
    with pytest.raises(Stopped):
        bandit_cycle.learn(
            *logs, initialize_arms(), FailingWarehouse(output, tables.BANDIT_ARMS), T
        )
    bandit_cycle.learn(*logs, initialize_arms(), output, T)
    trained_arms = load_arms(output.read(tables.BANDIT_ARMS))
    assert [(arm.alpha, arm.beta) for arm in trained_arms] == [
        (1, 1),
        (1, 1),
        (1, 1),
        (3.1, 2.5),
        (1, 1),
    ]
    bandit_cycle.learn(*logs, trained_arms, output, T + HOUR)
    assert load_arms(output.read(tables.BANDIT_ARMS)) == trained_arms


def test_policy_comparison_counts_members_without_features(output):
    membership_df = make_df(
        SEGMENT_MEMBERSHIP,
        [make_membership("lamps"), make_membership("lamps", customer="unscored")],
    )
    profiles_df = builders.make_profiles_df(
        [
            make_feature_hash(churn_risk_score=1, clv_tier="vip"),
            make_feature_hash("outsider"),
        ]
    )
    assert compare_policies(membership_df, profiles_df, output, T, "lamps").counts == {
        "members_without_features": 1
    }
    arm_mix = collect_sorted_values(
        output.read(POLICY_ARM_MIX),
        "policy",
        "arm",
        "customers",
        "share",
        "unnecessary_discounts",
    )
    assert arm_mix == [
        ("per_customer", "sms_nudge", 1, 1, 0),
        ("uniform", "email_10pct_discount", 1, 1, 1),
    ]

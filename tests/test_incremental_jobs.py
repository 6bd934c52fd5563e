"""Consecutive jobs in one warehouse process only new data, without losing or duplicating rows."""

from pathlib import Path

import pytest

from patronlens.operators import counter_store
from patronlens.operators.rewards import (
    TimeBucketFilter,
    decision_time_bucket,
    event_outcomes,
)
from patronlens.plans import (
    bandit_cycle,
    campaign_run,
    counter_maintenance,
    webhook_intake,
)
from patronlens.sources.tables import (
    CAMPAIGNS,
    CUSTOMER_COUNTERS,
    CUSTOMER_EVENTS,
    DECISION_LOG,
    FEATURE_HASHES,
    SEGMENT_MEMBERSHIP,
    WEBHOOK_DELIVERIES,
)
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    T,
    campaign,
    checkout,
    make_counter,
    make_decision,
    make_feature_hash,
    event,
    make_membership,
    make_df,
    order,
)
from tests.support import (
    FailingWarehouse,
    assert_same_rows,
    physical_plan,
    collect_rows,
    collect_sorted_values,
)


def test_compaction_preserves_concurrently_appended_counter(shop):
    shop.add(CUSTOMER_COUNTERS, make_counter("m", 1, T - DAY), make_counter("m", 2))
    snapshot_df = shop.counters()
    shop.add(CUSTOMER_COUNTERS, make_counter("unsubscribed_count", 1))
    counter_maintenance.compact(snapshot_df, shop, T)
    assert collect_sorted_values(shop.counters(), "metric_name", "metric_value") == [
        ("m", 2),
        ("unsubscribed_count", 1),
    ]
    with pytest.raises(RuntimeError, match="another job has replaced"):
        counter_maintenance.compact(snapshot_df, shop, T + HOUR)
    shop.run("counter_compaction", as_of=T + HOUR)
    assert shop.counters().count() == 2 and len(shop.superseded(CUSTOMER_COUNTERS)) == 4


def test_campaign_run_preserves_concurrently_added_campaign(shop, monkeypatch):
    shop.add(CAMPAIGNS, campaign("first"))
    original_target_summary = campaign_run.target_summary

    def summarise_with_concurrent_write(*args):
        shop.add(CAMPAIGNS, campaign("second"))
        return original_target_summary(*args)

    monkeypatch.setattr(campaign_run, "target_summary", summarise_with_concurrent_write)
    shop.run("campaign_run_job")
    assert collect_sorted_values(shop.campaigns(), "campaign_id", "status") == [
        ("first", "completed"),
        ("second", "planning"),
    ]


def test_resumed_and_new_streams_match_batch_after_write_back(shop, output):
    shop.add(
        CUSTOMER_COUNTERS,
        make_counter("discount_sensitivity", 0.9),
        make_counter("page_viewed_7d", 5, customer="idle"),
    )
    shop.add(
        FEATURE_HASHES,
        make_feature_hash(discount_sensitivity=0, days_since_last_purchase=40),
    )

    def run_stream(output_dir):
        return collect_sorted_values(
            shop.run("stream_segment_updates", output=output_dir), "segment_name"
        )

    assert run_stream(output.root) == ["active_browsers", "discount_sensitive"]
    shop.run("derived_metric_writeback")
    shop.run("counter_compaction")
    batch_segments = collect_sorted_values(
        shop.run("segment_evaluation_full").filter("in_segment = 1"), "segment_name"
    )
    assert (
        run_stream(output.root)
        == run_stream(None)
        == batch_segments
        == ["active_browsers", "at_risk"]
    )
    assert (
        collect_sorted_values(
            output.read(SEGMENT_MEMBERSHIP).filter("customer_id = 'idle'"),
            "evaluated_at",
        )
        == [T] * 7
    )


@pytest.mark.parametrize("job", ["event_publish_job", "event_validation"])
def test_ingestion_processes_each_event_once_regardless_of_run_time(shop, job):
    processed_ids = []
    for new_ids, as_of in ((["first"], T), (["second"], T), ([], T + HOUR)):
        if new_ids:
            shop.add(
                CUSTOMER_EVENTS, *(event(event_id=event_id) for event_id in new_ids)
            )
        processed_ids.append(
            collect_sorted_values(shop.run(job, as_of=as_of), "event_id")
        )
    assert processed_ids == [["first"], ["second"], []]


def test_incremental_feature_refresh_writes_only_changes_and_returns_stored_rows(shop):
    shop.add(
        FEATURE_HASHES,
        make_feature_hash("gone", expires=T),
        *(make_feature_hash(f"idle{n}") for n in range(50)),
    )
    for minutes, spend in ((0, 100), (20, 700)):
        as_of = T + minutes * MINUTE
        purchase_counters = make_counter("purchase_made_30d", 1, as_of), make_counter(
            "purchase_amount_30d", spend, as_of
        )
        shop.add(CUSTOMER_COUNTERS, *purchase_counters)
        result_df = shop.run("feature_refresh_incremental", as_of=as_of)
    assert collect_sorted_values(
        result_df.filter("refreshed"), "feature_key", "clv_tier"
    ) == [("customer:a:c", "high")]
    assert collect_sorted_values(
        result_df, "feature_key", "clv_tier"
    ) == collect_sorted_values(shop.feature_store(), "feature_key", "clv_tier")
    assert result_df.count() == 51
    batch_paths = sorted(
        Path(shop.root).glob("feature_hashes/batch=*-append-features-*")
    )
    assert [shop.spark.read.parquet(str(path)).count() for path in batch_paths] == [
        2,
        1,
    ]
    assert set(shop.modes(CUSTOMER_COUNTERS)) == {"append"}


def test_new_versions_win_timestamp_ties_in_stored_tables(shop):
    shop.add(
        CUSTOMER_COUNTERS,
        make_counter("page_viewed_7d", 1),
        make_counter("discount_sensitivity", 0.9),
    )
    shop.add(
        SEGMENT_MEMBERSHIP,
        make_membership("active_browsers"),
        make_membership("active_browsers", customer="idle"),
    )
    shop.run("feature_refresh_incremental")
    current_df = shop.run("customer_counters_current")
    assert collect_sorted_values(
        current_df.filter("metric_name = 'discount_sensitivity'"), "metric_value"
    ) == [0]

    result_df = shop.run("segment_evaluation_incremental")
    assert_same_rows(
        collect_rows(result_df.drop("refreshed")),
        collect_rows(shop.run("segment_membership_current")),
    )
    browsers_df = result_df.filter("segment_name = 'active_browsers'")
    assert collect_sorted_values(browsers_df, "customer_id", "in_segment") == [
        ("c", 0),
        ("idle", 1),
    ]


@pytest.mark.parametrize(
    "job", ["feature_refresh_incremental", "segment_evaluation_incremental"]
)
def test_change_detection_prunes_old_month_partitions(shop, monkeypatch, job):
    shop.add(
        CUSTOMER_COUNTERS, make_counter("m", 1), make_counter("m", 1, T - 90 * DAY)
    )
    plans = []
    original_materialize = counter_store.materialize
    monkeypatch.setattr(
        counter_store,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or original_materialize(df),
    )
    shop.run(job)
    assert ">= 202506)], PushedFilters" in plans[0]


def test_webhook_ingestion_reads_only_new_deliveries_and_keeps_checkout_state(shop):
    # The payloads are synthetic and unsigned.
    date_fields = {"created_at": "2025-06-30T10:00:00Z"}

    def ingest(as_of, *deliveries, target=shop):
        if deliveries:
            shop.add(WEBHOOK_DELIVERIES, *deliveries)
        result = webhook_intake.ingest(
            shop.stream(WEBHOOK_DELIVERIES), "made-up-key", target, as_of
        )
        return result.counts["received"], collect_sorted_values(result.rows, "event_id")

    pending_checkouts = [
        checkout(number, token, T, **date_fields)
        for number, token in enumerate(["left", "paid"])
    ]
    assert ingest(T, *pending_checkouts, order(2, "early", T, **date_fields)) == (
        3,
        ["2"],
    )
    later_deliveries = order(3, "paid", T + MINUTE, **date_fields), checkout(
        4, "early", T + MINUTE, **date_fields
    )
    with pytest.raises(Exception, match="Stopped"):
        ingest(
            T + MINUTE,
            *later_deliveries,
            target=FailingWarehouse(shop, webhook_intake.CHECKOUT_TOKENS),
        )
    assert ingest(T + 2 * HOUR) == (2, ["3", "left"])
    assert ingest(T + DAY, checkout(5, "left", T + 3 * HOUR, **date_fields)) == (1, [])
    assert collect_sorted_values(shop.events(), "event_id") == ["2", "3", "left"]


def test_reward_closure_keeps_open_decisions_and_handles_late_arrivals(shop):
    def run_closure(as_of):
        return collect_sorted_values(
            shop.run("reward_closure_job", as_of=as_of), "customer_id", "reward"
        )

    late_decision = make_decision(T - 200 * DAY, customer="old")
    due_decision = make_decision(T - 3 * DAY, customer="due")
    shop.add(
        CUSTOMER_EVENTS,
        event("purchase_made", T - 199 * DAY, "old"),
        event("email_opened", T, "young"),
    )
    shop.add(DECISION_LOG, due_decision, make_decision(T - HOUR, customer="young"))
    assert run_closure(T) == [("due", 0)]
    assert collect_sorted_values(
        shop.read(bandit_cycle.OPEN_DECISIONS), "customer_id"
    ) == ["young"]
    shop.add(DECISION_LOG, late_decision, due_decision)
    assert run_closure(T + HOUR) == [("old", 1)]
    assert run_closure(T + 3 * DAY) == [("young", 0.1)]
    assert (shop.rewards().count(), shop.read(bandit_cycle.OPEN_DECISIONS).count()) == (
        3,
        0,
    )


def test_old_decision_does_not_widen_outcome_filter_for_other_customers(shop):
    shop.add(
        CUSTOMER_EVENTS,
        *(
            event("email_opened", T - n * DAY, customer)
            for n in (0, 100, 200)
            for customer in "cde"
        ),
    )
    due_df = make_df(
        DECISION_LOG, [make_decision(T - 200 * DAY), make_decision(T, customer="d")]
    )
    outcomes_df = TimeBucketFilter(due_df.select("*", decision_time_bucket())).marks(
        event_outcomes(shop.events())
    )
    assert collect_sorted_values(outcomes_df, "customer_id") == ["c", "d"]

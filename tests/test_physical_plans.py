"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from patronlens.queries.catalog import all_queries
from tests.support import physical_plan, sample_data_dir

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark):
    def get_plan(name, where="true"):
        return physical_plan(
            QUERIES[name](spark, sample_data_dir("sf0.001")).filter(where)
        )

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield get_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("fan_out_counters", 1),
        ("abandoned_checkouts", 1),
        ("daily_counter_snapshots", 2),
        ("custom_segment_rules", 2),
        ("greedy_decisions", 0),
        ("goal_intents", 0),
        ("order_purchase_events", 0),
        ("webhook_intake_status", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, shuffles)
    assert not re.search("Python|Join", plan)


@pytest.mark.parametrize(
    "name",
    [
        "reward_attribution",
        "segment_arm_rewards",
        "campaign_outcomes",
        "dashboard_kpis",
        "segment_sizes",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_fan_out_pushes_down_time_filter_and_prunes_unused_properties(plan_of):
    plan = plan_of("fan_out_counters")
    assert "GreaterThanOrEqual(event_ms" in plan
    assert "email_subject" not in plan


@pytest.mark.parametrize(
    "name", ["segment_newest_members", "counter_history_page", "decision_history"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "customer_metric_map",
        "customer_segment_lists",
        "counter_history_page",
        "decision_history",
    ],
)
def test_customer_filter_is_pushed_down_to_every_scan(plan_of, name):
    plan = plan_of(name, where="customer_id = 'c'")
    assert plan.count("EqualTo(customer_id,c)") == plan.count("FileScan")


@pytest.mark.parametrize(
    "name, scans", [("campaign_engagement", 1), ("campaign_revenue_attribution", 0)]
)
def test_reports_rescan_events_only_for_clicks(plan_of, name, scans):
    event_scans = [
        line for line in plan_of(name).splitlines() if "customer_events.parquet" in line
    ]
    assert len(event_scans) == scans
    assert all("EqualTo(event_type,link_clicked)" in line for line in event_scans)


def test_stored_features_are_parsed_once_for_all_arms(plan_of):
    assert plan_of("greedy_decisions").count("RLIKE") == 8


@pytest.mark.parametrize("name", ["account_metrics_windowed", "dashboard_kpis"])
def test_seven_day_metrics_read_only_account_id_from_older_events(plan_of, name):
    recent_scan, full_scan = (
        line for line in plan_of(name).splitlines() if "customer_events.parquet" in line
    )
    assert "GreaterThanOrEqual(event_ms" in recent_scan
    assert full_scan.endswith("ReadSchema: struct<account_id:string>")

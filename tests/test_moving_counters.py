"""Tests for streaming counters and rewards with an advancing clock."""

import time
from collections import defaultdict
from decimal import Decimal

import pytest

from patronlens.domain import WINDOWS
from patronlens.functions.times import millis
from patronlens.operators.counters import compute_windowed_counters
from patronlens.sources.tables import (
    ACCOUNT_METRICS,
    CUSTOMER_COUNTERS,
    CUSTOMER_EVENTS,
    DECISION_LOG,
    EVENT_FRAMES,
)
from patronlens.streaming import customer_counters
from patronlens.streaming.customer_counters import CounterStream
from patronlens.streaming.reward_updates import DECISION_REWARDS
from tests import plain_avro
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T,
    make_decision,
    event,
    make_events_df,
)
from tests.support import Stopped, FailingWarehouse, collect_sorted_values

CLOCK_READINGS = [T - hours * HOUR for hours in (48, 24, 1, 0)]


def send_events(shop, *events):
    shop.add(
        EVENT_FRAMES,
        *(
            {"payload": plain_avro.encode(row), "arrived_at": row["arrived_at"]}
            for row in events
        ),
    )


def reference_counters(events, as_of):
    totals = defaultdict(Decimal)
    for row in events:
        event_type = row["event_type"]
        properties = row["properties"] or {}
        increments = {event_type: 1, "total_events": 1}
        for dimension, field in (
            ("campaign", "campaign_id"),
            ("category", "product_category"),
        ):
            if properties.get(field):
                increments[f"{event_type}_{dimension}_{properties[field]}"] = 1
        if event_type == "purchase_made":
            increments["purchase_amount"] = Decimal(repr(properties.get("amount") or 0))
        for window, duration in WINDOWS.items():
            if row["arrived_at"] <= as_of and millis(as_of - duration) <= row[
                "event_ms"
            ] <= millis(as_of):
                for metric_prefix, increment in increments.items():
                    totals[
                        row["account_id"],
                        row["customer_id"],
                        f"{metric_prefix}_{window}",
                    ] += increment
    return totals


def test_interrupted_batch_is_completed_with_its_original_timestamp(shop, tmp_path):
    send_events(shop, event())
    with pytest.raises(Stopped):
        CounterStream(FailingWarehouse(shop, CUSTOMER_COUNTERS), tmp_path).catch_up(
            shop.stream(EVENT_FRAMES), T
        )
    send_events(shop, event())
    CounterStream(shop, tmp_path).catch_up(
        shop.stream(EVENT_FRAMES), T + MINUTE, T + 2 * HOUR
    )
    versions = collect_sorted_values(
        shop.counters().filter("metric_name = 'page_viewed_1h'"),
        "computed_at",
        "metric_value",
    )
    assert versions == [(T, 1), (T + MINUTE, 2), (T + 2 * HOUR, 0)]


def test_running_stream_counts_new_events_and_expires_old_ones_while_idle(
    shop, tmp_path
):
    def wait_for(expected):
        deadline = time.monotonic() + 120
        page_view_filter = "metric_name IN ('page_viewed_1h', 'page_viewed_24h')"
        while (
            collect_sorted_values(
                customer_counters.counters(shop).filter(page_view_filter),
                "metric_value",
            )
            != expected
        ):
            assert query.exception() is None and time.monotonic() < deadline

    now = T
    send_events(shop, event())
    query = CounterStream(shop, tmp_path).start(
        shop.stream(EVENT_FRAMES), lambda: now, every=SECOND
    )
    try:
        wait_for([1, 1])
        now = T + MINUTE
        send_events(shop, event(at=now))
        wait_for([2, 2])
        now = T + 2 * HOUR
        wait_for([2])
    finally:
        query.stop()


def test_version_timestamps_truncate_as_of_to_seconds_and_never_tie(shop):
    for amount in (5.0, -2.0):
        send_events(shop, event("purchase_made", amount=amount))
        shop.run("account_aggregation_job", as_of=T + SECOND / 4)
    revenue_df = shop.read(ACCOUNT_METRICS).filter("metric_name = 'revenue_7d'")
    assert collect_sorted_values(revenue_df, "computed_at", "metric_value") == [
        (T, 5),
        (T + SECOND, 3),
    ]


def test_reward_stream_writes_only_changed_rewards(shop):
    start_time = T - 10 * DAY
    shop.add(
        DECISION_LOG, *(make_decision(start_time + n * SECOND) for n in range(2000))
    )
    row_counts = []
    for event_type, delay in (
        ("email_opened", HOUR),
        ("email_opened", 2 * HOUR),
        ("purchase_made", 3 * SECOND),
    ):
        shop.add(CUSTOMER_EVENTS, event(event_type, start_time + delay))
        shop.run("stream_reward_attribution")
        row_counts.append(shop.read(DECISION_REWARDS).count())
    assert row_counts == [2000, 2000, 2003]

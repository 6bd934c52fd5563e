"""Tests that extreme amounts, timestamps, counts and strings are processed without clamping or truncation."""

import random
import time

import pytest
from patronlens.functions.json_text import extract_raw_number
from patronlens.operators.counters import rolling_counts
from patronlens.operators.goals import with_intent
from patronlens.plans.backfill import backfill
from patronlens.sources.tables import CAMPAIGNS, CUSTOMER_COUNTERS, Table
from tests.builders import DAY, MS, T, campaign, event, make_events_df, make_df
from tests.support import evaluate, collect_sorted_values

PURCHASES = {
    "huge": [1e20],
    "two": [6e19, 6e19],
    "nothing": [0.1, 0.2, -0.3],
    "refunded": [1e300, 0.3, -1e300],
}


def purchases(event_time):
    return make_events_df(
        [
            event("purchase_made", event_time, customer_id, amount=amount)
            for customer_id, amounts in PURCHASES.items()
            for amount in amounts
        ]
    )


def test_amounts_outside_window_do_not_affect_rolling_sum():
    amounts = [1e40, 1e20, 0.1, 1e-30]
    events_df = make_events_df(
        [
            event("purchase_made", T + n * 31 * DAY, amount=amount)
            for n, amount in enumerate(amounts)
        ]
    )
    assert [
        spend
        for _, spend in collect_sorted_values(
            rolling_counts(events_df), "event_ms", "purchase_amount_30d"
        )
    ] == amounts


@pytest.mark.parametrize("heavy_rows", [1, 1000])
def test_rolling_counts_handle_timestamps_at_int64_bounds(heavy_rows):
    hour_ms, rng = 3_600_000, random.Random(2)
    base_timestamps = [
        -(2**63) + hour_ms,
        *(-(2**63) + n * 2**40 for n in (1, 2, 3, 4)),
        0,
        2**63 - 1 - hour_ms,
    ]
    timestamps = {
        base_ts + rng.choice([-hour_ms, -1, 0, 1, hour_ms])
        for base_ts in base_timestamps
        for _ in range(8)
    }
    counts_df = rolling_counts(
        make_events_df([event(at=ts) for ts in timestamps]), heavy_rows
    )
    expected = sorted(
        (ts, sum(ts - hour_ms <= other_ts <= ts for other_ts in timestamps))
        for ts in timestamps
    )
    assert collect_sorted_values(counts_df, "event_ms", "total_events_1h") == expected


def test_megabyte_goal_is_fully_parsed_within_time_limit():
    long_prefix = "skip " * 200_000
    goals = {
        "none": long_prefix,
        "end": f"{long_prefix}contacted",
        "next line": f"{long_prefix}don't\nsend\n\nif sent",
    }
    start_time = time.perf_counter()
    intents_df = with_intent(
        make_df(CAMPAIGNS, [campaign(*goal) for goal in goals.items()])
    )
    assert dict(collect_sorted_values(intents_df, "campaign_id", "exclusion_days")) == {
        "none": None,
        "end": 7,
        "next line": 7,
    }
    assert time.perf_counter() - start_time < 20


def test_extract_raw_number_ignores_nested_field_with_equal_value():
    bodies = [
        '{"refund":{"total_price":19.5},"total_price":19.50}',
        '{"a":{"total_price":1},"total_price":"1"}',
    ]
    assert evaluate(
        extract_raw_number("body", "total_price"), "body string", zip(bodies)
    ) == ["19.50", None]


def test_backfill_does_not_quarantine_far_future_events(output):
    assert (
        backfill(
            make_events_df([event(at=2**62), event(at=T - MS)]), output, T
        ).counts["quarantined"]
        == 0
    )

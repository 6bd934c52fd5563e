"""Tests for webhook landing and ingestion. Payloads, signatures and the signing key are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from patronlens.plans import webhook_intake as intake
from patronlens.sources.tables import CUSTOMER_EVENTS, WEBHOOK_DELIVERIES
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    T,
    checkout,
    make_delivery,
    make_df,
    order,
    sign,
)
from tests.support import Stopped, FailingWarehouse, collect_sorted_values

SIGNING_KEY = "made-up-test-key"
DATED_PAYLOAD = {"created_at": "2025-06-30T10:00:00Z"}


def test_accepted_deliveries_are_partitioned_by_topic_and_day_and_can_be_replayed(
    output,
):
    body = '{"note":\n "é"} '
    received_at = T - DAY + timedelta(microseconds=7)
    deliveries = [
        make_delivery(1, body, at=received_at, signature=sign(body, SIGNING_KEY)),
        make_delivery(2, "{}", topic="../" + "x" * 300),
        make_delivery(3, body + " ", signature=sign(body, SIGNING_KEY)),
        make_delivery(4, "[]", signature=sign("[]", SIGNING_KEY)),
    ]
    result = intake.land_deliveries(
        make_df(WEBHOOK_DELIVERIES, deliveries), SIGNING_KEY, output, T
    )
    assert result.counts == {"received": 4, "rejected": 2}

    (landed_file,) = Path(output.root).glob(
        "landed_webhooks/*/topic_folder=orders_create/day=2025-06-29/*.json"
    )
    assert json.loads(landed_file.read_text(encoding="utf-8")) == {
        "delivery_id": 1,
        "topic": "orders/create",
        "shop_domain": "shop.example",
        "received_at": "2025-06-29T18:00:00.000007",
        "hmac_verified": True,
        "payload": body,
    }
    rejected_rows = collect_sorted_values(
        output.read(intake.REJECTED_WEBHOOKS), "verdict", "body"
    )
    assert rejected_rows == [("bad_signature", body + " "), ("invalid_json", "[]")]
    replayed_df = intake.replay_deliveries(
        output, received_at.date(), received_at.date()
    )
    assert collect_sorted_values(replayed_df, "delivery_id", "received_at", "body") == [
        (1, received_at, body)
    ]
    assert collect_sorted_values(
        intake.replay_deliveries(output, T.date(), T.date()), "topic"
    ) == ["../" + "x" * 300]


def test_events_are_published_exactly_once_across_restarts_and_later_runs(output):
    items = [{"product_id": 5, "price": "2.50", "quantity": 2}, {"price": "0"}]
    rows = [
        order(1, "paid", T - 2 * HOUR, line_items=items, **DATED_PAYLOAD),
        checkout(2, "paid", T - 3 * HOUR, **DATED_PAYLOAD),
        checkout(3, "forged", T - 2 * HOUR, total_price=9, **DATED_PAYLOAD),
        {**order(4, "forged", T - 2 * HOUR, **DATED_PAYLOAD), "signature": "wrong"},
        checkout(5, "waiting", T - MINUTE, **DATED_PAYLOAD),
        order(6, None, T, created_at="yesterday"),
    ]
    deliveries = make_df(WEBHOOK_DELIVERIES, rows)
    with pytest.raises(Stopped):
        intake.ingest(
            deliveries, SIGNING_KEY, FailingWarehouse(output, intake.MAPPING_REPORT), T
        )
    counts = intake.ingest(deliveries, SIGNING_KEY, output, T).counts
    assert counts == {"received": 6, "rejected": 1, "undated": 1, "published": 3}
    assert collect_sorted_values(
        intake.ingest(deliveries, SIGNING_KEY, output, T + HOUR).rows, "event_id"
    ) == ["waiting"]

    assert collect_sorted_values(
        output.read(CUSTOMER_EVENTS), "event_id", "event_type", "properties.amount"
    ) == [
        ("1_0", "purchase_made", 5),
        ("1_1", "purchase_made", None),
        ("forged", "cart_abandoned", 9),
        ("waiting", "cart_abandoned", None),
    ]
    assert collect_sorted_values(
        output.read(intake.LANDED_WEBHOOKS), "delivery_id"
    ) == [1, 2, 3, 5, 6]
    assert collect_sorted_values(
        output.read(intake.UNDATED_EVENTS), "delivery_id", "error"
    ) == [(6, "bad_time")]
    timestamp_report = output.read(intake.MAPPING_REPORT).filter(
        "field_name = 'timestamp'"
    )
    assert collect_sorted_values(timestamp_report, "topic", "deliveries") == [
        ("checkouts/create", 3),
        ("orders/create", 2),
    ]

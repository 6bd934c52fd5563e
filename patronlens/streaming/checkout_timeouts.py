"""Detect abandoned carts in the webhook stream: checkouts with no order before the timeout.

The state store holds the first checkout and first order per token. The few pending checkouts are also
persisted to a table, so they can time out even when no new delivery arrives.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.functions.columns import or_default
from patronlens.functions.times import timestamp_literal
from patronlens.operators import webhooks
from patronlens.operators.webhooks import CHECKOUT_TIMEOUT, CHECKOUT_TOPIC, ORDER_TOPIC
from patronlens.plans.runs import run_label
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import Table
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.runner import (
    MicroBatch,
    batch_time,
    await_queries,
    start_query,
)

ABANDONED_CARTS = Table(
    "abandoned_carts",
    "checkout_token string, delivery_id bigint, account_id string, amount double, deadline timestamp_ntz",
)
WAITING_CHECKOUTS = Table(
    "waiting_checkouts", f"{ABANDONED_CARTS.schema}, timed_out boolean"
)


def catch_up(
    deliveries: DataFrame,
    output: Warehouse,
    checkpoint: str,
    as_of: datetime,
    timeout: timedelta = CHECKOUT_TIMEOUT,
) -> None:
    """Process all new deliveries, then fire every timeout up to ``as_of``, even if there was no new input."""
    await_queries(start(deliveries, output, checkpoint, timeout, until=as_of))
    _publish_timed_out(output)
    waiting = _read_waiting_checkouts(output)
    is_due = F.col("deadline") <= timestamp_literal(as_of)
    if not waiting.filter(is_due).isEmpty():
        _advance(
            output,
            waiting,
            is_due,
            run_label("timeouts", as_of, output.labels(WAITING_CHECKOUTS)[-1]),
        )


def start(
    deliveries: DataFrame,
    output: Warehouse,
    checkpoint: str,
    timeout: timedelta = CHECKOUT_TIMEOUT,
    until: datetime = datetime.max,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Fire timeouts up to ``until`` as later deliveries pass their deadlines. Deliveries must be in receipt order."""
    payloads = webhooks.parse_payloads(
        webhooks.filter_json_objects(deliveries, CHECKOUT_TOPIC, ORDER_TOPIC)
    )
    signals = webhooks.checkout_signals(payloads).withColumn("seen_at", batch_time())
    opened_at = F.min(F.when(F.col("checkout").isNotNull(), F.col("seen_at")))
    tokens = webhooks.aggregate_checkout_signals(
        signals, timeout, (opened_at == F.max("seen_at")).alias("just_opened")
    )

    def update_checkouts(batch: MicroBatch) -> None:
        updates = materialize(batch.rows)
        (watermark,) = updates.select(
            F.max(F.greatest("received_at", "ordered_at"))
        ).first()
        if watermark is None:
            return
        # Compare strictly, because the next batch may still contain an order received exactly at the watermark.
        is_due = (F.col("deadline") < timestamp_literal(watermark)) & (
            F.col("deadline") <= timestamp_literal(until)
        )
        _advance(
            output,
            _merge_waiting_checkouts(_read_waiting_checkouts(output), updates),
            is_due,
            batch.label,
        )

    return start_query("checkout-timeouts", tokens, update_checkouts, checkpoint, every)


def abandoned_carts(output: Warehouse) -> DataFrame:
    """Return all checkouts that have timed out so far."""
    return output.read(ABANDONED_CARTS, missing_ok=True)


def _read_waiting_checkouts(output: Warehouse) -> DataFrame:
    return (
        output.read(WAITING_CHECKOUTS, missing_ok=True)
        .filter(~F.col("timed_out"))
        .drop("timed_out")
    )


def _merge_waiting_checkouts(waiting: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch's state ``updates`` into the waiting checkouts and drop the completed ones."""
    is_completed = or_default(F.col("ordered_at") <= F.col("deadline"), False)
    existing = waiting.select("checkout_token", F.lit(True).alias("was_waiting"))
    upserts = (
        updates.filter(~is_completed)
        .join(existing, "checkout_token", "left")
        .filter("just_opened OR was_waiting")
    )
    return waiting.join(updates, "checkout_token", "left_anti").unionByName(
        upserts.select(*waiting.columns)
    )


def _advance(
    output: Warehouse, checkouts: DataFrame, is_due: Column, label: str
) -> None:
    """Flag timed-out checkouts in a single write, then publish them. A failed publish is retried on the next call."""
    _publish_timed_out(output)
    output.replace(WAITING_CHECKOUTS, checkouts.withColumn("timed_out", is_due), label)
    _publish_timed_out(output)


def _publish_timed_out(output: Warehouse) -> None:
    if labels := output.labels(WAITING_CHECKOUTS):
        carts = output.read(WAITING_CHECKOUTS).filter("timed_out").drop("timed_out")
        output.append(ABANDONED_CARTS, carts, labels[-1])

"""Webhook ingestion: land raw shop payloads and publish them as customer events.

Only deliveries that no earlier run has processed are verified and parsed. With a streaming source, processed
deliveries are not read again.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.columns import or_default
from patronlens.functions.times import timestamp_literal
from patronlens.operators import webhooks
from patronlens.operators.events import flatten, unflatten
from patronlens.operators.grouping import union_by_name
from patronlens.operators.joins import KeyFilter
from patronlens.operators.webhook_reports import mapping_summary
from patronlens.plans.increments import run_incrementally
from patronlens.plans.runs import JobResult, finish_run
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import CUSTOMER_EVENTS, Table
from patronlens.sources.warehouse import Warehouse

LANDED_WEBHOOKS = Table(
    "landed_webhooks",
    """delivery_id bigint, topic string, shop_domain string, received_at timestamp_ntz, hmac_verified boolean,
    payload string, topic_folder string, day date""",
    partitioned_by=("topic_folder", "day"),
    file_format="json",
)
REJECTED_WEBHOOKS = Table(
    "rejected_webhooks", "delivery_id bigint, verdict string, body string"
)
UNDATED_EVENTS = Table(
    "undated_events", "delivery_id bigint, event_id string, error string"
)
MAPPING_REPORT = Table(
    "webhook_mapping_report",
    """topic string, field_name string, status string, deliveries bigint, share double, is_latest boolean,
    last struct<received_at: timestamp_ntz, delivery_id: bigint>""",
)

# Processed delivery ids, for idempotency: those landed or rejected, and those also ingested.
SCREENED_DELIVERIES = Table("screened_deliveries", "delivery_id bigint")
INGESTED_DELIVERIES = Table("ingested_deliveries", "delivery_id bigint")

# Checkouts that have not timed out yet, and permanent state per token: its order times and whether it is settled.
PENDING_CHECKOUTS = Table(
    "pending_checkouts",
    """checkout_token string, checkout struct<received_at: timestamp_ntz, delivery_id: bigint, event: struct<
    delivery_id: bigint, event_id: string, account_id: string, customer_id: string, event_type: string,
    event_ms: bigint, product_id: string, product_category: string, amount: double>>""",
)
CHECKOUT_TOKENS = Table(
    "checkout_tokens",
    "checkout_token string, ordered_at timestamp_ntz, settled boolean",
    sorted_by=("checkout_token",),
)

# The events table, with a lineage column for each event's source delivery.
PUBLISHED_EVENTS = replace(
    CUSTOMER_EVENTS, schema=f"{CUSTOMER_EVENTS.schema}, delivery_id bigint"
)

_RECEIPT_COLUMNS = [
    "delivery_id",
    "topic",
    "shop_domain",
    "received_at",
    "verdict",
    "hmac_verified",
]
_MAX_FOLDER_NAME_LENGTH = 64


def land_deliveries(
    deliveries: DataFrame, signing_key: str, output: Warehouse, as_of: datetime
) -> JobResult:
    """Write accepted deliveries as JSON partitioned by topic and day, and quarantine rejected ones with their body.

    The result has one receipt per previously unprocessed delivery, read back from the written tables.
    """

    def process_batch(batch: DataFrame, _: datetime, label: str) -> JobResult:
        screened = materialize(
            webhooks.screen(
                _filter_new_deliveries(batch, output, SCREENED_DELIVERIES), signing_key
            )
        )
        landed, rejected = _store_deliveries(screened, output, label)
        receipts = (
            landed.withColumn("verdict", F.lit("accepted"))
            .select(*_RECEIPT_COLUMNS)
            .union(rejected.select(*_RECEIPT_COLUMNS))
        )
        return finish_run(label, receipts, received=receipts, rejected=rejected)

    return run_incrementally("landing", deliveries, output, as_of, process_batch)


def ingest(
    deliveries: DataFrame,
    signing_key: str,
    output: Warehouse,
    as_of: datetime,
    timeout: timedelta = webhooks.CHECKOUT_TIMEOUT,
) -> JobResult:
    """Land deliveries, publish their purchase and abandoned-cart events, and return the published events.

    Runs over overlapping deliveries publish no duplicates. A pending checkout is saved to a state table and
    published by the first run after its timeout, even if that run has no new deliveries.
    """

    def process_batch(batch: DataFrame, batch_time: datetime, label: str) -> JobResult:
        unprocessed = _filter_new_deliveries(batch, output, INGESTED_DELIVERIES)
        screened = materialize(
            webhooks.parse_payloads(webhooks.screen(unprocessed, signing_key))
        )
        _, rejected = _store_deliveries(screened.drop("payload"), output, label)

        payloads = screened.filter(webhooks.is_accepted())
        signals = webhooks.checkout_signals(payloads, webhooks.cart_event_details())
        checkouts = materialize(
            _evaluate_open_checkouts(signals, output, batch_time, timeout)
        )
        published, undated = _publish(
            webhooks.purchase_and_cart_events(payloads, checkouts),
            output,
            batch_time,
            label,
        )
        _save_checkout_state(signals, checkouts, output, label)

        output.replace(
            MAPPING_REPORT,
            mapping_summary(payloads, output.read(MAPPING_REPORT, missing_ok=True)),
            label,
        )
        received = output.append(
            INGESTED_DELIVERIES, screened.select("delivery_id"), label
        )
        metric_dfs = {
            "received": received,
            "rejected": rejected,
            "undated": undated,
            "published": published,
        }
        return finish_run(label, flatten(published), **metric_dfs)

    return run_incrementally("ingest", deliveries, output, as_of, process_batch)


def replay_deliveries(output: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Read landed deliveries in the inclusive date range, converted to the raw delivery schema.

    They have already been screened, and their signature is null.
    """
    return (
        output.read(LANDED_WEBHOOKS)
        .filter(F.col("day").between(start_date, end_date))
        .withColumns(
            {"signature": F.lit(None).cast("string"), "body": F.col("payload")}
        )
        .select(
            "delivery_id", "topic", "shop_domain", "signature", "received_at", "body"
        )
    )


def _store_deliveries(
    screened: DataFrame, output: Warehouse, label: str
) -> tuple[DataFrame, DataFrame]:
    screened = _filter_new_deliveries(screened, output, SCREENED_DELIVERIES)
    # The topic comes from an untrusted header, so sanitise it for the partition path. The record keeps the original.
    topic_folder = F.lower(
        F.left(
            F.regexp_replace("topic", r"[^A-Za-z0-9]+|^$", "_"),
            F.lit(_MAX_FOLDER_NAME_LENGTH),
        )
    )
    accepted = screened.filter(webhooks.is_accepted()).select(
        *(column for column in _RECEIPT_COLUMNS if column != "verdict"),
        F.col("body").alias("payload"),
        topic_folder.alias("topic_folder"),
        F.col("received_at").cast("date").alias("day"),
    )
    # Rebalance so that low-volume topics write one file per day and skewed topics are split across tasks.
    accepted = accepted.hint("rebalance", *LANDED_WEBHOOKS.partitioned_by)
    landed = output.append(LANDED_WEBHOOKS, accepted, label)
    rejected = output.append(
        REJECTED_WEBHOOKS, screened.filter(~webhooks.is_accepted()), label
    )
    output.append(SCREENED_DELIVERIES, screened.select("delivery_id"), label)
    return landed, rejected


def _evaluate_open_checkouts(
    signals: DataFrame, output: Warehouse, as_of: datetime, timeout: timedelta
) -> DataFrame:
    """Compute the ``status`` at ``as_of`` of checkouts that are new in ``signals`` or pending from earlier runs."""
    active = union_by_name(signals, output.read(PENDING_CHECKOUTS, missing_ok=True))
    history = output.read(CHECKOUT_TOKENS, missing_ok=True)
    if output.exists(CHECKOUT_TOKENS):
        history = KeyFilter(
            active.filter(F.col("checkout").isNotNull()).select("checkout_token")
        ).prefilter(history)
    checkouts = webhooks.aggregate_checkout_signals(
        union_by_name(active, history), timeout, F.bool_or("settled").alias("settled")
    )
    return checkouts.filter(~or_default("settled", False)).withColumn(
        "status", webhooks.checkout_status(as_of)
    )


def _save_checkout_state(
    signals: DataFrame, checkouts: DataFrame, output: Warehouse, label: str
) -> None:
    is_pending = F.col("status") == "pending"
    orders = signals.filter(F.col("ordered_at").isNotNull()).select(
        "checkout_token", "ordered_at"
    )
    settled = checkouts.filter(~is_pending).select(
        "checkout_token", F.lit(True).alias("settled")
    )
    output.append(CHECKOUT_TOKENS, union_by_name(orders, settled), label)
    checkout = F.struct("received_at", "delivery_id", "event").alias("checkout")
    output.replace(
        PENDING_CHECKOUTS,
        checkouts.filter(is_pending).select("checkout_token", checkout),
        label,
    )


def _publish(
    events: DataFrame, output: Warehouse, as_of: datetime, label: str
) -> tuple[DataFrame, DataFrame]:
    """Publish events that have a timestamp and quarantine the rest; return both as stored."""
    has_timestamp = F.col("event_ms").isNotNull()
    undated = _filter_new_deliveries(
        events.filter(~has_timestamp), output, UNDATED_EVENTS
    ).withColumn("error", F.lit("bad_time"))
    valid_events = _filter_new_deliveries(
        events.filter(has_timestamp), output, PUBLISHED_EVENTS
    ).withColumns(
        {
            "email_subject": F.lit(None).cast("string"),
            "arrived_at": timestamp_literal(as_of),
        }
    )
    return output.append(
        PUBLISHED_EVENTS, unflatten(valid_events), label
    ), output.append(UNDATED_EVENTS, undated, label)


def _filter_new_deliveries(df: DataFrame, output: Warehouse, table: Table) -> DataFrame:
    """Return the rows whose ``delivery_id`` is not yet in ``table``.

    Ids increase over time, so filtering on their range lets the scan skip most files.
    """
    if not output.exists(table):
        return df
    min_id, max_id = df.select(F.min("delivery_id"), F.max("delivery_id")).first()
    existing_ids = (
        output.read(table)
        .select("delivery_id")
        .filter(F.col("delivery_id").between(min_id, max_id))
    )
    return df.join(existing_ids, "delivery_id", "left_anti")

"""Shop webhook ingestion, conversion to events, and schema mapping reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlens.domain import PROFILE_KEY
from patronlens.operators import webhook_reports, webhooks
from patronlens.operators.counters import compute_windowed_counters
from patronlens.operators.webhooks import CHECKOUT_TIMEOUT, CHECKOUT_TOPIC, ORDER_TOPIC
from patronlens.plans.webhook_intake import ingest, land_deliveries
from patronlens.queries.inputs import (
    SAMPLE_AS_OF,
    SAMPLE_SIGNING_KEY,
    IncrementalInputs,
    Inputs,
)
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import WEBHOOK_DELIVERIES


def webhook_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    signing_key: str = SAMPLE_SIGNING_KEY,
) -> DataFrame:
    """Verify new deliveries, store the accepted ones as replayable JSON files and quarantine the rest."""
    inputs = IncrementalInputs(spark, data_dir, "landing", output)
    return land_deliveries(
        inputs.follow(WEBHOOK_DELIVERIES), signing_key, inputs.output, as_of
    ).rows


def webhook_ingest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    signing_key: str = SAMPLE_SIGNING_KEY,
) -> DataFrame:
    """Verify and land new deliveries, and publish their purchases and abandoned carts as customer events."""
    inputs = IncrementalInputs(spark, data_dir, "ingest", output)
    published = ingest(
        inputs.follow(WEBHOOK_DELIVERIES), signing_key, inputs.output, as_of
    )
    properties = ("campaign_id", "product_id", "product_category", "amount")
    return published.rows.select(
        "delivery_id", "event_id", *PROFILE_KEY, "event_type", "event_ms", *properties
    )


def webhook_customer_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    signing_key: str = SAMPLE_SIGNING_KEY,
) -> DataFrame:
    """Compute each customer's rolling purchase and cart counters directly from accepted webhooks."""
    accepted = webhooks.screen(
        Inputs(spark, data_dir).deliveries(), signing_key
    ).filter(webhooks.is_accepted())
    # Orders feed both purchase events and checkout tracking, so materialize to verify and parse them only once.
    payloads = materialize(webhooks.parse_payloads(accepted).drop("body", "signature"))
    return compute_windowed_counters(webhooks.customer_events(payloads, as_of), as_of)


def order_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one purchase event per line item from order webhooks."""
    return webhooks.purchase_events(_read_payloads(spark, data_dir, ORDER_TOPIC)).drop(
        "event_type"
    )


def checkout_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart event that each checkout webhook would produce if no order followed."""
    return webhooks.cart_events(_read_payloads(spark, data_dir, CHECKOUT_TOPIC)).drop(
        "event_type"
    )


def abandoned_checkouts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    timeout: timedelta = CHECKOUT_TIMEOUT,
) -> DataFrame:
    """Classify each checkout as completed within the timeout, abandoned or pending."""
    checkouts = webhooks.track_checkouts(
        _read_payloads(spark, data_dir, CHECKOUT_TOPIC, ORDER_TOPIC), as_of, timeout
    )
    return checkouts.select(
        "checkout_token",
        "delivery_id",
        "account_id",
        "amount",
        "deadline",
        "ordered_at",
        "status",
    )


def webhook_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapping status and source of each event field for every webhook."""
    return webhook_reports.field_mapping(_read_payloads(spark, data_dir))


def webhook_mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each event field is mapped, partial, missing or has no source, per topic."""
    return webhook_reports.mapping_summary(_read_payloads(spark, data_dir)).drop("last")


def webhook_unmapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of payload fields that are not mapped to the event schema, per topic."""
    return webhook_reports.unmapped_fields(
        webhooks.filter_json_objects(Inputs(spark, data_dir).deliveries())
    )


def webhook_schema_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event fields that are always or never populated and the unmapped payload fields, per topic."""
    summary = webhook_mapping_summary(spark, data_dir)
    unmapped = webhook_unmapped_fields(spark, data_dir)
    return webhook_reports.schema_overview(summary, unmapped)


def webhook_intake_status(
    spark: SparkSession, data_dir: str, *, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Report accepted and rejected webhooks, the last received time and checkouts without an order, per topic."""
    return webhook_reports.intake_status(
        webhooks.screen(Inputs(spark, data_dir).deliveries(), signing_key)
    )


def webhook_recent_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    signing_key: str = SAMPLE_SIGNING_KEY,
    limit: int = 100,
) -> DataFrame:
    """Return brief summaries of the latest accepted webhooks."""
    deliveries = webhooks.screen(Inputs(spark, data_dir).deliveries(), signing_key)
    return webhook_reports.recent_payloads(deliveries, limit)


def _read_payloads(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return webhooks.parse_payloads(
        webhooks.filter_json_objects(Inputs(spark, data_dir).deliveries(), *topics)
    )

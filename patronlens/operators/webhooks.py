"""Validate shop webhooks, map them to customer events, and match checkouts to orders.

Operators that take ``payloads`` expect the result of :func:`parse_payloads`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import CART_ABANDONED, PURCHASE_MADE, UNKNOWN
from patronlens.functions.columns import evaluate_once, null_if_empty, or_default
from patronlens.functions.json_text import is_json_object, parse_json
from patronlens.functions.numbers import parse_number
from patronlens.functions.signatures import hmac_sha256_base64
from patronlens.functions.times import timestamp_literal, parse_iso_millis
from patronlens.operators.grouping import aggregate, union_by_name

ORDER_TOPIC = "orders/create"
CHECKOUT_TOPIC = "checkouts/create"
CHECKOUT_TIMEOUT = timedelta(hours=1)

# Read scalars as strings: IDs may overflow a bigint, and prices arrive as either strings or numbers.
_PAYLOAD = """
    id string, token string, checkout_token string, created_at string, total_price string, email string,
    contact_email string, referring_site string, landing_site string, customer struct<id: string>,
    line_items array<struct<product_id: string, product_type: string, price: string, quantity: string>>
"""


def is_order() -> Column:
    return F.col("topic") == ORDER_TOPIC


def is_checkout() -> Column:
    return F.col("topic") == CHECKOUT_TOPIC


def is_accepted() -> Column:
    return F.col("verdict") == "accepted"


def fill_missing_headers(deliveries: DataFrame) -> DataFrame:
    """Replace a null topic or shop domain with ``unknown``."""
    return deliveries.fillna(UNKNOWN, ["topic", "shop_domain"])


def screen(deliveries: DataFrame, signing_key: str) -> DataFrame:
    """Validate deliveries, adding ``hmac_verified`` and a ``verdict`` of bad_signature, invalid_json or accepted.

    Unsigned deliveries can be accepted, but are marked as unverified.
    """
    signature_matches = F.when(
        F.col("signature") != "",
        F.col("signature") == hmac_sha256_base64("body", signing_key),
    )
    verdict = (
        F.when(~F.col("hmac_verified"), "bad_signature")
        .when(is_json_object("body"), "accepted")
        .otherwise("invalid_json")
    )
    return (
        fill_missing_headers(deliveries)
        .withColumn("hmac_verified", signature_matches)
        .withColumn("verdict", evaluate_once(verdict))
        .fillna({"hmac_verified": False})
    )


def filter_json_objects(deliveries: DataFrame, *topics: str) -> DataFrame:
    """Return deliveries whose body is a JSON object, optionally filtered by ``topics``. Signatures are not checked."""
    if topics:
        deliveries = deliveries.filter(F.col("topic").isin(*topics))
    return fill_missing_headers(deliveries.filter(is_json_object("body")))


def parse_payloads(deliveries: DataFrame) -> DataFrame:
    """Add the parsed ``payload`` struct to accepted deliveries or to the output of :func:`filter_json_objects`."""
    return deliveries.withColumn("payload", evaluate_once(parse_json("body", _PAYLOAD)))


def first_item() -> Column:
    return F.get("payload.line_items", 0)


def nonzero_id_or_null(raw_id: Column) -> Column:
    """Return the ID string, or null if it is empty or 0."""
    return F.when(~raw_id.isin("", "0"), raw_id)


def customer_id_or_email() -> Column:
    """Return the customer ID, falling back to the email address, or null if the payload has neither."""
    customer_id = nonzero_id_or_null(F.col("payload.customer.id"))
    return F.coalesce(
        customer_id,
        null_if_empty("payload.contact_email"),
        null_if_empty("payload.email"),
    )


def checkout_token() -> Column:
    """Return the token that links a checkout to its order, or null for other topics."""
    token_or_id = F.coalesce(null_if_empty("payload.token"), "payload.id")
    return F.when(is_checkout(), token_or_id).when(
        is_order(), F.col("payload.checkout_token")
    )


def utm_campaign(url_column: str) -> Column:
    """Extract the undecoded ``utm_campaign`` query parameter, even if empty. Return null if it is absent."""
    query = F.substring_index(url_column, "?", -1)
    return F.get(F.regexp_extract_all(query, F.lit("(?:^|&)utm_campaign=([^&]*)")), 0)


def purchase_events(payloads: DataFrame) -> DataFrame:
    """Return one purchase event per order line item, or one for the order total if it has no items."""
    campaign = F.coalesce(
        utm_campaign("payload.referring_site"), utm_campaign("payload.landing_site")
    )
    order_fields = F.struct(
        *_event_header(F.col("payload.id"), PURCHASE_MADE),
        campaign.alias("campaign_id")
    )
    orders = (
        payloads.filter(is_order())
        .withColumn("shared", evaluate_once(order_fields))
        .select("shared.*", "payload.total_price", "payload.line_items")
    )
    price = parse_number("item.price")
    item_amount = F.when(
        price != 0, price * or_default(parse_number("item.quantity"), 1)
    )
    amount = F.when(F.col("position").isNull(), parse_number("total_price")).otherwise(
        item_amount
    )
    return (
        orders.select("*", F.posexplode_outer("line_items").alias("position", "item"))
        .withColumn("event_id", F.concat_ws("_", "event_id", "position"))
        .select(
            *orders.drop("total_price", "line_items").columns,
            *_product_columns(F.col("item")),
            amount.alias("amount")
        )
    )


def cart_events(payloads: DataFrame) -> DataFrame:
    """Return the event that each checkout would emit if it were abandoned."""
    return payloads.filter(is_checkout()).select(*_cart_event_columns())


def checkout_signals(
    payloads: DataFrame, detail_columns: Sequence[Column] | None = None
) -> DataFrame:
    """Return rows with a ``checkout_token`` and either a ``checkout`` struct or an ``ordered_at`` timestamp.

    The struct sorts by arrival time and includes ``detail_columns``, which default to the account and amount.
    """
    if detail_columns is None:
        detail_columns = [
            F.col("shop_domain").alias("account_id"),
            parse_number("payload.total_price").alias("amount"),
        ]
    return payloads.select(
        checkout_token().alias("checkout_token"),
        F.when(
            is_checkout(), F.struct("received_at", "delivery_id", *detail_columns)
        ).alias("checkout"),
        F.when(is_order(), F.col("received_at")).alias("ordered_at"),
    ).filter(F.col("checkout_token").isNotNull())


def aggregate_checkout_signals(
    signals: DataFrame, timeout: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Return the earliest checkout, its ``deadline`` and the earliest order, if any, for each token with a checkout."""
    aggregated = aggregate(
        signals,
        ["checkout_token"],
        F.min("checkout").alias("checkout"),
        F.min("ordered_at").alias("ordered_at"),
        *extra_aggs
    )
    return (
        aggregated.filter(F.col("checkout").isNotNull())
        .select("checkout.*", "*")
        .drop("checkout")
        .withColumn("deadline", F.col("received_at") + timeout)
    )


def checkout_status(as_of: datetime) -> Column:
    """Return a checkout's status. Any order received by the deadline completes it, even if the order arrived first."""
    return (
        F.when(F.col("ordered_at") <= F.col("deadline"), "completed")
        .when(F.col("deadline") <= timestamp_literal(as_of), "abandoned")
        .otherwise("pending")
    )


def track_checkouts(
    payloads: DataFrame,
    as_of: datetime,
    timeout: timedelta = CHECKOUT_TIMEOUT,
    detail_columns: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute each checkout's ``status`` at ``as_of``, matching orders in a single aggregation to avoid a join."""
    signals = checkout_signals(
        payloads.filter(F.col("received_at") <= timestamp_literal(as_of)),
        detail_columns,
    )
    return aggregate_checkout_signals(signals, timeout).withColumn(
        "status", checkout_status(as_of)
    )


def customer_events(
    payloads: DataFrame, as_of: datetime, timeout: timedelta = CHECKOUT_TIMEOUT
) -> DataFrame:
    """Return purchase events for all orders and a cart event for each checkout abandoned by ``as_of``."""
    return purchase_and_cart_events(
        payloads, track_checkouts(payloads, as_of, timeout, cart_event_details())
    )


def cart_event_details() -> list[Column]:
    """Return the signal detail columns that hold the ``event`` to publish if a checkout is abandoned."""
    return [F.struct(*_cart_event_columns()).alias("event")]


def purchase_and_cart_events(payloads: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Union the purchase events from ``payloads`` with the cart events of tracked ``checkouts`` that were abandoned."""
    abandoned_cart_events = checkouts.filter(F.col("status") == "abandoned").select(
        "event.*"
    )
    return union_by_name(purchase_events(payloads), abandoned_cart_events)


def _event_header(event_id: Column, event_type: str) -> list[Column]:
    anonymous_id = F.concat(F.lit("order_"), or_default("payload.id", UNKNOWN))
    return [
        F.col("delivery_id"),
        F.coalesce(event_id, F.concat(F.lit("delivery_"), "delivery_id")).alias(
            "event_id"
        ),
        F.col("shop_domain").alias("account_id"),
        F.coalesce(customer_id_or_email(), anonymous_id).alias("customer_id"),
        F.lit(event_type).alias("event_type"),
        parse_iso_millis("payload.created_at").alias("event_ms"),
    ]


def _product_columns(item: Column) -> list[Column]:
    return [
        item["product_id"].alias("product_id"),
        null_if_empty(item["product_type"]).alias("product_category"),
    ]


def _cart_event_columns() -> list[Column]:
    amount = parse_number("payload.total_price").alias("amount")
    return [
        *_event_header(checkout_token(), CART_ABANDONED),
        *_product_columns(first_item()),
        amount,
    ]

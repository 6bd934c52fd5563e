"""Reports on webhook ingestion health and how well payloads map to the event schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.columns import evaluate_once, null_if_empty
from patronlens.functions.json_text import extract_raw_number, parse_json
from patronlens.operators import webhooks
from patronlens.operators.grouping import aggregate, union_by_name, global_top_n
from patronlens.operators.webhooks import is_accepted, is_checkout, is_order

# Payload paths that the event mapping reads for every topic.
MAPPED_PATHS = (
    "customer.id",
    "contact_email",
    "email",
    "created_at",
    "total_price",
    "line_items[].product_id",
    "line_items[].product_type",
)

# Dropped paths that would be worth adding to the event schema.
NOTABLE_PATHS = (
    "discount_codes",
    "shipping_address",
    "billing_address",
    "fulfillment_status",
    "financial_status",
    "tags",
    "note",
    "tax_lines",
    "shipping_lines",
    "currency",
    "line_items[].quantity",
    "line_items[].sku",
    "line_items[].title",
    "line_items[].variant_id",
    "line_items[].variant_title",
    "line_items[].vendor",
    "customer.email",
    "customer.first_name",
    "customer.last_name",
    "customer.tags",
    "customer.orders_count",
    "customer.total_spent",
)

_NESTED_OBJECTS = ("customer", "shipping_address", "billing_address")


class _EventField(NamedTuple):
    """The mapping from a payload to one event field. A null ``status`` means it does not apply to the topic."""

    name: str
    status: Column
    value: Column
    note: str


def _with_price_number(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn(
        "price_number", extract_raw_number("body", "total_price")
    )


def _total_price() -> Column:
    """Return the raw total price, whether it was sent as a JSON number or a string."""
    return F.coalesce("price_number", "payload.total_price")


def _event_fields() -> list[_EventField]:
    is_known_topic = is_order() | is_checkout()
    event_id = F.when(is_checkout(), webhooks.checkout_token()).otherwise(
        F.col("payload.id")
    )
    item = webhooks.first_item()
    null_string = F.lit(None).cast("string")
    # The string "0" counts as a price, but a numeric 0 is treated as missing.
    price = F.when(
        F.col("price_number").try_cast("double") == 0, null_string
    ).otherwise(null_if_empty(_total_price()))
    customer = webhooks.customer_id_or_email()
    referrer = null_if_empty("payload.referring_site")

    def map_field(
        name: str,
        value: Column,
        note: str,
        if_set: str = "mapped",
        if_null: str = "missing",
    ) -> _EventField:
        return _EventField(
            name, F.when(value.isNotNull(), if_set).otherwise(if_null), value, note
        )

    topic_status = F.when(is_known_topic, "mapped").otherwise("unmapped")
    return [
        _EventField(
            "event_id",
            F.when(is_known_topic, "mapped"),
            event_id,
            "a checkout's token, else id",
        ),
        map_field(
            "customer_id",
            customer,
            "customer.id, contact_email or email, else made from id",
            if_null="partial",
        ),
        map_field("account_id", F.col("shop_domain"), "the shop header"),
        _EventField("event_type", topic_status, F.col("topic"), "the topic header"),
        map_field("timestamp", null_if_empty("payload.created_at"), "created_at"),
        map_field("properties.amount", price, "total_price"),
        map_field(
            "properties.product_id",
            webhooks.nonzero_id_or_null(item["product_id"]),
            "the first item's product_id",
        ),
        map_field(
            "properties.product_category",
            null_if_empty(item["product_type"]),
            "the first item's product_type",
        ),
        map_field(
            "properties.campaign_id",
            referrer,
            "utm_campaign, if referring_site has it",
            "partial",
            "unmapped",
        ),
        map_field(
            "properties.email_subject",
            null_string,
            "no webhook carries it",
            if_null="unmapped",
        ),
    ]


def field_mapping(payloads: DataFrame) -> DataFrame:
    """Return the mapping status and source value for each payload and event field."""
    structs = [
        F.struct(F.lit(field.name), field.status, field.value, F.lit(field.note))
        for field in _event_fields()
    ]
    named = [
        col.cast(
            "struct<field_name string, status string, source_value string, note string>"
        )
        for col in structs
    ]
    fields = _with_price_number(payloads).select(
        "delivery_id", F.inline(F.array(*named))
    )
    return fields.filter(F.col("status").isNotNull())


def mapping_summary(payloads: DataFrame, *previous_summaries: DataFrame) -> DataFrame:
    """Count deliveries per topic, event field and mapping status, merging in any ``previous_summaries``.

    ``last`` is the most recent delivery with that status, and ``is_latest`` flags whether it is also the most
    recent for the topic and field. Deliveries are pre-aggregated by their full pattern of statuses, which has
    low cardinality.
    """
    fields = _event_fields()
    pattern_counts = aggregate(
        _with_price_number(payloads).withColumn(
            "pattern", F.array_join(F.array(*(f.status for f in fields)), ",", "")
        ),
        ["topic", "pattern"],
        F.count("*").alias("deliveries"),
        F.max(F.struct("received_at", "delivery_id")).alias("last"),
    )
    statuses = F.map_from_arrays(
        F.lit([field.name for field in fields]), F.split("pattern", ",")
    )
    field_window = Window.partitionBy("topic", "field_name")
    counts = pattern_counts.select(
        "topic", F.explode(statuses).alias("field_name", "status"), "deliveries", "last"
    )
    return (
        union_by_name(counts.filter(F.col("status") != ""), *previous_summaries)
        .groupBy("topic", "field_name", "status")
        .agg(F.sum("deliveries").alias("deliveries"), F.max("last").alias("last"))
        .withColumn(
            "share", F.col("deliveries") / F.sum("deliveries").over(field_window)
        )
        .withColumn("is_latest", F.col("last") == F.max("last").over(field_window))
    )


def unmapped_fields(deliveries: DataFrame) -> DataFrame:
    """Count, per topic, the JSON object bodies that contain each path dropped by the event mapping."""
    objects_ddl = ", ".join(f"{name} map<string, string>" for name in _NESTED_OBJECTS)
    nested = parse_json(
        "body",
        f"{objects_ddl}, line_items array<map<string, string>>, referring_site string",
    )

    def prefix_keys(map_col: Column, prefix: str) -> Column:
        return F.transform(
            F.map_keys(map_col), lambda key: F.concat(F.lit(prefix), key)
        )

    def concat_non_null(*arrays: Column) -> Column:
        return F.flatten(F.array_compact(F.array(*arrays)))

    payload_paths = concat_non_null(
        F.json_object_keys("body"),
        *(prefix_keys(F.col("nested")[name], f"{name}.") for name in _NESTED_OBJECTS),
        prefix_keys(F.get("nested.line_items", 0), "line_items[]."),
    )
    mapped_paths = concat_non_null(
        F.lit(list(MAPPED_PATHS)),
        F.when(F.col("nested.referring_site") != "", F.lit(["referring_site"])),
        F.when(is_order(), F.lit(["id"])).when(is_checkout(), F.lit(["id", "token"])),
    )
    return (
        deliveries.withColumn("nested", evaluate_once(nested))
        .select(
            "topic",
            F.explode(F.array_except(payload_paths, mapped_paths)).alias("field_path"),
        )
        .groupBy("topic", "field_path")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("notable", F.col("field_path").isin(*NOTABLE_PATHS))
    )


def schema_overview(summary: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Summarise field coverage and dropped paths per topic from :func:`mapping_summary` and :func:`unmapped_fields`."""

    def collect_sorted(condition: Column, column: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col(column))))

    in_all_deliveries = F.col("share") == 1
    return (
        union_by_name(summary, unmapped.drop("deliveries"))
        .groupBy("topic")
        .agg(
            F.max("deliveries").alias("deliveries"),
            collect_sorted(
                in_all_deliveries & (F.col("status") == "mapped"), "field_name"
            ).alias("always_mapped"),
            collect_sorted(
                in_all_deliveries & F.col("status").isin("missing", "unmapped"),
                "field_name",
            ).alias("never_filled"),
            F.count("field_path").alias("dropped_paths"),
            collect_sorted(F.col("notable"), "field_path").alias(
                "notable_dropped_paths"
            ),
        )
    )


def intake_status(validated_deliveries: DataFrame) -> DataFrame:
    """Report accepted and rejected counts, last received time and checkouts without an order, per topic."""
    # Aggregate to at most one row per topic and token so bodies are verified and parsed only once.
    token_stats = (
        webhooks.parse_payloads(validated_deliveries)
        .groupBy(
            "topic", F.when(is_accepted(), webhooks.checkout_token()).alias("token")
        )
        .agg(
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(~is_accepted()).alias("rejected"),
            F.max(F.when(is_accepted(), F.col("received_at"))).alias("last_received"),
        )
    )
    has_order = F.bool_or(is_order()).over(Window.partitionBy("token"))
    return (
        token_stats.withColumn("waiting", F.col("token").isNotNull() & ~has_order)
        .groupBy("topic")
        .agg(
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
            F.max("last_received").alias("last_received"),
            F.count_if("waiting").alias("pending_checkouts"),
        )
    )


def recent_payloads(validated_deliveries: DataFrame, limit: int = 100) -> DataFrame:
    """Return a summary row for each of the ``limit`` most recent accepted deliveries."""
    accepted = validated_deliveries.filter(is_accepted()).select(
        "delivery_id", "topic", "shop_domain", "received_at", "body"
    )
    latest_deliveries = global_top_n(
        accepted, [F.desc("received_at"), F.desc("delivery_id")], limit
    )
    is_known_topic = is_order() | is_checkout()
    return _with_price_number(webhooks.parse_payloads(latest_deliveries)).select(
        *latest_deliveries.drop("body").columns,
        F.when(is_order(), F.col("payload.id"))
        .when(is_checkout(), F.col("payload.token"))
        .alias("reference_id"),
        F.when(is_known_topic, _total_price()).alias("total_price"),
        F.when(is_order(), F.greatest(F.size("payload.line_items"), F.lit(0))).alias(
            "item_count"
        ),
        F.when(is_known_topic, F.col("payload.customer.id")).alias("customer_id"),
    )

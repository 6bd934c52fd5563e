"""Streaming aggregation of broker messages into running totals per merchant."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import EMAIL_OPENED, PROFILE_KEY
from patronlens.functions.numbers import exact_sum
from patronlens.operators.accounts import unpivot_metrics, current_metrics
from patronlens.operators.events import is_type, purchase_amount, decode_valid_events
from patronlens.operators.grouping import union_by_name
from patronlens.sources.tables import ACCOUNT_METRICS, Table
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.clock import Clock, wall_clock
from patronlens.streaming.runner import MicroBatch, batch_time, start_query

_QUERY_NAME = "account-totals"
_CUSTOMER_COUNTS = Table(
    "customer_counts", "account_id string, active_customers_7d bigint"
)
_ACCOUNT_ENTRY_METRICS = (
    "events_per_hour",
    "sends_today",
    "revenue_7d",
    "last_seen_at",
)


def start(
    frames: DataFrame,
    output: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Start a query that appends new metric versions for the accounts updated in each micro-batch.

    Each event is aggregated at both customer level and account level (null ``customer_id``). The account row holds
    the totals. The customer row shows whether the customer was first seen in this batch, and new customers are
    added to a per-account count stored alongside the checkpoint. This gives an exact distinct count without
    keeping a set of customers in any state row.
    """
    aggregates = (
        decode_valid_events(frames)
        .withColumn("customer_id", F.explode(F.array("customer_id", F.lit(None))))
        .withColumn("seen_at", batch_time())
        .groupBy(*PROFILE_KEY)
        .agg(
            F.count("*").alias("events_per_hour"),
            F.count_if(is_type(EMAIL_OPENED)).alias("sends_today"),
            exact_sum(purchase_amount()).alias("revenue_7d"),
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )
    state = Warehouse(output.spark, f"{checkpoint}/{_QUERY_NAME}-tables")

    def write_metrics(batch: MicroBatch) -> None:
        is_account = F.col("customer_id").isNull()
        is_new_customer = ~is_account & (
            F.col("first_seen_at") == F.col("last_seen_at")
        )
        updates = batch.rows.select(
            "account_id",
            is_new_customer.cast("bigint").alias("active_customers_7d"),
            *(
                F.when(is_account, F.col(name)).alias(name)
                for name in _ACCOUNT_ENTRY_METRICS
            ),
        )
        accounts = (
            union_by_name(updates, state.read(_CUSTOMER_COUNTS, missing_ok=True))
            .groupBy("account_id")
            .agg(
                F.sum("active_customers_7d").alias("active_customers_7d"),
                *(F.max(name).alias(name) for name in _ACCOUNT_ENTRY_METRICS),
            )
        )
        changed = batch.replace(state, _CUSTOMER_COUNTS, accounts).filter(
            F.col("last_seen_at").isNotNull()
        )
        output.append(
            ACCOUNT_METRICS,
            unpivot_metrics(changed).withColumn("computed_at", batch.version),
            batch.label,
        )

    return start_query(_QUERY_NAME, aggregates, write_metrics, checkpoint, every, clock)


def totals(output: Warehouse) -> DataFrame:
    """Return the latest version of each account metric."""
    return current_metrics(output.read(ACCOUNT_METRICS, missing_ok=True)).drop(
        "computed_at", "metric_no"
    )

"""Per-merchant metrics. Events are always pre-aggregated by customer or day before the account-level rollup."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.domain import (
    CART_ABANDONED,
    EMAIL_OPENED,
    LINK_CLICKED,
    PAGE_VIEWED,
    PROFILE_KEY,
    PURCHASE_MADE,
    WINDOWS,
)
from patronlens.functions.columns import lookup, or_default
from patronlens.functions.numbers import floor_div, from_fixed_point, to_fixed_point
from patronlens.functions.times import (
    DAY_MS,
    HOUR_MS,
    to_epoch_day,
    day_to_date,
    millis,
    is_in_window,
)
from patronlens.operators.counter_store import VERSION_ORDER
from patronlens.operators.events import is_type, purchase_amount
from patronlens.operators.grouping import aggregate, latest_per_key, union_by_name

METRIC_NAMES = ("events_per_hour", "sends_today", "active_customers_7d", "revenue_7d")

# Expected events per day for a typical customer.
EXPECTED_DAILY_RATES = {
    PAGE_VIEWED: 3.0,
    EMAIL_OPENED: 0.4,
    CART_ABANDONED: 0.15,
    LINK_CLICKED: 0.1,
    PURCHASE_MADE: 0.05,
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

_BLOCK_DAYS = 64


def unpivot_metrics(accounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot metric columns into one row per account and metric, filling nulls with 0 and retaining ``extra_cols``."""
    value_cols = [
        or_default(name, 0).cast("double").alias(name) for name in METRIC_NAMES
    ]
    id_cols = ["account_id", *extra_cols]
    return accounts.select(*id_cols, *value_cols).unpivot(
        id_cols, None, "metric_name", "metric_value"
    )


def current_metrics(versions: DataFrame) -> DataFrame:
    """Return the latest version of each account metric, numbered by metric name within its account."""
    account_window = Window.partitionBy("account_id").orderBy("metric_name")
    latest_df = latest_per_key(versions, ["account_id", "metric_name"], VERSION_ORDER)
    return latest_df.withColumn("metric_no", F.row_number().over(account_window))


def cumulative_metrics(events: DataFrame) -> DataFrame:
    """Compute account metrics as running totals over all events, matching what the streaming job maintains."""
    return _aggregate_account_metrics(
        _aggregate_per_customer(events, last_hour=F.lit(True), today=F.lit(True))
    )


def windowed_metrics(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each account metric over the time window in its name. Older events only contribute ``account_id``."""
    since_midnight = timedelta(milliseconds=millis(as_of) % DAY_MS)
    events_7d = events.filter(is_in_window(WINDOWS["7d"], as_of))
    per_customer = _aggregate_per_customer(
        events_7d,
        last_hour=is_in_window(WINDOWS["1h"], as_of),
        today=is_in_window(since_midnight, as_of),
    )
    return _aggregate_account_metrics(
        union_by_name(per_customer, events.select("account_id"))
    )


def _aggregate_per_customer(
    events: DataFrame, last_hour: Column, today: Column
) -> DataFrame:
    # Sends emit no event, so opens are used as a proxy.
    return events.groupBy(*PROFILE_KEY).agg(
        F.count_if(last_hour).alias("events"),
        F.count_if(today & is_type(EMAIL_OPENED)).alias("sends"),
        F.sum(to_fixed_point(purchase_amount())).alias("revenue"),
    )


def _aggregate_account_metrics(per_customer: DataFrame) -> DataFrame:
    return unpivot_metrics(
        per_customer.groupBy("account_id").agg(
            F.sum("events").alias("events_per_hour"),
            F.sum("sends").alias("sends_today"),
            F.count("customer_id").alias("active_customers_7d"),
            from_fixed_point(F.sum("revenue")).alias("revenue_7d"),
        )
    )


def _build_activity_bitmaps(events: DataFrame, days_active: int) -> DataFrame:
    """Build a bitmap per profile and 64-day ``block``, setting ``days_active`` bits starting at each event's day.

    This shuffles a few rows per customer instead of one row per active day.
    """
    block = floor_div(to_epoch_day(), _BLOCK_DAYS)
    offset = F.pmod(to_epoch_day(), _BLOCK_DAYS).cast("int")
    mask = F.lit(2**days_active - 1).cast("bigint")
    crosses_block_boundary = offset > _BLOCK_DAYS - days_active
    masks_by_block = F.create_map(
        block,
        F.call_function("shiftleft", mask, offset),
        block + 1,
        F.when(
            crosses_block_boundary,
            F.call_function("shiftright", mask, _BLOCK_DAYS - offset),
        ),
    )
    return (
        events.select(*PROFILE_KEY, F.explode(masks_by_block).alias("block", "days"))
        .filter(F.col("days").isNotNull())
        .groupBy(*PROFILE_KEY, "block")
        .agg(F.bit_or("days").alias("days"))
    )


def daily_metrics(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each merchant's metrics for every day with events, including exact 7-day active customer counts."""
    valid_events = events.filter(F.col("event_ms").between(1, millis(as_of)))
    hourly_metrics = valid_events.groupBy(
        "account_id", floor_div("event_ms", HOUR_MS).alias("hour")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_type(EMAIL_OPENED)).alias("sends"),
        F.sum(to_fixed_point(purchase_amount())).alias("revenue"),
    )
    active_customers = (
        _build_activity_bitmaps(valid_events, days_active=7)
        .groupBy("account_id", "block")
        .agg(
            F.array(
                *(F.expr(f"sum(getbit(days, {bit}))") for bit in range(_BLOCK_DAYS))
            ).alias("by_day")
        )
        .select(
            "account_id", "block", F.posexplode("by_day").alias("offset", "customers")
        )
        .select(
            "account_id",
            (F.col("block") * _BLOCK_DAYS + F.col("offset")).alias("day"),
            "customers",
        )
    )
    window_7d = Window.partitionBy("account_id").orderBy("day").rangeBetween(-6, 0)
    return (
        union_by_name(
            hourly_metrics.withColumn("day", floor_div("hour", 24)), active_customers
        )
        .groupBy("account_id", "day")
        .agg(
            F.sum("events").alias("event_count"),
            F.max("events").alias("peak_hour_events"),
            F.sum("sends").alias("sends"),
            F.sum("customers").alias("active_customers_7d"),
            F.sum("revenue").alias("revenue_7d"),
        )
        .filter(F.col("event_count").isNotNull())
        .withColumn(
            "revenue_7d",
            from_fixed_point(or_default(F.sum("revenue_7d").over(window_7d), 0)),
        )
        .withColumn("day", day_to_date("day"))
        .withColumnRenamed("day", "event_date")
    )


def approximate_active_customers(events: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate 1-, 7- and 30-day active customers by merging each merchant's daily HyperLogLog sketches."""
    # Ids are hashed because the sketch would skip an empty string.
    daily_sketches = aggregate(
        events.filter(F.col("event_ms").between(1, millis(as_of))).withColumn(
            "day", to_epoch_day()
        ),
        ["account_id", "day"],
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias("customers"),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")

    def estimate_active(days: int) -> Column:
        merged_sketch = F.hll_union_agg("customers").over(
            account_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    return daily_sketches.select(
        "account_id",
        day_to_date("day").alias("event_date"),
        "event_count",
        estimate_active(1),
        estimate_active(7),
        estimate_active(30),
    )


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Compute each event type's share per merchant, and compare its rate per customer-day with the expected rate."""
    type_counts = events.groupBy("account_id", "event_type").agg(
        F.count("*").alias("event_count")
    )
    activity_bitmaps = _build_activity_bitmaps(events, days_active=1)
    account_totals = (
        union_by_name(activity_bitmaps.select("account_id", "days"), type_counts)
        .groupBy("account_id")
        .agg(
            F.sum(F.bit_count("days")).alias("customer_days"),
            F.sum("event_count").alias("all_events"),
        )
    )
    daily_rate = F.col("event_count") / F.col("customer_days")
    expected_rate = lookup("event_type", EXPECTED_DAILY_RATES)
    return type_counts.join(account_totals, "account_id").select(
        "account_id",
        "event_type",
        "event_count",
        (F.col("event_count") / F.col("all_events")).alias("share"),
        "customer_days",
        daily_rate.alias("daily_rate"),
        expected_rate.alias("expected_rate"),
        (daily_rate / expected_rate).alias("rate_ratio"),
    )

"""Per-customer counters computed from events."""

from collections.abc import Callable, Mapping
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
from patronlens.functions.columns import null_if_empty, or_default, sort_prefix
from patronlens.functions.decimal_sums import DecimalLanes
from patronlens.functions.numbers import ceil_div, from_fixed_point, to_fixed_point
from patronlens.functions.times import (
    DAY_MS,
    to_epoch_day,
    day_to_date,
    millis,
    is_in_window,
)
from patronlens.operators.events import is_type, purchase_amount, filter_as_of
from patronlens.operators.timelines import HEAVY_KEY_ROWS, trailing_sums

ALL_TYPES = "total_events"
SPEND = "purchase_amount"

# Daily snapshot counters as (event type, window days): those used by the segment rules, plus the event total.
SNAPSHOT_COUNTERS = (
    (EMAIL_OPENED, 7),
    (LINK_CLICKED, 7),
    (PAGE_VIEWED, 7),
    (CART_ABANDONED, 3),
    (PURCHASE_MADE, 7),
    (PURCHASE_MADE, 30),
    (ALL_TYPES, 30),
)


def _counter_name_prefixes() -> list[Column]:
    """Return the names, without the window suffix, of the counters an event increments. Null means no counter."""
    event_type = F.col("event_type")
    return [
        event_type,
        F.lit(ALL_TYPES),
        F.concat(event_type, F.lit("_campaign_"), null_if_empty("campaign_id")),
        F.concat(event_type, F.lit("_category_"), null_if_empty("product_category")),
    ]


def _contributions() -> list[tuple[Column, Column]]:
    """Return an event's increments per window as (metric name prefix, fixed-point units). Null prefixes add nothing."""
    spend = F.when(purchase_amount().isNotNull(), SPEND), to_fixed_point(
        purchase_amount()
    )
    return [
        *((prefix, to_fixed_point(F.lit(1.0))) for prefix in _counter_name_prefixes()),
        spend,
    ]


def compute_windowed_counters(
    events: DataFrame,
    as_of: datetime,
    windows: Mapping[str, timedelta] = WINDOWS,
    *,
    include_future: bool = False,
) -> DataFrame:
    """Compute each profile's spend and event counts by type, campaign and category for each window up to ``as_of``.

    Windows are unpivoted only after the single aggregation, so the shuffle carries one row per counter rather
    than one per counter and window. Also supports streaming DataFrames. With ``include_future``, events dated after
    ``as_of`` count in every window, which tolerates clock skew in event producers.
    """

    def is_recent(duration: timedelta) -> Column:
        return F.col("event_ms") >= millis(as_of - duration)

    contributions = [
        F.struct(prefix.alias("stem"), units.alias("units"))
        for prefix, units in _contributions()
    ]
    window_sums = [
        F.sum(F.when(is_recent(duration), F.col("units"))).alias(name)
        for name, duration in windows.items()
    ]
    return (
        (events if include_future else filter_as_of(events, as_of))
        .filter(is_recent(max(windows.values())))
        .select(*PROFILE_KEY, "event_ms", F.inline(F.array(*contributions)))
        .filter(F.col("stem").isNotNull())
        .groupBy(*PROFILE_KEY, "stem")
        .agg(*window_sums)
        .unpivot([*PROFILE_KEY, "stem"], list(windows), "window", "units")
        .filter(F.col("units").isNotNull())
        .select(
            *PROFILE_KEY,
            F.concat_ws("_", "stem", "window").alias("metric_name"),
            from_fixed_point("units").alias("metric_value"),
        )
    )


def counter_changes(
    events: DataFrame, before: Mapping[str, Column], after: Mapping[str, Column]
) -> DataFrame:
    """Return the :func:`compute_windowed_counters` counters whose values differ between ``before`` and ``after``.

    Both arguments map each window name to a predicate for the events in that window. A counter with no events is null.
    """

    def aggregate_before_after(
        df: DataFrame, agg_fn: Callable[[Column], Column]
    ) -> DataFrame:
        pairs = (
            F.struct(
                agg_fn(before[w]).alias("before"), agg_fn(after[w]).alias("after")
            ).alias(w)
            for w in after
        )
        return (
            df.groupBy(*PROFILE_KEY, "stem")
            .agg(*pairs)
            .unpivot([*PROFILE_KEY, "stem"], None, "window", "values")
        )

    exploded = events.withColumn(
        "stem", F.explode(F.array(*_counter_name_prefixes()))
    ).filter(F.col("stem").isNotNull())
    purchases = events.filter(
        is_type(PURCHASE_MADE) & F.col("amount").isNotNull()
    ).withColumn("stem", F.lit(SPEND))
    amounts = DecimalLanes(purchases, F.col("amount"))
    return (
        aggregate_before_after(
            exploded, lambda in_window: F.sum(F.when(in_window, 1.0))
        )
        .union(
            aggregate_before_after(
                purchases, lambda in_window: amounts.sum(in_window).cast("double")
            )
        )
        .select(
            *PROFILE_KEY,
            F.concat_ws("_", "stem", "window").alias("metric_name"),
            "values.*",
        )
        .filter(~F.col("before").eqNullSafe(F.col("after")))
    )


def fan_out_distribution(events: DataFrame, as_of: datetime) -> DataFrame:
    """Count events by merchant, event type and fan-out width (the number of counters an event updates)."""
    num_windows = sum(
        is_in_window(duration, as_of).cast("int") for duration in WINDOWS.values()
    )
    num_counters = sum(prefix.isNotNull().cast("int") for prefix, _ in _contributions())
    return (
        events.groupBy(
            "account_id", "event_type", (num_windows * num_counters).alias("width")
        )
        .agg(F.count("*").alias("event_count"))
        .withColumn("counter_updates", F.col("width") * F.col("event_count"))
    )


def rolling_counts(
    events: DataFrame, skew_threshold: int = HEAVY_KEY_ROWS
) -> DataFrame:
    """Compute each profile's rolling event counts and 30-day spend as of each of its events."""
    amounts = DecimalLanes(events.filter(is_type(PURCHASE_MADE)), purchase_amount())
    value_cols = {"events": F.lit(1), **amounts.parts}
    count_specs = {
        f"{ALL_TYPES}_{name}": ("events", millis(duration))
        for name, duration in WINDOWS.items()
    }
    spend_specs = {
        part_col: (part_col, millis(WINDOWS["30d"])) for part_col in amounts.parts
    }
    event_values = events.withColumns(value_cols).select(
        *PROFILE_KEY, "event_ms", *value_cols
    )
    sums = trailing_sums(
        event_values,
        PROFILE_KEY,
        "event_ms",
        count_specs | spend_specs,
        heavy_rows=skew_threshold,
    )
    return sums.select(
        *PROFILE_KEY,
        "event_ms",
        *count_specs,
        amounts.total().cast("double").alias(f"{SPEND}_30d"),
    )


def daily_snapshots(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each profile's ``SNAPSHOT_COUNTERS`` at every midnight up to ``as_of``, omitting all-zero snapshots.

    Counters change only on days when events enter or leave a window. Running totals are computed over those days
    only, with at most one row per calendar day and profile, and then forward-filled over the days in between.
    """
    final_day = millis(as_of) // DAY_MS
    event_types = list(dict.fromkeys(event_type for event_type, _ in SNAPSHOT_COUNTERS))
    counter_names = [f"{event_type}_{days}d" for event_type, days in SNAPSHOT_COUNTERS]
    # "enters" equals "happened" only for an event exactly at midnight; both window bounds are inclusive.
    daily_counts = (
        events.filter(F.col("event_ms").between(1, final_day * DAY_MS))
        .groupBy(
            *PROFILE_KEY,
            ceil_div("event_ms", DAY_MS).alias("enters"),
            to_epoch_day().alias("happened"),
        )
        .agg(
            *(
                (
                    F.count("*") if name == ALL_TYPES else F.count_if(is_type(name))
                ).alias(name)
                for name in event_types
            )
        )
    )

    def build_deltas(day: Column, signs: Mapping[int, int]) -> Column:
        deltas = [
            (F.col(name) * signs.get(days, 0)).alias(f"{name}_{days}d")
            for name, days in SNAPSHOT_COUNTERS
        ]
        return F.struct(day.alias("day"), *deltas)

    window_lengths = sorted({days for _, days in SNAPSHOT_COUNTERS})
    entry_deltas = build_deltas(F.col("enters"), dict.fromkeys(window_lengths, 1))
    exit_deltas = [
        build_deltas(F.col("happened") + days + 1, {days: -1})
        for days in window_lengths
    ]
    partition_cols = ["_hash", *PROFILE_KEY]
    daily_deltas = (
        daily_counts.withColumn("_hash", sort_prefix(PROFILE_KEY))
        .repartition("_hash")
        .select(*partition_cols, F.inline(F.array(entry_deltas, *exit_deltas)))
        .filter(
            (F.col("day") <= final_day)
            & (sum(F.col(name) for name in counter_names) != 0)
        )
        .groupBy(*partition_cols, "day")
        .agg(*(F.sum(name).alias(name) for name in counter_names))
    )
    profile_window = Window.partitionBy(*partition_cols).orderBy("day")
    cumulative_window = profile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in counter_names}
        )
        .withColumn(
            "until", or_default(F.lead("day").over(profile_window) - 1, final_day)
        )
        .filter(F.col(counter_names[-1]) > 0)
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .select(*PROFILE_KEY, day_to_date("day").alias("snapshot_date"), *counter_names)
    )

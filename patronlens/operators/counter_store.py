"""Latest-version queries, change detection and merges for the versioned counters table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import COUNTER_KEY, DERIVED_METRICS, PROFILE_KEY, WINDOWS
from patronlens.functions.columns import any_of
from patronlens.functions.times import timestamp_literal
from patronlens.operators.grouping import aggregate, latest_per_key, top_per_group
from patronlens.operators.joins import KeyFilter
from patronlens.sources.scratch import materialize

# The latest version is current; ties within the same second are broken by the highest value.
VERSION_ORDER = ["computed_at", "metric_value"]

LOOK_BACK = timedelta(minutes=10)

# These windowed counters are imported rather than computed from events, so a recount must not reset them.
_IMPORTED_METRIC_PREFIX = "emails_sent_"


def current_counters(counters: DataFrame) -> DataFrame:
    """Return the latest version for each profile and metric."""
    return latest_per_key(counters, COUNTER_KEY, VERSION_ORDER)


def compact(counters: DataFrame) -> DataFrame:
    """Return the latest version of each counter, with its version count in ``versions``."""
    return latest_per_key(
        counters, COUNTER_KEY, VERSION_ORDER, F.count("*").alias("versions")
    )


def current_value(metric_name: str) -> Column:
    """Return an aggregate expression for a profile's latest value of the metric, or null if it has none."""
    return F.max(F.when(F.col("metric_name") == metric_name, F.struct(*VERSION_ORDER)))[
        "metric_value"
    ]


def pivot_metrics(counters: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pivot to one row per profile, with a column for the current value of each requested metric.

    The first aggregation breaks timestamp ties and collapses all other metrics to one row per profile. Both aggregations
    use primitive types, so Spark can use hash aggregation, whereas :func:`current_value` would sort every version.
    """
    metric_index = F.col("slot")
    deduped = (
        counters.withColumn(
            "slot",
            F.array_position(F.lit(list(metric_names)), F.col("metric_name")).cast(
                "int"
            ),
        )
        .groupBy(
            *PROFILE_KEY,
            "slot",
            F.when(metric_index > 0, F.col("computed_at")).alias("computed_at"),
        )
        .agg(F.max("metric_value").alias("metric_value"))
    )
    timestamps = {
        name: F.when(metric_index == i, F.col("computed_at"))
        for i, name in enumerate(metric_names, 1)
    }
    return deduped.groupBy(*PROFILE_KEY).agg(
        *(F.max_by("metric_value", ts).alias(name) for name, ts in timestamps.items())
    )


def collect_metric_maps(counters: DataFrame) -> DataFrame:
    """Collect each profile's current metrics into a map. Older versions are dropped before collecting."""
    entries = F.sort_array(F.collect_list(F.struct("metric_name", "metric_value")))
    return aggregate(
        current_counters(counters),
        PROFILE_KEY,
        F.map_from_entries(entries).alias("metrics"),
        F.count("*").alias("metric_count"),
        F.max("computed_at").alias("last_computed_at"),
    )


def is_derived() -> Column:
    return F.col("metric_name").isin(*DERIVED_METRICS)


def needs_segments(as_of: datetime, look_back: timedelta) -> Column:
    """Return whether a version is recent enough to trigger segment re-evaluation for its profile."""
    return F.col("computed_at") > timestamp_literal(as_of - look_back)


def needs_features(as_of: datetime, look_back: timedelta) -> Column:
    """Like :func:`needs_segments`, but ignore derived metrics so one feature refresh does not trigger the next."""
    return needs_segments(as_of, look_back) & ~is_derived()


def filter_to_changed_profiles(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full version history of the profiles that appear in ``changes``."""
    return KeyFilter(materialize(changes.select(*PROFILE_KEY).distinct())).restrict(
        counters
    )


def change_flags(
    counters: DataFrame, as_of: datetime, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return each profile's last write time and whether its segments and features need a refresh."""
    return counters.groupBy(*PROFILE_KEY).agg(
        F.max("computed_at").alias("last_computed_at"),
        F.bool_or(needs_segments(as_of, look_back)).alias("needs_segments"),
        F.bool_or(needs_features(as_of, look_back)).alias("needs_features"),
    )


def merge_recount(stored: DataFrame, recount: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert a recount from events into the stored counters and return the current rows with their ``change_kind``.

    Recounted values are ``inserted`` or ``replaced``. Windowed counters missing from the recount have expired and
    are ``reset`` to 0, unless they are imported. All other counters are ``kept``.
    """
    updates = recount.withColumns(
        {"computed_at": timestamp_literal(as_of), "fresh": F.lit(True)}
    )
    combined = stored.withColumn("fresh", F.lit(False)).unionByName(updates)
    merged = latest_per_key(
        combined,
        COUNTER_KEY,
        ["fresh", *VERSION_ORDER],
        F.bool_and("fresh").alias("new"),
    )
    name = F.col("metric_name")
    is_expired = any_of(
        name.endswith(f"_{window}") for window in WINDOWS
    ) & ~name.startswith(_IMPORTED_METRIC_PREFIX)
    change_kind = (
        F.when(F.col("new"), "inserted")
        .when(F.col("fresh"), "replaced")
        .when(is_expired, "reset")
    )
    is_reset = F.col("change_kind") == "reset"
    return merged.withColumn("change_kind", change_kind.otherwise("kept")).select(
        *COUNTER_KEY,
        F.when(is_reset, 0.0).otherwise(F.col("metric_value")).alias("metric_value"),
        F.when(is_reset, timestamp_literal(as_of))
        .otherwise(F.col("computed_at"))
        .alias("computed_at"),
        "change_kind",
    )


def paginate_counters(
    counters: DataFrame, page: int = 1, page_size: int = 20
) -> DataFrame:
    """Return one page of each profile's current counters, most recently updated first, with the ``total`` count."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    current = current_counters(counters)
    ranked = top_per_group(
        current, PROFILE_KEY, [F.desc("computed_at"), "metric_name"], page * page_size
    )
    # Counting a column of the latest version lets both branches reuse the same shuffle of the counters.
    totals = current.groupBy(*PROFILE_KEY).agg(F.count("computed_at").alias("total"))
    return (
        ranked.filter(F.col("row_no") > (page - 1) * page_size)
        .join(totals, PROFILE_KEY)
        .select(
            *PROFILE_KEY,
            "row_no",
            "metric_name",
            "metric_value",
            "computed_at",
            "total",
        )
    )

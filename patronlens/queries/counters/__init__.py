"""Per-customer counters: computing them from events, and reading and maintaining the stored versions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import counter_store, counters
from patronlens.operators.counter_store import LOOK_BACK
from patronlens.plans import counter_maintenance
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs, open_output


def fan_out_counters(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute each customer's rolling counters by event type, campaign and category."""
    return counters.compute_windowed_counters(Inputs(spark, data_dir).events(), as_of)


def fan_out_width(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Measure write amplification: the number of counter updates caused by each merchant's events."""
    return counters.fan_out_distribution(Inputs(spark, data_dir).events(), as_of)


def rolling_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling totals and 30-day spend as of each of their events."""
    return counters.rolling_counts(Inputs(spark, data_dir).events())


def daily_counter_snapshots(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Snapshot the counters used by segment rules for each customer at every midnight, including inactive days."""
    return counters.daily_snapshots(Inputs(spark, data_dir).events(), as_of)


def changed_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return all profiles, flagging those whose segments or features need to be re-evaluated."""
    return counter_store.change_flags(
        Inputs(spark, data_dir).counters(), as_of, look_back
    )


def customer_counters_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every stored counter without rewriting the table."""
    return counter_store.current_counters(Inputs(spark, data_dir).counters())


def customer_metric_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each profile's current counters into a map from name to value."""
    return counter_store.collect_metric_maps(Inputs(spark, data_dir).counters())


def counter_history_page(
    spark: SparkSession, data_dir: str, *, page: int = 1, page_size: int = 20
) -> DataFrame:
    """Return one page of each customer's activity feed of most recently updated counters."""
    return counter_store.paginate_counters(
        Inputs(spark, data_dir).counters(), page, page_size
    )


def counter_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compact the counters table to one current row per key, sorted and partitioned by month."""
    versions = Inputs(spark, data_dir).counters()
    compacted = counter_maintenance.compact(versions, open_output(spark, output), as_of)
    return compacted.rows.select(*versions.columns, "month_key", "versions")


def counter_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Recompute counters from events, upsert them into the counters table, and reset expired counters."""
    inputs = Inputs(spark, data_dir)
    merged = counter_maintenance.recount(
        inputs.counters(), inputs.events(), open_output(spark, output), as_of
    )
    return merged.rows.drop("month_key")


def history_counter_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Append the counters that require the full event history: purchase totals, recency and send hour."""
    events = Inputs(spark, data_dir).events()
    return counter_maintenance.refresh_history(
        events, open_output(spark, output), as_of
    ).rows.drop("month_key")


def derived_metric_writeback(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Copy scores from the feature store into the counters table, and return the current derived metrics."""
    inputs = Inputs(spark, data_dir)
    result = counter_maintenance.write_back(
        inputs.counters(), inputs.profiles(as_of), open_output(spark, output), as_of
    )
    return counter_store.current_counters(
        result.rows.filter(counter_store.is_derived()).drop("month_key")
    )

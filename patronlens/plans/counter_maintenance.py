"""Compact and refresh the counters table. Readers see the existing table until its replacement is complete."""

from datetime import datetime

from pyspark.sql import DataFrame

from patronlens.functions.times import timestamp_literal
from patronlens.operators import counter_store
from patronlens.operators.counters import compute_windowed_counters
from patronlens.operators.features import derived_counters, scoring_inputs
from patronlens.operators.history import history_counters
from patronlens.plans.runs import JobResult, finish_run, run_label
from patronlens.plans.versions import COUNTERS
from patronlens.sources.tables import CUSTOMER_COUNTERS
from patronlens.sources.warehouse import Warehouse


def compact(counters: DataFrame, output: Warehouse, as_of: datetime) -> JobResult:
    """Keep only the current version of every counter."""
    label = run_label("compaction", as_of)
    return finish_run(
        label,
        output.replace(
            CUSTOMER_COUNTERS,
            counter_store.compact(counters),
            label,
            instead_of=counters,
        ),
    )


def recount(
    counters: DataFrame, events: DataFrame, output: Warehouse, as_of: datetime
) -> JobResult:
    """Recompute all windowed counters from events and reset those that have expired."""
    label = run_label("recount", as_of)
    merged = counter_store.merge_recount(
        counters, compute_windowed_counters(events, as_of), as_of
    )
    may_have_stream_readers = output.exists(CUSTOMER_COUNTERS)
    stored = output.replace(CUSTOMER_COUNTERS, merged, label, instead_of=counters)
    if may_have_stream_readers:
        COUNTERS.announce(
            counters, stored.filter("change_kind != 'kept'"), output, as_of, label
        )
    return finish_run(label, stored)


def refresh_history(events: DataFrame, output: Warehouse, as_of: datetime) -> JobResult:
    """Append each profile's purchase totals, recency and send hour. Without this job, recency would go stale."""
    label = run_label("history", as_of)
    versions = history_counters(events, as_of).withColumn(
        "computed_at", timestamp_literal(as_of)
    )
    return finish_run(label, output.append(CUSTOMER_COUNTERS, versions, label))


def write_back(
    counters: DataFrame, profiles: DataFrame, output: Warehouse, as_of: datetime
) -> JobResult:
    """Write the scores of unexpired feature store profiles to the counters table as the current derived metrics."""
    label = run_label("write-back", as_of)
    scores = derived_counters(scoring_inputs(profiles), as_of)
    return finish_run(label, COUNTERS.rewrite(counters, scores, output, as_of, label))

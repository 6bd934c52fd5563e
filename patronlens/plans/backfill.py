"""Backfill counters, features and segment membership from historical events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.times import timestamp_literal
from patronlens.operators.counters import compute_windowed_counters
from patronlens.operators.events import validate
from patronlens.operators.feature_store import to_store_entries
from patronlens.operators.grouping import union_by_name
from patronlens.operators.history import history_counters
from patronlens.plans.feature_refresh import write_scores
from patronlens.plans.runs import JobResult, finish_run, run_label
from patronlens.plans.segment_evaluation import evaluate_all
from patronlens.sources.tables import (
    CUSTOMER_COUNTERS,
    FEATURE_HASHES,
    FLAT_EVENT,
    Table,
)
from patronlens.sources.warehouse import Warehouse

QUARANTINED_EVENTS = Table("quarantined_events", f"{FLAT_EVENT}, error string")


def backfill(events: DataFrame, output: Warehouse, as_of: datetime) -> JobResult:
    """Populate an empty warehouse from the valid events up to ``as_of`` and return the segment membership.

    Each stage reads the previous stage's output. Segments are evaluated last because their rules depend on the scores.
    """
    label = run_label("backfill", as_of)
    validated = validate(events, latest=None)
    quarantined = output.append(
        QUARANTINED_EVENTS, validated.filter(F.col("error").isNotNull()), label
    )

    valid_events = validated.filter(F.col("error").isNull())
    computed_counters = compute_windowed_counters(valid_events, as_of).unionByName(
        history_counters(valid_events, as_of)
    )
    counters = output.append(
        CUSTOMER_COUNTERS,
        computed_counters.withColumn("computed_at", timestamp_literal(as_of)),
        label,
    )

    vectors, derived_metrics = write_scores(counters, output, as_of, f"{label}-scores")
    output.replace(FEATURE_HASHES, to_store_entries(vectors, as_of), label)

    segment_result = evaluate_all(
        union_by_name(counters, derived_metrics), output, as_of
    )
    return finish_run(
        label, segment_result.rows, quarantined=quarantined, **segment_result.reported
    )

"""Evaluate segment rules against current counters and append the resulting flags as membership versions."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from patronlens.domain import MEMBERSHIP_KEY, PROFILE_KEY
from patronlens.functions.times import timestamp_literal
from patronlens.operators.counter_store import (
    LOOK_BACK,
    needs_segments,
    filter_to_changed_profiles,
)
from patronlens.operators.grouping import upsert
from patronlens.operators.segment_rules import STANDARD_RULES, Rule, evaluate_rules
from patronlens.operators.segments import VERSION_ORDER
from patronlens.plans.runs import JobResult, finish_run, run_label
from patronlens.plans.versions import MEMBERSHIP, initialize_table_if_missing
from patronlens.sources.tables import SEGMENT_MEMBERSHIP
from patronlens.sources.warehouse import Warehouse


def evaluate_all(
    counters: DataFrame,
    output: Warehouse,
    as_of: datetime,
    rules: Mapping[str, Rule] = STANDARD_RULES,
) -> JobResult:
    """Evaluate every profile and return the versions written for both members and non-members."""
    label = run_label("segments-full", as_of, _rule_definitions(rules))
    new_versions = _write_versions(counters, rules, output, as_of, label)
    return finish_run(label, new_versions, rows_written=new_versions)


def evaluate_changed(
    counters: DataFrame,
    membership: DataFrame,
    output: Warehouse,
    as_of: datetime,
    lookback: timedelta = LOOK_BACK,
    rules: Mapping[str, Rule] = STANDARD_RULES,
    *,
    recent: DataFrame | None = None,
) -> JobResult:
    """Evaluate only the profiles whose counters changed within ``lookback``.

    If ``recent`` is given, only those months of counters are scanned for changes. If ``output`` has no membership
    table yet, it is initialized from ``membership``. Return the table's current rows after the run, with the new
    ones flagged as ``refreshed``.
    """
    label = run_label("segments", as_of, lookback, _rule_definitions(rules))
    initialize_table_if_missing(membership, SEGMENT_MEMBERSHIP, output)
    changes = (counters if recent is None else recent).filter(
        needs_segments(as_of, lookback)
    )
    new_versions = _write_versions(
        filter_to_changed_profiles(counters, changes), rules, output, as_of, label
    )
    merged = upsert(
        output.read(SEGMENT_MEMBERSHIP),
        new_versions,
        MEMBERSHIP_KEY,
        VERSION_ORDER,
        "refreshed",
    )
    return finish_run(
        label,
        merged,
        changed_profiles=new_versions.select(*PROFILE_KEY).distinct(),
        rows_written=new_versions,
    )


def _write_versions(
    counters: DataFrame,
    rules: Mapping[str, Rule],
    output: Warehouse,
    as_of: datetime,
    label: str,
) -> DataFrame:
    return MEMBERSHIP.write(
        evaluate_rules(counters, rules).withColumn(
            "evaluated_at", timestamp_literal(as_of)
        ),
        output,
        as_of,
        label,
    )


def _rule_definitions(rules: Mapping[str, Rule]) -> list[tuple[str, str]]:
    return sorted((name, rule.text) for name, rule in rules.items())

"""Update segment membership from a stream of counter versions."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import MEMBERSHIP_KEY
from patronlens.operators.segment_rules import STANDARD_RULES, Rule, evaluate_rules
from patronlens.operators.segments import current_members
from patronlens.sources.tables import SEGMENT_MEMBERSHIP
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.clock import Clock, wall_clock
from patronlens.streaming.runner import MicroBatch, start_query

# The membership table plus ``last_computed_at``, which records the freshness of the evaluated counters.
MEMBERSHIP = replace(
    SEGMENT_MEMBERSHIP,
    schema=f"{SEGMENT_MEMBERSHIP.schema}, last_computed_at timestamp_ntz",
)


def start(
    counters: DataFrame,
    output: Warehouse,
    checkpoint: str,
    rules: Mapping[str, Rule] = STANDARD_RULES,
    every: timedelta | None = None,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """After each batch, append all membership flags for the affected profiles. A flag of 0 records a segment exit.

    A profile's state holds the latest version of each metric used by a rule, so input order does not matter.
    """
    membership_flags = evaluate_rules(
        counters, rules, F.max("computed_at").alias("last_computed_at")
    )

    def write_versions(batch: MicroBatch) -> None:
        batch.append(
            output, MEMBERSHIP, batch.rows.withColumn("evaluated_at", batch.version)
        )

    return start_query(
        "segment-updates", membership_flags, write_versions, checkpoint, every, clock
    )


def members(output: Warehouse) -> DataFrame:
    """Return the current members of every segment."""
    return current_members(output.read(MEMBERSHIP, missing_ok=True)).select(
        *MEMBERSHIP_KEY, "last_computed_at"
    )

"""Ingestion jobs that decode, validate and publish events, each quarantining the rows that fail.

With streaming input, each row is processed exactly once, regardless of how often or with which ``as_of`` a job runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.events import (
    decode_frames,
    encode_messages,
    fits_wire_format,
    validate,
)
from patronlens.operators.grouping import union_by_name
from patronlens.plans.increments import run_incrementally
from patronlens.plans.runs import JobResult, finish_run
from patronlens.sources.tables import FLAT_EVENT, Table
from patronlens.sources.warehouse import SideOutput, Warehouse

# Valid and quarantined rows are two partitions of one batch, so the input is read once and both commit atomically.
DECODED_FRAMES = Table(
    "decoded_frames",
    f"frame_id bigint, message_key string, payload binary, status string, {FLAT_EVENT}, quarantined boolean",
    partitioned_by=("quarantined",),
)
VALIDATED_EVENTS = Table(
    "validated_events",
    f"{FLAT_EVENT}, event_time timestamp_ntz, error string, quarantined boolean",
    partitioned_by=("quarantined",),
)

TOPIC_MESSAGES = Table(
    "topic_messages", "event_id string, message_key string, payload binary"
)
UNPUBLISHED_EVENTS = Table("unpublished_events", FLAT_EVENT)


def decode(frames: DataFrame, output: Warehouse, as_of: datetime) -> JobResult:
    """Decode and store the event in each broker message, and quarantine malformed messages with their raw payload."""

    def process_batch(batch: DataFrame, _: datetime, label: str) -> JobResult:
        is_malformed = F.col("status") != "ok"
        decoded = decode_frames(batch).withColumns(
            {
                "payload": F.when(is_malformed, F.col("payload")),
                "quarantined": is_malformed,
            }
        )
        return _finish_with_quarantine_counts(
            label, output.append(DECODED_FRAMES, decoded, label), "decoded"
        )

    return run_incrementally("decode", frames, output, as_of, process_batch)


def validate_and_store(
    events: DataFrame, output: Warehouse, as_of: datetime
) -> JobResult:
    """Normalize and store valid events, and quarantine invalid events with their error."""

    def process_batch(batch: DataFrame, _: datetime, label: str) -> JobResult:
        validated = validate(batch).withColumn(
            "quarantined", F.col("error").isNotNull()
        )
        return _finish_with_quarantine_counts(
            label, output.append(VALIDATED_EVENTS, validated, label), "valid"
        )

    return run_incrementally("validate", events, output, as_of, process_batch)


def publish(events: DataFrame, output: Warehouse, as_of: datetime) -> JobResult:
    """Write events as keyed messages to the table that emulates the topic, and route failures to a dead-letter table."""

    def process_batch(batch: DataFrame, _: datetime, label: str) -> JobResult:
        dead_letter_output = SideOutput(UNPUBLISHED_EVENTS, F.col("payload").isNull())
        messages = output.append(
            TOPIC_MESSAGES,
            encode_messages(batch, keep_unfit=True),
            label,
            aside=dead_letter_output,
        )
        failed = output.read_batch(UNPUBLISHED_EVENTS, label)
        publish_results = union_by_name(
            messages.select(
                "event_id", "message_key", "payload", F.lit(True).alias("published")
            ),
            failed.select(
                "event_id",
                F.col("customer_id").alias("message_key"),
                F.lit(False).alias("published"),
            ),
        )
        return finish_run(label, publish_results, published=messages, failed=failed)

    return run_incrementally("publish", events, output, as_of, process_batch)


def read_valid_events(output: Warehouse, table: Table) -> DataFrame:
    """Read the non-quarantined events from ``DECODED_FRAMES`` or ``VALIDATED_EVENTS``."""
    return output.read(table).filter(~F.col("quarantined")).drop("quarantined")


def read_quarantined_rows(output: Warehouse, table: Table) -> DataFrame:
    """Read quarantined ``DECODED_FRAMES`` or ``VALIDATED_EVENTS`` rows, with the reason in ``status`` or ``error``."""
    return output.read(table).filter("quarantined").drop("quarantined")


def _finish_with_quarantine_counts(
    label: str, stored: DataFrame, valid_count_name: str
) -> JobResult:
    is_quarantined = F.col("quarantined")
    return finish_run(
        label,
        stored,
        **{valid_count_name: stored.filter(~is_quarantined)},
        quarantined=stored.filter(is_quarantined),
    )

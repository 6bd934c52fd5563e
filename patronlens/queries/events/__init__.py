"""Decoding, validating and publishing events, and backfilling from event history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.domain import EVENT_FIELDS, EVENT_PROPERTIES, PROFILE_KEY
from patronlens.plans import event_intake
from patronlens.plans.backfill import backfill
from patronlens.queries.inputs import (
    SAMPLE_AS_OF,
    IncrementalInputs,
    Inputs,
    open_output,
)
from patronlens.sources.tables import EVENT_FRAMES


def event_frame_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Decode new broker messages into typed events, and quarantine those that fail to decode."""
    inputs = IncrementalInputs(spark, data_dir, "decode", output)
    decoded = event_intake.decode(
        inputs.follow(EVENT_FRAMES), inputs.output, as_of
    ).rows
    return decoded.select("frame_id", "status", *EVENT_FIELDS, *EVENT_PROPERTIES)


def event_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Normalise new events; quarantine those with a missing id, unknown type, bad timestamp or account mismatch."""
    inputs = IncrementalInputs(spark, data_dir, "validate", output)
    validated = event_intake.validate_and_store(
        inputs.follow_events(), inputs.output, as_of
    ).rows
    return validated.select(
        "event_id", *PROFILE_KEY, "event_type", "event_time", *EVENT_PROPERTIES, "error"
    )


def event_publish_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Encode new events as broker messages keyed by customer, for publishing or replay."""
    inputs = IncrementalInputs(spark, data_dir, "publish", output)
    receipts = event_intake.publish(inputs.follow_events(), inputs.output, as_of).rows
    return receipts.select("event_id", "message_key", "published", "payload")


def history_backfill_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Backfill counters, scored features and segment membership from event history alone."""
    return backfill(
        Inputs(spark, data_dir).events(), open_output(spark, output), as_of
    ).rows.drop("evaluated_at")

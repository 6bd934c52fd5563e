"""Kafka source and sink for the event topic. Both require Spark's ``spark-sql-kafka-0-10`` package."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.times import from_millis

EVENT_TOPIC = "customer-events"

# A frame ID packs the Kafka partition into its low bits and the offset into its high bits.
_PARTITION_BITS = 16


def read_topic(
    spark: SparkSession, servers: str, topic: str = EVENT_TOPIC, **options: str
) -> DataFrame:
    """Read the topic as a streaming DataFrame with the ``event_frames`` schema."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return records_to_frames(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def write_topic(
    messages: DataFrame, servers: str, topic: str = EVENT_TOPIC, **options: str
) -> None:
    """Write rows of ``message_key`` and ``payload`` to the topic with at-least-once delivery."""
    kafka_options = {"kafka.bootstrap.servers": servers, "topic": topic, **options}
    messages_to_records(messages).write.format("kafka").options(**kafka_options).save()


def records_to_frames(records: DataFrame) -> DataFrame:
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("frame_id"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").alias("payload"),
        from_millis(F.unix_millis("timestamp")).alias("arrived_at"),
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("payload").alias("value"),
    )

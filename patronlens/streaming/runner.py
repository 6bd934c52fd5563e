"""Run streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.functions.times import from_millis, timestamp_literal
from patronlens.session import is_local_master
from patronlens.sources.scratch import scratch_scope
from patronlens.sources.tables import Table
from patronlens.sources.warehouse import SideOutput, Warehouse
from patronlens.streaming.clock import Clock, ClockLog, ClockReading, wall_clock

# State grows with customers and events, so keep it off-heap in RocksDB unless the session config overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. ``label`` is an idempotency key that stays the same when a failed batch is replayed."""

    rows: DataFrame
    number: int
    label: str
    clock: Clock
    readings: ClockLog

    @cached_property
    def reading(self) -> ClockReading:
        """The clock reading recorded on this batch's first attempt."""
        return self.readings.take(self.number, self.clock)

    @property
    def version(self) -> Column:
        """The version timestamp for rows written by this batch."""
        return timestamp_literal(self.reading.version)

    def append(
        self,
        output: Warehouse,
        table: Table,
        df: DataFrame | None = None,
        *,
        aside: SideOutput | None = None,
    ) -> DataFrame:
        """Idempotently append the batch's rows, or a ``df`` derived from all of them."""
        self._consume_if_written(output, table)
        return output.append(
            table, self.rows if df is None else df, self.label, aside=aside
        )

    def replace(self, output: Warehouse, table: Table, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but overwrite the table with ``df``."""
        self._consume_if_written(output, table)
        return output.replace(table, df, self.label)

    def _consume_if_written(self, output: Warehouse, table: Table) -> None:
        """Drain an already written batch to the noop sink, since Spark commits state only if the rows are consumed."""
        if self.label in output.labels(table):
            self.rows.write.format("noop").mode("append").save()


def batch_time() -> Column:
    """Return the micro-batch timestamp, stable across replays. It identifies batches in state, not row versions."""
    return from_millis(F.unix_millis(F.current_timestamp()))


def default_checkpoint(output: Warehouse) -> str:
    return f"{output.root}/_checkpoints"


def start_query(
    name: str,
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every: timedelta | None,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Pass new and updated rows to ``handler``, with trigger interval ``every`` or ``availableNow`` if it is unset.

    Each ``name`` gets its own checkpoint under ``checkpoint`` and its own scheduler pool, so jobs that share a
    session and a directory still run and fail independently.
    """
    spark = stream.sparkSession
    clock_log = ClockLog(spark, f"{checkpoint}/{name}/clock")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            handler(
                MicroBatch(
                    batch_df,
                    batch_id,
                    f"{name}-{query_id}-{batch_id}",
                    clock,
                    clock_log,
                )
            )

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _query_start_lock, _query_defaults(spark, pool=name):
        return writer.start(checkpointLocation=f"{checkpoint}/{name}")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for queries that were started without ``every``. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that avoid opening 200 state stores and forking a process per local checkpoint file rename."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def _query_defaults(spark: SparkSession, pool: str) -> Iterator[None]:
    """Temporarily apply default settings. A query copies the session config at startup, so they can be unset after."""
    defaults = STATE_SETTINGS | (
        _local_mode_settings(spark) if is_local_master(spark) else {}
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    original_pool = spark.sparkContext.getLocalProperty("spark.scheduler.pool")
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", original_pool or pool)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", original_pool)
        for key in unset_keys:
            spark.conf.unset(key)

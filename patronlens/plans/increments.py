"""Run batch jobs incrementally, using a streaming checkpoint to track processed input."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from patronlens.functions.times import to_naive_utc
from patronlens.operators.grouping import union_by_name
from patronlens.plans.runs import JobResult, run_label
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.runner import (
    MicroBatch,
    default_checkpoint,
    await_queries,
    start_query,
)

# Takes an input batch, the run time and the label for its writes.
Step = Callable[[DataFrame, datetime, str], JobResult]


def run_incrementally(
    job_name: str, df: DataFrame, output: Warehouse, as_of: datetime, step: Step
) -> JobResult:
    """Apply ``step`` to the rows added to the stream ``df`` since the last run against ``output``.

    An interrupted step is first replayed with its original rows, time and label. A step always runs at ``as_of``,
    on empty input if necessary. A non-streaming DataFrame is processed in a single step labelled with ``as_of``.
    """
    if not df.isStreaming:
        return step(df, as_of, run_label(job_name, as_of))
    results, batch_times = [], []

    def process_batch(batch: MicroBatch) -> None:
        results.append(step(batch.rows, batch.reading.time, batch.label))
        batch_times.append(batch.reading.time)

    await_queries(
        start_query(
            job_name, df, process_batch, default_checkpoint(output), None, as_of
        )
    )
    if to_naive_utc(as_of) not in batch_times:
        empty_df = output.spark.createDataFrame([], df.schema).limit(0)
        results.append(step(empty_df, as_of, run_label(job_name, as_of)))
    reported = {
        name: union_by_name(*(result.reported[name] for result in results))
        for name in results[0].reported
    }
    return JobResult(union_by_name(*(result.rows for result in results)), reported)

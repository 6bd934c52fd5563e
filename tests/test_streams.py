"""Streaming results are independent of micro-batch boundaries, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patronlens.domain import EVENT_PROPERTIES
from patronlens.operators.events import flatten
from patronlens.operators.segment_rules import any_metric
from patronlens.operators.segments import membership_intervals
from patronlens.queries import streams
from patronlens.queries.statements import statement
from patronlens.sources import tables
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming import (
    account_totals,
    arm_updates,
    checkout_timeouts,
    customer_counters,
    event_dedup,
    hourly_counts,
    reward_updates,
    segment_updates,
)
from patronlens.streaming.runner import await_queries
from tests import builders, plain_avro
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    MS,
    SECOND,
    T,
    checkout,
    make_counter,
    event,
    make_df,
    order,
    reward,
)
from tests.odd_tables import write_tables
from tests.support import (
    FailingWarehouse,
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_data_dir,
    collect_sorted_values,
)

# Streaming source tables for each job, mapped to their required ordering column, if any.
STREAMING_JOB_INPUTS = {
    "customer_aggregation_job": {tables.EVENT_FRAMES: None},
    "account_aggregation_job": {tables.EVENT_FRAMES: None},
    "stream_event_archive": {tables.EVENT_FRAMES: None},
    "stream_event_dedup": {tables.CUSTOMER_EVENTS: "arrived_at"},
    "stream_rolling_counters": {tables.CUSTOMER_EVENTS: None},
    "stream_checkout_timeout": {tables.WEBHOOK_DELIVERIES: "received_at"},
    "stream_segment_updates": {tables.CUSTOMER_COUNTERS: None},
    "stream_reward_attribution": {
        tables.DECISION_LOG: None,
        tables.CUSTOMER_EVENTS: None,
    },
    "stream_cart_decisions": {tables.CUSTOMER_EVENTS: "arrived_at"},
    "stream_arm_updates": {tables.REWARD_LOG: None},
}
# Jobs that consume broker messages must match this reference SQL run on the decoded events.
DECODED_EVENTS_SQL = {
    "customer_aggregation_job": statement("fan_out_counters"),
    "account_aggregation_job": statement("account_metrics_cumulative"),
    "stream_event_archive": "SELECT * EXCLUDE (properties, arrived_at), properties.*, arrived_at FROM customer_events",
}
BATCH_CUTOFFS = [T - 10 * DAY, T - HOUR]


def expected_rows(job_name, data_dir, work_dir):
    if job_name not in DECODED_EVENTS_SQL:
        return run_sql(statement(job_name), data_dir)
    nested_events = [
        {
            **message,
            **decoded,
            "properties": {field: decoded[field] for field in EVENT_PROPERTIES},
        }
        for message in run_sql("FROM event_frames", data_dir)
        if (decoded := plain_avro.decode(message["payload"]))
    ]
    return run_sql(
        DECODED_EVENTS_SQL[job_name],
        write_tables(work_dir, {tables.CUSTOMER_EVENTS: nested_events}),
    )


def delete_last_commits(output_dir):
    """Simulate each query crashing after writing its last micro-batch but before committing the checkpoint."""
    for commits_dir in Path(output_dir).glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_incrementally(spark, job_name, rows_by_table, work_dir):
    """Run the job on three input increments, restarting it for each and replaying a micro-batch once."""
    write_tables(
        work_dir,
        {
            table: rows
            for table, rows in rows_by_table.items()
            if table not in STREAMING_JOB_INPUTS[job_name]
        },
    )
    for batch_index, as_of in enumerate([*BATCH_CUTOFFS, T]):
        for table, order_col in STREAMING_JOB_INPUTS[job_name].items():
            if order_col:
                rows = [
                    row
                    for row in rows_by_table[table]
                    if sum(row[order_col] > cutoff for cutoff in BATCH_CUTOFFS)
                    == batch_index
                ]
            else:
                rows = rows_by_table[table][batch_index::3]
            (work_dir / f"{table.name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                builders.make_arrow_table(table, rows),
                work_dir / f"{table.name}.parquet/{batch_index}.parquet",
            )
        options = {"as_of": as_of} if job_name == "stream_checkout_timeout" else {}
        result = getattr(streams, job_name)(
            spark, str(work_dir), output=str(work_dir / "output"), **options
        )
        if batch_index == 1:
            delete_last_commits(work_dir / "output")
    return collect_rows(result)


@pytest.fixture
def inbox(spark, tmp_path):
    return Warehouse(spark, tmp_path / "inbox")


def append_and_read_stream(warehouse, table, *rows):
    """Append the rows to the table and return the table as a streaming DataFrame."""
    warehouse.append(
        table,
        make_df(table, list(rows)).coalesce(1),
        f"part{len(warehouse.labels(table))}",
    )
    return (
        flatten(warehouse.stream(table))
        if table == tables.CUSTOMER_EVENTS
        else warehouse.stream(table)
    )


@pytest.mark.parametrize("name", DECODED_EVENTS_SQL)
def test_broker_jobs_match_reference_sql_on_sample_data(spark, name, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        collect_rows(getattr(streams, name)(spark, data_dir)),
        expected_rows(name, data_dir, tmp_path),
    )


def test_customer_job_keeps_running_when_account_job_fails(inbox, output, tmp_path):
    message = {"payload": plain_avro.encode(event())}
    frames = append_and_read_stream(inbox, tables.EVENT_FRAMES, message)
    customer_query = customer_counters.CounterStream(output, tmp_path).start(
        frames, T, every=SECOND / 5
    )
    try:
        with pytest.raises(Exception, match="Stopped"):
            await_queries(
                account_totals.start(
                    frames, FailingWarehouse(output, tables.ACCOUNT_METRICS), tmp_path
                )
            )
        append_and_read_stream(inbox, tables.EVENT_FRAMES, message)
        customer_query.processAllAvailable()
    finally:
        customer_query.stop()
    assert set(
        collect_sorted_values(customer_counters.counters(output), "metric_value")
    ) == {2}

    await_queries(account_totals.start(frames, output, tmp_path))
    totals = dict(
        collect_sorted_values(
            account_totals.totals(output), "metric_name", "metric_value"
        )
    )
    assert totals == {
        "events_per_hour": 2,
        "sends_today": 0,
        "active_customers_7d": 1,
        "revenue_7d": 0,
    }


def test_quarantined_events_record_reason_and_do_not_block_valid_duplicates(
    inbox, output, tmp_path
):
    boundary_event = event(at=T - 30 * DAY)
    events = append_and_read_stream(
        inbox,
        tables.CUSTOMER_EVENTS,
        event(event_id=""),
        event(at=T - 30 * DAY - MS),
        boundary_event,
    )
    await_queries(*event_dedup.start(events, output, tmp_path))
    assert collect_sorted_values(
        output.read(event_dedup.QUARANTINED_EVENTS), "reason"
    ) == ["missing_id", "too_late"]
    assert collect_rows(output.read(event_dedup.UNIQUE_EVENTS)) == [boundary_event]


def test_deduplication_reads_events_once_and_their_ids_once(inbox, output, tmp_path):
    rows = [event(event_id=event_id) for event_id in ("", "a", "a", "b")]
    queries = event_dedup.start(
        append_and_read_stream(inbox, tables.CUSTOMER_EVENTS, *rows), output, tmp_path
    )
    await_queries(*queries)
    assert sum(
        progress.numInputRows for query in queries for progress in query.recentProgress
    ) == 2 * len(rows)
    assert collect_sorted_values(event_dedup.unique_events(output), "event_id") == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "stop_at",
    [event_dedup.UNIQUE_EVENTS, event_dedup.QUARANTINED_EVENTS],
    ids=["kept", "aside"],
)
def test_deduplication_writes_edge_case_events_exactly_once_after_partial_failure(
    inbox, output, stop_at
):
    def deduplicate(*rows, target=output):
        await_queries(
            *event_dedup.start(
                append_and_read_stream(inbox, tables.CUSTOMER_EVENTS, *rows),
                target,
                f"{output.root}/_checkpoints",
            )
        )

    empty_id_event = event(event_id="")
    late_event = event(at=T - 31 * DAY)
    null_fields_event = event(None, None, None, None, event_id="blank", arrived=None)
    valid_events = [event(), event(event_id=None), null_fields_event]
    deduplicate(
        *valid_events,
        *valid_events,
        empty_id_event,
        empty_id_event,
        late_event,
        late_event,
    )
    duplicates = [{**row, "arrived_at": T + HOUR} for row in valid_events]
    with pytest.raises(Exception, match="Stopped"):
        deduplicate(
            *duplicates,
            event(event_id="new"),
            empty_id_event,
            late_event,
            target=FailingWarehouse(output, stop_at),
        )
    deduplicate()
    delete_last_commits(output.root)
    deduplicate(event(event_id="new", arrived=T + DAY))

    assert_same_rows(
        collect_rows(output.read(event_dedup.UNIQUE_EVENTS)),
        [*valid_events, event(event_id="new")],
    )
    quarantined_events = [
        {**empty_id_event, "reason": "missing_id"},
        {**late_event, "reason": "too_late"},
    ]
    assert_same_rows(
        collect_rows(output.read(event_dedup.QUARANTINED_EVENTS)),
        quarantined_events * 3,
    )


def test_rolling_counts_expire_without_new_events(inbox, output, tmp_path):
    events = append_and_read_stream(
        inbox,
        tables.CUSTOMER_EVENTS,
        *(event(at=T - age) for age in (31 * DAY, 30 * DAY, MS, -HOUR)),
    )
    await_queries(hourly_counts.start(events, output, tmp_path, clock=lambda: T))
    counts = [
        collect_sorted_values(
            hourly_counts.get_window_counts(output, T + n * HOUR),
            "count_1h",
            "count_30d",
        )
        for n in range(3)
    ]
    assert counts == [[(1, 2)], [(0, 1)], [(1, 2)]]
    assert output.read(hourly_counts.HOURLY_COUNTS).count() == 3
    hourly_counts.expire_hourly_counts(output, T + HOUR)
    assert output.read(hourly_counts.HOURLY_COUNTS).count() == 2


def test_hourly_table_compaction_preserves_counts(inbox, output, tmp_path):
    for _ in range(4):
        append_and_read_stream(inbox, tables.CUSTOMER_EVENTS, event(at=T - MS))
    events = flatten(inbox.stream(tables.CUSTOMER_EVENTS, files_per_batch=1))
    await_queries(
        hourly_counts.start(
            events, output, tmp_path, clock=lambda: T, batches_per_fold=2
        )
    )
    assert collect_sorted_values(
        output.read(hourly_counts.HOURLY_COUNTS), "events"
    ) == [1, 3]


def test_checkout_timeout_fires_once_without_new_deliveries(inbox, output, tmp_path):
    def process_checkouts(as_of, *rows, target=output):
        checkout_timeouts.catch_up(
            append_and_read_stream(inbox, tables.WEBHOOK_DELIVERIES, *rows),
            target,
            tmp_path,
            as_of,
        )
        return collect_sorted_values(
            checkout_timeouts.abandoned_carts(output), "checkout_token", "delivery_id"
        )

    assert (
        process_checkouts(
            T + MINUTE, checkout(1, "left", T + MINUTE), checkout(2, "paid", T)
        )
        == []
    )
    assert process_checkouts(T + HOUR - MS, checkout(3, "left", T + HOUR)) == []
    assert process_checkouts(T + HOUR, order(4, "paid", T + HOUR)) == []
    with pytest.raises(Exception, match="abandoned_carts"):
        process_checkouts(
            T + 2 * HOUR,
            target=FailingWarehouse(output, checkout_timeouts.ABANDONED_CARTS),
        )
    assert process_checkouts(T + 3 * HOUR) == [("left", 1)]
    assert process_checkouts(
        T + DAY, checkout(5, "left", T + 4 * HOUR), order(6, "left", T + 4 * HOUR)
    ) == [("left", 1)]


def test_deliveries_with_same_timestamp_can_span_micro_batches(inbox, output, tmp_path):
    table = tables.WEBHOOK_DELIVERIES
    append_and_read_stream(inbox, table, checkout(2, "left", T), checkout(3, "paid", T))
    append_and_read_stream(
        inbox, table, checkout(1, "left", T), checkout(4, "later", T + HOUR)
    )
    append_and_read_stream(inbox, table, order(5, "paid", T + HOUR))
    checkout_timeouts.catch_up(
        inbox.stream(table, files_per_batch=1), output, tmp_path, T + HOUR
    )
    assert collect_sorted_values(
        checkout_timeouts.abandoned_carts(output), "checkout_token", "delivery_id"
    ) == [("left", 1)]


def test_segment_updates_record_exits_and_skip_unchanged_profiles(
    inbox, output, tmp_path
):
    views_metric = "page_viewed_7d"
    append_and_read_stream(
        inbox,
        tables.CUSTOMER_COUNTERS,
        make_counter(views_metric, 5, T - HOUR),
        make_counter(views_metric, 5, customer="idle"),
    )
    append_and_read_stream(
        inbox, tables.CUSTOMER_COUNTERS, make_counter(views_metric, 4)
    )
    await_queries(
        segment_updates.start(
            inbox.stream(tables.CUSTOMER_COUNTERS, files_per_batch=1), output, tmp_path
        )
    )
    versions = output.read(tables.SEGMENT_MEMBERSHIP)
    assert collect_sorted_values(
        versions.groupBy("customer_id").count(), "customer_id", "count"
    ) == [("c", 14), ("idle", 7)]
    exits = collect_sorted_values(
        membership_intervals(versions), "customer_id", "exited_at"
    )
    assert [(customer, exited_at is not None) for customer, exited_at in exits] == [
        ("c", True),
        ("idle", False),
    ]


def test_streaming_segment_updates_reject_pattern_rules(inbox, output, tmp_path):
    with pytest.raises(ValueError, match="stream"):
        segment_updates.start(
            append_and_read_stream(inbox, tables.CUSTOMER_COUNTERS),
            output,
            tmp_path,
            {"any": any_metric() > 0},
        )


def test_late_purchase_corrects_reward(inbox, output, tmp_path):
    decided_at = T - 50 * DAY
    decisions = append_and_read_stream(
        inbox, tables.DECISION_LOG, builders.make_decision(decided_at)
    )
    rewards = []
    for event_type in ("email_opened", "purchase_made"):
        events = append_and_read_stream(
            inbox, tables.CUSTOMER_EVENTS, event(event_type, decided_at + 3 * DAY)
        )
        await_queries(
            reward_updates.start(
                decisions,
                events,
                make_df(tables.CUSTOMER_COUNTERS, []),
                output,
                tmp_path,
            )
        )
        rewards += collect_sorted_values(
            reward_updates.read_closed_rewards(output, T), "reward"
        )
    assert rewards == [0.1, 1]


def test_correction_retracts_previous_reward_after_partial_failure(
    inbox, output, tmp_path
):
    arms = make_df(
        tables.BANDIT_ARMS, [{"arm": "sms_nudge", "alpha": 3.0, "beta": 5.0}]
    )

    def apply_rewards(*rows, target=output):
        await_queries(
            arm_updates.start(
                append_and_read_stream(inbox, tables.REWARD_LOG, *rows),
                arms,
                target,
                tmp_path,
            )
        )
        return collect_sorted_values(
            arm_updates.arm_state(output, arms), "rewards", "alpha", "beta"
        )

    assert apply_rewards(reward(0.1), reward(0.1)) == [(1, 3.1, 5)]
    with pytest.raises(Exception, match="Stopped"):
        apply_rewards(
            reward(-0.5, logged=T + HOUR),
            target=FailingWarehouse(output, arm_updates.ARM_STATE),
        )
    assert apply_rewards(reward(1, logged=T - HOUR)) == [(1, 3, 5.5)]

"""Tests for warehouse batch writes and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from patronlens.sources.scratch import materialize, scratch_folder, scratch_scope
from patronlens.sources.tables import CUSTOMER_COUNTERS as COUNTERS
from patronlens.sources.tables import Table
from patronlens.sources.warehouse import SideOutput, Warehouse
from tests.builders import DAY, T, make_counter, make_df
from tests.odd_tables import write_tables
from tests.support import physical_plan, collect_sorted_values


def versions(*values, at=T):
    return make_df(COUNTERS, [make_counter("m", value, at) for value in values])


def stored(warehouse, **options):
    return collect_sorted_values(warehouse.read(COUNTERS, **options), "metric_value")


def test_append_is_idempotent_per_batch_label(output):
    output.append(COUNTERS, versions(1), "first")
    assert collect_sorted_values(
        output.append(COUNTERS, versions(2), "first"), "metric_value"
    ) == [1]
    output.append(COUNTERS, versions(), "empty")
    output.append(COUNTERS, versions(3), "second")
    assert stored(output) == [1, 3]
    assert output.labels(COUNTERS) == ["first", "empty", "second"]


@pytest.mark.parametrize(
    "kept, put_aside", [([None, 1, 1], [-1, -1]), ([1], []), ([], [-1]), ([], [])]
)
def test_side_output_rows_are_written_to_separate_table(spark, output, kept, put_aside):
    table = Table("numbers", "n int")
    side_output = SideOutput(Table("negatives", "n int"), F.col("n") < 0)
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    for numbers in ([*kept, *put_aside], [5, -5]):
        df = spark.createDataFrame([(n,) for n in numbers], table.schema).coalesce(1)
        assert (
            collect_sorted_values(
                output.append(table, df, "first", aside=side_output), "n"
            )
            == kept
        )
    assert [
        collect_sorted_values(output.read(target), "n")
        for target in (table, side_output.table)
    ] == [kept, put_aside]
    assert not list(Path(output.root).glob("*/_staging*/*"))
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_side_output_is_rejected_if_table_layout_would_be_lost(output):
    with pytest.raises(ValueError, match="layout"):
        output.append(
            COUNTERS,
            versions(1),
            "first",
            aside=SideOutput(Table("others"), F.lit(False)),
        )


def test_replace_supersedes_earlier_batches_without_deleting_files(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_tables(tmp_path, {COUNTERS: [make_counter("m", 1)]})
    )
    warehouse.append(COUNTERS, versions(2), "before")
    snapshot_df = warehouse.read(COUNTERS)
    warehouse.replace(COUNTERS, versions(3), "whole")
    warehouse.append(COUNTERS, versions(4), "after")
    assert stored(warehouse) == [3, 4]
    assert collect_sorted_values(snapshot_df, "metric_value") == [1, 2]
    superseded_names = [Path(path).name for path in warehouse.superseded(COUNTERS)]
    assert superseded_names == [
        "customer_counters.parquet",
        "batch=00000001-append-before",
    ]


def test_failed_write_exposes_no_partial_data_and_can_be_retried(output):
    output.append(COUNTERS, versions(1), "old")
    failing_df = versions(2, 3).filter(
        F.assert_true(F.col("metric_value") < 3, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        output.replace(COUNTERS, failing_df, "new")
    assert stored(output) == [1]
    output.replace(COUNTERS, versions(2, 3), "new")
    assert stored(output) == [2, 3]


def test_read_since_prunes_earlier_month_partitions(output):
    df = (
        versions(1, at=datetime(2025, 5, 31))
        .union(versions(2, at=T - DAY))
        .union(versions(3))
    )
    output.append(COUNTERS, df, "months")
    partitions = sorted(path.name for path in Path(output.root).glob("*/*/month*"))
    assert partitions == ["month_key=202505", "month_key=202506"]
    assert stored(output, since=T) == [3]
    assert "PartitionFilters: [isnotnull(month_key" in physical_plan(
        output.read(COUNTERS, since=T)
    )


def test_missing_table_raises_unless_missing_ok(output):
    with pytest.raises(FileNotFoundError):
        output.read(COUNTERS)
    assert stored(output, missing_ok=True) == []


def test_append_rejects_path_traversal_in_batch_label(output):
    with pytest.raises(ValueError, match="label"):
        output.append(COUNTERS, versions(1), "../elsewhere")


def test_scratch_scope_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert outer_df.count() == 3


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark)
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)

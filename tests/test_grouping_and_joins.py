"""Tests for the skew-safe grouping and join operators."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from patronlens.operators.grouping import (
    MAP_SIDE_RANK_LIMIT,
    latest_per_key,
    with_global_row_number,
    top_per_group,
    upsert,
)
from patronlens.operators.joins import KeyFilter, salted_join, splittable_join
from tests.support import physical_plan, collect_sorted_values

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def skewed(spark):
    """Return a 9,000-row DataFrame in which a third of the rows have the key ``hot``."""
    key_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(9000, numPartitions=8).select(key_col.alias("key"), "id")


def test_latest_per_key_breaks_ties_and_is_idempotent(spark):
    rows = [("a", 1, 9), ("a", 2, 3), ("a", 2, 4), ("a", 2, 4), ("A", 1, 0)]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at", "value"],
    )
    second_pass_df = latest_per_key(latest_df, ["key"], ["at", "value"])
    assert (
        collect_sorted_values(latest_df, *latest_df.columns)
        == collect_sorted_values(second_pass_df, *second_pass_df.columns)
        == [("A", 1, 0), ("a", 2, 4)]
    )


def test_upsert_prefers_incoming_row_even_if_existing_row_is_newer(spark):
    existing_df = spark.createDataFrame(
        [("a", 9), ("b", 1), ("b", 2)], "key string, at int"
    )
    incoming_df = spark.createDataFrame([(5, "a"), (5, "c")], "at int, key string")
    merged_df = upsert(existing_df, incoming_df, ["key"], ["at"], "fresh")
    assert collect_sorted_values(merged_df, "key", "at", "fresh") == [
        ("a", 5, True),
        ("b", 2, False),
        ("c", 5, True),
    ]


@pytest.mark.parametrize("limit", [3, MAP_SIDE_RANK_LIMIT + 1])
def test_top_per_group_below_and_above_map_side_limit(skewed, limit):
    top_df = top_per_group(skewed, ["key"], [F.desc("id")], limit)
    assert collect_sorted_values(top_df.filter("key = 'hot'"), "row_no", "id") == [
        (n, 9000 - 3 * n) for n in range(1, limit + 1)
    ]
    assert top_df.count() == 6000 + limit


def test_rows_are_numbered_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(skewed, ["key", "id"])
    assert len(numbered_df.inputFiles()) > 1
    expected = [
        (row_number, *row, 9000)
        for row_number, row in enumerate(collect_sorted_values(skewed, "key", "id"), 1)
    ]
    assert (
        collect_sorted_values(numbered_df, "row_no", "key", "id", "total") == expected
    )


def test_skewed_partition_is_split_when_joining_an_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    key_counts_df = skewed.groupBy("key").count()
    with settings(spark, NO_BROADCASTS | skew_join_conf):
        baseline_df = skewed.join(key_counts_df, "key")
        splittable_df = splittable_join(skewed, key_counts_df, ["key"])
        assert sorted(splittable_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in physical_plan(splittable_df)
    assert "skew=true" not in physical_plan(baseline_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    labels_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4)], "key string, label int"
    )
    salted_df = salted_join(skewed, labels_df, ["key"], spread_by="id", how=how)
    assert collect_sorted_values(salted_df, "id", "label") == collect_sorted_values(
        skewed.join(labels_df, "key", how), "id", "label"
    )


@pytest.mark.parametrize(
    "limit, join, prefiltered",
    [(1000, "BroadcastHashJoin", 3001), (100, "SortMergeJoin", 9000)],
)
def test_key_filter_broadcasts_only_within_size_limit(
    spark, skewed, limit, join, prefiltered
):
    key_filter = KeyFilter(
        spark.createDataFrame([("hot",), ("7",)], "key string"),
        max_broadcast_bytes=limit,
    )
    with settings(spark, NO_BROADCASTS):
        filtered_df = key_filter.restrict(skewed)
        assert len(filtered_df.collect()) == 3001
    assert join in physical_plan(filtered_df)
    assert key_filter.prefilter(skewed).count() == prefiltered

"""Skew-tolerant grouping, ranking and row numbering."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.columns import ColumnOrName, sort_prefix
from patronlens.sources.scratch import materialize

# Largest rank limit that Spark applies map-side, before the shuffle.
MAP_SIDE_RANK_LIMIT = 1000
_RANK_SALT_BUCKETS = 256


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null, so they can be aggregated instead of joined."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for sort-based aggregates such as ``max`` of a struct."""
    return (
        df.groupBy(sort_prefix(keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns, plus any ``extra_aggregates``."""
    value_columns = [column for column in df.columns if column not in (*keys, *order)]
    latest = aggregate(
        df,
        keys,
        F.max(F.struct(*order, *value_columns)).alias("_row"),
        *extra_aggregates,
    )
    original_columns = [
        column if column in keys else F.col("_row")[column].alias(column)
        for column in df.columns
    ]
    return latest.select(*original_columns, *latest.columns[len(keys) + 1 :])


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag_column: str,
) -> DataFrame:
    """Return the latest row per key, preferring ``updates``. ``flag_column`` is true for rows from ``updates``."""
    combined = existing.withColumn(flag_column, F.lit(False)).unionByName(
        updates.select(*existing.columns).withColumn(flag_column, F.lit(True))
    )
    return latest_per_key(combined, keys, [flag_column, *order])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``row_no``. No task processes an entire large group."""

    def rank_and_limit(
        candidates: DataFrame, *partition_columns: ColumnOrName
    ) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*order)
        return candidates.withColumn("row_no", F.row_number().over(window)).filter(
            F.col("row_no") <= limit
        )

    if limit > MAP_SIDE_RANK_LIMIT:
        df = rank_and_limit(
            df, *keys, F.pmod(F.xxhash64(*df.columns), _RANK_SALT_BUCKETS)
        )
    return rank_and_limit(df, *keys)


def global_top_n(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``row_no``, applying the limit before the unpartitioned window."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def with_global_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a global 1-based ``row_no`` and the ``total`` row count without a single-partition sort.

    Rows are numbered within each range partition. Range bounds are sampled, so the partitions are materialized
    before their row counts (one value per partition) are collected and converted to offsets.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this id hold the row index within the partition.
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    indexed = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_position": position}
        )
    )
    sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return indexed.select(
        *df.columns,
        (offset + F.col("_position") + 1).alias("row_no"),
        F.lit(offsets[-1]).cast("bigint").alias("total"),
    )

"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.columns import all_of, sort_prefix

SALT_BUCKETS = 32
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 64


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits them only if both sides read directly from a shuffle, which is not the case for a side just
    aggregated by the join keys. Adding the key hash to the join keys forces a shuffle on each side.
    """
    left, right = (
        side.withColumn("_hash", sort_prefix(keys)) for side in (left, right)
    )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames, salting each left key into ``SALT_BUCKETS`` buckets by the hash of ``spread_by``.

    The right side is replicated once per bucket, so it should be much smaller (e.g. merchants versus customers).
    """
    salted = left.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), SALT_BUCKETS).cast("int")
    )
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class KeyFilter:
    """Semi-join filter backed by a materialized key table, whose size is estimated once to pick the join strategy.

    The min/max of each string key is also applied as a range predicate, so a small key set can skip most of a
    table sorted by that key.
    """

    def __init__(self, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        row_bytes = (
            F.octet_length(F.concat_ws("", *keys.columns)) + _BYTES_PER_HASHED_ROW
        )
        string_keys = [name for name, dtype in keys.dtypes if dtype == "string"]
        range_exprs = (
            F.array(F.min(name), F.max(name)).cast("array<binary>")
            for name in string_keys
        )
        estimated_bytes, *ranges = keys.select(F.sum(row_bytes), *range_exprs).first()
        self._keys = keys
        self._is_small = (estimated_bytes or 0) <= max_broadcast_bytes
        self._in_range = all_of(
            F.col(name).between(*(F.lit(b).cast("string") for b in bounds))
            for name, bounds in zip(string_keys, ranges)
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` with the key table. A small key table is broadcast to avoid shuffling ``df``."""
        if self._is_small:
            return self.prefilter(df)
        return splittable_join(
            df, self._keys.distinct(), self._keys.columns, "left_semi"
        )

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Filter like :meth:`restrict`, but only if the keys can be broadcast. Use before a join on the same keys."""
        if not self._is_small:
            return df
        return df.filter(self._in_range).join(
            F.broadcast(self._keys), self._keys.columns, "left_semi"
        )

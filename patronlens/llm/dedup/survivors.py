"""Deduplicate documents by keeping one row per duplicate group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.sources.scratch import materialize

# Each row holds at most two numbers and a digest, so the broadcast hash table is about 64 MB.
MAX_BROADCAST_MEMBERS = 500_000


def row_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
    ).alias("row_key")


def deduplicate_by_group(
    documents: DataFrame,
    members: DataFrame,
    max_broadcast_members: int = MAX_BROADCAST_MEMBERS,
) -> DataFrame:
    """Return all ungrouped documents plus the document with the smallest id in each group.

    ``members`` maps each :func:`row_key` to a ``group``. Null ids sort last, ties are broken by text hash, and any
    remaining ties are broken arbitrarily. When ``members`` is small enough to broadcast, only the texts of grouped
    documents are shuffled, at most one per group and task.
    """
    members = materialize(members.select("row_key", "group").distinct())
    if members.count() <= max_broadcast_members:
        members = F.broadcast(members)
    keyed = documents.select(row_key(), F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row_key.text")
    ungrouped = keyed.join(members, "row_key", "left_anti")
    representatives = (
        keyed.join(members, "row_key")
        .groupBy("group")
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    return ungrouped.select("row").union(representatives.select("row")).select("row.*")

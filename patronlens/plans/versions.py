"""Upserts into versioned tables, where new versions supersede stored ones even with an equal or later timestamp."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import COUNTER_KEY, MEMBERSHIP_KEY
from patronlens.functions.times import timestamp_literal
from patronlens.operators import counter_store, segments
from patronlens.operators.joins import splittable_join
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import CUSTOMER_COUNTERS, SEGMENT_MEMBERSHIP, Table
from patronlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class VersionedTable:
    """A table whose current row per key is the one with the latest ``time``, with ties broken by greatest ``value``."""

    table: Table
    keys: Sequence[str]
    time: str
    value: str

    def write(
        self,
        updates: DataFrame,
        output: Warehouse,
        as_of: datetime,
        label: str,
        among: Column | bool = True,
    ) -> DataFrame:
        """Upsert ``updates``, timestamped ``as_of``, as the current versions and return them as stored.

        Updates are appended. The table is rewritten only if a stored version would take precedence over one of them.
        ``among`` is a predicate that limits the conflict check to the kind of rows being updated.
        """
        candidates = output.read(self.table, since=as_of, missing_ok=True).filter(
            F.lit(among)
        )
        if (
            output.exists(self.table)
            and label not in output.labels(self.table)
            and not candidates.isEmpty()
        ):
            updates = materialize(updates)
            incoming = updates.select(
                *self.keys, F.struct(self.time, self.value).alias("own")
            )
            if (
                not candidates.join(incoming, self.keys)
                .filter(F.struct(self.time, self.value) > F.col("own"))
                .isEmpty()
            ):
                self.rewrite(output.read(self.table), updates, output, as_of, label)
        stored = output.append(
            self.table, updates.withColumn("written", F.lit(True)), label
        )
        return stored.filter("written").select(*updates.columns)

    def rewrite(
        self,
        stored: DataFrame,
        updates: DataFrame,
        output: Warehouse,
        as_of: datetime,
        label: str,
    ) -> DataFrame:
        """Overwrite the table with ``stored`` merged with ``updates``, flagging the updates as ``written``.

        Stored versions that could take precedence over an update are dropped. Versions older than ``as_of`` cannot
        conflict, so they bypass the join and are not shuffled.
        """
        is_older = F.col(self.time) < timestamp_literal(as_of)
        non_conflicting = splittable_join(
            stored.filter(~is_older), updates.select(*self.keys), self.keys, "left_anti"
        )
        retained = (
            stored.filter(is_older)
            .unionByName(non_conflicting)
            .withColumn("written", F.lit(False))
        )
        if output.exists(self.table):
            self.announce(stored, updates, output, as_of, label)
        versions = retained.unionByName(updates.withColumn("written", F.lit(True)))
        return output.replace(self.table, versions, label, instead_of=stored)

    def announce(
        self,
        stored: DataFrame,
        updates: DataFrame,
        output: Warehouse,
        as_of: datetime,
        label: str,
    ) -> None:
        """Publish ``updates`` to streaming readers.

        A stream cannot retract a version it has read, so a conflicting update is timestamped one microsecond after
        the latest stored version of its key.
        """
        recent_by_key = stored.filter(
            F.col(self.time) >= timestamp_literal(as_of)
        ).groupBy(*self.keys)
        next_times = recent_by_key.agg(
            (F.max(self.time) + timedelta(microseconds=1)).alias("_after")
        )
        changes = updates.join(next_times, self.keys, "left").withColumn(
            self.time, F.coalesce("_after", self.time)
        )
        output.announce(self.table, changes.select(*stored.columns), label)


COUNTERS = VersionedTable(CUSTOMER_COUNTERS, COUNTER_KEY, *counter_store.VERSION_ORDER)
MEMBERSHIP = VersionedTable(SEGMENT_MEMBERSHIP, MEMBERSHIP_KEY, *segments.VERSION_ORDER)


def initialize_table_if_missing(
    initial_rows: DataFrame, table: Table, output: Warehouse
) -> None:
    """Seed the table in ``output`` with ``initial_rows`` if it does not exist, so that later cycles can append."""
    if not output.exists(table):
        output.append(table, initial_rows, "copy")

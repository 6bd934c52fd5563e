"""File-based tables with atomic, idempotent writes, so failed jobs can retry without duplicating or losing rows.

A table consists of an optional initial load, ``<name>.parquet``, and the batches that jobs have added::

    customer_counters.parquet
    customer_counters/batch=00000001-append-features-20250630T180000/month_key=202506/
    customer_counters/batch=00000002-replace-compaction-20250630T190000/month_key=202505/

Each batch is written to a hidden staging folder and committed by a rename, so readers never see a partial batch.
The write is skipped if a batch with the same label exists. A ``replace`` batch has a manifest of the folders it
supersedes; deleting them is left to the storage retention policy, so active readers are unaffected.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronlens.functions.columns import or_default
from patronlens.functions.times import timestamp_literal, month_key
from patronlens.sources.folders import Folder, TemporaryFolder
from patronlens.sources.tables import Table

MONTH_COLUMN = "month_key"
# Tombstone flag: in a table with a unique key, it marks the row's key as deleted.
REMOVED_COLUMN = "removed"
# Streams split a larger backlog across multiple micro-batches.
BYTES_PER_MICRO_BATCH = 256 * 2**30

_LABEL_PATTERN = r"[\w.-]+"
_BATCH_NAME_RE = re.compile(
    rf"batch=(?P<number>\d+)-(?P<mode>append|replace|announce)-(?P<label>{_LABEL_PATTERN})"
)
_SUPERSEDED_FILE = "_superseded.json"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class SideOutput(NamedTuple):
    """A secondary ``table`` that receives the rows of a batch matching ``condition``."""

    table: Table
    condition: Column


class _Batch(NamedTuple):
    folder: str
    number: int
    mode: str
    label: str


class _Snapshot(NamedTuple):
    """A table's folders, relative to the root. ``base`` is the latest replace batch, or else the initial load."""

    base: str | None
    appended: list[str]
    superseded: list[str]

    @property
    def live(self) -> list[str]:
        return [self.base, *self.appended] if self.base else self.appended


class Warehouse:
    """Reads and writes the tables under ``root``. Any number of jobs may append to a table while one replaces it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def read(
        self, table: Table, *, since: datetime | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read the table. For monthly tables, ``since`` filters out earlier rows and prunes earlier partitions."""
        live_folders = self._snapshot(table).live
        if not live_folders:
            if not missing_ok:
                raise FileNotFoundError(f"no table {table.name} in {self.root}")
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], table.schema).limit(0)
        if table.unique_key:
            return self._newest_per_key(table, live_folders[0], live_folders[1:])
        dfs = []
        if live_folders[0] == _initial_load_path(table):
            dfs.append(self._load(table, table.schema, [live_folders.pop(0)]))
        if live_folders:
            schema = (
                f"{table.schema}, {MONTH_COLUMN} string"
                if table.monthly_by
                else table.schema
            )
            batches_df = self._load(
                table, schema, live_folders, basePath=self._folder(table.name).path
            )
            if since:
                batches_df = batches_df.filter(
                    F.col(MONTH_COLUMN) >= month_key(timestamp_literal(since))
                )
            dfs.append(batches_df.drop("batch", MONTH_COLUMN))
        df = reduce(lambda left, right: left.unionByName(right), dfs)
        return (
            df.filter(F.col(table.monthly_by) >= timestamp_literal(since))
            if since
            else df
        )

    def read_batch(self, table: Table, label: str) -> DataFrame:
        """Read the batch with the given ``label``."""
        folders_by_label = {batch.label: batch.folder for batch in self._batches(table)}
        return self._load(table, table.schema, [folders_by_label[label]])

    def stream(
        self,
        table: Table,
        files_per_batch: int | None = None,
        *,
        anchor: str | None = None,
    ) -> DataFrame:
        """Stream the table's current rows, followed by new append and announce batches, oldest file first.

        Later replace batches are skipped because they contain no new data. To preserve this across restarts, give
        each reader its own ``anchor`` folder, where its starting snapshot is persisted.
        """
        snapshot = self._snapshot(table)
        if anchor:
            snapshot_json = Folder(self.spark, anchor).write_once(
                f"{table.name}.json", json.dumps(snapshot)
            )
            snapshot = _Snapshot(*json.loads(snapshot_json))
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = self.spark.readStream.options(
            **(rate_limit or {"maxBytesPerTrigger": BYTES_PER_MICRO_BATCH})
        )
        batch_glob = f"{table.name}/batch=????????-{{append,announce}}-*"
        path_glob = (
            f"{self.root}/{{{snapshot.base or _initial_load_path(table)},{batch_glob}}}"
        )
        df = reader.schema(table.schema).parquet(path_glob, recursiveFileLookup=True)
        folder = F.regexp_extract(
            "_metadata.file_path", f"/({table.name}/batch=[^/]+)/", 1
        )
        return (
            df.filter(~folder.isin(snapshot.superseded)) if snapshot.superseded else df
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        label: str,
        *,
        aside: SideOutput | None = None,
    ) -> DataFrame:
        """Append ``df`` as the batch ``label``, unless it already exists, and return the stored batch.

        Columns outside the table's schema are also stored and returned, but :meth:`read` omits them.
        Rows matching the side output ``aside`` are routed to its table under the same label, in a single pass.
        """
        if aside:
            return self._append_apart(table, df, label, aside)
        return self._publish(table, df, label, "append")

    def replace(
        self,
        table: Table,
        df: DataFrame,
        label: str,
        *,
        instead_of: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`append`, but overwrite the table's contents with ``df``.

        If ``df`` was derived from the table, pass the DataFrame that was read as ``instead_of``. Batches appended
        since that read are preserved, and the write fails without committing if another job has replaced the table.
        """
        return self._publish(
            table, df, label, "replace", lambda: self._made_obsolete(table, instead_of)
        )

    def announce(self, table: Table, df: DataFrame, label: str) -> None:
        """Publish the new rows of the replace batch ``label`` to streams. Other readers get them from that batch."""
        self._publish(table, df, f"{label}-news", "announce")

    def exists(self, table: Table) -> bool:
        return bool(self._snapshot(table).live)

    def labels(self, table: Table) -> list[str]:
        """Return the table's batch labels, oldest first."""
        return [batch.label for batch in self._batches(table)]

    def superseded(self, table: Table) -> list[str]:
        """Return the paths superseded by a replace batch, for a retention job to delete."""
        return [
            self._folder(folder).path for folder in self._snapshot(table).superseded
        ]

    def _append_apart(
        self, table: Table, df: DataFrame, label: str, aside: SideOutput
    ) -> DataFrame:
        """Append to the main and side tables in one partitioned write. A table with no rows gets an empty batch."""
        targets = (table, aside.table)
        if any(target != Table(target.name, target.schema) for target in targets):
            raise ValueError(
                "rows can be put aside only between tables without a layout of their own"
            )
        staging = TemporaryFolder(
            self.spark, self._folder(f"{table.name}/_staging-apart").path
        )
        try:
            if any(label not in self.labels(target) for target in targets):
                routed_df = df.withColumn("_aside", or_default(aside.condition, False))
                with _unsorted_writes(df.sparkSession, partitions=len(targets)):
                    routed_df.write.parquet(
                        staging.path, mode="append", partitionBy="_aside"
                    )
            main_dir, side_dir = (
                Folder(self.spark, f"{staging.path}/_aside={flag}")
                for flag in ("false", "true")
            )
            self._publish(aside.table, df.limit(0), label, "append", None, side_dir)
            return self._publish(table, df.limit(0), label, "append", None, main_dir)
        finally:
            staging.remove()

    def _publish(
        self,
        table: Table,
        df: DataFrame,
        label: str,
        mode: str,
        get_superseded: Callable[[], list[str]] | None = None,
        staging: Folder | None = None,
    ) -> DataFrame:
        """Commit ``staging`` as the batch ``label``, first writing ``df`` to it if the folder does not exist."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a batch label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        partitions = list(table.partitioned_by)
        if table.monthly_by:
            df = df.withColumn(MONTH_COLUMN, month_key(table.monthly_by))
            partitions.append(MONTH_COLUMN)
        folder = next(
            (batch.folder for batch in self._batches(table) if batch.label == label),
            None,
        )
        if folder is None:
            staging = staging or self._folder(f"{table.name}/_staging-{uuid4().hex}")
            if not staging.exists():
                sorted_df = (
                    df.sortWithinPartitions(*partitions, *table.sorted_by)
                    if table.sorted_by
                    else df
                )
                options = _FORMAT_OPTIONS[table.file_format]
                sorted_df.write.save(
                    staging.path,
                    table.file_format,
                    partitionBy=partitions or None,
                    **options,
                )
            if get_superseded:
                staging.write_once(_SUPERSEDED_FILE, json.dumps(get_superseded()))
            batch_number = 1 + max(
                (batch.number for batch in self._batches(table)), default=0
            )
            folder = f"{table.name}/batch={batch_number:08d}-{mode}-{label}"
            staging.rename_to(self._folder(folder))
        return self._load(table, df.schema, [folder])

    def _made_obsolete(self, table: Table, source_df: DataFrame | None) -> list[str]:
        """Return the folders to supersede: all except non-empty appends that ``source_df``, if given, did not read."""
        snapshot = self._snapshot(table)
        replaced = snapshot.live
        if source_df is not None:
            scanned = self._folders_read(table, source_df)
            if scanned & set(snapshot.superseded):
                raise RuntimeError(
                    f"another job has replaced {table.name} since this one read it; run it again"
                )
            replaced = [
                f
                for f in replaced
                if f in scanned or f == snapshot.base or self._folder(f).holds_no_data()
            ]
        return [
            *snapshot.superseded,
            *replaced,
            *(b.folder for b in self._batches(table) if b.mode == "announce"),
        ]

    def _folders_read(self, table: Table, df: DataFrame) -> set[str]:
        root = re.escape(Folder(self.spark, self.root).uri_path())
        folder_re = re.compile(
            rf"^\w+:(?://[^/]*)?{root}/({table.name}(?:\.parquet|/batch=[^/]+))"
        )
        return {match[1] for match in map(folder_re.match, df.inputFiles()) if match}

    def _newest_per_key(
        self, table: Table, base_folder: str, update_folders: list[str]
    ) -> DataFrame:
        """Merge upserts and deletes on read. The base, usually by far the largest, is anti-joined, not aggregated."""
        schema = f"{table.schema}, {REMOVED_COLUMN} boolean"
        key = table.unique_key
        df = self._load(table, schema, [base_folder])
        if update_folders:
            updates = self._load(
                table, schema, update_folders, basePath=self._folder(table.name).path
            )
            latest = updates.groupBy(key).agg(
                F.max_by(F.struct(*df.drop(key).columns), "batch").alias("row")
            )
            df = df.join(updates.select(key), key, "left_anti").unionByName(
                latest.select(key, "row.*")
            )
        return df.filter(F.col(REMOVED_COLUMN).isNull()).drop(REMOVED_COLUMN)

    def _load(
        self,
        table: Table,
        schema: StructType | str | None,
        folders: list[str],
        **options: str,
    ) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths,
            table.file_format,
            schema,
            **_FORMAT_OPTIONS[table.file_format],
            **options,
        )

    def _snapshot(self, table: Table) -> _Snapshot:
        batches = self._batches(table)
        initial_folders = (
            [_initial_load_path(table)]
            if self._folder(_initial_load_path(table)).exists()
            else []
        )
        folders = [*initial_folders, *(batch.folder for batch in batches)]
        replacements = [batch.folder for batch in batches if batch.mode == "replace"]
        superseded = set()
        if replacements:
            manifest = self._folder(replacements[-1]).read(_SUPERSEDED_FILE)
            superseded = set(
                json.loads(manifest)
                if manifest
                else folders[: folders.index(replacements[-1])]
            )
        return _Snapshot(
            base=[None, *initial_folders, *replacements][-1],
            appended=[
                batch.folder
                for batch in batches
                if batch.mode == "append" and batch.folder not in superseded
            ],
            superseded=[folder for folder in folders if folder in superseded],
        )

    def _batches(self, table: Table) -> list[_Batch]:
        return [
            _Batch(
                f"{table.name}/{match[0]}",
                int(match["number"]),
                match["mode"],
                match["label"],
            )
            for match in map(
                _BATCH_NAME_RE.fullmatch, self._folder(table.name).children()
            )
            if match
        ]

    def _folder(self, relative_path: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{relative_path}")


def _initial_load_path(table: Table) -> str:
    return f"{table.name}.parquet"


@contextmanager
def _unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily allow more concurrent file writers than ``partitions``, so tasks skip sorting by partition."""
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    spark.conf.set(_MAX_WRITERS_CONF, partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_max_writers)

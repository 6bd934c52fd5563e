"""A test warehouse with helpers for appending rows and running queries by name."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from patronlens.domain import ARMS
from patronlens.queries.catalog import all_queries
from patronlens.queries.inputs import Inputs
from patronlens.sources import tables
from tests.builders import make_arrow_table
from tests.odd_tables import write_tables

_UNIFORM_ARMS = [
    {"arm": arm, "arm_order": order, "weights": [0.0] * 8, "alpha": 1.0, "beta": 1.0}
    for order, arm in enumerate(ARMS)
]


class Shop(Inputs):
    """Test warehouse seeded with a bandit model and otherwise empty tables. Also serves as the job output location."""

    def __init__(self, spark: SparkSession, root_dir: Path):
        root_dir.mkdir()
        empty_tables = {
            table: []
            for table in vars(tables).values()
            if isinstance(table, tables.Table)
        }
        super().__init__(
            spark,
            write_tables(root_dir, empty_tables | {tables.BANDIT_ARMS: _UNIFORM_ARMS}),
        )

    def add(self, table: tables.Table, *rows: dict) -> None:
        """Append the rows as a new batch, simulating an external writer."""
        batch_number = len(self.labels(table)) + 1
        batch_dir = Path(
            self.root,
            table.name,
            f"batch={batch_number:08d}-append-added{batch_number}",
        )
        batch_dir.mkdir(parents=True)
        if not table.monthly_by:
            pq.write_table(
                make_arrow_table(table, list(rows)), batch_dir / "rows.parquet"
            )
            return
        for month in {f"{row[table.monthly_by]:%Y%m}" for row in rows}:
            (batch_dir / f"month_key={month}").mkdir()
            partition_rows = [
                row for row in rows if f"{row[table.monthly_by]:%Y%m}" == month
            ]
            pq.write_table(
                make_arrow_table(table, partition_rows),
                batch_dir / f"month_key={month}/rows.parquet",
            )

    def run(self, query_name: str, **options) -> DataFrame:
        query = all_queries()[query_name]
        output_options = (
            {"output": self.root}
            if "output" in inspect.signature(query).parameters
            else {}
        )
        return query(self.spark, self.root, **output_options | options)

    def modes(self, table: tables.Table) -> list[str]:
        """Return the write mode of each batch in the table, in batch order."""
        return [
            path.name.split("-")[1]
            for path in sorted(Path(self.root, table.name).glob("batch=*"))
        ]

"""Helpers for comparing results."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from patronlens.sources.tables import Table
from patronlens.sources.warehouse import Warehouse


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as a sorted list of tuples, or of plain values for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring row order but not column order. Doubles are compared within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} where {list(expected_row)} were expected"
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    """Sort rows with double columns last in the sort key, so floating-point error does not change the order."""
    if not rows:
        return rows
    float_columns = {
        name for name in rows[0] if any(isinstance(row[name], float) for row in rows)
    }
    sort_columns = sorted(rows[0], key=float_columns.__contains__)
    return sorted(rows, key=lambda row: _sort_key(row[name] for name in sort_columns))


def _sort_key(values: Iterable) -> tuple:
    return tuple(
        (value is not None, repr(value) if isinstance(value, dict) else value)
        for value in values
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def evaluate(expression: Column, schema: str, rows: Iterable[tuple]) -> list:
    """Evaluate the expression on each row and return the results in input order."""
    return [
        row[0]
        for row in SparkSession.active()
        .createDataFrame(list(rows), schema)
        .select(expression)
        .collect()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


class FailingWarehouse(Warehouse):
    """Warehouse wrapper that simulates a job failure just before ``table`` is written."""

    def __init__(self, warehouse: Warehouse, table: Table):
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table

    def _publish(self, table, df, label, *args):
        if table.name == self.table.name and label not in self.labels(table):
            raise Stopped(table.name)
        return super()._publish(table, df, label, *args)

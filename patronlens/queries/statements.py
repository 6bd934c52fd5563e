"""Reference implementations of the queries in DuckDB SQL, using their default parameters.

The statements favor clarity over scalability, and the tests compare query results against them. A first line of
the form ``-- uses: a, b`` declares dependencies on other statements, which the file reads as tables.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies included as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [dep.strip() for dep in header.removeprefix(_USES_PREFIX).split(",")]
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{statement(dep)}\n)" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"

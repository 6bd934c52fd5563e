"""Small test corpora. All texts, ids and addresses are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row",
    "row_key",
    "group",
    "digest",
    "fingerprint",
    "component_id",
    "keep_id",
    "score",
    "found",
    "earlier",
    "count",
    "original",
    "label",
    "toxic",
    "role",
    "host",
    "path",
    "title",
    "start",
    "n_tokens",
    "_hash",
    "a.b",
)


def table(schema: dict[str, pa.DataType], rows: Iterable[tuple]) -> DataFrame:
    records = [dict(zip(schema, row)) for row in rows]
    return (
        SparkSession.active()
        .createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))
        .coalesce(2)
    )


def documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return table({"doc_id": pa.int64(), "text": pa.string()}, rows)


def make_numbered_documents(texts: Iterable[str | None]) -> DataFrame:
    return documents(enumerate(texts))


def benchmark(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return table({"item_id": pa.int64(), "text": pa.string()}, rows)


def labels(rows: Iterable[tuple[int | None, int | None]]) -> DataFrame:
    return table({"doc_id": pa.int64(), "toxic": pa.int32()}, rows)


def prose(rng: random.Random, num_words: int) -> str:
    syllables = (
        "ba",
        "de",
        "fi",
        "go",
        "hu",
        "ké",
        "la",
        "mo",
        "nu",
        "pa",
        "ri",
        "sö",
        "ta",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


# Null and empty texts, null ids, a duplicate row, an id with conflicting texts, and a text of about 2 MB.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, "a text without an id"),
    (None, None),
    (5, "one row twice"),
    (5, "one row twice"),
    (6, "one id, first text"),
    (6, "one id, with quite another text"),
    (7, prose(random.Random(7), 1000) * 400),
]


def make_edge_case_documents() -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with null ``lang`` and ``n_chars``, plus a column for each of ``CLASHING_NAMES``."""
    null_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("bigint"),
    }
    return documents(EDGE_CASE_ROWS).withColumns(
        null_columns | {name: F.lit(name) for name in CLASHING_NAMES}
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

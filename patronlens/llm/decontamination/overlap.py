"""Measure and remove overlap between documents and benchmark items.

The benchmark automaton is broadcast to avoid shuffling document text. A benchmark too large for one automaton is
split into blocks, and the documents are scanned once per block.
"""

from fractions import Fraction
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.columns import evaluate_once
from patronlens.llm.decontamination.matcher import MATCH_RESULT_SCHEMA, ItemMatcher
from patronlens.llm.support.tasks import BroadcastModel, map_texts, sanitise_text
from patronlens.operators.grouping import union_by_name
from patronlens.operators.joins import splittable_join
from patronlens.sources.scratch import materialize

WINDOW_WORDS = 13
COVERAGE_THRESHOLD = Fraction(1, 20)
# Bytes of item text per automaton. Building the automaton takes about 60 times as much memory on the driver.
BLOCK_BYTES = 16 * 2**20


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    coverage_limit: Fraction = COVERAGE_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``longest_match``, ``spans`` and ``items`` per row.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lower-cased. A window is ``window_words``
    consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if it is shorter. Words inside
    a matched window count towards ``n_hit`` and form the ``spans``, whose ``start:end`` are zero-based character
    offsets. ``items`` holds the distinct ids of the matching items as sorted strings. A document with matches is
    contaminated if they cover at least ``coverage_limit`` of its words. ``longest_match`` is the length of the longest
    run of words shared with a single item.

    Texts are never truncated. Null and empty texts have no words, so they never match. An item with a null id can
    match but is omitted from ``items``. Null document ids and duplicate rows get no special handling. An empty
    benchmark matches nothing, an empty ``documents`` table returns no rows, and other columns are ignored.
    """
    matches = _find_benchmark_matches(
        documents.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    contaminated = _is_contaminated(coverage_limit).alias("contaminated")
    return matches.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        contaminated,
        "longest_match",
        "spans",
        "items",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    coverage_limit: Fraction = COVERAGE_THRESHOLD,
    span_limit: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`compute_benchmark_overlap` flags as contaminated, preserving all columns.

    Matched spans of at least ``span_limit`` words are removed from the remaining texts. All other texts, including
    nulls, are unchanged.
    """
    retained = _find_benchmark_matches(
        documents, benchmark, window_words, block_bytes
    ).filter(~_is_contaminated(coverage_limit))
    with_spans = retained.select(
        "row", F.filter("spans", lambda span: span["words"] >= span_limit).alias("cuts")
    )
    has_spans = F.size("cuts") > 0
    clean_text = F.when(
        has_spans, _remove_spans(sanitise_text("row.text"), F.col("cuts"))
    ).otherwise(F.col("row.text"))
    return with_spans.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _is_contaminated(threshold: Fraction) -> Column:
    return (F.col("n_hit") > 0) & (
        F.col("n_hit") * threshold.denominator >= F.col("n_words") * threshold.numerator
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        "",
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its match results across all benchmark blocks."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word: {window_words}")
    final_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    rows = documents.select(
        F.struct("*").alias("row"), F.sha2(sanitise_text(), 256).alias("digest")
    )
    scan_input = rows.withColumn("earlier", F.lit(None).cast(MATCH_RESULT_SCHEMA))
    if other_blocks:
        previous_matches = _combine(
            [_scan_block(scan_input, block, window_words) for block in other_blocks]
        )
        scan_input = splittable_join(rows, previous_matches, ["digest"])
    item_ids = F.concat("found.items", F.coalesce("earlier.items", F.array()))
    return _scan_block(scan_input, final_block, window_words).select(
        "row",
        "found.n_words",
        F.aggregate(
            "found.spans",
            F.lit(0).cast("bigint"),
            lambda total, span: total + span["words"],
        ).alias("n_hit"),
        F.greatest("found.longest_match", "earlier.longest_match").alias(
            "longest_match"
        ),
        "found.spans",
        F.sort_array(F.array_distinct(F.array_compact(item_ids))).alias("items"),
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitise_text().alias("text")
    ).distinct()
    total_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block)
        for block in range(num_blocks)
    ]


def _scan_block(df: DataFrame, block: DataFrame, window_words: int) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    matcher = BroadcastModel(
        df.sparkSession, ItemMatcher(item_ids, texts, window_words)
    )

    def scan(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        return matcher.value.scan(texts, previous_spans)

    scanned = df.withColumn(
        "found",
        map_texts(scan, MATCH_RESULT_SCHEMA, "row.text", F.col("earlier.spans")),
    )
    return scanned.withColumn("found", evaluate_once(F.col("found")))


def _combine(scans: list[DataFrame]) -> DataFrame:
    """Aggregate the match results of all scans by text digest. Each group has one row per scan."""
    matches = union_by_name(
        *(materialize(scan.select("digest", "found.*").distinct()) for scan in scans)
    )
    combined = F.struct(
        F.max("longest_match").alias("longest_match"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.flatten(F.collect_list("items")).alias("items"),
    )
    return matches.groupBy("digest").agg(combined.alias("earlier"))

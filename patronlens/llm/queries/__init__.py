"""Queries that run each corpus operator over a full table with default settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. License templates in
``template_dir`` are used in addition to the standard ones.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.llm.decontamination.overlap import compute_benchmark_overlap
from patronlens.llm.dedup.exact import find_exact_duplicates, normalise_text
from patronlens.llm.dedup.simhash import find_near_duplicates
from patronlens.llm.html_text.extraction import extract_text
from patronlens.llm.language_model.scoring import score_documents
from patronlens.llm.licenses.catalog import read_templates, load_standard_templates
from patronlens.llm.licenses.scan import scan_licenses
from patronlens.llm.packing.sequences import pack_documents, build_piece_manifest
from patronlens.llm.queries import settings
from patronlens.llm.queries.settings import read_table, get_tokenizer_path
from patronlens.llm.tokens.counts import count_tokens
from patronlens.llm.toxicity.detection import score_toxicity, train_toxicity_model
from patronlens.llm.url_filter import classify_urls, create_rule_table


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, the count and hash of matched items, and a contamination flag."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = settings.TOKEN_LIMIT,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging documents with more than ``limit`` tokens."""
    tokenizer_path = get_tokenizer_path(settings.COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalised text."""
    checksum = F.sha2(normalise_text(), 256).alias("text_sha256")
    groups = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), carry=[checksum]
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_scan(
    spark: SparkSession, data_dir: str, *, template_dir: str | None = None
) -> DataFrame:
    """Return one row per license match, with coverage and span. Unmatched documents get one row with null fields."""
    templates = load_standard_templates() + (
        read_templates(Path(template_dir)) if template_dir else []
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), templates)
    return scanned.select("doc_id", F.inline_outer("matches"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving paragraph, list and table structure."""
    return extract_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on four fifths of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_is_held_out(folds=5)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return the location of each document piece."""
    tokenizer_path = get_tokenizer_path(settings.PACKING_TOKENIZER, tokenizer_dir)
    return build_piece_manifest(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            tokenizer_path,
            settings.SEQUENCE_FORMAT,
        )
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching URL rule and its verdict. Pages that match no rule are allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        create_rule_table(spark, settings.URL_RULES),
    )


def _is_held_out(folds: int) -> Column:
    """Hold out one of ``folds`` folds by CRC-32 of the id, which other tools can reproduce. Null ids return false."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        1
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``labels`` and ``benchmark`` tables. Every stage except the last returns the retained rows with all input columns,
regardless of their names. Texts are processed in full, null text is treated as empty, nulls in other columns are
preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.llm.decontamination.overlap import decontaminate
from patronlens.llm.dedup.exact import drop_exact_duplicates
from patronlens.llm.dedup.simhash import drop_near_duplicates
from patronlens.llm.packing.sequences import pack_documents, build_piece_manifest
from patronlens.llm.queries.settings import (
    PACKING_TOKENIZER,
    SEQUENCE_FORMAT,
    read_table,
    get_tokenizer_path,
)
from patronlens.llm.toxicity.detection import drop_toxic, train_toxicity_model
from patronlens.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and labels, and drop flagged rows.

    Identical texts get the same result.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace differences, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Identical texts get the same result.

    If the ``n_chars`` column exists, it is recomputed for modified texts.
    """
    wrapped_df = docs.select("text", F.struct("*").alias("original"))
    cleaned_df = decontaminate(wrapped_df, read_table(spark, sf_dir, "benchmark"))
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_modified = F.col("text") != F.col("original.text")
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("original.n_chars"))
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return a manifest of each piece's sequence and position."""
    return build_piece_manifest(
        pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_FORMAT)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage and read back by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Find exact duplicates in stages: by length, then by prefix hash, then by full-text digest.

Only groups with more than one row advance to the next stage. Only a few numbers per document are shuffled, never the
text itself. Everything runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.llm.dedup.survivors import deduplicate_by_group, row_key
from patronlens.operators.joins import splittable_join
from patronlens.sources.scratch import materialize

PREFIX_CHARACTERS = 256
# Size in 64-bit words of the bitmap that selects the texts to hash in the second scan. At most 50 MB is broadcast.
BITMAP_WORDS = 2**21

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def normalise_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, without trimming. Null becomes empty."""
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def find_exact_duplicates(
    documents: DataFrame,
    *,
    carry: Sequence[Column] = (),
    prefix_characters: int = PREFIX_CHARACTERS,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    Rows are grouped by the full result of :func:`normalise_text`, and ``keep_id`` is the smallest id in the group.
    ``digest`` is the SHA-256 of that text, or null if the row was found to be unique without it. Null and empty texts
    are equal. A null id is kept only if its group has no non-null id. Duplicate rows are each counted and get the
    same result. Empty input returns no rows, and other columns are ignored unless listed in ``carry``.
    """
    candidates = _find_duplicate_candidates(documents, prefix_characters)
    rows = documents.select(
        F.struct("doc_id", *carry).alias("row"),
        "text",
        F.xxhash64("doc_id").alias("id_hash"),
    )
    digest = F.when(F.col("suspect"), F.unhex(F.sha2(normalise_text(), 256)))
    with_digest = materialize(
        _flag_candidates(rows, candidates, bitmap_words).select(
            "row", digest.alias("digest")
        )
    )

    hashed = with_digest.filter(F.col("digest").isNotNull())
    groups = hashed.groupBy("digest").agg(
        F.min("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = with_digest.filter(F.col("digest").isNull()).withColumns(
        {"keep_id": F.col("row.doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    is_kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    with_groups = splittable_join(hashed, groups, ["digest"]).unionByName(singletons)
    return with_groups.select(
        "row.*", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one unmodified row per :func:`find_exact_duplicates` group. Identical rows are also deduplicated."""
    duplicates = find_exact_duplicates(documents, carry=[row_key()]).filter(
        F.col("group_size") > 1
    )
    return deduplicate_by_group(
        documents, duplicates.withColumnRenamed("digest", "group")
    )


def _find_duplicate_candidates(
    documents: DataFrame, prefix_characters: int
) -> DataFrame:
    """Return the ``id_hash`` of each row whose text length and prefix hash both match another row."""
    texts = documents.select(
        F.xxhash64("doc_id").alias("id_hash"), normalise_text().alias("text")
    )
    candidates = texts.select(
        "id_hash",
        F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, prefix_characters)).alias("prefix_hash"),
    )
    for keys in (["length"], ["length", "prefix_hash"]):
        candidates = materialize(candidates)
        duplicate_keys = candidates.groupBy(*keys).count().filter(F.col("count") > 1)
        candidates = splittable_join(candidates, duplicate_keys, keys, "left_semi")
    return candidates.select("id_hash")


def _flag_candidates(
    df: DataFrame, candidates: DataFrame, bitmap_words: int
) -> DataFrame:
    """Flag candidate rows using a fixed-size broadcast bitmap to avoid shuffling ``df``.

    Bit collisions cause false positives, which cost an extra digest but do not affect the result.
    """
    word_idx = F.pmod(F.shiftright("id_hash", 6), bitmap_words).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(id_hash & 63))")
    bitmap = candidates.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("bits"))
    with_bitmap = df.select("*", word_idx).join(F.broadcast(bitmap), "word", "left")
    return with_bitmap.withColumn("suspect", F.col("bits").bitwiseAND(bit_mask) != 0)

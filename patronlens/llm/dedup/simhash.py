"""Find near duplicates by transitively clustering SimHash fingerprints within a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patronlens.functions.columns import ColumnOrName
from patronlens.llm.dedup.components import connected_components
from patronlens.llm.dedup.hamming import BITS, find_near_duplicate_edges
from patronlens.llm.dedup.survivors import deduplicate_by_group, row_key
from patronlens.llm.support.tasks import map_texts
from patronlens.operators.joins import splittable_join
from patronlens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Same seed as Spark's built-in xxhash64, so that shingle hashes can be reproduced in SQL.
_SEED = 42


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash fingerprint from the bits set in more than half of the text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(compute_fingerprints, "bigint", text)


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the :func:`simhash` ``fingerprint``, ``component_id`` and ``component_size`` per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest non-null id in the connected component. Texts are never truncated. Null and empty texts are connected
    through their fingerprint of 0. Duplicate rows are each counted and returned. Empty input returns no rows, and
    other columns are ignored.
    """
    with_components = _assign_components(
        documents, F.col("doc_id"), shingle_words, max_distance
    )
    return with_components.select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per :func:`find_near_duplicates` component. Identical rows are also deduplicated."""
    duplicates = _assign_components(
        documents, row_key(), shingle_words, max_distance
    ).filter(F.col("component_size") > 1)
    return deduplicate_by_group(
        documents, duplicates.withColumnsRenamed({"tag": "row_key", "leader": "group"})
    )


def _assign_components(
    documents: DataFrame, tag: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each document to a component. Exact duplicates share a fingerprint, so they enter the edge search once."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = materialize(documents.select("doc_id", tag.alias("tag"), fingerprint))
    nodes = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
    )
    labels = connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = nodes.join(labels, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "fingerprint")
    )
    labelled = materialize(labelled)
    components = labelled.groupBy("leader").agg(
        F.min("first").alias("component_id"), F.sum("rows").alias("component_size")
    )
    component_lookup = splittable_join(
        labelled.select("fingerprint", "leader"), components, ["leader"]
    )
    return splittable_join(rows, component_lookup, ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )

"""Compute scored feature vectors from counters, update the feature store, and write the scores back to the counters."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators import features
from patronlens.operators.counter_store import (
    LOOK_BACK,
    is_derived,
    needs_features,
    filter_to_changed_profiles,
)
from patronlens.operators.feature_store import (
    is_unexpired,
    to_store_entries,
    upsert_entries,
)
from patronlens.operators.grouping import union_by_name
from patronlens.plans.runs import JobResult, finish_run, run_label
from patronlens.plans.versions import COUNTERS, initialize_table_if_missing
from patronlens.sources.tables import FEATURE_HASHES, Table
from patronlens.sources.warehouse import REMOVED_COLUMN, Warehouse

FEATURE_VECTORS = Table("feature_vectors")


def refresh_all(counters: DataFrame, output: Warehouse, as_of: datetime) -> JobResult:
    """Refresh every profile in the feature store of ``output``, creating it if needed. Return the typed vectors.

    The store is fully rewritten, which also compacts the small batches appended by :func:`refresh_changed`.
    """
    label = run_label("features-full", as_of)
    store = output.read(FEATURE_HASHES, missing_ok=True)
    vectors, _ = write_scores(counters, output, as_of, label)
    output.replace(
        FEATURE_HASHES,
        upsert_entries(store, to_store_entries(vectors, as_of), as_of),
        label,
        instead_of=store,
    )
    return finish_run(label, vectors, profiles_updated=vectors)


def refresh_changed(
    counters: DataFrame,
    store: DataFrame,
    output: Warehouse,
    as_of: datetime,
    lookback: timedelta = LOOK_BACK,
    *,
    recent: DataFrame | None = None,
) -> JobResult:
    """Refresh the profiles whose counters changed within ``lookback`` and return the updated feature store.

    If ``recent`` is given, only those months of counters are scanned for changes. Only new entries and tombstones
    for expired keys are written. If ``output`` has no feature store yet, it is initialized from ``store``.
    """
    label = run_label("features", as_of, lookback)
    initialize_table_if_missing(store, FEATURE_HASHES, output)
    changes = (counters if recent is None else recent).filter(
        needs_features(as_of, lookback)
    )
    vectors, _ = write_scores(
        filter_to_changed_profiles(counters, changes), output, as_of, label
    )

    entries = to_store_entries(vectors, as_of)
    expired = (
        output.read(FEATURE_HASHES)
        .filter(~is_unexpired(as_of))
        .join(entries, "feature_key", "left_anti")
    )
    output.append(
        FEATURE_HASHES,
        union_by_name(
            entries, expired.select("feature_key", F.lit(True).alias(REMOVED_COLUMN))
        ),
        label,
    )
    refreshed_keys = entries.select("feature_key", F.lit(True).alias("refreshed"))
    updated_store = (
        output.read(FEATURE_HASHES)
        .join(refreshed_keys, "feature_key", "left")
        .fillna({"refreshed": False})
    )
    return finish_run(label, updated_store, profiles_updated=vectors)


def write_scores(
    counters: DataFrame, output: Warehouse, as_of: datetime, label: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the scored feature vectors and derived metrics for the profiles in ``counters``."""
    vectors = output.append(FEATURE_VECTORS, features.from_counters(counters), label)
    return vectors, COUNTERS.write(
        features.derived_counters(vectors, as_of),
        output,
        as_of,
        label,
        among=is_derived(),
    )

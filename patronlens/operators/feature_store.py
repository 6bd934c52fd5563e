"""Key-value feature store with twelve string fields and a TTL per ``customer:<account>:<customer>`` key.

Operators that take ``profiles`` expect the result of :func:`live_profiles`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import (
    DEFAULT_SEND_HOUR,
    MODEL_FEATURES,
    NEVER_PURCHASED,
    PROFILE_KEY,
)
from patronlens.functions.columns import or_default
from patronlens.functions.numbers import parse_integer, parse_number
from patronlens.functions.times import timestamp_literal, millis, to_millis
from patronlens.operators.counter_store import is_derived
from patronlens.operators.grouping import aggregate

KEY_PREFIX = "customer:"
TIME_TO_LIVE = timedelta(hours=48)

# Each stored field's data type and its default for missing or unparseable values.
STORED_FIELDS = {
    "email_open_rate_7d": ("double", 0.0),
    "email_open_rate_30d": ("double", 0.0),
    "purchase_count_30d": ("bigint", 0),
    "days_since_last_purchase": ("bigint", NEVER_PURCHASED),
    "avg_order_value": ("double", 0.0),
    "cart_abandon_rate_30d": ("double", 0.0),
    "preferred_send_hour": ("int", DEFAULT_SEND_HOUR),
    "lifecycle_state": ("string", "new"),
    "clv_tier": ("string", "low"),
    "churn_risk_score": ("double", 0.0),
    "discount_sensitivity": ("double", 0.0),
    "updated_at": ("bigint", 0),
}
VECTOR_FIELDS = tuple(name for name in STORED_FIELDS if name != "updated_at")

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def is_unexpired(as_of: datetime) -> Column:
    return F.col("expires_at").isNull() | (
        F.col("expires_at") > timestamp_literal(as_of)
    )


def stored_number(field: str, default: float = 0.0) -> Column:
    """Parse a string field as a double, falling back to ``default`` if it is missing or not numeric."""
    return or_default(parse_number(field), default)


def profile_entries(store: DataFrame) -> DataFrame:
    """Return all entries with a profile key, including expired ones. The customer id may contain colons."""
    key = F.col("feature_key")
    parts = F.split(key, ":", 3)
    return store.filter(
        key.startswith(KEY_PREFIX) & (F.locate(":", key, len(KEY_PREFIX) + 1) > 0)
    ).select(
        F.get(parts, 1).alias("account_id"),
        F.get(parts, 2).alias("customer_id"),
        *STORED_FIELDS,
        "expires_at",
    )


def live_profiles(store: DataFrame, as_of: datetime) -> DataFrame:
    """Return unexpired profile entries, with their fields left as strings."""
    return profile_entries(store.filter(is_unexpired(as_of))).drop("expires_at")


def typed_vectors(profiles: DataFrame) -> DataFrame:
    """Parse each field to its declared type. Missing or unparseable fields get their defaults independently."""

    def parse_field(name: str, dtype: str) -> Column:
        if dtype == "string":
            return F.col(name)
        return parse_number(name) if dtype == "double" else parse_integer(name, dtype)

    return profiles.withColumns(
        {
            name: or_default(parse_field(name, dtype), default)
            for name, (dtype, default) in STORED_FIELDS.items()
        }
    )


def with_model_features(profiles: DataFrame) -> DataFrame:
    """Parse the bandit's eight features as doubles, filling missing values with 0 instead of the field defaults."""
    return profiles.withColumns({name: stored_number(name) for name in MODEL_FEATURES})


def to_store_entries(vectors: DataFrame, as_of: datetime) -> DataFrame:
    """Serialize typed feature vectors as store entries written at ``as_of``."""
    return vectors.select(
        F.concat(F.lit(KEY_PREFIX), "account_id", F.lit(":"), "customer_id").alias(
            "feature_key"
        ),
        *(F.col(name).cast("string") for name in VECTOR_FIELDS),
        F.lit(str(millis(as_of))).alias("updated_at"),
        timestamp_literal(as_of + TIME_TO_LIVE).alias("expires_at"),
    )


def upsert_entries(store: DataFrame, entries: DataFrame, as_of: datetime) -> DataFrame:
    """Drop expired entries from the store and upsert ``entries`` by ``feature_key``."""
    return entries.unionByName(
        store.filter(is_unexpired(as_of)).join(entries, "feature_key", "left_anti")
    )


def coverage(counters: DataFrame, store: DataFrame, as_of: datetime) -> DataFrame:
    """Classify each known profile's feature vector as missing, expired, orphan, stale or fresh."""
    counter_stats = counters.groupBy(*PROFILE_KEY).agg(
        F.max(F.when(~is_derived(), F.col("computed_at"))).alias("last_counter_at"),
        F.lit(True).alias("counted"),
    )
    entries = profile_entries(store).select(
        *PROFILE_KEY,
        is_unexpired(as_of).alias("live"),
        stored_number("updated_at").alias("updated_ms"),
    )
    status = (
        F.when(F.col("live").isNull(), "missing")
        .when(~F.col("live"), "expired")
        .when(F.col("counted").isNull(), "orphan")
        .when(F.col("updated_ms") < to_millis("last_counter_at"), "stale")
        .otherwise("fresh")
    )
    return counter_stats.join(entries, PROFILE_KEY, "full").select(
        *PROFILE_KEY, "last_counter_at", status.alias("status")
    )


def feature_quantiles(profiles: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles per merchant and model feature, ignoring unparseable values."""

    def summarize(name: str) -> Column:
        quantiles = F.percentile_approx(
            name, list(QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            *(quantiles[index].alias(label) for index, label in enumerate(QUANTILES)),
        )

    features = profiles.select(
        "account_id", *(parse_number(name).alias(name) for name in MODEL_FEATURES)
    )
    summaries = aggregate(
        features,
        ["account_id"],
        F.array(*map(summarize, MODEL_FEATURES)).alias("summaries"),
    )
    return summaries.select("account_id", F.inline("summaries")).filter(
        F.col("value_count") > 0
    )

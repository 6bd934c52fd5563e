"""Computing and publishing feature vectors and scores, and monitoring the feature store."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.numbers import parse_number
from patronlens.operators import feature_store
from patronlens.operators.counter_store import LOOK_BACK
from patronlens.operators.feature_lookup import Request, look_up_features
from patronlens.plans.feature_refresh import refresh_all, refresh_changed
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs, open_output

# Lookup requests for the sample data. Some use the wrong merchant, the wrong case or a partial id.
SAMPLE_REQUESTS = (
    Request("acct_000001:guest", "acct_000001"),
    Request("acct_000002:cust_0000001", "acct_000002"),
    Request("acct_000002:cust_0000001", "acct_000001"),
    Request("ACCT_000001:GUEST", "acct_000001"),
    Request("acct_000003:cust_0000002"),
    Request("cust_0000003"),
)


def feature_refresh_full(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
) -> DataFrame:
    """Score every profile from its counters, publish the vectors and write the scores back."""
    return refresh_all(
        Inputs(spark, data_dir).counters(), open_output(spark, output), as_of
    ).rows


def feature_refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Refresh only recently changed profiles, and return summary columns from the updated feature store."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_output(spark, output)
    recent = inputs.counters(since=as_of - look_back)
    result = refresh_changed(
        inputs.counters(),
        inputs.feature_store(),
        warehouse,
        as_of,
        look_back,
        recent=recent,
    )
    numeric_columns = ("avg_order_value", "churn_risk_score", "discount_sensitivity")
    return result.rows.select(
        "feature_key",
        "refreshed",
        "lifecycle_state",
        "clv_tier",
        *(parse_number(name).alias(name) for name in numeric_columns),
        "updated_at",
        "expires_at",
    )


def feature_store_read(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Read live profiles as typed feature vectors, with defaults for missing or unparseable values."""
    return feature_store.typed_vectors(Inputs(spark, data_dir).profiles(as_of))


def customer_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    customers: Sequence[str] = (),
    account: str | None = None,
) -> DataFrame:
    """Look up stored features and scores for ``customers`` (a sample by default); ``account`` is optional."""
    requests = [Request(customer, account) for customer in customers] or SAMPLE_REQUESTS
    return look_up_features(
        Inputs(spark, data_dir)
        .feature_store()
        .filter(feature_store.is_unexpired(as_of)),
        requests,
    )


def feature_store_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Report which profiles have a missing, expired, orphaned or stale feature vector."""
    inputs = Inputs(spark, data_dir)
    return feature_store.coverage(inputs.counters(), inputs.feature_store(), as_of)


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute model feature ranges and approximate quantiles per merchant, for choosing normalisation constants."""
    return feature_store.feature_quantiles(Inputs(spark, data_dir).profiles(as_of))

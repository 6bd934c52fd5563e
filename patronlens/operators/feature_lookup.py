"""Point lookups of customers in the feature store."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import UNKNOWN
from patronlens.functions.columns import any_of, or_default
from patronlens.operators.feature_store import KEY_PREFIX, STORED_FIELDS, stored_number
from patronlens.operators.grouping import union_by_name

# Requests are inlined into the scan predicate. For larger batches, join a table of profiles with the store.
MAX_REQUESTS = 200


class Request(NamedTuple):
    """A customer lookup. If no account is given, the matching entry with the smallest key is used."""

    customer: str
    account: str | None = None

    def matches(self, key: Column) -> Column:
        if self.account is not None:
            return key == f"{KEY_PREFIX}{self.account}:{self.customer}"
        suffix = f":{self.customer}"
        return (
            key.startswith(KEY_PREFIX)
            & key.endswith(suffix)
            & (F.length(key) >= len(KEY_PREFIX + suffix))
        )


def look_up_features(entries: DataFrame, requests: Sequence[Request]) -> DataFrame:
    """Return one row per request, numbered from 1, with a ``found`` flag and the entry's key, fields and scores.

    A request with an account becomes an equality predicate on the store's sort key, which skips nearly all of the
    data. A request without one requires a full key scan.
    """
    if len(requests) > MAX_REQUESTS:
        raise ValueError(f"at most {MAX_REQUESTS} customers can be looked up at once")
    conditions = [request.matches(F.col("feature_key")) for request in requests]
    request_ids = F.array(
        *(
            F.when(condition, request_id)
            for request_id, condition in enumerate(conditions, start=1)
        )
    )
    fields = F.map_from_arrays(F.lit(list(STORED_FIELDS)), F.array(*STORED_FIELDS))
    result_struct = F.struct(
        "feature_key",
        F.map_filter(fields, lambda _, value: value.isNotNull()).alias("features"),
        or_default("clv_tier", UNKNOWN).alias("clv_tier"),
        *(
            stored_number(score).alias(score)
            for score in ("churn_risk_score", "discount_sensitivity")
        ),
    )
    matched = entries.filter(any_of(conditions)).withColumn("answer", result_struct)
    results = matched.select(
        F.explode(F.array_compact(request_ids.cast("array<int>"))).alias("request_no"),
        "answer",
    )
    request_range = entries.sparkSession.range(1, len(requests) + 1, numPartitions=1)
    return (
        union_by_name(
            request_range.select(F.col("id").cast("int").alias("request_no")), results
        )
        .groupBy("request_no")
        .agg(F.min_by("answer", "answer.feature_key").alias("answer"))
        .select("request_no", F.col("answer").isNotNull().alias("found"), "answer.*")
    )

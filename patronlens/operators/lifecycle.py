"""Customer lifecycle state distributions, transitions and projections per merchant."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.domain import (
    EMAIL_OPENED,
    LIFECYCLE_STATES,
    PAGE_VIEWED,
    PROFILE_KEY,
    PURCHASE_MADE,
    UNKNOWN,
)
from patronlens.functions.columns import or_default
from patronlens.functions.scores import lifecycle_state
from patronlens.functions.times import DAY_MS, to_epoch_day, millis, is_in_window
from patronlens.operators.events import is_type, filter_as_of
from patronlens.operators.feature_store import stored_number

WEEK = timedelta(days=7)
QUARTER_WEEKS = 13


def state_distribution(profiles: DataFrame) -> DataFrame:
    """Count live profiles per merchant and stored lifecycle state, with their share and mean churn risk."""
    states = profiles.groupBy(
        "account_id", or_default("lifecycle_state", UNKNOWN).alias("lifecycle_state")
    ).agg(
        F.count("*").alias("customers"),
        F.avg(stored_number("churn_risk_score")).alias("mean_churn_risk"),
    )
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy("account_id")
    )
    return states.select(
        "account_id",
        "lifecycle_state",
        "customers",
        share.alias("share"),
        "mean_churn_risk",
    )


def transitions(
    events: DataFrame, as_of: datetime, weeks: int = QUARTER_WEEKS
) -> DataFrame:
    """Compute weekly state transition counts and rates over the ``weeks`` before ``as_of``."""
    return _count_weekly_transitions(events, as_of, weeks).filter(
        F.col("to_state").isNotNull()
    )


def project_state_counts(
    events: DataFrame,
    as_of: datetime,
    weeks: int = QUARTER_WEEKS,
    weeks_ahead: int = QUARTER_WEEKS,
) -> DataFrame:
    """Project customer counts per merchant, state and week as a Markov chain with the observed transition rates.

    Each merchant's transition matrix is only 5x5, so its entire projection is computed within one row. States
    with no observed outgoing transitions are treated as absorbing.
    """
    states = F.lit(list(LIFECYCLE_STATES))
    is_transition = F.col("to_state").isNotNull()

    def collect_map(condition: Column, key: Column, value: Column) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(condition, F.struct(key, value)))
        )

    def get_rate(source: Column, destination: Column) -> Column:
        is_default_self_loop = (source == destination) & ~F.array_contains(
            "observed", source
        )
        observed_rate = F.try_element_at("rates", F.concat_ws(">", source, destination))
        return F.coalesce(observed_rate, is_default_self_loop.cast("double"))

    def project_next_week(counts: Column) -> Column:
        def sum_inflows(state: Column, _: Column) -> Column:
            return F.aggregate(
                states,
                F.lit(0.0),
                lambda acc, source: acc + counts[source] * get_rate(source, state),
            )

        return F.transform_values(counts, sum_inflows)

    accounts = (
        _count_weekly_transitions(events, as_of, weeks)
        .groupBy("account_id")
        .agg(
            collect_map(
                ~is_transition, F.col("from_state"), F.col("transitions")
            ).alias("customers"),
            collect_map(
                is_transition, F.concat_ws(">", "from_state", "to_state"), F.col("rate")
            ).alias("rates"),
            F.collect_set(F.when(is_transition, F.col("from_state"))).alias("observed"),
        )
    )
    initial_counts = F.transform(
        states, lambda state: or_default(F.try_element_at("customers", state), 0)
    )
    weekly_counts = F.aggregate(
        F.array_repeat(F.lit(0), weeks_ahead),
        F.array(F.map_from_arrays(states, initial_counts)).cast(
            "array<map<string, double>>"
        ),
        lambda acc, _: F.array_append(acc, project_next_week(F.element_at(acc, -1))),
    )
    return accounts.select(
        "account_id", F.posexplode(weekly_counts).alias("week_no", "mix")
    ).select(
        "account_id",
        "week_no",
        F.explode("mix").alias("lifecycle_state", "expected_customers"),
    )


def _count_weekly_transitions(
    events: DataFrame, as_of: datetime, weeks: int
) -> DataFrame:
    """Count transitions per merchant and state pair. Rows with a null ``to_state`` hold profile counts at ``as_of``.

    All snapshots are computed in one aggregation per profile, so events are read and shuffled only once.
    """

    def state_at(snapshot: datetime) -> Column:
        is_in_snapshot = F.col("event_ms") <= millis(snapshot)
        days_since_purchase = millis(snapshot) // DAY_MS - F.max(
            F.when(is_in_snapshot, F.col("purchase_day"))
        )
        is_engaged = F.bool_or(F.col("engaging") & is_in_window(WEEK, snapshot))
        return F.when(
            F.min("event_ms") <= millis(snapshot),
            lifecycle_state(days_since_purchase, is_engaged),
        )

    snapshots = {
        f"state_{weeks_ago}": as_of - weeks_ago * WEEK
        for weeks_ago in range(weeks, -1, -1)
    }
    states = (
        filter_as_of(events, as_of)
        .withColumn("purchase_day", F.when(is_type(PURCHASE_MADE), to_epoch_day()))
        .withColumn("engaging", is_type(EMAIL_OPENED, PAGE_VIEWED))
        .groupBy(*PROFILE_KEY)
        .agg(*(state_at(snapshot).alias(name) for name, snapshot in snapshots.items()))
    )
    history = [*map(F.col, snapshots), F.lit(None).cast("string")]
    state_pairs = [
        F.struct(before.alias("from_state"), after.alias("to_state"))
        for before, after in pairwise(history)
    ]
    pair_count = F.when(F.col("to_state").isNotNull(), F.col("transitions"))
    return (
        states.select("account_id", F.inline(F.array(*state_pairs)))
        .filter(F.col("from_state").isNotNull())
        .groupBy("account_id", "from_state", "to_state")
        .agg(F.count("*").alias("transitions"))
        .repartition("account_id")
        .withColumn(
            "rate",
            pair_count
            / F.sum(pair_count).over(Window.partitionBy("account_id", "from_state")),
        )
    )

"""Reward attribution from customer outcomes in the 72 hours after a decision.

Decisions are never joined to individual events, as that would produce a Cartesian product within each profile.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.domain import (
    ATTRIBUTION_WINDOW,
    DECISION_KEY,
    EMAIL_OPENED,
    PROFILE_KEY,
    PURCHASE_MADE,
)
from patronlens.functions.columns import any_of, lookup, or_default, sort_prefix
from patronlens.functions.numbers import ceil_div, exact_sum, floor_div
from patronlens.functions.times import (
    from_millis_unchecked,
    timestamp_literal,
    millis,
    to_millis,
)
from patronlens.operators.events import is_type
from patronlens.operators.grouping import aggregate, latest_per_key, union_by_name
from patronlens.operators.joins import KeyFilter
from patronlens.sources.scratch import materialize

# Reward per outcome, in order of precedence. A decision with no outcome gets a reward of 0.
OUTCOME_REWARDS = {"unsubscribes": -0.5, "purchases": 1.0, "opens": 0.1}
CONVERSION_REWARD = 1.0

# If a decision is logged more than once, keep the latest reward, breaking ties by the highest value.
VERSION_ORDER = ["logged_at", "reward"]

WINDOW_MS = millis(ATTRIBUTION_WINDOW)
TIME_BUCKET_KEY = [*PROFILE_KEY, "slice"]
# Limits on the time buckets collected to the driver and on the time ranges pushed down to a scan.
_LISTED_SLICES, _RANGES = 10_000, 12
# Event times can be any bigint, but timestamps, and therefore decisions, cannot fall beyond this bucket.
_MAX_TIME_BUCKET = 2**63 // 1000 // WINDOW_MS - 1


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    return decisions.select(*DECISION_KEY).distinct()


def current_rewards(rewards: DataFrame) -> DataFrame:
    """Return the latest reward for each decision."""
    return latest_per_key(rewards, DECISION_KEY, VERSION_ORDER)


def reward_aggregates() -> list[Column]:
    """Return aggregate expressions over the ``reward`` column, where null means not yet rewarded."""
    return [
        F.count("reward").alias("rewarded"),
        F.count_if(F.col("reward") >= CONVERSION_REWARD).alias("conversions"),
        F.round(exact_sum("reward"), 6).alias("total_reward"),
    ]


def pending(decisions: DataFrame, rewards: DataFrame, as_of: datetime) -> DataFrame:
    """Return decisions with no reward for their profile and time, with a window status of ``open`` or ``due``."""
    join_keys = [*PROFILE_KEY, "decided_at"]
    return (
        distinct_decisions(decisions)
        .join(rewards.select(*join_keys).distinct(), join_keys, "left_anti")
        .select(
            *DECISION_KEY,
            (F.col("decided_at") + ATTRIBUTION_WINDOW).alias("window_ends_at"),
        )
        .withColumn(
            "status",
            F.when(
                F.col("window_ends_at") > timestamp_literal(as_of), "open"
            ).otherwise("due"),
        )
    )


def event_outcomes(events: DataFrame) -> DataFrame:
    """Return purchases and email opens as rows of profile key, ``outcome`` and ``at_ms``."""
    outcome = lookup("event_type", {PURCHASE_MADE: "purchases", EMAIL_OPENED: "opens"})
    return events.filter(is_type(PURCHASE_MADE, EMAIL_OPENED)).select(
        *PROFILE_KEY, outcome.alias("outcome"), F.col("event_ms").alias("at_ms")
    )


def is_unsubscribe() -> Column:
    """Match unsubscribes, which are recorded as counter versions rather than events."""
    return F.col("metric_name") == "unsubscribed_count"


def unsubscribe_outcomes(counters: DataFrame) -> DataFrame:
    """Return unsubscribes with the same schema as :func:`event_outcomes`."""
    return counters.filter(is_unsubscribe()).select(
        *PROFILE_KEY,
        F.lit("unsubscribes").alias("outcome"),
        to_millis("computed_at").alias("at_ms"),
    )


def all_outcomes(events: DataFrame, counters: DataFrame) -> DataFrame:
    return event_outcomes(events).unionByName(unsubscribe_outcomes(counters))


def reward_for_outcomes(conditions: Mapping[str, Column]) -> Column:
    """Return the reward of the highest-precedence outcome whose entry in ``conditions`` is true, or 0 if none is."""
    return F.coalesce(
        *(F.when(conditions[name], reward) for name, reward in OUTCOME_REWARDS.items()),
        F.lit(0.0),
    )


def decision_time_bucket() -> Column:
    """Return a decision's time bucket as ``slice``, numbered as in :func:`bucket_outcomes`."""
    return floor_div(to_millis("decided_at"), WINDOW_MS).alias("slice")


def bucket_outcomes(outcomes: DataFrame) -> DataFrame:
    """Emit each outcome's time as ``last_<outcome>`` in its time bucket and ``next_<outcome>`` in the previous one.

    Buckets are as wide as the attribution window, so a window spans the rest of the decision's bucket and the
    start of the next. It contains an outcome if and only if the bucket's last outcome is after the decision or
    the next bucket's first outcome is at or before the window end.
    """
    is_own_bucket = F.col("slices_back") == 0
    cols = []
    for name in OUTCOME_REWARDS:
        time = F.when(F.col("outcome") == name, F.col("at_ms"))
        cols += [
            F.when(is_own_bucket, time).alias(f"last_{name}"),
            F.when(~is_own_bucket, time).alias(f"next_{name}"),
        ]
    return outcomes.withColumn("slices_back", F.explode(F.lit([0, 1]))).select(
        *PROFILE_KEY,
        (floor_div("at_ms", WINDOW_MS) - F.col("slices_back")).alias("slice"),
        *cols,
    )


def outcome_bucket_aggregates(
    outcome_names: Collection[str] = tuple(OUTCOME_REWARDS),
) -> list[Column]:
    """Return aggregate expressions that reduce :func:`bucket_outcomes` output to one row per time bucket."""
    return [
        *(F.max(f"last_{name}").alias(f"last_{name}") for name in outcome_names),
        *(F.min(f"next_{name}").alias(f"next_{name}") for name in outcome_names),
    ]


def reward_from_bucketed_outcomes() -> Column:
    """Compute the reward for a decision row that carries its time bucket's aggregated outcome times."""
    window_start_ms = to_millis("decided_at")
    return reward_for_outcomes(
        {
            name: (F.col(f"last_{name}") > window_start_ms)
            | (F.col(f"next_{name}") <= window_start_ms + WINDOW_MS)
            for name in OUTCOME_REWARDS
        }
    )


class TimeBucketFilter:
    """Prefilter logs to the profiles and time buckets present in a DataFrame.

    The time predicate enables file skipping, and the key filter reduces the number of rows shuffled.
    Both may let false positives through, but neither drops a matching row.
    """

    def __init__(self, df: DataFrame):
        keys = materialize(
            df.filter(F.abs("slice") <= _MAX_TIME_BUCKET)
            .select(*TIME_BUCKET_KEY)
            .distinct()
        )
        self._keys = KeyFilter(keys)
        buckets = sorted(
            row.slice
            for row in keys.select("slice")
            .distinct()
            .limit(_LISTED_SLICES + 1)
            .collect()
        )
        self._ranges = (
            _ranges(buckets)
            if len(buckets) <= _LISTED_SLICES
            else [(-_MAX_TIME_BUCKET, _MAX_TIME_BUCKET)]
        )

    def decided_in(self, log: DataFrame) -> DataFrame:
        """Filter a decision or reward log to the rows that may fall in the time buckets."""
        in_range = log.filter(
            self._covers(
                F.col("decided_at"),
                WINDOW_MS,
                lambda ms: from_millis_unchecked(F.lit(ms)),
            )
        )
        return self._keys.prefilter(in_range.select("*", decision_time_bucket())).drop(
            "slice"
        )

    def marks(self, outcomes: DataFrame) -> DataFrame:
        """Return the :func:`bucket_outcomes` rows that may belong to the time buckets."""
        return self._keys.prefilter(
            bucket_outcomes(
                outcomes.filter(self._covers(F.col("at_ms"), 2 * WINDOW_MS, F.lit))
            )
        )

    def _covers(
        self, time_col: Column, length_ms: int, to_literal: Callable[[int], Column]
    ) -> Column:
        return any_of(
            (time_col >= to_literal(first * WINDOW_MS))
            & (time_col < to_literal(last * WINDOW_MS + length_ms))
            for first, last in self._ranges
        )


def _ranges(buckets: list[int]) -> list[tuple[int, int]]:
    """Split sorted bucket numbers at the widest gaps into at most ``_RANGES`` inclusive (first, last) ranges."""
    gaps = sorted(
        nlargest(_RANGES - 1, pairwise(buckets), key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        *buckets[:1],
        *(bound for gap in gaps if gap[1] - gap[0] > 1 for bound in gap),
        *buckets[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def final_rewards(
    decisions: DataFrame, outcomes: DataFrame, bucket_filter: TimeBucketFilter
) -> DataFrame:
    """Compute each decision's ``reward`` over its full attribution window.

    ``decisions`` must be deduplicated and fall within the time buckets of ``bucket_filter``.
    """
    outcome_times = (
        bucket_filter.marks(outcomes)
        .groupBy(*TIME_BUCKET_KEY)
        .agg(*outcome_bucket_aggregates())
    )
    return (
        decisions.select("*", decision_time_bucket())
        .join(outcome_times, TIME_BUCKET_KEY, "left")
        .select(*DECISION_KEY, reward_from_bucketed_outcomes().alias("reward"))
    )


def with_logged_reward(decisions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Return distinct decisions with their latest ``logged_reward`` or null, using a single shuffle of both logs."""
    combined_logs = union_by_name(
        decisions.select(*DECISION_KEY),
        rewards.select(*DECISION_KEY, F.struct(*VERSION_ORDER).alias("version")),
    )
    logged_reward = F.max("version")["reward"].alias("logged_reward")
    has_decision = F.bool_or(F.col("version").isNull()).alias("decided")
    return (
        aggregate(combined_logs, DECISION_KEY, logged_reward, has_decision)
        .filter("decided")
        .drop("decided")
    )


def attribute_outcomes(
    decisions: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
    tick: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Add the outcomes in each decision's attribution window up to ``as_of``, and the resulting reward.

    Time buckets are as wide as the window. A window aligned with a bucket contains that bucket's outcomes; as
    it slides forward, they drop out and the next bucket's outcomes enter. One running sum per profile and bucket
    therefore covers all of its decisions. Outcomes are pre-aggregated per ``tick``, which bounds the rows per
    bucket even for high-volume profiles.

    Decisions must be deduplicated and aligned to ``tick`` boundaries. Logged decisions are already aligned.
    """
    ticks_per_bucket = ATTRIBUTION_WINDOW // tick
    outcome_names = list(OUTCOME_REWARDS)
    outcome_counts = (
        outcomes.filter(F.col("at_ms") <= millis(as_of))
        .groupBy(*PROFILE_KEY, ceil_div("at_ms", millis(tick)).alias("tick"))
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in outcome_names
            )
        )
        .withColumn("enters", F.explode(F.lit([False, True])))
    )
    decision_ticks = decisions.withColumn(
        "tick", floor_div(to_millis("decided_at"), millis(tick))
    )
    timeline = (
        union_by_name(outcome_counts, decision_ticks)
        .withColumn(
            "slice",
            floor_div("tick", ticks_per_bucket)
            - F.when(F.col("enters"), 1).otherwise(0),
        )
        .withColumns(
            {
                "tick": F.pmod("tick", ticks_per_bucket),
                "_hash": sort_prefix(TIME_BUCKET_KEY),
            }
        )
    )

    window_spec = Window.partitionBy("_hash", *TIME_BUCKET_KEY).orderBy("tick")
    running_frame = window_spec.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_in_window(name: str) -> Column:
        initial_count = F.sum(F.when(~F.col("enters"), F.col(name))).over(bucket_frame)
        net_change = F.sum(
            F.when(F.col("enters"), F.col(name)).otherwise(-F.col(name))
        ).over(running_frame)
        return or_default(initial_count, 0) + or_default(net_change, 0)

    return (
        timeline.withColumns({name: count_in_window(name) for name in outcome_names})
        .filter(F.col("enters").isNull())
        .select(
            *DECISION_KEY,
            "purchases",
            "opens",
            (F.col("unsubscribes") > 0).alias("unsubscribed"),
            reward_for_outcomes(
                {name: F.col(name) > 0 for name in outcome_names}
            ).alias("reward"),
            *decisions.drop(*DECISION_KEY).columns,
        )
    )

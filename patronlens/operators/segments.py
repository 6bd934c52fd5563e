"""Reports on the versioned segment membership table."""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.domain import MEMBERSHIP_KEY, PROFILE_KEY
from patronlens.functions.columns import lookup
from patronlens.functions.numbers import rounded_ratio
from patronlens.operators.grouping import aggregate, latest_per_key, top_per_group
from patronlens.operators.joins import splittable_join
from patronlens.operators.segment_rules import STANDARD_RULES, Rule
from patronlens.operators.timelines import as_of_join

# The latest evaluation is current. Ties within the same second resolve to in_segment = 1.
VERSION_ORDER = ["evaluated_at", "in_segment"]

# Evaluation times have second precision, so a time bucket holds at most 604,800 of them per key.
_EVALUATION_BUCKET_WIDTH = timedelta(days=7)


def is_member() -> Column:
    return F.col("in_segment") == 1


def current_membership(membership: DataFrame) -> DataFrame:
    """Return the latest evaluation for each profile and segment."""
    return latest_per_key(membership, MEMBERSHIP_KEY, VERSION_ORDER)


def current_members(membership: DataFrame, *segments: str) -> DataFrame:
    """Return the current members of ``segments``, or of all segments if none are given."""
    if segments:
        membership = membership.filter(F.col("segment_name").isin(*segments))
    return current_membership(membership).filter(is_member())


def members_of_any(membership: DataFrame, segments: Iterable[str]) -> DataFrame:
    """Return one row per profile in any of ``segments``, listing its matching segments. Uses a single shuffle."""
    segment_col = F.col("segment_name")
    segment_names = sorted(set(segments))

    def name_if_member(segment: str) -> Column:
        return F.when(
            F.max(F.when(segment_col == segment, F.struct(*VERSION_ORDER)))[
                "in_segment"
            ]
            == 1,
            segment,
        )

    matches = F.array_compact(F.array(*map(name_if_member, segment_names))).alias(
        "segments"
    )
    return aggregate(
        membership.filter(segment_col.isin(segment_names)), PROFILE_KEY, matches
    ).filter(F.size("segments") > 0)


def sizes(
    membership: DataFrame, rules: Mapping[str, Rule] = STANDARD_RULES
) -> DataFrame:
    """Return each segment's member count, percentage of distinct customer IDs, size rank and rule description."""
    customer_count = membership.select(F.count_distinct("customer_id")).scalar()
    segment_counts = (
        current_membership(membership)
        .groupBy("segment_name")
        .agg(
            F.count_if(is_member()).alias("member_count"),
            F.count("*").alias("evaluated_count"),
        )
        .withColumn("total_profiles", customer_count)
    )
    rule_text = lookup(
        "segment_name", {name: rule.text for name, rule in rules.items()}
    )
    return segment_counts.withColumns(
        {
            "percentage": rounded_ratio(
                100 * F.col("member_count"), F.col("total_profiles"), 1
            ),
            "size_rank": F.row_number().over(
                Window.orderBy(F.desc("member_count"), "segment_name")
            ),
            "rule_text": rule_text.otherwise("Unknown condition"),
        }
    )


def get_latest_members(membership: DataFrame, limit: int = 100) -> DataFrame:
    """Return each segment's ``limit`` most recently evaluated current members, with row numbers."""
    order_by = [F.desc("evaluated_at"), *PROFILE_KEY]
    latest_members = top_per_group(
        current_members(membership), ["segment_name"], order_by, limit
    )
    return latest_members.select("segment_name", "row_no", *PROFILE_KEY, "evaluated_at")


def segment_lists(membership: DataFrame) -> DataFrame:
    """List the segments that each evaluated profile is and is not currently a member of."""

    def collect_segments(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("segment_name"))))

    return aggregate(
        current_membership(membership),
        PROFILE_KEY,
        collect_segments(is_member()).alias("member_of"),
        collect_segments(~is_member()).alias("not_member_of"),
        F.max("evaluated_at").alias("last_evaluated_at"),
    )


def membership_intervals(membership: DataFrame) -> DataFrame:
    """Collapse consecutive member evaluations into intervals by grouping on the next non-member evaluation."""
    history = _deduplicate_evaluations(membership)
    members = history.filter(is_member()).drop("in_segment")
    exits = (
        history.filter(~is_member())
        .drop("in_segment")
        .withColumn("exited_at", F.col("evaluated_at"))
    )
    return (
        as_of_join(
            members,
            exits,
            MEMBERSHIP_KEY,
            "evaluated_at",
            slice_width=_EVALUATION_BUCKET_WIDTH,
            forward=True,
        )
        .groupBy(*MEMBERSHIP_KEY, "exited_at")
        .agg(
            F.min("evaluated_at").alias("entered_at"), F.count("*").alias("evaluations")
        )
        .select(*MEMBERSHIP_KEY, "entered_at", "exited_at", "evaluations")
    )


def join_segments_as_of(
    df: DataFrame, membership: DataFrame, time_col: str, max_columns: int = 48
) -> DataFrame:
    """Join each row to every ``segment_name`` that its profile belonged to as of ``time_col``.

    With at most ``max_columns`` segments, membership is pivoted so the as-of join looks up each row only once.
    Otherwise, each row is looked up once per segment that its profile has ever belonged to.
    """
    segments = [
        name
        for (name,) in membership.select("segment_name")
        .distinct()
        .head(max_columns + 1)
    ]
    if 0 < len(segments) <= max_columns:
        joined = _join_pivoted_membership(df, membership, time_col, segments)
    else:
        member_keys = membership.filter(is_member()).select(*MEMBERSHIP_KEY).distinct()
        history = _deduplicate_evaluations(membership).withColumnRenamed(
            "evaluated_at", time_col
        )
        candidates = splittable_join(df, member_keys, PROFILE_KEY)
        joined = as_of_join(
            candidates,
            history,
            MEMBERSHIP_KEY,
            time_col,
            slice_width=_EVALUATION_BUCKET_WIDTH,
        )
    return joined.filter(is_member()).select(*df.columns, "segment_name")


def _join_pivoted_membership(
    df: DataFrame, membership: DataFrame, time_col: str, segments: list[str]
) -> DataFrame:
    flag_cols = [f"_flag_{index}" for index in range(len(segments))]
    flag_aggs = [
        F.max(F.when(F.col("segment_name") == name, F.col("in_segment")))
        for name in segments
    ]
    history = (
        membership.groupBy(*PROFILE_KEY, "evaluated_at")
        .agg(*flag_aggs)
        .toDF(*PROFILE_KEY, time_col, *flag_cols)
    )
    flags_by_segment = F.map_from_arrays(F.lit(segments), F.array(*flag_cols))
    return as_of_join(
        df, history, PROFILE_KEY, time_col, slice_width=_EVALUATION_BUCKET_WIDTH
    ).select(
        *df.columns, F.explode(flags_by_segment).alias("segment_name", "in_segment")
    )


def _deduplicate_evaluations(membership: DataFrame) -> DataFrame:
    """Keep one row per profile, segment and evaluation time, preferring ``in_segment = 1``."""
    return membership.groupBy(*MEMBERSHIP_KEY, "evaluated_at").agg(
        F.max("in_segment").alias("in_segment")
    )


def compute_overlap(membership: DataFrame) -> DataFrame:
    """Compute shared member counts and Jaccard similarity between each merchant's segments.

    Customers are pre-aggregated by segment combination, so pairs are generated once per combination
    (at most 127 for seven segments) rather than once per customer.
    """
    segments = F.sort_array(F.collect_list("segment_name")).alias("segments")
    combinations = (
        aggregate(current_members(membership), PROFILE_KEY, segments)
        .groupBy("account_id", "segments")
        .count()
    )
    segment_a = F.col("segment_a")
    segment_b = F.col("segment_b")
    pair_counts = (
        combinations.withColumn("segment_a", F.explode("segments"))
        .withColumn("segment_b", F.explode("segments"))
        .groupBy("account_id", "segment_a", "segment_b")
        .agg(F.sum("count").alias("both_count"))
        .repartition("account_id")
    )

    def segment_size(segment: Column) -> Column:
        return F.max(F.when(segment_a == segment_b, F.col("both_count"))).over(
            Window.partitionBy("account_id", segment)
        )

    return (
        pair_counts.withColumn(
            "either_count",
            segment_size(segment_a) + segment_size(segment_b) - F.col("both_count"),
        )
        .filter(segment_a < segment_b)
        .withColumn("jaccard", F.col("both_count") / F.col("either_count"))
    )

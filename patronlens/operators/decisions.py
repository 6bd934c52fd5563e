"""Bandit arm selection for each customer.

``candidates`` must contain the eight model features as doubles. All arms are scored within each row, so
selection requires no join or shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import DISCOUNT_ARMS, MODEL_FEATURES, PROFILE_KEY
from patronlens.functions.beta import MIN_PROBABILITY, beta_draws, win_probabilities
from patronlens.functions.columns import evaluate_once
from patronlens.functions.times import timestamp_literal
from patronlens.operators.arms import Arm

# Expected scores within this tolerance are tied, so floating-point summation order cannot affect the selection.
TIE_TOLERANCE = 1e-9


def feature_snapshot() -> Column:
    """Serialize the model features as a JSON object for the decision log."""
    return F.to_json(F.struct(*MODEL_FEATURES))


def decision_time(as_of: datetime) -> Column:
    """Return ``as_of`` as the ``decided_at`` column, truncated to seconds to match the decision log."""
    return timestamp_literal(as_of.replace(microsecond=0)).alias("decided_at")


def choose_greedily(candidates: DataFrame, arms: Sequence[Arm]) -> DataFrame:
    """Add ``arm_chosen``, ``linear_score`` and ``score`` for the first arm with the highest expected score."""
    linear_scores = F.col("_linear")
    scores = [
        linear_scores[index] + arm.expected_draw for index, arm in enumerate(arms)
    ]
    best_indices = [
        F.when(score >= F.col("_best") - TIE_TOLERANCE, index)
        for index, score in enumerate(scores)
    ]
    chosen_index = F.col("_winner")
    return (
        candidates.withColumn("_linear", _linear_scores(arms))
        .withColumn("_best", F.array_max(F.array(*scores)))
        .withColumn("_winner", evaluate_once(F.coalesce(*best_indices)))
        .select(
            *candidates.columns,
            F.lit([arm.name for arm in arms])[chosen_index].alias("arm_chosen"),
            linear_scores[chosen_index].alias("linear_score"),
            F.array(*scores)[chosen_index].alias("score"),
        )
    )


def choose_by_sampling(
    candidates: DataFrame,
    arms: Sequence[Arm],
    seed: int,
    *,
    draw_by: Sequence[str] = tuple(PROFILE_KEY),
    no_discount: Column | None = None,
) -> DataFrame:
    """Add the Thompson-sampled ``arm_chosen``, its ``score`` rounded to four decimals, and per-arm ``reasoning``.

    Draws are deterministic given the seed, the ``draw_by`` columns and the arm name. Discount arms are
    excluded for rows where ``no_discount`` is true.
    """
    seeds = F.array(
        *(F.xxhash64(F.lit(seed), *draw_by, F.lit(arm.name)) for arm in arms)
    )
    scored = candidates.withColumns(
        {
            "_linear": _linear_scores(arms),
            "_draws": beta_draws(seeds, _beta_shape_parameters(arms)),
        }
    )
    arm_scores, eligible_scores = [], []
    for index, arm in enumerate(arms):
        linear_score = F.col("_linear")[index]
        draw = F.col("_draws")[index]
        arm_scores.append(
            F.struct(
                F.lit(arm.name).alias("arm"),
                linear_score.alias("linear_score"),
                draw.alias("beta_draw"),
                (linear_score + draw).alias("combined_score"),
            )
        )
        is_restricted = no_discount is not None and arm.name in DISCOUNT_ARMS
        eligible_scores.append(
            F.when(~no_discount, linear_score + draw)
            if is_restricted
            else linear_score + draw
        )
    best_score = F.array_max("_contenders")
    chosen_index = F.array_position("_contenders", best_score).cast("int") - 1
    return scored.withColumn("_contenders", F.array(*eligible_scores)).select(
        *candidates.columns,
        F.lit([arm.name for arm in arms])[chosen_index].alias("arm_chosen"),
        F.round(best_score, 4).alias("score"),
        F.array(*arm_scores).alias("reasoning"),
    )


def explain_decisions(decisions: DataFrame) -> DataFrame:
    """Explode sampled decisions into one row per arm, with the arm's scores and a ``chosen`` flag."""
    arm_scores = decisions.select(*PROFILE_KEY, "arm_chosen", F.inline("reasoning"))
    return arm_scores.withColumn("chosen", F.col("arm") == F.col("arm_chosen")).drop(
        "arm_chosen"
    )


def chosen_linear_score() -> Column:
    """Extract the chosen arm's ``linear_score`` from a sampled decision."""
    chosen = F.filter(
        "reasoning", lambda arm_score: arm_score["arm"] == F.col("arm_chosen")
    )
    return F.get(chosen, 0)["linear_score"].alias("linear_score")


def chosen_probability(arms: Sequence[Arm]) -> Column:
    """Return the chosen arm's propensity, floored at ``MIN_PROBABILITY`` since it cannot be 0 for a sampled arm."""
    chosen_index = (
        F.array_position(F.lit([arm.name for arm in arms]), F.col("arm_chosen")).cast(
            "int"
        )
        - 1
    )
    probabilities = win_probabilities(
        F.col("reasoning.linear_score"), _beta_shape_parameters(arms)
    )
    return F.greatest(probabilities[chosen_index], F.lit(MIN_PROBABILITY))


def choice_probabilities(candidates: DataFrame, arms: Sequence[Arm]) -> DataFrame:
    """Compute the Thompson sampling selection probability per profile and arm by numerical integration."""
    arm_probabilities = [
        F.struct(
            F.lit(arm.name).alias("arm"),
            F.col("linear")[index].alias("linear_score"),
            F.col("chances")[index].alias("probability"),
        )
        for index, arm in enumerate(arms)
    ]
    return (
        candidates.select(*PROFILE_KEY, _linear_scores(arms).alias("linear"))
        .withColumn(
            "chances", win_probabilities(F.col("linear"), _beta_shape_parameters(arms))
        )
        .select(*PROFILE_KEY, F.inline(F.array(*arm_probabilities)))
    )


def _linear_scores(arms: Sequence[Arm]) -> Column:
    return F.array(*(arm.linear_score() for arm in arms))


def _beta_shape_parameters(arms: Sequence[Arm]) -> list[tuple[float, float]]:
    return [(arm.alpha, arm.beta) for arm in arms]

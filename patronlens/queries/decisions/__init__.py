"""Choosing actions, comparing policies, and reading the decision log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.domain import DEFAULT_SEED, PROFILE_KEY
from patronlens.operators import decision_reports, decisions, policies
from patronlens.operators.feature_store import with_model_features
from patronlens.operators.segments import current_members, members_of_any
from patronlens.plans.bandit_cycle import (
    decide,
    decide_for_audience,
    decide_with_propensities,
)
from patronlens.plans.policy_comparison import compare_policies
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs, open_output


def thompson_decision_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    seed: int = DEFAULT_SEED,
    context: str = "batch",
    audience: DataFrame | None = None,
) -> DataFrame:
    """Choose and log an action for every live profile, or an audience, by Thompson sampling; return all scores."""
    inputs = Inputs(spark, data_dir)
    decision_args = (
        inputs.profiles(as_of),
        inputs.arms(),
        open_output(spark, output),
        as_of,
        seed,
        context,
    )
    result = (
        decide(*decision_args)
        if audience is None
        else decide_for_audience(audience, *decision_args)
    )
    return decisions.explain_decisions(result.rows)


def audience_decision_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    seed: int = DEFAULT_SEED,
    context: str = "win_back",
    segments: Sequence[str] = ("cart_abandoners", "at_risk"),
    account: str | None = None,
    customers: Sequence[str] = (),
    audience: DataFrame | None = None,
) -> DataFrame:
    """Choose and log actions for ``audience``, falling back to an account's ``customers``, then to ``segments``."""
    inputs = Inputs(spark, data_dir)
    if audience is None:
        audience = (
            _named(spark, account, customers)
            if customers
            else members_of_any(inputs.membership(), segments)
        )
    if account is not None:
        audience = audience.filter(F.col("account_id") == account)
    result = decide_for_audience(
        audience,
        inputs.profiles(as_of),
        inputs.arms(),
        open_output(spark, output),
        as_of,
        seed,
        context,
    )
    return result.rows.select(
        *PROFILE_KEY,
        "context",
        "decided_at",
        "has_features",
        "arm_chosen",
        decisions.chosen_linear_score(),
        "score",
    )


def decision_propensity_logging(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    seed: int = DEFAULT_SEED,
    context: str = "batch",
) -> DataFrame:
    """Log a Thompson sampling decision and its propensity for every live profile, for off-policy evaluation."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_output(spark, output)
    return decide_with_propensities(
        inputs.profiles(as_of), inputs.arms(), warehouse, as_of, seed, context
    ).rows


def greedy_decisions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Choose each customer's action by highest expected score under the deployed model, without exploration."""
    inputs = Inputs(spark, data_dir)
    chosen = decisions.choose_greedily(
        with_model_features(inputs.profiles(as_of)), inputs.arms()
    )
    return chosen.select(*PROFILE_KEY, "arm_chosen", "linear_score", "score")


def normalised_decisions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Choose each customer's action with the fixed pre-trained policy, which normalises features first."""
    chosen = policies.choose_pretrained(Inputs(spark, data_dir).profiles(as_of))
    return chosen.select(*PROFILE_KEY, "arm_chosen", "score")


def arm_choice_probabilities(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute the probability that Thompson sampling selects each action for each customer."""
    inputs = Inputs(spark, data_dir)
    return decisions.choice_probabilities(
        with_model_features(inputs.profiles(as_of)), inputs.arms()
    )


def send_volume_forecast(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Forecast the next cycle's send volume and cost per merchant and action."""
    inputs = Inputs(spark, data_dir)
    return policies.forecast_sends(
        with_model_features(inputs.profiles(as_of)), inputs.arms()
    )


def expected_conversion(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute the conversion probability per customer and action from the fixed response table."""
    return policies.expected_conversion(Inputs(spark, data_dir).profiles(as_of))


def policy_comparison_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF,
    segment: str = "at_risk",
) -> DataFrame:
    """Compare a segment-wide discount with personalised actions for each merchant."""
    inputs = Inputs(spark, data_dir)
    return compare_policies(
        inputs.membership(),
        inputs.profiles(as_of),
        open_output(spark, output),
        as_of,
        segment,
    ).rows


def policy_arm_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    segment: str = "at_risk",
) -> DataFrame:
    """Compute each policy's action distribution and expected conversions for a segment, per merchant."""
    inputs = Inputs(spark, data_dir)
    members = current_members(inputs.membership(), segment)
    return policies.arm_mix(
        inputs.profiles(as_of).join(members, PROFILE_KEY, "left_semi")
    )


def decision_history(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return each customer's latest decisions with their rewards."""
    inputs = Inputs(spark, data_dir)
    return decision_reports.history(inputs.decisions(), inputs.rewards(), limit)


def recent_decisions(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the latest decisions across all merchants."""
    return decision_reports.get_latest_decisions(
        Inputs(spark, data_dir).decisions(), limit
    )


def recent_contact_check(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF, days: int = 7
) -> DataFrame:
    """Report whether each customer had a decision in the last ``days`` days and, if so, its time and action."""
    return decision_reports.recent_contact(
        Inputs(spark, data_dir).decisions(), as_of, days
    )


def _named(
    spark: SparkSession, account_id: str | None, customer_ids: Sequence[str]
) -> DataFrame:
    if account_id is None:
        raise ValueError("customers can be named only together with their account")
    return (
        spark.range(1)
        .select(F.lit(account_id), F.explode(F.lit(list(customer_ids))))
        .toDF(*PROFILE_KEY)
    )

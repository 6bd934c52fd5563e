"""Training the bandit on logged rewards."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import learning
from patronlens.operators.arms import Arm, load_models
from patronlens.operators.rewards import all_outcomes, current_rewards
from patronlens.plans.bandit_cycle import learn
from patronlens.plans.policy_evaluation import evaluate_models
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs, open_output
from patronlens.sources.tables import CANDIDATE_MODELS, DECISION_PROPENSITIES


def bandit_learning_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Finalise rewards for due decisions, refit each arm's Beta parameters and weights, and store the new model."""
    inputs = Inputs(spark, data_dir)
    outcomes = all_outcomes(inputs.events(), inputs.counters())
    model = learn(
        inputs.decisions(),
        inputs.rewards(),
        outcomes,
        inputs.arms(),
        open_output(spark, output),
        as_of,
    )
    return learning.explode_weights(model.rows).select(
        "arm", "feature", "weight", "alpha", "beta", "observations"
    )


def arm_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each action's Beta parameters and expected win rate from all logged rewards."""
    inputs = Inputs(spark, data_dir)
    return learning.arm_statistics(current_rewards(inputs.rewards()), inputs.arms())


def arm_weight_refit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Refit each action's weights by recency-weighted ridge regression, and return them with their deltas."""
    inputs = Inputs(spark, data_dir)
    weights = learning.explode_weights(
        learning.refit_weights(_load_observations(inputs), inputs.arms(), as_of)
    )
    return weights.select("arm", "feature", "weight", "observations", "weight_delta")


def account_arm_weight_refit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Fit weights separately per merchant, so that large merchants do not dominate the policy for the rest."""
    inputs = Inputs(spark, data_dir)
    return learning.refit_per_account(_load_observations(inputs), inputs.arms(), as_of)


def bandit_weekly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining by replaying the logged decisions that match the policy's choice."""
    inputs = Inputs(spark, data_dir)
    return learning.weekly_replay(_load_observations(inputs), inputs.arms())


def policy_off_policy_value(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Mapping[str, Sequence[Arm]] | None = None
) -> DataFrame:
    """Estimate each candidate model's reward by off-policy evaluation: overall, per merchant and per campaign."""
    inputs = Inputs(spark, data_dir)
    models = load_models(inputs.read(CANDIDATE_MODELS)) if models is None else models
    return evaluate_models(
        inputs.decisions(),
        inputs.rewards(),
        inputs.read(DECISION_PROPENSITIES),
        inputs.arms(),
        models,
    ).rows


def _load_observations(inputs: Inputs) -> DataFrame:
    return learning.observations(inputs.decisions(), current_rewards(inputs.rewards()))

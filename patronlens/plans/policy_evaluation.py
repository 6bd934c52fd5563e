"""Off-policy evaluation of candidate models on logged data before deployment. Nothing is written to the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.arms import Arm
from patronlens.operators.off_policy import (
    EXCLUSION_REASONS,
    logged_choices,
    estimate_policy_values,
)
from patronlens.operators.rewards import current_rewards
from patronlens.plans.runs import JobResult, finish_run
from patronlens.sources.scratch import materialize


def evaluate_models(
    decisions: DataFrame,
    rewards: DataFrame,
    propensities: DataFrame,
    deployed_arms: Sequence[Arm],
    candidates: Mapping[str, Sequence[Arm]],
) -> JobResult:
    """Estimate each candidate's policy value, and report counts of the decisions used and those excluded, by reason."""
    choices = materialize(
        logged_choices(decisions, current_rewards(rewards), propensities, deployed_arms)
    )
    reason = F.col("left_out")
    included = choices.filter(reason.isNull())
    excluded = {name: choices.filter(reason == name) for name in EXCLUSION_REASONS}
    return finish_run(
        "model-evaluation",
        estimate_policy_values(choices, candidates),
        used=included,
        **excluded
    )

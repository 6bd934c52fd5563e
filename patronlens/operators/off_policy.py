"""Off-policy evaluation: estimate a model's reward from another policy's logged decisions and propensities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import DECISION_KEY, MODEL_FEATURES
from patronlens.functions.columns import lookup, or_default
from patronlens.operators.arms import Arm, is_known_arm
from patronlens.operators.decisions import choose_greedily
from patronlens.operators.grouping import latest_per_key
from patronlens.operators.joins import splittable_join
from patronlens.operators.learning import has_all_features, parse_decisions

# Reasons for excluding a decision from evaluation, in the order they are checked.
EXCLUSION_REASONS = ("unknown_arm", "unreadable_snapshot", "no_reward", "no_propensity")

# Estimates below this magnitude are treated as rounding error.
_ZERO_TOLERANCE = 1e-9


def logged_choices(
    decisions: DataFrame,
    rewards: DataFrame,
    propensities: DataFrame,
    arms: Sequence[Arm],
) -> DataFrame:
    """Return distinct decisions with features, current reward, propensity and any exclusion reason (``left_out``)."""
    valid_propensities = propensities.filter(
        (F.col("propensity") > 0) & (F.col("propensity") <= 1)
    )
    latest_propensities = latest_per_key(valid_propensities, DECISION_KEY, ["entry_id"])
    feedback = rewards.select(*DECISION_KEY, "reward").join(
        latest_propensities, DECISION_KEY, "left"
    )
    conditions = (
        ~is_known_arm(arms),
        ~has_all_features(),
        F.col("reward").isNull(),
        F.col("propensity").isNull(),
    )
    exclusion = F.coalesce(
        *(
            F.when(condition, reason)
            for condition, reason in zip(conditions, EXCLUSION_REASONS)
        )
    )
    return splittable_join(
        parse_decisions(decisions), feedback, DECISION_KEY, "left"
    ).select(
        "account_id",
        "campaign_id",
        "arm_chosen",
        *MODEL_FEATURES,
        "reward",
        "propensity",
        exclusion.alias("left_out"),
    )


def estimate_policy_values(
    choices: DataFrame, models: Mapping[str, Sequence[Arm]]
) -> DataFrame:
    """Estimate each model's mean reward from the valid ``choices``: overall, per merchant and per campaign.

    The importance weight is the inverse propensity if the model selects the logged arm, and 0 otherwise.
    ``ips_value`` (inverse propensity scoring) is the mean weighted reward, which is unbiased but has high variance.
    ``snips_value`` (self-normalized IPS) divides by the sum of weights instead of the row count.
    ``dr_value`` (doubly robust) weights only the residual from the arm's mean reward.
    ``effective_size`` is the effective sample size.
    """
    valid_df = choices.filter(F.col("left_out").isNull()).withColumnRenamed(
        "arm_chosen", "logged_arm"
    )
    # Collects only one row per arm of the deployed model.
    arm_means = dict(valid_df.groupBy("logged_arm").avg("reward").collect())
    scored = valid_df.withColumn(
        "picks", F.array().cast("array<struct<model_name: string, pick: string>>")
    )
    for name, arms in models.items():
        choice = F.struct(
            F.lit(name).alias("model_name"), F.col("arm_chosen").alias("pick")
        )
        scored = choose_greedily(scored, arms).select(
            *valid_df.columns, F.array_append("picks", choice).alias("picks")
        )

    scopes = F.create_map(
        F.lit("all"),
        F.lit(""),
        F.lit("account"),
        "account_id",
        F.lit("campaign"),
        "campaign_id",
    )
    reward, weight = F.col("reward"), F.col("weight")
    expected_reward = (
        or_default(lookup("pick", arm_means), 0.0) if arm_means else F.lit(0.0)
    )
    estimates = {
        "logged_value": F.avg(reward),
        "ips_value": F.avg(weight * reward),
        "ips_error": F.stddev_samp(weight * reward) / F.sqrt(F.count("*")),
        "snips_value": F.try_divide(F.sum(weight * reward), F.sum(weight)),
        "effective_size": F.try_divide(F.sum(weight) ** 2, F.sum(weight**2)),
        "dr_value": F.avg(expected_reward + weight * (reward - expected_reward)),
    }
    return (
        scored.select("*", F.inline("picks"))
        .withColumn(
            "weight",
            F.when(
                F.col("pick") == F.col("logged_arm"), 1 / F.col("propensity")
            ).otherwise(0.0),
        )
        .select("*", F.explode(scopes).alias("scope", "scope_id"))
        .filter(F.col("scope_id").isNotNull())
        .groupBy("model_name", "scope", "scope_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(weight > 0).alias("matched"),
            *(
                _zero_if_negligible(estimate).alias(name)
                for name, estimate in estimates.items()
            ),
        )
    )


def _zero_if_negligible(estimate: Column) -> Column:
    return F.when(F.abs(estimate) < _ZERO_TOLERANCE, 0.0).otherwise(estimate)

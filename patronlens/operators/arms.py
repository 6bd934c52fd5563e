"""The bandit model: linear weights and Beta distribution parameters for each arm."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronlens.domain import ARMS, DEFAULT_SEED, MODEL_FEATURES

# Models are embedded in query plans as literals, so their size is validated on load.
MAX_ARMS = 20
MAX_MODELS = 25


@dataclass(frozen=True)
class Arm:
    """A bandit action with one weight per model feature. Ties are broken by the lowest ``order``."""

    name: str
    order: int
    weights: tuple[float, ...]
    alpha: float = 1.0
    beta: float = 1.0

    @property
    def expected_draw(self) -> float:
        return self.alpha / (self.alpha + self.beta)

    def linear_score(self) -> Column:
        """Return the dot product of the weights and the row's model features."""
        terms = zip(MODEL_FEATURES, self.weights, strict=True)
        return F.expr(
            " + ".join(
                f"{feature} * double('{float(weight)!r}')" for feature, weight in terms
            )
        )

    def as_struct(self) -> Column:
        """Return the arm as a struct matching the ``bandit_arms`` table schema."""
        return F.struct(
            F.lit(self.name).alias("arm"),
            F.lit(self.order).alias("arm_order"),
            F.lit([float(weight) for weight in self.weights]).alias("weights"),
            F.lit(float(self.alpha)).alias("alpha"),
            F.lit(float(self.beta)).alias("beta"),
        )


def load_arms(bandit_arms: DataFrame) -> list[Arm]:
    """Load the stored model's arms, sorted by ``arm_order``."""
    rows = bandit_arms.orderBy("arm_order", "arm").limit(MAX_ARMS + 1).collect()
    if not 1 <= len(rows) <= MAX_ARMS:
        raise ValueError(f"a model needs between 1 and {MAX_ARMS} arms")
    return list(map(_row_to_arm, rows))


def load_models(candidate_models: DataFrame) -> dict[str, list[Arm]]:
    """Load the candidate models keyed by name, each with its arms sorted by ``arm_order``."""
    models = {}
    for row in (
        candidate_models.orderBy("model_name", "arm_order", "arm")
        .limit(MAX_MODELS * MAX_ARMS + 1)
        .collect()
    ):
        models.setdefault(row.model_name, []).append(_row_to_arm(row))
    if len(models) > MAX_MODELS or any(
        len(arms) > MAX_ARMS for arms in models.values()
    ):
        raise ValueError(
            f"at most {MAX_MODELS} models of {MAX_ARMS} arms can be compared at once"
        )
    return models


def _row_to_arm(row: Row) -> Arm:
    return Arm(row.arm, row.arm_order, tuple(row.weights), row.alpha, row.beta)


def initialize_arms(seed: int = DEFAULT_SEED) -> list[Arm]:
    """Create an initial model with uniform Beta priors and small random weights."""
    weights = (
        np.random.default_rng(seed)
        .normal(scale=0.1, size=(len(ARMS), len(MODEL_FEATURES)))
        .tolist()
    )
    return [
        Arm(name, index + 1, tuple(weights[index])) for index, name in enumerate(ARMS)
    ]


def create_arms_table(spark: SparkSession, arms: Sequence[Arm]) -> DataFrame:
    """Convert the arms to a DataFrame with the ``bandit_arms`` table schema."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*(arm.as_struct() for arm in arms)))
    )


def is_known_arm(arms: Sequence[Arm]) -> Column:
    return F.col("arm_chosen").isin([arm.name for arm in arms])


def fill_missing_arms(
    metrics_df: DataFrame, arms: Sequence[Arm], keys: Sequence[str] = ()
) -> DataFrame:
    """Expand ``metrics_df``, keyed by ``keys`` and ``arm_chosen``, to one row per key and model arm.

    The result has the ``bandit_arms`` columns plus the metric columns, which are null for arms with no data.
    """
    metric_cols = [
        column for column in metrics_df.columns if column not in (*keys, "arm_chosen")
    ]
    metrics_by_arm = F.map_from_entries(
        F.collect_list(F.struct("arm_chosen", F.struct(*metric_cols)))
    )
    return (
        metrics_df.filter(is_known_arm(arms))
        .groupBy(*keys)
        .agg(metrics_by_arm.alias("by_arm"))
        .select("*", F.inline(F.array(*(arm.as_struct() for arm in arms))))
        .withColumns(
            {name: F.try_element_at("by_arm", "arm")[name] for name in metric_cols}
        )
        .drop("by_arm")
    )

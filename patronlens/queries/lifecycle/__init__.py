"""Per-merchant lifecycle states: current distribution, weekly transitions and projections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import lifecycle
from patronlens.operators.lifecycle import QUARTER_WEEKS
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs


def lifecycle_distribution(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Count each merchant's customers per lifecycle state, with their share and mean churn risk."""
    return lifecycle.state_distribution(Inputs(spark, data_dir).profiles(as_of))


def lifecycle_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    weeks: int = QUARTER_WEEKS,
) -> DataFrame:
    """Compute week-over-week lifecycle state transitions for each merchant's customers."""
    return lifecycle.transitions(Inputs(spark, data_dir).events(), as_of, weeks)


def lifecycle_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    weeks: int = QUARTER_WEEKS,
    weeks_ahead: int = QUARTER_WEEKS,
) -> DataFrame:
    """Project each merchant's lifecycle distribution over the coming weeks, assuming constant transition rates."""
    return lifecycle.project_state_counts(
        Inputs(spark, data_dir).events(), as_of, weeks, weeks_ahead
    )

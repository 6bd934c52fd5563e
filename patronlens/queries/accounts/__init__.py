"""Per-merchant metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import accounts
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs
from patronlens.sources.tables import ACCOUNT_METRICS


def account_metrics_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stored value of every merchant metric."""
    return accounts.current_metrics(Inputs(spark, data_dir).read(ACCOUNT_METRICS))


def account_metrics_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming job's running totals from event history, for reconciliation or recovery."""
    return accounts.cumulative_metrics(Inputs(spark, data_dir).events())


def account_metrics_windowed(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute each merchant's events in the last hour, sends today, and seven-day customers and revenue."""
    return accounts.windowed_metrics(Inputs(spark, data_dir).events(), as_of)


def account_metrics_daily(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute each merchant's daily metrics over the full history, with exact seven-day active customer counts."""
    return accounts.daily_metrics(Inputs(spark, data_dir).events(), as_of)


def active_customers_approx(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Estimate daily, weekly and monthly active customers per merchant and day."""
    return accounts.approximate_active_customers(
        Inputs(spark, data_dir).events(), as_of
    )


def event_mix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's event type distribution, with observed and expected rates per customer-day."""
    return accounts.event_type_distribution(Inputs(spark, data_dir).events())

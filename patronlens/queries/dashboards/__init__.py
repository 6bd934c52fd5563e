"""Dashboard KPIs, the customer directory and the profile page."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import dashboards
from patronlens.queries.inputs import SAMPLE_AS_OF, Inputs


def dashboard_stats_stored(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute the four dashboard KPIs from stored features, membership and counters, without reading events."""
    inputs = Inputs(spark, data_dir)
    return dashboards.stored_stats(
        inputs.feature_store(), inputs.membership(), inputs.counters(), as_of
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Compute the four dashboard KPIs with actual event counts and revenue, per merchant and overall."""
    inputs = Inputs(spark, data_dir)
    return dashboards.kpis(
        inputs.profiles(as_of), inputs.membership(), inputs.events(), as_of
    )


def customer_search_page(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SAMPLE_AS_OF,
    search: str = "1:CUST",
    page_size: int = 50,
) -> DataFrame:
    """Return all customers whose id contains the search text, paginated and with their summary features."""
    return dashboards.search_profiles(
        Inputs(spark, data_dir).profiles(as_of), search, page_size
    )


def customer_profile_view(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SAMPLE_AS_OF
) -> DataFrame:
    """Return one row per customer with their features, segments and decisions."""
    inputs = Inputs(spark, data_dir)
    return dashboards.profile_view(
        inputs.profiles(as_of), inputs.membership(), inputs.decisions()
    )

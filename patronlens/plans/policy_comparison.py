"""Estimate the uplift of per-customer arm selection over a uniform discount for a segment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.domain import PROFILE_KEY
from patronlens.operators import policies
from patronlens.operators.segments import current_members
from patronlens.plans.runs import JobResult, finish_run, run_label
from patronlens.sources.tables import Table
from patronlens.sources.warehouse import Warehouse

# The has_features=false partition holds the segment members excluded from the comparison.
POLICY_AUDIENCE = Table("policy_audience", partitioned_by=("has_features",))
POLICY_ARM_MIX = Table("policy_arm_mix")


def compare_policies(
    membership: DataFrame,
    profiles: DataFrame,
    output: Warehouse,
    as_of: datetime,
    segment: str = "at_risk",
) -> JobResult:
    """Store the segment's audience and each policy's arm distribution, and return the comparison per merchant."""
    label = run_label("policies", as_of, segment)
    members = current_members(membership, segment).select(*PROFILE_KEY)
    member_profiles = members.join(
        profiles.withColumn("has_features", F.lit(True)), PROFILE_KEY, "left"
    )
    audience = output.append(
        POLICY_AUDIENCE, member_profiles.fillna({"has_features": False}), label
    )
    arm_distribution = output.append(
        POLICY_ARM_MIX, policies.arm_mix(audience.filter("has_features")), label
    )
    excluded_members = audience.filter(~F.col("has_features"))
    return finish_run(
        label,
        policies.compare_to_baseline(arm_distribution),
        members_without_features=excluded_members,
    )

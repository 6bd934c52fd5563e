"""Choose an action as soon as a customer abandons a cart, subject to a frequency cap."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import CART_ABANDONED, PROFILE_KEY
from patronlens.functions.columns import or_default
from patronlens.operators.arms import Arm
from patronlens.operators.audiences import is_suppressed
from patronlens.operators.decisions import choose_greedily, feature_snapshot
from patronlens.operators.events import is_type
from patronlens.operators.feature_store import with_model_features
from patronlens.operators.joins import KeyFilter, splittable_join
from patronlens.operators.timelines import space_out
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import DECISION_LOG
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.runner import MicroBatch, start_query

# Same schema as the decision log, but stored separately because only this job's decisions count towards its cap.
CART_DECISIONS = replace(DECISION_LOG, name="cart_decisions")

FREQUENCY_CAP = timedelta(days=7)


def start(
    events: DataFrame,
    profiles: DataFrame,
    arms: Sequence[Arm],
    output: Warehouse,
    checkpoint: str,
    cooldown: timedelta = FREQUENCY_CAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Log a greedy decision for each cart that arrives more than ``cooldown`` after the profile's last decision.

    Events must be in arrival order. The log is the job's only state, and each batch looks back only ``cooldown``.
    """
    carts = events.filter(is_type(CART_ABANDONED)).select(
        *PROFILE_KEY, F.col("arrived_at").alias("decided_at")
    )

    def write_decisions(batch: MicroBatch) -> None:
        new_carts = materialize(batch.rows.distinct())
        (earliest,) = new_carts.select(F.min("decided_at")).first()
        if earliest is None:
            return
        profile_filter = KeyFilter(new_carts.select(*PROFILE_KEY))
        cooldown_ends = (
            profile_filter.prefilter(
                output.read(CART_DECISIONS, since=earliest - cooldown, missing_ok=True)
            )
            .groupBy(*PROFILE_KEY)
            .agg((F.max("decided_at") + cooldown).alias("paused_until"))
        )
        eligible_carts = splittable_join(
            new_carts, cooldown_ends, PROFILE_KEY, "left"
        ).filter(or_default(F.col("decided_at") > F.col("paused_until"), True))
        throttled_carts = space_out(eligible_carts, PROFILE_KEY, "decided_at", cooldown)
        enriched_carts = throttled_carts.join(
            profile_filter.prefilter(profiles), PROFILE_KEY, "left"
        )
        candidates = with_model_features(
            enriched_carts.filter(~or_default(is_suppressed(), False))
        )
        new_decisions = choose_greedily(candidates, arms).select(
            *PROFILE_KEY,
            "arm_chosen",
            feature_snapshot().alias("feature_snapshot"),
            "decided_at"
        )
        output.append(CART_DECISIONS, new_decisions, batch.label)

    return start_query("cart-decisions", carts, write_decisions, checkpoint, every)


def decisions(output: Warehouse) -> DataFrame:
    """Return all cart decisions logged so far, with their feature snapshots."""
    return output.read(CART_DECISIONS, missing_ok=True)

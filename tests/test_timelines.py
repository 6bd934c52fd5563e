"""Compare time-bucketed timeline operators with brute-force results for one hot key and a few sparse keys."""

from random import Random

import pytest
from patronlens.functions.times import EPOCH
from patronlens.operators import rewards
from patronlens.operators.counters import rolling_counts
from patronlens.sources.tables import CUSTOMER_EVENTS, DECISION_LOG
from tests.builders import (
    DAY,
    MINUTE,
    MS,
    SECOND,
    T,
    make_decision,
    event,
    make_events_df,
    make_df,
)
from tests.support import collect_sorted_values

KEYS = ["busy"] * 6 + ["quiet", "", "other"]


def random_keyed_timestamps(rng, count, minutes):
    return sorted(
        {(rng.choice(KEYS), T + rng.randrange(minutes) * MINUTE) for _ in range(count)}
    )


@pytest.mark.parametrize("tick", [SECOND, MS])
def test_attribution_counts_purchases_across_time_bucket_boundaries(tick):
    rng = Random(4)

    def sample_boundary_timestamp(step):
        return EPOCH + rng.randint(20000, 20012) * DAY + rng.randint(-2, 2) * step

    decision_times = sorted({sample_boundary_timestamp(tick) for _ in range(60)})
    purchase_times = [
        sample_boundary_timestamp(rng.choice([MS, SECOND])) for _ in range(300)
    ]
    outcomes = rewards.event_outcomes(
        make_events_df([event("purchase_made", ts) for ts in purchase_times])
    )
    attributed_df = rewards.attribute_outcomes(
        make_df(DECISION_LOG, [make_decision(ts) for ts in decision_times]),
        outcomes,
        T,
        tick,
    )
    expected = [
        (start, sum(start < ts <= start + 3 * DAY for ts in purchase_times))
        for start in decision_times
    ]
    assert collect_sorted_values(attributed_df, "decided_at", "purchases") == expected

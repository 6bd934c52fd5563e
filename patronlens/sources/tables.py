"""Schemas and storage layouts of the tables that jobs read."""

from dataclasses import dataclass

from patronlens.domain import COUNTER_KEY, MEMBERSHIP_KEY, PROFILE_KEY


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``monthly_by`` is the timestamp column used for monthly partitioning. ``sorted_by`` is the sort order within
    each file, which enables data skipping for account or customer lookups. If ``unique_key`` is set, appends act
    as upserts on that key. ``schema`` is optional for reports that no job reads.
    """

    name: str
    schema: str | None = None
    monthly_by: str | None = None
    partitioned_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    unique_key: str | None = None
    file_format: str = "parquet"


_PROFILE = "account_id string, customer_id string"
_EVENT = "event_id string, customer_id string, account_id string, event_type string, event_ms bigint"
_PROPERTIES = "campaign_id string, product_id string, product_category string, amount double, email_subject string"

FLAT_EVENT = f"{_EVENT}, {_PROPERTIES}, arrived_at timestamp_ntz"

CUSTOMER_EVENTS = Table(
    "customer_events",
    f"{_EVENT}, properties struct<{_PROPERTIES}>, arrived_at timestamp_ntz",
    sorted_by=("event_ms",),
)
EVENT_FRAMES = Table(
    "event_frames",
    "frame_id bigint, message_key string, payload binary, arrived_at timestamp_ntz",
)
WEBHOOK_DELIVERIES = Table(
    "webhook_deliveries",
    """delivery_id bigint, topic string, shop_domain string, signature string, received_at timestamp_ntz,
    body string""",
)
CUSTOMER_COUNTERS = Table(
    "customer_counters",
    f"{_PROFILE}, metric_name string, metric_value double, computed_at timestamp_ntz",
    monthly_by="computed_at",
    sorted_by=tuple(COUNTER_KEY),
)
ACCOUNT_METRICS = Table(
    "account_metrics",
    "account_id string, metric_name string, metric_value double, computed_at timestamp_ntz",
    sorted_by=("account_id", "metric_name"),
)
SEGMENT_MEMBERSHIP = Table(
    "segment_membership",
    f"{_PROFILE}, segment_name string, in_segment int, evaluated_at timestamp_ntz",
    monthly_by="evaluated_at",
    sorted_by=tuple(MEMBERSHIP_KEY),
)
FEATURE_HASHES = Table(
    "feature_hashes",
    """feature_key string, email_open_rate_7d string, email_open_rate_30d string, purchase_count_30d string,
    days_since_last_purchase string, avg_order_value string, cart_abandon_rate_30d string,
    preferred_send_hour string, lifecycle_state string, clv_tier string, churn_risk_score string,
    discount_sensitivity string, updated_at string, expires_at timestamp_ntz""",
    sorted_by=("feature_key",),
    unique_key="feature_key",
)
DECISION_LOG = Table(
    "decision_log",
    f"{_PROFILE}, arm_chosen string, feature_snapshot string, decided_at timestamp_ntz",
    monthly_by="decided_at",
    sorted_by=(*PROFILE_KEY, "decided_at"),
)
REWARD_LOG = Table(
    "reward_log",
    f"{_PROFILE}, arm_chosen string, decided_at timestamp_ntz, reward double, logged_at timestamp_ntz",
    monthly_by="decided_at",
    sorted_by=(*PROFILE_KEY, "decided_at"),
)
CAMPAIGNS = Table(
    "campaigns",
    """campaign_id string, account_id string, goal string, status string, excluded_count bigint,
    created_at timestamp_ntz""",
)
CAMPAIGN_ACTIONS = Table(
    "campaign_actions",
    f"campaign_id string, {_PROFILE}, arm string, scheduled_at timestamp_ntz",
)
BANDIT_ARMS = Table(
    "bandit_arms",
    "arm string, arm_order int, weights array<double>, alpha double, beta double",
)
CANDIDATE_MODELS = Table(
    "candidate_models", f"model_arm_id bigint, model_name string, {BANDIT_ARMS.schema}"
)
DECISION_PROPENSITIES = Table(
    "decision_propensities",
    f"entry_id bigint, {_PROFILE}, arm_chosen string, decided_at timestamp_ntz, propensity double, campaign_id string",
)

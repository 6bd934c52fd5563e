"""Domain constants shared by all jobs: keys, event types, windows, features, states and actions."""

from datetime import timedelta

# A profile is one customer of one merchant. The same customer id in two accounts identifies two profiles.
PROFILE_KEY = ["account_id", "customer_id"]
COUNTER_KEY = [*PROFILE_KEY, "metric_name"]
MEMBERSHIP_KEY = [*PROFILE_KEY, "segment_name"]
DECISION_KEY = [*PROFILE_KEY, "arm_chosen", "decided_at"]

# Placeholder for a missing topic, shop, arm, state or tier.
UNKNOWN = "unknown"

# Event types, in the order of the wire format's enum.
EMAIL_OPENED = "email_opened"
LINK_CLICKED = "link_clicked"
PURCHASE_MADE = "purchase_made"
PAGE_VIEWED = "page_viewed"
CART_ABANDONED = "cart_abandoned"
EVENT_TYPES = (EMAIL_OPENED, LINK_CLICKED, PURCHASE_MADE, PAGE_VIEWED, CART_ABANDONED)

EVENT_FIELDS = ("event_id", "customer_id", "account_id", "event_type", "event_ms")
EVENT_PROPERTIES = (
    "campaign_id",
    "product_id",
    "product_category",
    "amount",
    "email_subject",
)

# Counter windows keyed by metric name suffix, shortest first.
WINDOWS = {
    "1h": timedelta(hours=1),
    "24h": timedelta(hours=24),
    "3d": timedelta(days=3),
    "7d": timedelta(days=7),
    "30d": timedelta(days=30),
}

# The bandit's input features, in the order of each arm's weights.
MODEL_FEATURES = (
    "email_open_rate_7d",
    "email_open_rate_30d",
    "purchase_count_30d",
    "days_since_last_purchase",
    "avg_order_value",
    "cart_abandon_rate_30d",
    "churn_risk_score",
    "discount_sensitivity",
)

# Features that scoring writes back to the counters table, where segment rules read them.
DERIVED_METRICS = (
    "clv_tier",
    "days_since_last_purchase",
    "discount_sensitivity",
    "churn_risk_score",
)

# Sentinel days_since_last_purchase for customers with no purchases.
NEVER_PURCHASED = 999

# Default preferred_send_hour for customers who have never opened an email.
DEFAULT_SEND_HOUR = 12

# Days without a purchase after which a VIP is considered lapsed.
VIP_LAPSED_DAYS = 60

LIFECYCLE_STATES = ("new", "active", "at_risk", "lapsed", "churned")

# Customer value tiers and their numeric codes in the counters table.
TIER_CODES = {"low": 1, "medium": 2, "high": 3, "vip": 4}

# Bandit arms (actions). Ties go to the arm listed first.
EMAIL_NO_OFFER = "email_no_offer"
EMAIL_DISCOUNT = "email_10pct_discount"
EMAIL_FREE_SHIPPING = "email_free_shipping"
SMS_NUDGE = "sms_nudge"
NO_SEND = "no_send"
ARMS = (EMAIL_NO_OFFER, EMAIL_DISCOUNT, EMAIL_FREE_SHIPPING, SMS_NUDGE, NO_SEND)
DISCOUNT_ARMS = (EMAIL_DISCOUNT, EMAIL_FREE_SHIPPING)

# Maximum time between an action and an outcome attributed to it.
ATTRIBUTION_WINDOW = timedelta(hours=72)

DEFAULT_SEED = 42

"""Compare a uniform discount policy with a per-customer policy by expected conversions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.domain import (
    DISCOUNT_ARMS,
    EMAIL_DISCOUNT,
    EMAIL_FREE_SHIPPING,
    EMAIL_NO_OFFER,
    MODEL_FEATURES,
    NO_SEND,
    PROFILE_KEY,
    SMS_NUDGE,
)
from patronlens.functions.scores import is_top_tier
from patronlens.operators.arms import Arm
from patronlens.operators.decisions import choice_probabilities, choose_greedily
from patronlens.operators.feature_store import stored_number

# Pre-trained policy parameters. Features are normalised as (value + offset) / scale before weighting.
FEATURE_OFFSETS = {"churn_risk_score": -0.7}
FEATURE_SCALES = {
    "purchase_count_30d": 6,
    "days_since_last_purchase": 1000,
    "avg_order_value": 500,
    "cart_abandon_rate_30d": 12,
}
PRETRAINED_ARMS = (
    Arm(EMAIL_NO_OFFER, 1, (0.5, 0.3, 0.5, 0, 0.6, -0.4, -0.3, 0), 2, 2),
    Arm(EMAIL_DISCOUNT, 2, (0.2, 0.1, -0.3, 0, -0.4, 0.1, 0.3, 0), 2, 2),
    Arm(EMAIL_FREE_SHIPPING, 3, (0.2, 0.1, -0.1, 0, 0, 0.7, 0.1, 0), 2, 2),
    Arm(SMS_NUDGE, 4, (-0.9, -0.6, 0, 0, 0, 0.1, 0.4, 0), 2, 2),
    Arm(NO_SEND, 5, (-0.3, -0.2, 0.4, 0, 0.1, -0.3, -0.6, 0), 2, 2),
)

REVENUE_PER_CONVERSION = 62.5
COST_PER_DISCOUNT = 1.0
# Customers whose average order value exceeds this threshold are assumed to buy without a discount.
FULL_PRICE_ORDER_VALUE = 250


def with_conversion_probabilities(profiles: DataFrame) -> DataFrame:
    """Add ``conversion``, a map from arm to rule-based conversion probability, and the ``full_price`` buyer flag."""
    inputs = F.struct(
        stored_number("email_open_rate_7d", 0.2).alias("opens"),
        stored_number("cart_abandon_rate_30d").alias("carts"),
        stored_number("avg_order_value").alias("order_value"),
        (stored_number("purchase_count_30d") > 0).alias("buys"),
        (0.02 + 0.03 * (1 - stored_number("churn_risk_score", 0.5))).alias("base"),
    )
    open_rate, carts, order_value, is_buyer, base_rate = map(
        F.col, ("opens", "carts", "order_value", "buys", "base")
    )
    top_tier = is_top_tier(F.col("clv_tier"))
    rates_by_arm = {
        EMAIL_NO_OFFER: F.when((open_rate > 0.7) & is_buyer, base_rate + 0.11)
        .when((open_rate > 0.5) & is_buyer, base_rate + 0.08)
        .when(open_rate > 0.5, base_rate + 0.06)
        .otherwise(base_rate * 0.4),
        EMAIL_DISCOUNT: F.when(open_rate < 0.2, base_rate * 0.5)
        .when(open_rate < 0.5, base_rate + 0.02)
        .when(order_value < 150, base_rate + 0.06)
        .when(top_tier, base_rate + 0.03)
        .otherwise(base_rate + 0.04),
        EMAIL_FREE_SHIPPING: base_rate
        + F.when(carts > 4, 0.12).when(carts > 2, 0.06).otherwise(0.02),
        SMS_NUDGE: base_rate
        + F.when(open_rate < 0.2, 0.18).when(open_rate < 0.4, 0.10).otherwise(0.01),
        NO_SEND: F.lit(0.0),
    }
    return profiles.select("*", F.inline(F.array(inputs))).select(
        *profiles.columns,
        F.map_from_arrays(
            F.lit(list(rates_by_arm)), F.array(*rates_by_arm.values())
        ).alias("conversion"),
        (top_tier | (order_value > FULL_PRICE_ORDER_VALUE)).alias("full_price"),
    )


def _is_discount() -> Column:
    return F.col("arm").isin(*DISCOUNT_ARMS)


def expected_conversion(profiles: DataFrame) -> DataFrame:
    """Return the conversion ``probability`` and ``unnecessary_discount`` flag for each live profile and arm."""
    return (
        with_conversion_probabilities(profiles)
        .select(
            *PROFILE_KEY,
            "full_price",
            F.explode("conversion").alias("arm", "probability"),
        )
        .withColumn("unnecessary_discount", _is_discount() & F.col("full_price"))
        .drop("full_price")
    )


def choose_pretrained(profiles: DataFrame) -> DataFrame:
    """Select the pre-trained policy's greedy arm per live profile, overwriting features with normalised values."""
    normalised_features = {
        name: (stored_number(name) + FEATURE_OFFSETS.get(name, 0))
        / FEATURE_SCALES.get(name, 1)
        for name in MODEL_FEATURES
    }
    return choose_greedily(profiles.withColumns(normalised_features), PRETRAINED_ARMS)


def arm_mix(audience: DataFrame) -> DataFrame:
    """Summarise live profiles per merchant, policy and arm.

    Reports the customer count and share, expected conversions and unnecessary discounts.
    """
    arm_by_policy = F.create_map(
        F.lit("uniform"),
        F.lit(EMAIL_DISCOUNT),
        F.lit("per_customer"),
        F.col("arm_chosen"),
    )
    return (
        choose_pretrained(with_conversion_probabilities(audience))
        .select(
            "account_id",
            "conversion",
            "full_price",
            F.explode(arm_by_policy).alias("policy", "arm"),
        )
        .groupBy("account_id", "policy", "arm")
        .agg(
            F.count("*").alias("customers"),
            F.sum(F.try_element_at("conversion", "arm")).alias("conversions"),
            F.count_if(_is_discount() & F.col("full_price")).alias(
                "unnecessary_discounts"
            ),
        )
        .withColumn(
            "share",
            F.col("customers")
            / F.sum("customers").over(Window.partitionBy("account_id", "policy")),
        )
    )


def compare_to_baseline(mix: DataFrame) -> DataFrame:
    """Aggregate :func:`arm_mix` per merchant and policy, with revenue and cost deltas against the uniform policy."""
    totals = mix.groupBy("account_id", "policy").agg(
        F.sum("customers").alias("targeted"),
        F.sum("conversions").alias("conversions"),
        F.sum(F.when(_is_discount(), F.col("customers")).otherwise(0)).alias(
            "discount_sends"
        ),
        F.sum("unnecessary_discounts").alias("unnecessary_discounts"),
    )
    revenue = REVENUE_PER_CONVERSION * F.col("conversions")
    cost = COST_PER_DISCOUNT * F.col("discount_sends")

    def delta_from_baseline(metric: Column) -> Column:
        baseline = F.max(F.when(F.col("policy") == "uniform", metric)).over(
            Window.partitionBy("account_id")
        )
        return F.round(metric - baseline, 6)

    return totals.select(
        "account_id",
        "policy",
        "targeted",
        "conversions",
        (F.col("conversions") / F.col("targeted")).alias("conversion_rate"),
        revenue.alias("revenue"),
        "discount_sends",
        cost.alias("discount_cost"),
        "unnecessary_discounts",
        delta_from_baseline(revenue).alias("revenue_delta"),
        delta_from_baseline(cost).alias("cost_delta"),
    )


def forecast_sends(candidates: DataFrame, arms: Sequence[Arm]) -> DataFrame:
    """Forecast sends and discount cost per merchant and arm, given one Thompson sampling decision per profile."""
    probability = F.col("probability")
    return (
        choice_probabilities(candidates, arms)
        .groupBy("account_id", "arm")
        .agg(
            F.count("*").alias("customers"),
            F.sum(probability).alias("expected_choices"),
            F.sqrt(F.sum(probability * (1 - probability))).alias("standard_deviation"),
            F.sum(
                F.when(_is_discount(), COST_PER_DISCOUNT * probability).otherwise(0)
            ).alias("expected_cost"),
        )
    )

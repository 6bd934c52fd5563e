"""Intent extraction from free-text campaign goals."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.columns import any_of, lookup, null_if_empty, or_default
from patronlens.operators.segment_rules import STANDARD_RULES

EXCLUSION_FIELDS = ("exclusion_days", "exclude_vip", "exclude_recent_purchasers")
INTENT_FIELDS = ("objective", "target_segments", *EXCLUSION_FIELDS)

# Keywords for each objective, in priority order. The first matching objective is used.
OBJECTIVE_PHRASES = {
    "win_back": ("win-back", "win back", "re-engage", "reengage", "lapsed"),
    "upsell": ("upsell", "cross-sell", "upgrade"),
    "retention": ("retain", "churn", "at risk", "at-risk"),
    "cart_recovery": ("cart abandon", "abandoned cart"),
}
DEFAULT_OBJECTIVE = "engagement"

# Default segments per objective, used when the goal does not name any.
IMPLIED_SEGMENTS = {
    "win_back": ["at_risk", "vip_lapsed"],
    "retention": ["at_risk"],
    "cart_recovery": ["cart_abandoners"],
}

# Patterns and phrases for detecting audience exclusions.
PERIOD_PATTERN = r"(?U)(?:last|past|within)\s+([0-9]+)\s+day"
SKIP_PATTERN = r"(?U)(skip|exclude|don'?t\s+(?:send|contact|message))\s+"
CONTACTED_PATTERN = r"(contacted|messaged|sent)"
EXCLUSION_WORDS = ("skip", "exclude", "don't")
NO_DISCOUNT_PHRASES = ("don't discount", "no discount", "skip discount")
SKIP_PURCHASER_PHRASES = ("skip recent purchaser", "exclude recent purchaser")
DEFAULT_EXCLUSION_DAYS = 7
PURCHASER_SEGMENT = "recent_purchasers"

_MAX_PERIOD_DAYS = 2**63 - 1


def with_intent(
    campaigns: DataFrame, segment_names: Iterable[str] = STANDARD_RULES
) -> DataFrame:
    """Add the ``INTENT_FIELDS`` parsed or inferred from each ``goal``."""
    text = F.col("_text")

    def contains_any(phrases: Iterable[str]) -> Column:
        return any_of(text.contains(phrase) for phrase in phrases)

    objective = F.coalesce(
        *(
            F.when(contains_any(phrases), name)
            for name, phrases in OBJECTIVE_PHRASES.items()
        ),
        F.lit(DEFAULT_OBJECTIVE),
    )
    explicit_segments = F.array_compact(
        F.array(
            *(
                F.when(contains_any(name.replace("_", sep) for sep in "_ -"), name)
                for name in segment_names
            )
        )
    )
    digits = null_if_empty(F.regexp_extract(text, PERIOD_PATTERN, 1))
    period_days = F.when(
        digits.isNotNull(), or_default(digits.try_cast("bigint"), _MAX_PERIOD_DAYS)
    )
    return (
        campaigns.withColumn("_text", F.lower("goal"))
        .withColumns(
            {
                "objective": objective,
                "_named": explicit_segments,
                "_period": period_days,
            }
        )
        .select(
            *campaigns.columns,
            "objective",
            F.coalesce(
                F.when(F.size("_named") == 0, _implied_segments()), "_named"
            ).alias("target_segments"),
            F.when(
                _excludes_contacted(text), or_default("_period", DEFAULT_EXCLUSION_DAYS)
            )
            .when(contains_any(EXCLUSION_WORDS), F.col("_period"))
            .alias("exclusion_days"),
            (text.contains("vip") & contains_any(NO_DISCOUNT_PHRASES)).alias(
                "exclude_vip"
            ),
            contains_any(SKIP_PURCHASER_PHRASES).alias("exclude_recent_purchasers"),
        )
    )


def resolve_target_segments() -> Column:
    """Return the target segments, adding the objective's defaults if the only one is excluded recent purchasers."""
    segments = F.col("target_segments")
    has_only_excluded = F.col("exclude_recent_purchasers") & (
        segments == F.lit([PURCHASER_SEGMENT])
    )
    return F.coalesce(
        F.when(has_only_excluded, F.concat(segments, _implied_segments())), segments
    )


def intent_summary() -> Column:
    """Format the ``INTENT_FIELDS`` as a human-readable sentence."""
    audience = or_default(
        null_if_empty(F.array_join("target_segments", " and ")), "no particular segment"
    )
    days = F.col("exclusion_days")
    return F.concat_ws(
        ", ",
        F.format_string("%s campaign for %s", "objective", audience),
        F.when(
            days > 0,
            F.format_string("leaving out anyone contacted within %d day(s)", days),
        ),
        F.when(F.col("exclude_recent_purchasers"), "leaving out recent purchasers"),
        F.when(F.col("exclude_vip"), "with no discounts for VIPs"),
    )


def _implied_segments() -> Column:
    return lookup(
        "objective",
        {name: F.lit(segments) for name, segments in IMPLIED_SEGMENTS.items()},
    )


def _excludes_contacted(text: Column) -> Column:
    """Check whether ``CONTACTED_PATTERN`` follows a ``SKIP_PATTERN`` match on the line where that match ends.

    A single regex would rescan the rest of the line for every skip keyword. Instead, matches are marked with an
    uppercase sentinel, which cannot occur in lowercased text, and each line is scanned once from its first sentinel.
    """
    return F.regexp_replace(text, SKIP_PATTERN, "$1X").rlike(
        rf"(?md)^[^\nX]*+X[^\n]*{CONTACTED_PATTERN}"
    )

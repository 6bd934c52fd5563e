"""Define and evaluate segment rules over a profile's current counters.

Build rules with :func:`metric` and :func:`any_metric`, and combine them with ``&``, ``|`` and ``~``::

    rules = STANDARD_RULES.register("big_spenders", metric("purchase_amount_30d") > 500)
    evaluate_rules(counters, rules)

A comparison on a missing metric is false, so its negation is true.
"""

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import PROFILE_KEY, TIER_CODES, VIP_LAPSED_DAYS
from patronlens.functions.columns import any_of, or_default
from patronlens.operators.counter_store import current_counters, current_value
from patronlens.operators.grouping import aggregate


@dataclass(frozen=True)
class Rule:
    """A segment predicate with its description and input metrics. ``holds`` builds its boolean aggregate."""

    text: str
    reads: tuple["Metrics", ...]
    holds: Callable[[], Column]
    compound: bool = False

    def __and__(self, other: "Rule") -> "Rule":
        return self._combine("and", operator.and_, other)

    def __or__(self, other: "Rule") -> "Rule":
        return self._combine("or", operator.or_, other)

    def __invert__(self) -> "Rule":
        return Rule(f"not {self._operand_text()}", self.reads, lambda: ~self.holds())

    def __bool__(self) -> bool:
        raise TypeError("combine rules with &, | and ~")

    def _combine(self, op_name: str, op: Callable, other: "Rule") -> "Rule":
        text = f"{self._operand_text()} {op_name} {other._operand_text()}"
        return Rule(
            text,
            self.reads + other.reads,
            lambda: op(self.holds(), other.holds()),
            True,
        )

    def _operand_text(self) -> str:
        return f"({self.text})" if self.compound else self.text


@dataclass(frozen=True)
class Metrics:
    """A metric selector that matches ``name`` exactly or, if ``suffix`` is set, the pattern ``<name>*<suffix>``."""

    name: str
    suffix: str | None = None

    def __gt__(self, threshold: float) -> Rule:
        return self._compare(">", operator.gt, threshold)

    def __ge__(self, threshold: float) -> Rule:
        return self._compare(">=", operator.ge, threshold)

    def __lt__(self, threshold: float) -> Rule:
        return self._compare("<", operator.lt, threshold)

    def __le__(self, threshold: float) -> Rule:
        return self._compare("<=", operator.le, threshold)

    def equals(self, value: float) -> Rule:
        return self._compare("=", operator.eq, value)

    @property
    def is_pattern(self) -> bool:
        return self.suffix is not None

    def matches(self) -> Column:
        name = F.col("metric_name")
        return (
            name.startswith(self.name) & name.endswith(self.suffix)
            if self.is_pattern
            else name == self.name
        )

    def _compare(self, symbol: str, op: Callable, threshold: float) -> Rule:
        def build_predicate() -> Column:
            if self.is_pattern:
                return or_default(
                    F.bool_or(self.matches() & op(F.col("metric_value"), threshold)),
                    False,
                )
            return or_default(op(current_value(self.name), threshold), False)

        metric_label = (
            f"any {self.name}*{self.suffix}" if self.is_pattern else self.name
        )
        return Rule(f"{metric_label} {symbol} {threshold}", (self,), build_predicate)


def metric(name: str) -> Metrics:
    """Select a metric by exact name for comparison with a number."""
    return Metrics(name)


def any_metric(prefix: str = "", suffix: str = "") -> Metrics:
    """Select dynamically named metrics by prefix and suffix. A comparison is true if any match satisfies it."""
    return Metrics(prefix, suffix)


class RuleSet(Mapping[str, Rule]):
    """An immutable mapping from segment name to rule."""

    def __init__(self, rules: Mapping[str, Rule] | None = None):
        self._rules = dict(rules or {})

    def register(self, name: str, rule: Rule) -> "RuleSet":
        """Return a new rule set with ``rule`` added under ``name``."""
        if name in self._rules:
            raise ValueError(f"segment {name!r} already has a rule")
        return RuleSet({**self._rules, name: rule})

    def __getitem__(self, name: str) -> Rule:
        return self._rules[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)


STANDARD_RULES = RuleSet(
    {
        "high_engagers": (metric("email_opened_7d") >= 3)
        | (metric("link_clicked_7d") >= 2),
        "recent_purchasers": metric("purchase_made_7d") >= 1,
        "at_risk": (metric("days_since_last_purchase") > 30)
        & ~(metric("purchase_made_30d") >= 1),
        "active_browsers": metric("page_viewed_7d") >= 5,
        "cart_abandoners": metric("cart_abandoned_3d") >= 1,
        "vip_lapsed": metric("clv_tier").equals(TIER_CODES["vip"])
        & (metric("days_since_last_purchase") > VIP_LAPSED_DAYS),
        "discount_sensitive": metric("discount_sensitivity") >= 0.6,
    }
)


def evaluate_rules(
    counters: DataFrame, rules: Mapping[str, Rule] = STANDARD_RULES, *extra_aggs: Column
) -> DataFrame:
    """Compute ``in_segment`` for every profile and rule, along with the per-profile aggregates ``extra_aggs``.

    All rules share one scan and one aggregation of the counter versions, which may be a streaming DataFrame.
    Rules using :func:`any_metric` need a second aggregation to drop superseded versions first, so they are not
    supported on streams.
    """
    if not rules:
        raise ValueError("there is no rule to evaluate")
    selectors = {selector for rule in rules.values() for selector in rule.reads}
    if any(selector.is_pattern for selector in selectors):
        if counters.isStreaming:
            raise ValueError("rules with any_metric cannot be evaluated on a stream")
        # Collapse unreferenced metrics into one row with a null name so their profile stays in the result.
        name = F.when(
            any_of(selector.matches() for selector in selectors), F.col("metric_name")
        )
        counters = current_counters(counters.withColumn("metric_name", name))
    flags = [
        F.struct(
            F.lit(name).alias("segment_name"),
            rule.holds().cast("int").alias("in_segment"),
        )
        for name, rule in rules.items()
    ]
    profiles = aggregate(
        counters, PROFILE_KEY, F.array(*flags).alias("flags"), *extra_aggs
    )
    return profiles.select(
        *PROFILE_KEY, F.inline("flags"), *profiles.drop(*PROFILE_KEY, "flags").columns
    )

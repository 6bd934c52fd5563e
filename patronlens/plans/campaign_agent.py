"""Use a language model to plan and report on campaigns that Spark executes.

The model is called in batches on the executors to generate plans and summarize the counts. Before planning it may call
tools, which return per-merchant metrics precomputed by Spark; the calls are stored with the plan. It never receives
customer-level data. If no model is given or its response is invalid, planning falls back to keyword rules and the
report falls back to a template; ``planned_by`` and ``written_by`` record which was used.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import DEFAULT_SEED
from patronlens.functions.columns import null_if_empty, or_default
from patronlens.functions.conversation import (
    TOOL_INSTRUCTION,
    LanguageModel,
    run_conversation,
)
from patronlens.functions.json_text import parse_json
from patronlens.operators import goals
from patronlens.operators.arms import Arm, is_known_arm
from patronlens.operators.joins import splittable_join
from patronlens.operators.segment_rules import STANDARD_RULES
from patronlens.operators.segments import current_members
from patronlens.plans.campaign_run import run_campaigns
from patronlens.plans.runs import JobResult, finish_run, run_label
from patronlens.sources.tables import Table
from patronlens.sources.warehouse import Warehouse

CAMPAIGN_REPORTS = Table("campaign_reports")

_OBJECTIVES = [*goals.OBJECTIVE_PHRASES, goals.DEFAULT_OBJECTIVE]
_PLAN_SCHEMA = """objective string, target_segments array<string>, exclusion_days bigint, exclude_vip boolean,
    exclude_recent_purchasers boolean"""
_PLAN_PROMPT = f"""Plan a marketing campaign. Reply with one JSON object and nothing else. Its keys:
objective: one of {", ".join(_OBJECTIVES)}
target_segments: a list out of {", ".join(f"{name} ({rule.text})" for name, rule in STANDARD_RULES.items())}
exclusion_days: leave out customers contacted within this many days, or null
exclude_vip: true if VIP customers must get no discount
exclude_recent_purchasers: true or false
"""
_REPORT_PROMPT = "Tell a merchant in a short paragraph how their campaign ran. Use only these facts: "


def run_with_reports(
    campaigns: DataFrame,
    prospects: DataFrame,
    arm_performance: DataFrame,
    arms: Sequence[Arm],
    output: Warehouse,
    as_of: datetime,
    seed: int = DEFAULT_SEED,
    model: LanguageModel | None = None,
    tools: Mapping[str, DataFrame] | None = None,
) -> JobResult:
    """Plan, run and report on all campaigns in status ``planning``. Return one row per campaign with its ``report``."""
    label = run_label("reports", as_of, seed)
    run = run_campaigns(
        campaigns,
        prospects,
        arms,
        output,
        as_of,
        seed,
        lambda df: plan_campaigns(df, model, tools),
    )
    best_arms = (
        arm_performance.filter(is_known_arm(arms) & (F.col("rewarded") > 0))
        .groupBy("account_id")
        .agg(F.max(F.struct("mean_reward", "rewarded", "arm_chosen")).alias("best"))
    )
    reports = (
        run.summaries.join(best_arms, "account_id", "left")
        .withColumn("facts", _format_report_facts())
        .withColumn(
            "narrative",
            run_conversation(model, F.concat(F.lit(_REPORT_PROMPT), "facts")),
        )
        .select(
            *run.summaries.drop("exclusion_counts", "arm_counts").columns,
            F.when(F.col("narrative.reply").isNotNull(), "model")
            .otherwise("template")
            .alias("written_by"),
            F.coalesce("narrative.reply", "facts").alias("report"),
        )
    )
    stored = output.append(CAMPAIGN_REPORTS, reports, label)
    return finish_run(label, stored, campaigns=stored)


def planning_tools(
    membership: DataFrame, arm_performance: DataFrame, arms: Sequence[Arm]
) -> dict[str, DataFrame]:
    """Build the standard tool tables, with a few rows per ``account_id``. The model sees only its merchant's rows."""
    members_by_segment = current_members(membership, *STANDARD_RULES).groupBy(
        "account_id", "segment_name"
    )
    return {
        "segment_sizes": members_by_segment.agg(F.count("*").alias("members")),
        "arm_performance": arm_performance.filter(is_known_arm(arms)),
    }


def plan_campaigns(
    campaigns: DataFrame,
    model: LanguageModel | None,
    tools: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add each goal's intent, ``planned_by`` and ``tool_calls``. The model can tighten but not relax exclusions."""
    available_tools = tools if model and tools else {}
    tool_prompt = (
        f"{TOOL_INSTRUCTION} The tools are: {', '.join(available_tools)}.\n"
        if available_tools
        else ""
    )
    prompt = F.concat(
        F.lit(f"{_PLAN_PROMPT}{tool_prompt}The merchant's goal: "), "goal"
    )
    proposal = F.col("proposal")
    is_valid_proposal = (
        proposal["objective"].isin(_OBJECTIVES)
        & proposal["target_segments"].isNotNull()
        & F.forall(
            proposal["target_segments"], lambda name: name.isin(list(STANDARD_RULES))
        )
    )
    proposed_fields = {
        name: F.when(is_valid_proposal, proposal[name]) for name in goals.INTENT_FIELDS
    }
    plan_columns = {
        "objective": F.coalesce(proposed_fields["objective"], "objective"),
        "target_segments": F.array_distinct(
            F.coalesce(proposed_fields["target_segments"], "target_segments")
        ),
        **{
            name: F.greatest(proposed_fields[name], name)
            for name in goals.EXCLUSION_FIELDS
        },
        "planned_by": F.when(is_valid_proposal, "model").otherwise("rules"),
        "tool_calls": F.col("talk.tool_calls"),
    }
    return (
        _with_tool_results(goals.with_intent(campaigns), available_tools)
        .withColumn("talk", run_conversation(model, prompt, F.col("tool_results")))
        .withColumn(
            "proposal",
            parse_json(
                F.regexp_extract("talk.reply", r"(?s)\A[^{]*+(\{.*\})", 1), _PLAN_SCHEMA
            ),
        )
        .withColumns(plan_columns)
        .drop("tool_results", "talk", "proposal")
    )


def _with_tool_results(
    campaigns: DataFrame, tools: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``tool_results``, a map from each tool name to the merchant's rows in its table, serialized as JSON."""
    for name, table in tools.items():
        rows = F.sort_array(F.collect_list(F.struct(*table.drop("account_id").columns)))
        results = table.groupBy("account_id").agg(F.to_json(rows).alias(name))
        campaigns = splittable_join(campaigns, results, ["account_id"], "left")
    results = F.map_from_arrays(
        F.array(*map(F.lit, tools)),
        F.array(*(or_default(name, "[]") for name in tools)),
    )
    return campaigns.withColumn("tool_results", results).drop(*tools)


def _format_report_facts() -> Column:
    def format_counts(counts_column: str) -> Column:
        entries = F.map_entries(F.map_filter(counts_column, lambda _, count: count > 0))
        items = F.transform(
            entries,
            lambda entry: F.format_string("%d %s", entry["value"], entry["key"]),
        )
        return or_default(null_if_empty(F.array_join(items, ", ")), "none")

    best_arm_summary = F.format_string(
        "Lately %s has paid best for this merchant: a mean reward of %.2f over %d decision(s).",
        "best.arm_chosen",
        "best.mean_reward",
        "best.rewarded",
    )
    return F.concat_ws(
        " ",
        F.format_string("Ran as a %s.", goals.intent_summary()),
        F.format_string(
            "Targeted %d customer(s) and scheduled %d.",
            "targeted_count",
            "scheduled_count",
        ),
        F.format_string(
            "Exclusions: %s. Decisions: %s.",
            format_counts("exclusion_counts"),
            format_counts("arm_counts"),
        ),
        F.when(F.col("best").isNotNull(), best_arm_summary),
    )

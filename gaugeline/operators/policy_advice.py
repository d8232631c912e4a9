"""Generate pricing advice with a language model if one is available, otherwise from the policy rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    when,
)

from gaugeline.functions.bands import encode_label
from gaugeline.functions.json_fields import field, to_json_object, with_parsed_json
from gaugeline.operators import pricing
from gaugeline.operators.narration import LanguageModel
from gaugeline.operators.pricing import NEUTRAL, PRICE_UP, PROMO

SIGNALS = (
    "clicks",
    "purchases",
    "active_users",
    "revenue",
    "revenue_prev",
    "conversion_rate",
    "revenue_trend_pct",
)

PROMPT = (
    "You advise a web shop on its prices. The figures below compare its latest quarter of an hour with the one "
    f"before. Choose {PRICE_UP} if conversion_rate exceeds {pricing.POLICY_HIGH_CONVERSION} or revenue_trend_pct "
    f"exceeds {pricing.POLICY_TREND_THRESHOLD_PCT}. Otherwise choose {PROMO} if conversion_rate is below "
    f"{pricing.POLICY_LOW_CONVERSION} or revenue_trend_pct is below -{pricing.POLICY_TREND_THRESHOLD_PCT}. Otherwise choose "
    f'{NEUTRAL}. Reply with one JSON object with the keys "decision" and "reasoning" (two sentences at most).\n'
)
DECISION_EXPLANATIONS = {
    PRICE_UP: "Demand is strong enough to raise prices.",
    PROMO: "Demand is weak, so a promotion should help.",
    NEUTRAL: "Both are within their usual range, so prices can stay.",
}


def explain(decisions: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``reasoning`` and ``source`` columns to policy decisions.

    The model's decision overrides the rule-based one ('model'). If the call fails or returns no valid decision,
    the decision defaults to NEUTRAL ('fallback'). Without a model, the rule-based decision is kept ('rules').
    """
    if model is None:
        return decisions.withColumns(
            {"reasoning": _rule_reasoning(), "source": lit("rules")}
        )

    responses_df = model.ask(decisions, concat(lit(PROMPT), to_json_object(*SIGNALS)))
    parsed_df = with_parsed_json(
        responses_df.withColumn("answer", regexp_extract("answer", r"(?s)\{.*\}", 0)),
        "answer",
    )
    decision = field("decision").string()
    is_valid = decision.isin(*DECISION_EXPLANATIONS)
    fallback_reason = concat(
        lit("No usable advice from the model: "),
        coalesce("error", lit("unreadable answer")),
    )
    return parsed_df.withColumns(
        {
            "decision": when(is_valid, decision).otherwise(NEUTRAL),
            "reasoning": when(
                is_valid, coalesce(field("reasoning").string(), lit(""))
            ).otherwise(fallback_reason),
            "source": when(is_valid, "model").otherwise("fallback"),
        }
    ).select(*decisions.columns, "reasoning", "source")


def _rule_reasoning() -> Column:
    return format_string(
        "Conversion was %.1f%% and revenue changed by %+.1f%%. %s",
        "conversion_rate",
        "revenue_trend_pct",
        encode_label(col("decision"), DECISION_EXPLANATIONS, None),
    )

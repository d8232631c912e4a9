import random

import pytest

from gaugeline.jobs import agents
from gaugeline.operators import policy_advice, price_replay, pricing, shop
from gaugeline.operators.narration import MODEL_SETTING, LanguageModel
from tests.builders import click, numbered, purchase
from tests.support import at, make_df, records, settings, values


def typed(spark, rows):
    return shop.typed_events(make_df(spark, "shop_events", numbered(rows)))


def make_purchases_df(spark, *amounts):
    return typed(
        spark,
        [
            purchase(at(minutes=5 * tick), amount=amount)
            for tick, amount in enumerate(amounts)
        ],
    )


def test_price_changes_only_when_rounded_trend_exceeds_ten_percent(spark):
    rows = records(
        pricing.compute_trend_decisions(
            make_purchases_df(spark, 1000, 1100.5, 1000, 1100.6, 1000, 899.5, -5, 50)
        ),
        "tick",
    )
    assert [row["revenue_trend_pct"] for row in rows] == [
        0.0,
        10.0,
        -9.1,
        10.1,
        -9.1,
        -10.0,
        -100.6,
        0.0,
    ]
    assert [row["price_factor"] for row in rows] == [
        1.0,
        1.0,
        1.0,
        1.2,
        1.0,
        1.0,
        0.8,
        1.0,
    ]


def test_decision_is_neutral_when_previous_revenue_sums_to_zero(spark):
    events = typed(
        spark,
        [
            *(purchase(at(), amount=amount) for amount in (0.1, 0.2, -0.3)),
            purchase(at(minutes=5)),
        ],
    )
    assert values(pricing.compute_trend_decisions(events), "decision") == [
        "NEUTRAL",
        "NEUTRAL",
    ]


def test_rising_revenue_takes_precedence_over_low_conversion(spark):
    rows = [
        purchase(at(minutes=-20), amount=10),
        purchase(at(), amount=20),
        *[click(at())] * 20,
        click(at(hours=1)),
    ]
    assert values(
        pricing.compute_policy_decisions(typed(spark, rows)), "decision", "tick"
    ) == ["PRICE_UP", "PROMO"]


def test_agents_write_to_shared_table_idempotently(spark, tmp_path):
    events = make_purchases_df(spark, 10, 20, 5)
    decisions = agents.decisions_table(spark, str(tmp_path))
    single_tick_df = agents.run_price_agent(
        events, decisions, at(minutes=5), at(minutes=5)
    )
    assert values(single_tick_df, "decision") == ["PRICE_UP"]
    assert agents.run_policy_agent(events, decisions).count() == 2
    assert values(agents.run_price_agent(events, decisions), "tick") == [
        at(),
        at(minutes=10),
    ]
    assert agents.run_policy_agent(events, decisions).count() == 0

    decision_rows = records(decisions.read(), "agent_id", "decided_at")
    assert [row["agent_id"] for row in decision_rows] == ["agent_eshop"] * 2 + [
        "agent_sql"
    ] * 3
    assert [row["price_factor"] for row in decision_rows] == [None, None, 1.0, 1.2, 0.8]
    assert len({row["id"] for row in decision_rows}) == 5


def test_latest_action_applies_even_with_null_price_factor(spark):
    action_rows = [
        {"decided_at": at(), "price_factor": 0.8, "decision": "PROMO"},
        {"decided_at": at(), "price_factor": 1.2, "decision": "PRICE_UP"},
        {"decided_at": at(minutes=7)},
    ]
    actions = make_df(spark, "agent_actions", numbered(action_rows))
    events = typed(
        spark,
        [purchase(at(minutes=minute)) for minute in (-1, 0, 6, 7)]
        + [click(at(minutes=1))],
    )
    effective_prices = records(pricing.price_in_force(events, actions), "id")
    assert [(row["action_id"], row["factor_in_force"]) for row in effective_prices] == [
        (None, 1),
        (2, 1.2),
        (2, 1.2),
        (3, 1),
    ]
    impact = records(pricing.compute_decision_impact(events, actions), "purchases")
    assert [
        (row["decision"], row["revenue"], row["conversion_rate"]) for row in impact
    ] == [
        (None, 10.0, 0.0),
        ("PRICE_UP", 20.0, 200.0),
    ]


@pytest.mark.parametrize("first_day", [0, 271], ids=["in April", "across New Year"])
def test_multi_day_feedback_replay_matches_sequential_reference(spark, first_day):
    rng = random.Random(5)
    base_amounts = [
        100,
        *(rng.choice([0, -3, *range(90, 115)]) for _ in range(800)),
        100,
    ]
    checkout_factors = [rng.choice([None, "n/a", 0, -1, 2]) for _ in base_amounts]
    rows = [
        purchase(
            at(days=first_day, minutes=5 * tick),
            amount=base * (2 if checkout_factor == 2 else 1),
            price_factor=checkout_factor,
        )
        for tick, (base, checkout_factor) in enumerate(
            zip(base_amounts, checkout_factors)
        )
        if base
    ]
    factor, prev_revenue, expected = 1.0, 0.0, []
    for base in base_amounts:
        revenue = base * factor
        trend = (
            round(100 * (revenue - prev_revenue) / prev_revenue, 1)
            if prev_revenue > 0
            else 0
        )
        factor = 1.2 if trend > 10 else 0.8 if trend < -10 else 1.0
        prev_revenue = revenue
        expected.append((pytest.approx(revenue), factor))
    actual = records(price_replay.replay_price_feedback(typed(spark, rows)), "tick")
    assert [(row["revenue"], row["next_factor"]) for row in actual] == expected


def test_uses_model_decision_and_falls_back_to_neutral_on_failure(spark):
    # Stub the model with synthetic responses.
    def fake_complete(prompt):
        if '"purchases":1' in prompt:
            return '```json\n{"decision": "PRICE_UP", "reasoning": "Busy hour."}\n```'
        if '"purchases":2' in prompt:
            return '{"decision": "PANIC"}'
        raise TimeoutError("no answer")

    events = typed(spark, [purchase(at(hours=hour)) for hour in (0, 1, 1, 2, 2, 2)])
    explained_df = policy_advice.explain(
        pricing.compute_policy_decisions(events),
        LanguageModel(fake_complete, pause_seconds=0),
    )
    rows = records(explained_df, "tick")
    assert [row["decision"] for row in rows] == ["PRICE_UP", "NEUTRAL", "NEUTRAL"]
    assert [row["source"] for row in rows] == ["model", "fallback", "fallback"]
    assert (
        rows[0]["reasoning"] == "Busy hour." and "TimeoutError" in rows[2]["reasoning"]
    )


def test_uses_rule_based_explanation_when_no_model_is_configured(spark):
    assert LanguageModel.configured(spark) is None
    (row,) = records(
        policy_advice.explain(
            pricing.compute_policy_decisions(make_purchases_df(spark, 10)), None
        )
    )
    assert (row["decision"], row["source"]) == ("PROMO", "rules") and "0.0%" in row[
        "reasoning"
    ]
    with settings(spark, {MODEL_SETTING: "string:capwords"}):
        assert LanguageModel.configured(spark).complete("a b") == "A B"


def test_trend_and_replay_handle_very_large_revenue(spark):
    events = make_purchases_df(spark, 10**16, 2 * 10**16, 5)
    assert values(
        pricing.compute_trend_decisions(events), "revenue_trend_pct", "tick"
    ) == [0.0, 100.0, -100.0]
    assert values(
        price_replay.replay_price_feedback(events), "base_revenue", "tick"
    ) == [1e16, 2e16, 5.0]


def test_annotations_filter_price_changes_by_agent_and_inclusive_range(spark):
    decisions = [
        (-1, "PROMO"),
        (0, "PROMO"),
        (1, "NEUTRAL"),
        (1, "promo"),
        (1, None),
        (2, "PRICE_UP"),
        (3, "PRICE_UP"),
    ]
    rows = [
        {
            "decided_at": at(seconds=second),
            "decision": decision,
            "agent_id": "agent_sql",
        }
        for second, decision in decisions
    ]
    actions = make_df(
        spark, "agent_actions", numbered([*rows, {**rows[1], "agent_id": None}])
    )
    assert values(
        pricing.build_decision_annotations(actions, at(), at(seconds=2)), "tags", "id"
    ) == [["PROMO"], ["PRICE_UP"]]

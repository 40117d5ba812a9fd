"""Scores follow polarity, missing groups stay null, segments rank by their scores."""

from __future__ import annotations


from patronscope.plans.catalog import MappedField
from patronscope.plans.scoring import build_plan, score_frame


def _scores(spark, rows, schema, mapping):
    df = spark.createDataFrame(rows, schema)
    plan = build_plan(df, mapping, "id")
    return {r["id"]: r.asDict() for r in score_frame(df, plan).collect()}


def test_higher_spend_gives_higher_value(spark):
    s = _scores(spark, [("a", 10), ("b", 50), ("c", 100)], "id string, spend int", [MappedField("spend", "monetary_value", "positive", 2)])
    assert s["a"]["value_score"] < s["b"]["value_score"] < s["c"]["value_score"]


def test_negative_field_raises_risk_and_lowers_health(spark):
    s = _scores(spark, [("a", 0), ("b", 2), ("c", 5)], "id string, refund_count int", [MappedField("refund_count", "return_refund", "negative", 2)])
    assert s["a"]["risk_score_raw"] < s["b"]["risk_score_raw"] < s["c"]["risk_score_raw"]
    assert s["a"]["risk_score_health"] > s["b"]["risk_score_health"] > s["c"]["risk_score_health"]
    for r in s.values():
        assert abs(r["risk_score_raw"] + r["risk_score_health"] - 100) < 0.02


def test_absent_group_is_null(spark):
    s = _scores(spark, [("a", 20), ("b", 30), ("c", 40)], "id string, age int", [MappedField("age", "age", "neutral", 2)])
    assert all(r["value_score"] is None for r in s.values())


def test_constant_measure_scores_half(spark):
    s = _scores(spark, [("a", 5), ("b", 5), ("c", None)], "id string, spend int", [MappedField("spend", "monetary_value", "positive", 2)])
    assert {r["value_score"] for r in s.values()} == {50.0}


"""Type detection, role mapping, privacy flags and coverage on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from patronscope.plans.catalog import dataset_catalog
from patronscope.plans.coverage import availability, coverage, mode_of


@pytest.fixture(scope="module")
def types_catalog(spark):
    # customers, e-mail addresses and feedback below are made up for the test
    rows = [
        ("C001", 120.5, "gold", 1, "2024-01-05", "Delivery was late and support never answered my emails at all.", "10%", 80, "a@example.com"),
        ("C002", 80.0, "silver", 0, "2024-02-11", "Great prices, friendly staff and quick checkout; will come back again.", "12%", 65, "b@example.com"),
        ("C003", 45.25, "gold", 0, "2024-03-20", "The app keeps logging me out whenever I try to pay with my saved card.", "8%", 72, "c@example.com"),
        ("C004", 300.0, "bronze", 1, "2024-04-02", "Ordered twice this month, both parcels arrived damaged and incomplete.", "15%", 90, "d@example.com"),
    ]
    schema = (
        "customer_id string, total_spend double, segment string, responded int, signup_date string, "
        "feedback_text string, email_open_rate string, account_health_score int, email string"
    )
    cat = dataset_catalog(spark.createDataFrame(rows, schema), "types")
    return {r["column_name"]: r.asDict() for r in cat.collect()}


def test_logical_types(types_catalog):
    t = {c: r["logical_type"] for c, r in types_catalog.items()}
    assert t["customer_id"] == "id"
    assert t["total_spend"] == "currency_money"
    assert t["segment"] == "categorical"
    assert t["responded"] == "binary"
    assert t["signup_date"] == "datetime"
    assert t["feedback_text"] == "free_text"
    assert t["email_open_rate"] == "percentage_rate"


def test_sensitivity_flags(types_catalog):
    assert types_catalog["email"]["is_sensitive_candidate"] is True
    assert types_catalog["email_open_rate"]["is_sensitive_candidate"] is False
    assert types_catalog["account_health_score"]["is_sensitive_candidate"] is False


@pytest.fixture(scope="module")
def roles_catalog(spark):
    # made-up customer measures for the test
    rows = [
        (250, 4, 12, 0.31, 0, "Gold", "25-34", "Leeds", "high", "51-250", "economic buyer"),
        (90, 1, 80, 0.12, 2, "Silver", "35-44", "York", "low", "11-50", "influencer"),
        (400, 7, 3, 0.45, 1, "Bronze", "45-54", "Bath", "medium", "1-10", "user"),
    ]
    schema = (
        "total_spend int, orders_12m int, days_since_last_order int, email_open_rate double, refund_count int, "
        "tier_level string, age_group string, city string, price_sensitivity string, company_size string, decision_role string"
    )
    cat = dataset_catalog(spark.createDataFrame(rows, schema), "roles")
    return {r["column_name"]: (r["suggested_role"], r["suggested_polarity"]) for r in cat.collect()}


def test_role_mapping(roles_catalog):
    r = roles_catalog
    assert r["total_spend"][0] == "monetary_value"
    assert r["orders_12m"][0] == "purchase_frequency"
    assert r["days_since_last_order"] == ("recency", "negative")
    assert r["email_open_rate"][0] in {"email_engagement", "engagement"}
    assert r["refund_count"][0] in {"return_refund", "risk_or_friction"} and r["refund_count"][1] == "negative"
    assert r["tier_level"][0] == "existing_segment"
    assert r["age_group"][0] == "age"
    assert r["city"][0] == "city"
    assert r["price_sensitivity"][0] == "price_sensitivity"
    assert r["company_size"][0] == "company_size"
    assert r["decision_role"][0] == "decision_role"


def _mapping(spark, dataset, roles):
    ts = dt.datetime(2025, 1, 1)
    rows = [(dataset, f"col_{i}", role, "neutral", ts) for i, role in enumerate(roles)]
    return spark.createDataFrame(rows, "dataset string, column_name string, role string, polarity string, edited_at timestamp")


def test_coverage_behavioural_only(spark):
    m = _mapping(spark, "d", ["monetary_value", "purchase_frequency", "recency", "session_activity", "return_refund"])
    cov = {r["pillar"]: r for r in coverage(m).collect()}
    assert cov["Behavioural, digital and transactional"]["depth"] == "strong"
    assert cov["Demographic and socioeconomic"]["depth"] == "not available"
    psych = cov["Psychographic and motivational"]
    assert psych["depth"] == "proxy only" and psych["proxy_only"] is True and psych["depth_score"] == 0.2


def test_coverage_demographic_geographic_and_b2b(spark):
    cov = {r["pillar"]: r["depth"] for r in coverage(_mapping(spark, "d", ["age", "gender", "city", "income"])).collect()}
    assert cov["Demographic and socioeconomic"] != "not available"
    assert cov["Geographic and environmental"] != "not available"
    b2b = {r["pillar"]: r["depth"] for r in coverage(_mapping(spark, "d", ["industry", "company_size", "contract_value"])).collect()}
    assert b2b["B2B firmographic and decision-role"] != "not available"


def test_profile_mode_b2b(spark):
    row = mode_of(_mapping(spark, "d", ["company_size", "industry", "decision_role"])).collect()[0]
    assert row["mode"] == "b2b"


def test_analysis_plan(spark):
    plan = {r["analysis"]: r["status"] for r in availability(_mapping(spark, "d", ["session_activity"])).collect()}
    assert plan["RFM value-lifecycle analysis"] == "skipped"
    assert plan["Automatic behavioural clustering"] == "supported"
    assert plan["Psychographic and motivation analysis"] == "proxy"
    target = {r["analysis"]: r["status"] for r in availability(_mapping(spark, "d", ["binary_target"])).collect()}
    assert target["Response prediction model"] == "supported"

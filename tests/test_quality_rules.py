"""Business rules fire on the columns they apply to; 'age' is a whole name token."""

from __future__ import annotations

from patronscope.plans.detect import rule_candidates
from patronscope.plans.quality import _ages, business_rules


def test_six_business_rules(spark):
    rows = [
        (0, 50, 0, 5, 130, -3, 20, 4, 2),
        (2, 80, 3, 9, 40, 35, -15, 0, 1),
        (1, 10, 2, 4, 20, 150, 30, 1, 3),
    ]
    schema = "frequency int, monetary int, session_count int, clicks int, cart_abandon_rate int, age int, total_spend int, return_count int, order_count int"
    df = spark.createDataFrame(rows, schema)
    found = {r[0] for r in business_rules(df, rule_candidates(df.columns, []))}
    assert found == {"freq0_money", "session0_click", "cart_rate_range", "age_range", "negative_spend", "returns_gt_orders"}


def test_page_views_is_not_an_age(spark):
    df = spark.createDataFrame([(1,), (200,), (3,)], "page_views int")
    assert _ages(df).count() == 0

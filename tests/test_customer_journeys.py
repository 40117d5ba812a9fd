"""Attribution, profile history and repurchase forecasts on small feeds made up for the tests."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronscope.operators.attribution import attribution
from patronscope.operators.forecast import repurchase_forecast
from patronscope.operators.versions import merge_versions, valid_at, version_history

FEED = "touch_id long, customer_id string, event_time timestamp, touch_type string, amount double, campaign_code string"
DAY = datetime(2024, 3, 1)


def hours(n):
    return DAY + timedelta(hours=n)


@pytest.fixture(scope="module")
def campaigns(spark):
    return spark.createDataFrame([("A",), ("B",), ("C",)], "campaign_code string")


def credit(spark, campaigns, rows):
    return {r.campaign_code: tuple(r)[1:] for r in attribution(spark.createDataFrame(rows, FEED), campaigns).collect()}


def test_credit_goes_to_first_last_and_all_campaigns(spark, campaigns):
    rows = [
        (1, "x", hours(0), "click", None, "A"),
        (2, "x", hours(30), "page_view", None, "B"),
        (3, "x", hours(30), "click", None, "A"),  # same moment, greater id: the last touch
        (4, "x", hours(30), " PURCHASE", 90.0, "gone"),
        (4, "x", hours(30), " PURCHASE", 90.0, "gone"),  # delivered twice
        (5, "x", hours(31), "click", None, "C"),  # after the purchase
        (6, None, hours(40), "purchase", 10.0, "B"),
        (7, None, hours(41), "purchase", 5.0, None),
        (8, "y", hours(41), "purchase", None, "b"),
    ]
    found = credit(spark, campaigns, rows)
    assert found == {"A": (1, 90.0, 90.0, 45.0), "B": (2, 10.0, 10.0, 55.0), "C": (0, 0.0, 0.0, 0.0), None: (2, 5.0, 5.0, 5.0)}


def test_no_revenue_is_lost_or_invented(spark, campaigns, sf_small):
    feed = spark.read.parquet(f"{sf_small}/touchpoints.parquet")
    known = spark.read.parquet(f"{sf_small}/campaign_catalog.parquet")
    total = feed.where("lower(trim(touch_type)) = 'purchase'").select("touch_id", "amount").distinct().agg(F.sum("amount")).first()[0]
    sums = attribution(feed, known).agg(*[F.sum(c) for c in ("first_touch_revenue", "last_touch_revenue", "shared_revenue")]).first()
    assert list(sums) == pytest.approx([total] * 3)
    assert [tuple(r) for r in attribution(feed.limit(0), campaigns.limit(0)).collect()] == [(None, 0, 0.0, 0.0, 0.0)]


VERSIONS = [
    ("a", hours(0), "Bath", 1),
    ("a", hours(5), "Bath", 2),
    ("a", hours(5), "Bath", 2),
    ("a", hours(80), None, 2),
    ("a", hours(90), None, 2),
    ("b", hours(7), "York", 5),
    ("b", hours(7), "York", 4),  # differs from the row above at the same moment
]


def test_history_has_every_version_and_its_changes(spark):
    table = spark.createDataFrame(VERSIONS, "id string, updated_at timestamp, city string, `n.orders` int")
    rows = {(r.id, r.version_no): r for r in version_history(table, "id").collect()}
    assert len(rows) == 5 and rows["b", 1]["n.orders"] == 5
    assert [rows["a", i].changed_columns for i in (1, 2, 3, 4)] == [None, ["n.orders"], ["city"], []]
    assert [rows["a", i].valid_to for i in (1, 2, 3, 4)] == [hours(5), hours(80), hours(90), None]
    assert [rows["a", i].is_current for i in (1, 2, 3, 4)] == [False, False, False, True]


def test_history_is_the_same_in_any_order_of_exports(spark):
    exports = [spark.createDataFrame(part, "id string, updated_at timestamp, city string, orders int") for part in (VERSIONS[:2], VERSIONS[2:5], VERSIONS[4:])]
    results = set()
    for order in itertools.permutations(exports):
        merged = None
        for export in (*order, order[0]):
            merged = merge_versions(merged, export)
        results.add(str(sorted(version_history(merged, "id").collect(), key=str)))
    assert len(results) == 1


def test_one_version_is_valid_at_a_time(spark):
    history = version_history(spark.createDataFrame(VERSIONS, "id string, updated_at timestamp, city string, orders int"), "id")
    assert valid_at(history, hours(-1)).count() == 0
    assert {(r.id, r.version_no) for r in valid_at(history, hours(79)).collect()} == {("a", 2), ("b", 1)}
    assert {(r.id, r.version_no) for r in valid_at(history, hours(80)).collect()} == {("a", 3), ("b", 1)}


def shop_feed(spark):
    """Made-up buyers: those with a high rate buy often, in every period."""
    random, rows = np.random.default_rng(1), []
    for customer in range(600):
        for day in np.flatnonzero(random.random(400) < (0.02 if customer % 3 == 0 else 0.002)):
            rows.append((len(rows), f"c{customer}", DAY + timedelta(days=int(day)), "purchase", 10.0, None))
    rows.append((len(rows), None, DAY + timedelta(days=400), "error", None, None))
    return spark.createDataFrame(rows, FEED)


def test_forecast_knows_regular_buyers_and_nothing_of_the_future(spark, tmp_path):
    feed = shop_feed(spark)
    found = repurchase_forecast(feed, f"{tmp_path}/a")
    quality = spark.read.parquet(f"{tmp_path}/a/quality").first()
    assert quality.roc_auc > 0.75 and quality.n_bought > 100
    assert found.count() == feed.where("touch_type = 'purchase'").select("customer_id").distinct().count()
    assert found.where("probability not between 0 and 1 or (bought is null) != (backtest_probability is null)").count() == 0

    # the last period happens differently, its end stays
    other = feed.where((F.col("event_time") <= DAY + timedelta(days=310)) | F.col("customer_id").isNull())
    again = repurchase_forecast(other, f"{tmp_path}/b").select("customer_id", F.col("backtest_probability").alias("p"), F.col("bought").alias("b"))
    both = found.join(again, "customer_id").where("p is not null").collect()
    assert len(both) > 300 and not any(r.b for r in both) and all(r.p == pytest.approx(r.backtest_probability, abs=2e-6) for r in both)


def test_without_repeat_buyers_there_is_no_forecast(spark, tmp_path):
    feed = spark.createDataFrame([(1, "x", hours(0), "purchase", 1.0, None), (2, "y", hours(9), "click", None, None)], FEED)
    assert [tuple(r) for r in repurchase_forecast(feed, f"{tmp_path}/one").collect()] == [("x", None, None, None)]
    assert repurchase_forecast(feed.limit(0), f"{tmp_path}/none").count() == 0

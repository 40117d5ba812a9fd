"""Activity-feed jobs over touchpoints (and the campaign catalogue)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions.numbers import parse_number, response_flag
from patronscope.operators import touches as T
from patronscope.operators.attribution import attribution
from patronscope.operators.forecast import repurchase_forecast
from patronscope.plans import inputs
from patronscope.plans.customers import rfm_frame
from patronscope.session import scratch_path


def touchpoint_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers per funnel stage and the step conversion between stages."""
    return T.funnel(inputs.touches(spark, base_dir))


def campaign_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: contacts, cost, attributed revenue and return on cost."""
    return T.campaign_roi(inputs.touches(spark, base_dir), inputs.campaigns(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day: rows, redeliveries, late and early arrivals and the largest lag."""
    return T.late_arrivals(inputs.touches(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visit session: span, touches, customer and whether it ended in a purchase."""
    return T.session_summary(inputs.touches(spark, base_dir))


def touchpoint_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM quintiles and personas derived from raw purchase events."""
    tp = inputs.touches(spark, base_dir)
    as_of = tp.agg(F.max("event_time").alias("as_of")).collect()[0]["as_of"]
    summary = T.purchase_summary(tp)
    days = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros("last_purchase")) / F.lit(86_400_000_000)).cast("long")
    measures = summary.select(
        "customer_id",
        days.alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )
    return rfm_frame(measures, "customer_id", "recency_days", "frequency", "monetary").select(
        "customer_id", "recency_days", "frequency", "monetary", "r", "f", "m", "rfm_code", "rfm_persona"
    )


def customer_360(profiles_current: DataFrame, touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One behaviour row per current customer: profile measures, web activity, campaign cost."""
    activity = T.customer_activity(touches)
    cost = campaigns.select("campaign_code", "cost_per_contact")
    base = profiles_current.select(
        "customer_id",
        parse_number(F.col("total_spend")).alias("spend"),
        "orders_12m",
        "days_since_last_order",
        response_flag(F.col("responded")).alias("responded_flag"),
        "campaign_code",
    )
    return (
        base.join(activity, "customer_id", "left")
        .join(cost, "campaign_code", "left")
        .select(
            "customer_id",
            "spend",
            "orders_12m",
            "days_since_last_order",
            F.coalesce("web_touches", F.lit(0)).cast("long").alias("web_touches"),
            F.coalesce("web_purchases", F.lit(0)).cast("long").alias("web_purchases"),
            "web_purchase_amount",
            "last_touch_time",
            "responded_flag",
            "cost_per_contact",
        )
    )


def customer_360_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis-ready behaviour row per current customer (profile + activity + campaign cost); stored."""
    table = customer_360(inputs.current_profiles(spark, base_dir), inputs.touches(spark, base_dir), inputs.campaigns(spark, base_dir))
    return inputs.publish(table, "customer_behaviour")


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they spend."""
    return T.cohort_retention(inputs.touches(spark, base_dir))


def campaign_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase revenue credited to the campaigns that reached the customer before: first touch, last touch, equal shares."""
    return attribution(inputs.touches(spark, base_dir), inputs.campaigns(spark, base_dir))


def repurchase_forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every buyer is to buy again within 90 days, tested on the last 90 days.

    Stores the fitted models, the quality of the test and the forecasts.
    """
    return repurchase_forecast(inputs.touches(spark, base_dir), scratch_path(spark, "repurchase_forecast"))

"""Activity-feed jobs: funnel, sessions, delivery monitoring, campaign return, RFM input.

The feed repeats a redelivered event as an identical row, so any filter can
run before de-duplication: jobs filter to the rows they need first and
de-duplicate only those by ``touch_id``. Counts of distinct customers do not
need de-duplication at all. Every aggregation here is algebraic, so the guest
account holding a large share of rows is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Funnel stages in order with the touch types that reach them.
FUNNEL_STAGES = [
    (1, "awareness", ["impression"]),
    (2, "engagement", ["page_view", "click", "session_start"]),
    (3, "intent", ["add_to_cart"]),
    (4, "checkout", ["checkout"]),
    (5, "purchase", ["purchase"]),
]

MICROS_PER_HOUR = 3_600_000_000


def touch_type_clean(col: Column | None = None) -> Column:
    return F.lower(F.trim(col if col is not None else F.col("touch_type")))


def with_clean_type(touches: DataFrame) -> DataFrame:
    return touches.withColumn("touch_type", touch_type_clean())


def unique_touches(touches: DataFrame) -> DataFrame:
    """Each touch_id once.

    A redelivery repeats the whole row, so distinct rows of the projected
    columns (which include touch_id) are one row per touch: a hash aggregate
    with map-side de-duplication, no sort.
    """
    return touches.distinct()


def hour_start(ts: Column) -> Column:
    """Event time truncated to the UTC hour, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def funnel(touches: DataFrame) -> DataFrame:
    """Distinct customers reaching each stage and step conversion from the previous stage."""
    stage_of = None
    for no, _name, types in FUNNEL_STAGES:
        cond = F.col("touch_type").isin(types)
        stage_of = F.when(cond, F.lit(no)) if stage_of is None else stage_of.when(cond, F.lit(no))
    reached = (
        with_clean_type(touches.select("customer_id", "touch_type"))
        .where(F.col("customer_id").isNotNull())
        .select(stage_of.alias("stage_no"), "customer_id")
        .where(F.col("stage_no").isNotNull())
        .distinct()
    )
    counts = reached.groupBy("stage_no").agg(F.count(F.lit(1)).alias("n_customers"))
    spark = touches.sparkSession
    stages = spark.createDataFrame([(no, name) for no, name, _ in FUNNEL_STAGES], "stage_no int, stage string")
    # five stage rows: the previous-stage lookup is a tiny broadcast self join
    full = stages.join(F.broadcast(counts), "stage_no", "left").select(
        "stage_no", "stage", F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers")
    )
    prev = full.select((F.col("stage_no") + 1).alias("stage_no"), F.col("n_customers").alias("_prev"))
    return full.join(F.broadcast(prev), "stage_no", "left").select(
        F.col("stage_no").cast("int"),
        "stage",
        "n_customers",
        F.when(F.col("_prev") > 0, F.round(F.col("n_customers") / F.col("_prev"), 4)).alias("step_rate"),
    )


def session_summary(touches: DataFrame) -> DataFrame:
    """Per session: span, distinct touches, smallest customer, purchase flag."""
    per_touch = (
        touches.where(F.col("session_id").isNotNull())
        .select("session_id", "touch_id", "event_time", "customer_id", touch_type_clean().alias("touch_type"))
        .groupBy("session_id", "touch_id")
        .agg(
            F.min("event_time").alias("event_time"),
            F.min("customer_id").alias("customer_id"),
            F.max((F.col("touch_type") == "purchase").cast("int")).alias("is_purchase"),
        )
    )
    return per_touch.groupBy("session_id").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("n_touches"),
        F.min("customer_id").alias("customer_id"),
        (F.max("is_purchase") == 1).alias("has_purchase"),
    )


def late_arrivals(touches: DataFrame) -> DataFrame:
    """Per UTC event day: rows, redeliveries, late (> 1 h), early and the largest lag."""
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    per_touch = (
        touches.select(
            utc_date(F.col("event_time")).alias("event_date"),
            "touch_id",
            (lag > F.lit(MICROS_PER_HOUR)).cast("long").alias("late"),
            (lag < 0).cast("long").alias("early"),
            F.floor(lag / F.lit(1_000_000)).alias("lag_s"),
        )
        .groupBy("event_date", "touch_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("late").alias("late"),
            F.sum("early").alias("early"),
            F.max("lag_s").alias("lag_s"),
        )
    )
    return per_touch.groupBy("event_date").agg(
        F.sum("n").cast("long").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("n_redelivered"),
        F.sum("late").cast("long").alias("n_late"),
        F.sum("early").cast("long").alias("n_early"),
        F.max("lag_s").cast("long").alias("max_lag_seconds"),
    )


def campaign_roi(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per catalogue campaign: distinct contacts, cost, attributed revenue and ROI."""
    coded = touches.where(F.col("campaign_code").isNotNull())
    contacts = (
        coded.where(F.col("customer_id").isNotNull())
        .select("campaign_code", "customer_id")
        .distinct()
        .groupBy("campaign_code")
        .agg(F.count(F.lit(1)).alias("contacts"))
    )
    revenue = (
        unique_touches(
            coded.select("touch_id", "campaign_code", "amount", touch_type_clean().alias("touch_type")).where(
                F.col("touch_type").isin("purchase", "refund")
            )
        )
        .groupBy("campaign_code")
        .agg(F.sum("amount").alias("revenue"))
    )
    cat = campaigns.select("campaign_code", "channel", "cost_per_contact")
    out = (
        cat.join(contacts, "campaign_code", "left")
        .join(revenue, "campaign_code", "left")
        .select(
            "campaign_code",
            "channel",
            F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"),
            (F.coalesce("contacts", F.lit(0)) * F.col("cost_per_contact")).alias("cost"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        )
    )
    return out.withColumn(
        "roi",
        F.when((F.col("cost").isNotNull()) & (F.col("cost") != 0), F.round((F.col("revenue") - F.col("cost")) / F.col("cost"), 4)),
    )


def purchase_summary(touches: DataFrame) -> DataFrame:
    """Per customer with a purchase: last purchase time, purchase count, amount; plus the feed's as-of time."""
    purchases = unique_touches(
        touches.select("touch_id", "customer_id", "event_time", "amount", touch_type_clean().alias("touch_type")).where(
            (F.col("touch_type") == "purchase") & F.col("customer_id").isNotNull()
        )
    )
    return purchases.groupBy("customer_id").agg(
        F.max("event_time").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"),
    )


def customer_activity(touches: DataFrame) -> DataFrame:
    """Per customer: distinct touches, purchases, purchase amount and last touch time."""
    uniq = unique_touches(
        touches.where(F.col("customer_id").isNotNull()).select(
            "touch_id", "customer_id", "event_time", "amount", touch_type_clean().alias("touch_type")
        )
    )
    is_purchase = F.col("touch_type") == "purchase"
    return uniq.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("web_touches"),
        F.count(F.when(is_purchase, 1)).alias("web_purchases"),
        F.sum(F.when(is_purchase, F.col("amount"))).alias("web_purchase_amount"),
        F.max("event_time").alias("last_touch_time"),
    )


def activity_totals(uniq: DataFrame) -> DataFrame:
    """Per-customer running totals over de-duplicated touches (algebraic, re-aggregable)."""
    t = F.col("touch_type")
    return uniq.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_touches"),
        F.count(F.when(t == "page_view", 1)).alias("n_page_views"),
        F.count(F.when(t == "click", 1)).alias("n_clicks"),
        F.count(F.when(t == "purchase", 1)).alias("n_purchases"),
        F.sum(F.when(t == "purchase", F.col("amount"))).alias("purchase_amount"),
        F.sum(F.when(t == "refund", F.col("amount"))).alias("refund_amount"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def cohort_retention(touches: DataFrame) -> DataFrame:
    """Per month of a first purchase and months since then: customers who bought again and what they spent.

    Purchases shrink to one row per customer and month before anything else,
    so the guest account weighs no more than others. Every cohort has a row for
    each month up to the last purchase in the feed.
    """
    bought = touches.where((touch_type_clean() == "purchase") & F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    month = F.trunc(utc_date(F.col("event_time")), "month")
    monthly = (
        unique_touches(bought.select("touch_id", "customer_id", month.alias("month"), "amount"))
        .groupBy("customer_id", "month")
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    seen = monthly.groupBy("cohort_month", months_since.alias("month_no")).agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month_no", F.struct("n", "revenue"))))
    cohorts = seen.groupBy("cohort_month").agg(by_month.alias("seen"), F.max(F.add_months("cohort_month", F.col("month_no"))).alias("last"))
    # one row per month from here on
    span = F.months_between(F.max("last").over(Window.partitionBy(F.lit(1))), "cohort_month").cast("int")
    full = cohorts.withColumn("span", span).select("cohort_month", "seen", F.explode(F.sequence(F.lit(0), "span")).alias("month_no"))
    size, active = F.try_element_at("seen", F.lit(0))["n"], F.coalesce(F.try_element_at("seen", F.col("month_no"))["n"], F.lit(0).cast("long"))
    return full.select(
        "cohort_month",
        "month_no",
        size.alias("cohort_size"),
        active.alias("n_active"),
        (active / size).alias("retention"),
        F.coalesce(F.try_element_at("seen", F.col("month_no"))["revenue"], F.lit(0.0)).alias("revenue"),
    )

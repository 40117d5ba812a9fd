"""Credit for purchases to the campaigns that reached the customer before.

A purchase's path is everything its customer did up to that moment. Paths are
never listed: for each purchase only the first campaign, the last one and the
set of campaigns are carried along. They run through each day of a customer,
and from day to day over one row per day, so an account that makes up a large
part of the feed is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronscope.operators.touches import touch_type_clean, unique_touches, utc_date

_CREDITS = ["n_purchases", "first_touch_revenue", "last_touch_revenue", "shared_revenue"]


def campaign_paths(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per purchase its ``amount``, the ``first`` and ``last`` campaign of its path, and the sorted set ``codes``."""
    listed = campaigns.select(F.col("campaign_code").alias("code")).where("code is not null").distinct()
    rows = touches.select("touch_id", "customer_id", "event_time", touch_type_clean().alias("touch_type"), "amount", "campaign_code")
    rows = rows.join(listed, F.col("campaign_code") == F.col("code"), "left").drop("campaign_code")
    rows = unique_touches(rows.where("touch_type = 'purchase' or (code is not null and customer_id is not null)"))
    # a purchase without a customer is a path of its own
    who = F.struct("customer_id", F.when(F.col("customer_id").isNull(), F.col("touch_id")).alias("touch_id"))
    reached = F.when(F.col("code").isNotNull(), F.struct("event_time", "touch_id", "code"))
    rows = rows.select(who.alias("who"), utc_date(F.col("event_time")).alias("day"), "event_time", "touch_type", "amount", "code", reached.alias("reached"))

    days = rows.groupBy("who", "day").agg(F.min("reached").alias("first"), F.max("reached").alias("last"), F.collect_set("code").alias("codes"))
    earlier = Window.partitionBy("who").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "who", "day",
        F.min("first").over(earlier).alias("first_before"),
        F.max("last").over(earlier).alias("last_before"),
        F.array_distinct(F.flatten(F.collect_list("codes").over(earlier))).alias("codes_before"),
    )
    so_far = Window.partitionBy("who", "day").orderBy("event_time")  # touches of the same moment included
    running = rows.select(
        "who", "day", "touch_type", "amount",
        F.min("reached").over(so_far).alias("first"), F.max("reached").over(so_far).alias("last"), F.collect_set("code").over(so_far).alias("codes"),
    )
    return running.where("touch_type = 'purchase'").join(before, ["who", "day"]).select(
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("first_before", "first")["code"].alias("first"),
        F.coalesce("last", "last_before")["code"].alias("last"),
        F.array_sort(F.array_union("codes_before", "codes")).alias("codes"),
    )


def attribution(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Purchases and revenue per campaign by first touch, last touch and equal shares; without a campaign under null."""
    alike = campaign_paths(touches, campaigns).groupBy("codes", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    amount, none = F.col("amount"), F.lit(0.0)
    shares = F.transform(
        F.when(F.size("codes") > 0, F.col("codes")).otherwise(F.array(F.lit(None).cast("string"))),
        lambda code: F.struct(
            code.alias("campaign_code"),
            F.col("n").alias("n_purchases"),
            F.when(code.eqNullSafe(F.col("first")), amount).otherwise(none).alias("first_touch_revenue"),
            F.when(code.eqNullSafe(F.col("last")), amount).otherwise(none).alias("last_touch_revenue"),
            (amount / F.greatest(F.size("codes"), F.lit(1))).alias("shared_revenue"),
        ),
    )
    credit = alike.select(F.explode(shares).alias("s")).groupBy(F.col("s.campaign_code").alias("code")).agg(*[F.sum(f"s.{c}").alias(c) for c in _CREDITS])
    nobody = touches.sparkSession.range(1).select(F.lit(None).cast("string").alias("campaign_code"))
    rows = campaigns.select("campaign_code").where("campaign_code is not null").distinct().union(nobody)
    return rows.join(credit, F.col("campaign_code").eqNullSafe(F.col("code")), "left").drop("code").na.fill(0, _CREDITS)

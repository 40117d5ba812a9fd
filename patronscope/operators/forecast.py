"""Will a buyer buy again? A logistic model on what customers did up to a moment.

The same model is made twice, from one pass over the feed: once as it would
have been made one period ago, to compare it with what happened since, and
once for the period ahead. Each learns from the period before its own moment.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.operators.touches import touch_type_clean, unique_touches
from patronscope.sources.tables import write_table

MICROS_PER_DAY = 86_400_000_000
PERIOD_DAYS = 90
#: Measures of a customer at a moment; all enter the model as logarithms.
MEASURES = ["purchases", "recent_purchases", "recent_touches", "revenue", "days_since_last", "days_since_first"]


def customer_measures(touches: DataFrame, moments: list[int]) -> DataFrame:
    """Per customer one struct ``at_<i>`` of ``MEASURES`` for each moment, from touches up to that moment only."""
    rows = touches.where("customer_id is not null").select("touch_id", "customer_id", F.unix_micros("event_time").alias("t"), (touch_type_clean() == "purchase").alias("bought"), "amount")
    t, bought, found = F.col("t"), F.col("bought"), []
    for i, moment in enumerate(moments):
        known, recent = t <= moment, t.between(moment - PERIOD_DAYS * MICROS_PER_DAY + 1, moment)
        values = [
            F.count_if(known & bought),
            F.count_if(recent & bought),
            F.count_if(recent),
            F.greatest(F.coalesce(F.sum(F.when(known & bought, F.col("amount"))), F.lit(0.0)), F.lit(0.0)),
            (moment - F.max(F.when(known & bought, t))) / MICROS_PER_DAY,
            (moment - F.min(F.when(known & bought, t))) / MICROS_PER_DAY,
        ]
        found.append(F.struct(*[v.alias(m) for v, m in zip(values, MEASURES)]).alias(f"at_{i}"))
    return unique_touches(rows).groupBy("customer_id").agg(*found)


def _examples(customers: DataFrame, i: int) -> DataFrame:
    """Customers who had bought by moment ``i``, and whether they bought in the period after it."""
    measures = [F.log1p(F.col(f"at_{i}.{m}")).alias(m) for m in MEASURES]
    after = (F.col(f"at_{i + 1}.purchases") > F.col(f"at_{i}.purchases")).cast("double") if f"at_{i + 1}" in customers.columns else F.lit(None).cast("double")
    return customers.where(F.col(f"at_{i}.purchases") > 0).select("customer_id", *measures, after.alias("label"))


def _fit(examples: DataFrame, path: str) -> PipelineModel | None:
    """The stored model, or none if all customers behaved alike."""
    if examples.select("label").distinct().count() < 2:
        return None
    stages = [VectorAssembler(inputCols=MEASURES, outputCol="features"), LogisticRegression(regParam=0.01, maxIter=50)]
    model = Pipeline(stages=stages).fit(examples)
    model.write().overwrite().save(path)
    return model


def _predict(model: PipelineModel | None, examples: DataFrame, name: str) -> DataFrame:
    if model is None:
        return examples.select("customer_id", "label", F.lit(None).cast("double").alias(name))
    # the last digits depend on the order in which tasks end
    return model.transform(examples).select("customer_id", "label", F.round(vector_to_array("probability")[1], 6).alias(name))


def backtest_quality(tested: DataFrame) -> DataFrame:
    """One row: customers tested, how many bought, how many were expected, and ROC-AUC (null if all behaved alike)."""
    known = tested.where("backtest_probability is not null and bought is not null")
    row = known.agg(F.count(F.lit(1)), F.count_if("bought"), F.round(F.sum("backtest_probability"), 1)).first()
    auc = None
    if 0 < row[1] < row[0]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="backtest_probability").evaluate(known.withColumn("label", F.col("bought").cast("double")))
    return tested.sparkSession.createDataFrame([(*row, auc)], "n_customers long, n_bought long, n_expected double, roc_auc double")


def repurchase_forecast(touches: DataFrame, out_dir: str) -> DataFrame:
    """``(customer_id, probability, backtest_probability, bought)`` of every buyer.

    Stores ``models/``, ``quality/`` (the test on the last period) and
    ``forecasts/`` under ``out_dir``.
    """
    end = touches.agg(F.max(F.unix_micros("event_time"))).first()[0] or 0
    moments = [end - k * PERIOD_DAYS * MICROS_PER_DAY for k in (2, 1, 0)]
    customers = write_table(customer_measures(touches, moments), f"{out_dir}/measures")
    past, ahead = (_fit(_examples(customers, i), f"{out_dir}/models/{name}") for i, name in enumerate(("past", "ahead")))
    tested = _predict(past, _examples(customers, 1), "backtest_probability").withColumn("bought", F.col("label") > 0).drop("label")
    forecast = _predict(ahead, _examples(customers, 2), "probability").drop("label")
    result = write_table(forecast.join(tested, "customer_id", "left").select("customer_id", "probability", "backtest_probability", "bought"), f"{out_dir}/forecasts")
    write_table(backtest_quality(result), f"{out_dir}/quality")
    return result

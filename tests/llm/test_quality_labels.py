"""The quality model learns from every labelled document."""

from pyspark.sql import functions as F

from patronscope.llm import quality


def test_passing_point_is_the_quantile_of_all_labelled_documents(spark):
    # texts and labels made up for the test: the classes overlap, and no two texts have equal features
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("quality"), F.pmod(F.xxhash64("id"), F.lit(40)).cast("int").alias("h"))
    text = F.concat(F.repeat(F.lit("word "), F.col("h") + 9 * F.col("quality")), F.repeat(F.lit("x"), (F.col("doc_id") % 997).cast("int")), F.repeat(F.lit("7"), (F.col("doc_id") / 997).cast("int")))
    docs = docs.withColumn("text", text)
    model = quality.train(docs, docs.select("doc_id", "quality"))
    passed = docs.where(quality.score(docs, model) >= quality.PASS_SCORE).count()
    assert abs(passed - 8_000) <= 8

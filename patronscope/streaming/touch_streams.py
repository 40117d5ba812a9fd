"""Streaming aggregates over the activity feed that survive redelivery, late
arrival and restarts.

Design:

* Each micro-batch writes the columns that the results need to
  ``touches/batch_id=<id>`` with overwrite, so replaying a batch after a failure
  rewrites the same folder instead of counting twice.
* A redelivered event repeats its ``touch_id``, possibly long after the first
  delivery. Repeats are therefore removed over all batches when a result is
  made, not within a time limit, and no row is too late to count.

Progress (the source's offsets) lives in the checkpoint folder, which
must be on shared storage; a restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronscope.operators.touches import activity_totals, hour_start, touch_type_clean

KEPT = ["touch_id", "customer_id", "touch_type", "amount", "event_time"]
LATE_LIMIT_MICROS = 14 * 86_400 * 1_000_000


def read_feed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a parquet folder (or a single parquet file) of touches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def _start(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Store each batch's touches, without repeats inside the batch."""

    def batch(df: DataFrame, batch_id: int) -> None:
        df.dropDuplicates(["touch_id"]).write.mode("overwrite").parquet(f"{out_dir}/touches/batch_id={batch_id}")

    writer = stream.withColumn("touch_type", touch_type_clean()).select(*KEPT).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _touches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every touch once, over all batches."""
    return spark.read.parquet(f"{out_dir}/touches").dropDuplicates(["touch_id"])


def start_hourly_stream(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Touches for the hourly counts; rows more than 14 days late are left out."""
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    return _start(stream.where(lag <= F.lit(LATE_LIMIT_MICROS)), out_dir, checkpoint, available_now)


def hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly event-time counts per touch type over all batches so far."""
    per_customer = _touches(spark, out_dir).groupBy(hour_start(F.col("event_time")).alias("window_start"), "touch_type", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    return per_customer.groupBy("window_start", "touch_type").agg(
        F.sum("n").cast("long").alias("n_touches"),
        F.count("customer_id").cast("long").alias("n_customers"),
        F.sum("amount").alias("amount"),
    )


def start_activity_stream(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Touches for the totals per customer, however late rows arrive."""
    return _start(stream.where(F.col("customer_id").isNotNull()), out_dir, checkpoint, available_now)


def activity_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per customer over all batches so far."""
    return activity_totals(_touches(spark, out_dir))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

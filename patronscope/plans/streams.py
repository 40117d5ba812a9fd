"""Streaming jobs run to completion over the current feed (available-now trigger)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from patronscope.plans import inputs
from patronscope.session import checkpoint_root, scratch_path
from patronscope.sources.tables import table_path
from patronscope.streaming import touch_streams as S


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = inputs.touches(spark, base_dir).schema
    return S.read_feed_stream(spark, table_path(base_dir, inputs.TOUCHES), schema)


def _state_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """One folder per job and input, so that a stopped stream resumes where it was."""
    return f"{checkpoint_root(spark)}/streams/{name}-{hashlib.sha1(base_dir.encode()).hexdigest()[:12]}"


def touchpoint_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event-time counts per touch type from the streamed feed (14-day lateness cut)."""
    root = _state_dir(spark, base_dir, "touchpoint_hourly_stream")
    q = S.start_hourly_stream(_feed(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return S.publish(S.hourly_windows(spark, f"{root}/out"), scratch_path(spark, "touchpoint_hourly_stream"))


def touchpoint_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer activity totals maintained by a restartable stream."""
    root = _state_dir(spark, base_dir, "touchpoint_activity_stream")
    q = S.start_activity_stream(_feed(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return S.publish(S.activity_table(spark, f"{root}/out"), scratch_path(spark, "touchpoint_activity_stream"))

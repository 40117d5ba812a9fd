"""Column profile statistics against a brute-force computation in pandas."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronscope.functions.text import NULL_TOKENS, normalise_nulls
from patronscope.operators.profiling import column_stats, field_flags
from patronscope.operators.topk import contenders
from patronscope.sources.tables import read_table


def _text(v):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").strftime("%Y-%m-%d %H:%M:%S") if v.tzinfo else v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, float):
        return repr(v)
    return str(v)


@pytest.fixture(scope="module")
def odd_profile(spark, odd_dir):
    df = read_table(spark, odd_dir, "shopper_profiles")
    stats = column_stats(normalise_nulls(df), "shopper_profiles")
    return {r["column_name"]: r.asDict() for r in field_flags(stats).collect()}


@pytest.fixture(scope="module")
def odd_pandas(odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "shopper_profiles.parquet"), dtype_backend="numpy_nullable").astype(object)
    for c in pdf.columns:
        pdf[c] = pd.Series(
            [None if v is pd.NA or (isinstance(v, str) and v.strip(" ") in NULL_TOKENS) else v for v in pdf[c]], dtype=object
        )
    return pdf


def test_counts_samples_and_modes_match_brute_force(odd_profile, odd_pandas):
    n_rows = len(odd_pandas)
    for c in odd_pandas.columns:
        texts = [t for t in (_text(v) for v in odd_pandas[c].tolist()) if t is not None]
        got = odd_profile[c]
        assert got["n_rows"] == n_rows
        assert got["n_null"] == n_rows - len(texts), c
        counts = pd.Series(texts, dtype=object).value_counts()
        if c != "updated_at":
            assert got["unique_count"] == len(counts), c
        if c in ("satisfaction_score", "campaign_cost"):
            continue  # double rendering differs between the JVM and Python for some values
        distinct = sorted(set(texts))
        assert got["sample_values"] == distinct[:5], c
        if texts:
            top = counts.max()
            assert got["mode_count"] == top, c
            assert got["mode_values"] == sorted(counts[counts == top].index.tolist())[:5], c
        else:
            assert got["mode_values"] == [] and got["mode_count"] is None


def test_binary_pairs_and_flags(odd_profile):
    assert odd_profile["responded"]["binary_like"] is True
    assert odd_profile["marketing_opt_in"]["binary_like"] is True
    assert odd_profile["gender"]["binary_like"] is False
    assert odd_profile["customer_id"]["id_like"] is True
    assert odd_profile["updated_at"]["datetime_like"] is True
    assert odd_profile["legacy_segment_code"]["n_non_null"] == 0
    assert odd_profile["legacy_segment_code"]["distinct_values" if "distinct_values" in odd_profile["legacy_segment_code"] else "distinct_lower"] == []


def test_numeric_median_matches_pandas(odd_profile, odd_pandas):
    for c in ["orders_12m", "days_since_last_order", "satisfaction_score"]:
        s = pd.Series([v for v in odd_pandas[c] if v is not None], dtype=float)
        assert odd_profile[c]["median_value"] == pytest.approx(float(s.median()))
        assert odd_profile[c]["is_numeric"] is True


def test_few_rows_of_a_large_column_are_ranked_and_its_statistics_are_exact(spark):
    rows = spark.range(20_000).select(
        F.format_string("u%05d", F.lit(19_999) - F.col("id")).alias("code"),
        F.when(F.col("id") % 3 == 0, " Yes").when(F.col("id") % 3 == 1, "yes").otherwise("NO").alias("answer"),
        F.timestamp_micros(F.col("id") * 250_000).alias("at"),
    )
    left = contenders(rows.withColumn("g", F.lit("g")), ["g"], F.struct("code"), 5, F.col("code"))
    codes = sorted(r["code"] for r in left.collect())
    assert codes[:5] == [f"u{i:05d}" for i in range(5)] and len(codes) < 2_000
    got = {r["column_name"]: r for r in field_flags(column_stats(rows, "made_up")).collect()}
    assert got["code"]["sample_values"] == got["code"]["mode_values"] == codes[:5] and got["code"]["unique_count"] == 20_000
    assert got["code"]["distinct_lower"] is None and not got["code"]["binary_like"]
    assert got["answer"]["distinct_lower"] == ["no", "yes"] and got["answer"]["binary_like"]
    assert got["at"]["unique_count"] == 20_000 and got["at"]["mode_count"] == 4 and got["at"]["sample_values"][1] == "1970-01-01 00:00:01"

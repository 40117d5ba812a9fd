"""Distributed helpers and expressions against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronscope.functions.numbers import parse_number
from patronscope.functions.text import normalise_name, normalise_name_expr
from patronscope.operators.ranking import global_rank, quintile_from_rank
from patronscope.operators.stats import long_values, quantiles_by_measure
from patronscope.operators.topk import top_k_per_group
from patronscope.operators.versions import current_rows, merge_versions


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.choice([0.0, 1.5, 1.5, 2.0, None, 3.25])) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, v double").repartition(5)
    got = {r["key"]: r["rank"] for r in global_rank(df, [F.col("v").asc(), F.col("key").asc()], num_partitions=7).collect()}
    # nulls sort first, ties broken by key
    want = {k: i + 1 for i, (k, _v) in enumerate(sorted(rows, key=lambda t: (t[1] is not None, t[1] or 0.0, t[0])))}
    assert got == want


def _qcut_first(values):
    s = pd.Series(values)
    return (pd.qcut(s.rank(method="first"), 5, labels=False) + 1).tolist()


@pytest.mark.parametrize("n", [2, 3, 5, 7, 11, 40, 57])
def test_quintiles_equal_rank_qcut(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"))
    got = [r["q"] for r in df.select(quintile_from_rank(F.col("r"), F.lit(n)).alias("q")).orderBy("r").collect()]
    assert got == _qcut_first(list(range(1, n + 1)))
    desc = [r["q"] for r in df.select(quintile_from_rank(F.col("r"), F.lit(n), descending=True).alias("q")).orderBy("r").collect()]
    assert desc == _qcut_first(list(range(n, 0, -1)))


def test_top_k_per_group_matches_pandas(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 5}", f"v{rnd.randint(0, 300):03d}", rnd.randint(1, 9)) for i in range(2000)]
    pdf = pd.DataFrame(rows, columns=["g", "v", "n"]).groupby(["g", "v"], as_index=False)["n"].sum()
    df = spark.createDataFrame(pdf)
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("v").asc()], 4, salt_buckets=8)
    got = sorted((r["g"], r["rank"], r["v"]) for r in top.collect())
    want = []
    for g, part in pdf.sort_values(["n", "v"], ascending=[False, True]).groupby("g"):
        want += [(g, i + 1, v) for i, v in enumerate(part["v"].head(4))]
    assert got == sorted(want)


def test_quantiles_match_numpy_linear(spark):
    rnd = np.random.default_rng(1)
    a = rnd.integers(0, 50, 301).astype(float).tolist()
    b = [None if i % 4 == 0 else float(x) for i, x in enumerate(rnd.normal(size=301))]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    q = quantiles_by_measure(long_values(df, ["a", "b"]), [0.01, 0.5, 0.99])
    bb = [x for x in b if x is not None]
    assert q["a"] == pytest.approx(list(np.percentile(a, [1, 50, 99])))
    assert q["b"] == pytest.approx(list(np.percentile(bb, [1, 50, 99])))
    med = float(np.median(bb))
    filled = quantiles_by_measure(long_values(df, ["b"]), [0.01, 0.99], fill={"b": med})
    full = [x if x is not None else med for x in b]
    assert filled["b"] == pytest.approx(list(np.percentile(full, [1, 99])))


@pytest.mark.parametrize(
    "text, scaled, plain",
    [
        ("-$12.00", -12.0, -12.0), ("£1,234.5", 1234.5, 1234.5), ("250%", 2.5, 250.0), ("12d", None, None),
        ("NA", None, None), (" 87 ", 87.0, 87.0), ("€87", 87.0, 87.0), ("0.120", 0.12, 0.12), (".5", 0.5, 0.5),
        ("1e3", 1000.0, 1000.0), ("-inf", -math.inf, -math.inf), ("12%", 0.12, 12.0), (None, None, None), ("", None, None),
    ],
)
def test_parse_number_cases(spark, text, scaled, plain):
    r = spark.createDataFrame([(text,)], "t string").select(
        parse_number(F.col("t")).alias("s"), parse_number(F.col("t"), scale_percent=False).alias("p")
    ).collect()[0]
    assert r["s"] == (pytest.approx(scaled) if scaled is not None and not math.isinf(scaled) else scaled)
    assert r["p"] == (pytest.approx(plain) if plain is not None and not math.isinf(plain) else plain)


def test_name_normalisation_twins_agree(spark):
    names = ["Customer ID", "  total-spend/GBP ", "Feedback Text", "__x__y__", "会员等级", "Open Rate %", "a  -  b", "ÄGE"]
    got = [r["n"] for r in spark.createDataFrame([(n,) for n in names], "c string").select(normalise_name_expr(F.col("c")).alias("n")).collect()]
    assert got == [normalise_name(n) for n in names]
    assert normalise_name("Customer ID") == "customer_id"
    assert normalise_name("会员等级") == ""


def test_version_merge_is_idempotent_and_order_free(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    a = spark.createDataFrame([("c1", "x", t1), ("c1", "x", t1), ("c2", "y", t1)], "id string, v string, updated_at timestamp")
    b = spark.createDataFrame([("c1", "z", t2), ("c3", "w", t1)], "id string, v string, updated_at timestamp")

    def state(h):
        return sorted(tuple(r) for r in current_rows(h, "id").collect())

    ab = merge_versions(merge_versions(None, a), b)
    ba = merge_versions(merge_versions(None, b), a)
    again = merge_versions(ab, b)
    assert state(ab) == state(ba) == state(again)
    got = {r["id"]: (r["v"], r["n_versions"]) for r in current_rows(ab, "id").collect()}
    assert got == {"c1": ("z", 2), "c2": ("y", 1), "c3": ("w", 1)}


def test_spearman_matches_pairwise_pandas(spark):
    from patronscope.plans.explore import spearman

    rnd = np.random.default_rng(5)
    n = 400
    a = rnd.integers(0, 6, n).astype(float)
    b = a * 2 + rnd.integers(0, 3, n)
    c = rnd.normal(size=n)
    d = np.full(n, 3.0)
    frame = pd.DataFrame({"a": a, "b": b, "c": c, "d": d})
    frame.loc[rnd.choice(n, 60, replace=False), "b"] = np.nan
    frame.loc[rnd.choice(n, 40, replace=False), "c"] = np.nan
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in frame.itertuples(index=False)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["column_a"], r["column_b"]): r["rho"] for r in spearman(df, ["a", "b", "c", "d"]).collect()}
    for x in "abcd":
        for y in "abcd":
            both = frame[list(dict.fromkeys([x, y]))].dropna()
            rx, ry = both[x].rank(method="average"), both[y].rank(method="average")
            want = None if rx.std() == 0 or ry.std() == 0 or len(both) < 2 else round(float(np.corrcoef(rx, ry)[0, 1]), 2)
            assert got[(x, y)] == (pytest.approx(want, abs=0.0051) if want is not None else None), (x, y)

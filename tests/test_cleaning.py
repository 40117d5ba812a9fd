"""The cleaning pipeline against a brute-force pandas version of the same rules."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest

from patronscope.functions.text import NULL_TOKENS
from patronscope.operators.cleaning import clean
from patronscope.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _parse(v):
    if v is None:
        return None
    t = v.strip(" ")
    s = re.sub(r"[%,£$€]", "", t)
    if NUMBER.match(s):
        x = float(s)
    elif re.match(r"^[+-]?(inf|infinity)$", s.lower()):
        x = float("-inf") if s.startswith("-") else float("inf")
    else:
        return None
    return x / 100 if t.endswith("%") else x


def _brute(pdf: pd.DataFrame):
    df = pdf.astype(object).where(pdf.notna(), None)
    for c in df.columns:
        if pdf[c].dtype == object:
            df[c] = [None if v is not None and v.strip(" ") in NULL_TOKENS else v for v in df[c]]
    df = df[~df.isna().all(axis=1)]
    df = df.drop(columns=[c for c in df.columns if df[c].isna().all()])
    before = len(df)
    df = df.drop_duplicates()
    strings = [c for c in df.columns if pdf[c].dtype == object]
    coerced = sorted(c for c in strings if sum(_parse(v) is not None for v in df[c]) / len(df) >= 0.8)
    for c in coerced:
        df[c] = [_parse(v) for v in df[c]]
    numeric = [c for c in df.columns if c in coerced or pdf[c].dtype.kind in "if"]
    for c in numeric:
        vals = pd.Series([v for v in df[c] if not pd.isna(v)], dtype=float)
        if any(w in c.lower() for w in ("rate", "ratio", "percent", "percentage")) and len(vals):
            if np.percentile(vals, 75) > 1 and vals.max() <= 100:
                df[c] = [None if pd.isna(v) else v / 100 for v in df[c]]
                vals = vals / 100
        med = float(vals.median()) if len(vals) else None
        df[c] = [med if pd.isna(v) else float(v) for v in df[c]]
    for c in df.columns:
        if c not in numeric and c != "updated_at":
            df[c] = ["Unknown" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v) for v in df[c]]
    return df, before - len(df), coerced


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clean_matches_pandas(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(base, "shopper_profiles.parquet"))
    want, dups, coerced = _brute(pdf)
    res = clean(read_table(spark, base, "shopper_profiles"))
    assert res.duplicates_removed == dups
    assert res.coerced_columns == coerced
    got = res.table.toPandas()
    assert len(got) == len(want)
    cols = ["customer_id", "total_spend", "orders_12m", "email_open_rate", "gender", "age"]

    def rows(f):
        out = []
        for r in f[cols].itertuples(index=False):
            out.append(tuple(round(float(v), 6) if isinstance(v, (int, float, np.floating)) and not isinstance(v, bool) else v for v in r))
        return sorted(out, key=lambda t: tuple(str(x) for x in t))

    assert rows(got) == rows(want)

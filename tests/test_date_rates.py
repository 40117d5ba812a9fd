"""Date parse rates against Python's strict date parsing with the same layouts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from patronscope.functions.text import NULL_TOKENS
from patronscope.plans import profiles

LAYOUTS = ["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%d/%m/%Y", "%Y/%m/%d"]


def _reads_as_date(v: str) -> bool:
    t = v.strip(" ")
    if len(t) < 5 or re.fullmatch(r"[0-9]*\.?[0-9]*", t):
        return False
    for layout in LAYOUTS:
        try:
            dt.datetime.strptime(t, layout)
            return True
        except ValueError:
            pass
    return False


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_date_rate_of_text_columns(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(base, "shopper_profiles.parquet"))
    got = {r["column_name"]: r["date_rate"] for r in profiles.datetime_parse_rate(spark, base).collect()}
    for c in pdf.columns:
        if pdf[c].dtype != object:
            continue
        vals = [v for v in pdf[c] if v is not None and v.strip(" ") not in NULL_TOKENS]
        want = sum(_reads_as_date(v) for v in vals) / len(vals) if vals else 0.0
        assert got[c] == pytest.approx(want), c
    assert got["updated_at"] == 1.0

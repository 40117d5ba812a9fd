"""Jobs over uploaded files with any columns, on small files made up for the tests and against plain Python versions."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
import pytest
from patronscope.operators import uploaded
from patronscope.plans import uploads

# invented customers; the addresses end in a reserved test domain
SHOP = """Customer ID,Contact,tier,Total Spend,orders_12m,churn_rate,age
C-0001,ann@example.test,Gold,"$1,000.00",10,0.1,31
C-0002,bob@example.test,Gold,-5,1,90%,130
C-0002,bob@example.test,Gold,-5,1,90%,130
,,NA,,,,
C-0004,,,200,,0.5,44
C-0005,eve@example.test,Silver,300,7,12,
"""
NOTES = "amount,note\n5,x\n7,y\nNA,z\n5,x\n"
OTHER = "mail,member_id,Tier\n ANN@example.test ,77,a\nzoe@example.test,77,b\nnone@example.test,78,b\n"
FILES = [(1, "shop", SHOP), (2, "notes", NOTES), (3, "empty", "Full Name,age\n"), (4, "other", OTHER), (5, "bad", b"\xff\xff,\x80")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    when = datetime(2024, 5, 1)
    rows = [(i, d, f"{d}.csv", when, c if isinstance(c, bytes) else c.encode()) for i, d, c in FILES]
    spark.createDataFrame(rows, "file_id long, dataset string, file_name string, uploaded_at timestamp, content binary").write.parquet(f"{folder}/upload_files.parquet")
    edits = [("notes", " Amount ", "monetary_value", "negative", when, "me"), ("shop", "tier", "ignore", "neutral", datetime(2020, 1, 1), "me"), ("shop", "tier", None, "neutral", when, "me")]
    spark.createDataFrame(edits, "dataset string, column_name string, role string, polarity string, edited_at timestamp, edited_by string").write.parquet(f"{folder}/role_overrides.parquet")
    return folder


def test_catalogue_has_columns_of_files_without_rows(spark, base):
    rows = {(r.file_id, r.column_ordinal): r for r in uploads.upload_field_catalog(spark, base).collect()}
    assert len(rows) == 7 + 2 + 2 + 3
    assert (rows[3, 1].column_name, rows[3, 1].n_rows, rows[3, 1].n_null, rows[3, 1].n_distinct) == ("Full Name", 0, 0, 0)
    assert (rows[1, 4].n_rows, rows[1, 4].n_null, rows[1, 4].n_distinct) == (6, 1, 4)


def test_records_of_any_file_are_scored(spark, base):
    found = {(r.file_id, r.row_no): r for r in uploads.upload_scoring_run(spark, base).collect()}
    assert sorted(found) == [(1, 1), (1, 2), (1, 5), (1, 6), (2, 1), (2, 2), (2, 3), (4, 1), (4, 2), (4, 3)]
    assert [(found[1, n].record_id, found[1, n].segment) for n in (1, 5)] == [("C-0001", "Gold"), ("C-0004", "Unknown")]
    assert [found[2, n].record_id for n in (1, 2, 3)] == ["record_1", "record_2", "record_3"] and found[2, 1].segment is None

    def scaled(values):
        filled = np.where(np.isnan(values), np.nanmedian(values), values)
        low, high = np.quantile(filled, [0.01, 0.99])
        return (np.clip(filled, low, high) - low) / (high - low)

    spend, orders = scaled(np.array([1000.0, -5, 200, 300])), scaled(np.array([10, 1, np.nan, 7]))
    churn = scaled(np.array([0.1, 0.9, 0.5, 12]))
    for at, n in enumerate((1, 2, 5, 6)):
        row = found[1, n]
        assert row.value_score == pytest.approx(100 * spend[at], abs=0.006)
        assert row.frequency_loyalty_score == pytest.approx(100 * orders[at], abs=0.006)
        assert row.risk_score_raw == pytest.approx(100 * churn[at], abs=0.006)
        assert row.engagement_score is None
    # the user's edit makes a high amount a bad sign; the missing one counts as the median
    assert [found[2, n].value_score for n in (1, 2, 3)] == pytest.approx([100, 0, 50], abs=0.006)


def test_summaries_are_by_segment_or_persona(spark, base):
    rows = uploaded.file_summaries(uploads.upload_scoring_run(spark, base)).collect()
    assert {(r.label, r.n_records) for r in rows if r.file_id == 1} == {("Gold", 2), ("Unknown", 1), ("Silver", 1)}
    assert all(not r.by_segment for r in rows if r.file_id == 2)


def test_personal_columns_are_held_back(spark, base):
    gate = {(r.file_id, r.column_name): r for r in uploads.upload_privacy_gate(spark, base).collect()}
    assert gate[1, "Contact"].value_flag and gate[1, "Contact"].excluded and gate[1, "Total Spend"].file_warning
    assert gate[1, "age"].small_sample_flag and not gate[1, "tier"].excluded
    assert gate[3, "Full Name"].name_flag and not gate[2, "note"].excluded and not gate[2, "note"].file_warning


def test_name_flags_follow_every_hint(spark):
    names = ["email", "email_open_rate", "email_address_open_rate", "account_health", "health_note", "store_name", "contact_name", "orders"]
    frame = spark.createDataFrame([(n,) for n in names], "n string")
    flags = {r.n: r.f for r in frame.select("n", uploaded.rules.names_personal_data("n").alias("f")).collect()}
    assert flags["email"] and flags["email_address_open_rate"] and flags["health_note"] and flags["contact_name"]
    assert not (flags["email_open_rate"] or flags["account_health"] or flags["orders"])


def test_issues_per_column(spark, base):
    issues = {(r.file_id, r.column_ordinal, r.check): r.n for r in uploads.upload_profile_quality(spark, base).collect()}
    assert issues[1, 0, "duplicate_rows"] == 1 and issues[2, 0, "duplicate_rows"] == 1
    assert issues[1, 6, "mixed_percent_scale"] == 3 and issues[1, 7, "impossible_age"] == 2 and issues[1, 4, "negative_values"] == 2
    assert not [k for k in issues if k[0] in (3, 5)]

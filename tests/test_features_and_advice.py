"""Features keep every category, columns count as numbers by their present values, and advice fits the scores."""

from __future__ import annotations

import numpy as np
import pytest
from patronscope.operators.stats import long_values, quantiles_by_measure
from patronscope.plans import coverage, explore
from patronscope.plans.scoring import numeric_columns
from patronscope.sources.uploads import decoded_files, header_names


def test_columns_count_as_numbers_by_their_present_values(spark):
    rows = [("12%", "Leeds"), (None, "York"), (None, "123"), (None, "Hull"), ("0.4", "Bath")]
    assert numeric_columns(spark.createDataFrame(rows, "rate string, city string"), ["rate", "city"]) == ["rate"]


def test_quantiles_over_many_partitions_equal_numpy(spark):
    x = np.random.default_rng(5).normal(size=3000).round(2)
    table = spark.createDataFrame([(float(v),) for v in x], "x double").repartition(13)
    assert quantiles_by_measure(long_values(table, ["x"]), [0, 0.013, 0.5, 1])["x"] == pytest.approx(list(np.quantile(x, [0, 0.013, 0.5, 1])))


def test_every_analysis_is_judged_once_per_dataset(spark, sf_mid):
    rows = coverage.analysis_availability(spark, sf_mid).collect()
    assert len({(r.dataset, r.analysis) for r in rows}) == len(rows)
    assert all((r.reason is None) == (r.status == "supported") for r in rows)
    assert all(r.suggestion.startswith("Fields to add: ") for r in coverage.collection_suggestions(spark, sf_mid).collect())


def test_headers_of_files_without_rows_count(spark):
    # made-up uploads
    files = spark.createDataFrame([(1, "a", "a.csv", b"Full Name, Age\n"), (2, "b", "b.csv", b"x\n1\n")], "file_id long, dataset string, file_name string, content binary")
    found = header_names(decoded_files(files)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, "Full Name"), (1, 2, "Age"), (2, 1, "x")]


def test_account_numbers_and_weak_roles_are_profiled(spark, sf_mid):
    fields = {(r.field, r.kind) for r in explore.b2b_profile(spark, sf_mid).collect()}
    assert {("contract_value", "stats"), ("mrr", "stats"), ("account_id", "count"), ("company_size", "count")} <= fields
    assert "marketing_opt_in" in {r.field for r in explore.funnel_signals(spark, sf_mid).collect()}

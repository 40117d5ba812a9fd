"""Clusters, segments and reports of uploaded files; the files are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from patronscope.operators.file_clusters import cluster, prepare, silhouette
from patronscope.plans import uploads


def plan_file(n: int, name: str) -> str:
    """A file whose records are of three clearly different kinds."""
    kinds = [("2", "900", "low"), ("40", "10", "high"), ("41", "2000", "low")]
    return f"{name},orders,total_spend,price_sensitivity\n" + "".join(f"m{i}@example.test,{','.join(kinds[i % 3])}\n" for i in range(n))


LABELLED = "segment,total_spend\n" + "".join(f"{'ab'[i % 2]},{i}\n" for i in range(60))
FILES = {1: plan_file(120, "contact"), 2: LABELLED, 3: "city,total_spend\n", 4: "", 5: "total_spend\n5\n6\n", 6: "a,b\nx,y\nx,y\nx,z\nq,\n", 7: b"\xff\xff,\x80"}


def store(spark, folder, files):
    when = datetime(2024, 5, 1)
    rows = [(i, f"set{i}", f"{i}.csv", when, c if isinstance(c, bytes) else c.encode()) for i, c in files.items()]
    spark.createDataFrame(rows, "file_id long, dataset string, file_name string, uploaded_at timestamp, content binary").write.parquet(f"{folder}/upload_files.parquet")
    spark.createDataFrame([], "dataset string, column_name string, role string, polarity string, edited_at timestamp, edited_by string").write.parquet(f"{folder}/role_overrides.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return store(spark, tmp_path_factory.mktemp("files"), FILES)


def test_silhouette_equals_all_pairs():
    random = np.random.default_rng(3)
    numbers, texts = random.normal(size=(40, 2)), [[["x", "y", None][i % 3] for i in range(40)]]
    records, labels = prepare(numbers, texts), random.integers(0, 3, 40)
    points = np.hstack([records.numbers, np.eye(2)[records.codes[0]]])
    pairs = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    expected = []
    for i in range(40):
        means = [pairs[i][(labels == c) & (np.arange(40) != i)].mean() for c in range(3)]
        own, other = means[labels[i]], min(m for c, m in enumerate(means) if c != labels[i])
        expected.append((other - own) / max(own, other))
    assert silhouette(records, labels) == pytest.approx(np.mean(expected))


def test_clusters_follow_the_data():
    numbers = np.repeat([[0.0, 0.0], [0.0, 9.0], [9.0, 0.0], [9.0, 9.0]], 50, axis=0) + np.random.default_rng(5).normal(size=(200, 2)) / 10
    labels = cluster(prepare(numbers, []))
    assert len(set(labels)) == 4 and all(len(set(labels[i : i + 50])) == 1 for i in range(0, 200, 50))
    assert set(cluster(prepare(np.ones((150, 1)), [["a"] * 150]))) == {0}
    assert len(set(cluster(prepare(np.array([[1.0], [2.0]] * 75), [])))) == 2
    assert set(cluster(prepare(np.full((5, 1), np.nan), [[None] * 5]))) == {0}


def test_files_without_segments_are_clustered(spark, base):
    rows = uploads.upload_segment_run(spark, base).collect()
    kinds = {(r.row_no % 3, r.segment) for r in rows if r.file_id == 1}
    assert len(kinds) == 3 and len({s for _, s in kinds}) == 3
    assert not [r for r in rows if r.file_id == 2]
    assert {r.segment_size for r in rows if r.file_id == 5} == {2} and {r.segment_size for r in rows if r.file_id == 6} == {3}
    ranked = {r.inferred_rank: r.composite for r in rows if r.file_id == 1}
    assert sorted(ranked) == ["Rank 1", "Rank 2", "Rank 3"] and ranked["Rank 1"] >= ranked["Rank 2"] >= ranked["Rank 3"]
    assert {r.inferred_rank for r in rows if r.file_id == 6} == {"Unranked"}


def test_every_readable_file_gets_a_report(spark, base):
    rows = {r.file_id: r for r in uploads.upload_report_run(spark, base).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert (rows[6].n_rows, rows[6].n_columns, rows[6].n_duplicates) == (4, 2, 1)
    assert (rows[3].n_rows, rows[3].n_columns, rows[3].dominant_persona) == (0, 2, None)
    assert (rows[6].mode, rows[6].completeness, rows[6].supported) == ("b2c", 0.0, ["Automatic behavioural clustering"])
    assert "Existing segment profiling and data-based ranking" in rows[2].supported and "Geographic and environmental profiling" in rows[3].supported
    assert all(r.report.strip() and "@" not in r.report for r in rows.values())


def test_other_files_change_nothing(spark, base, tmp_path):
    alone = store(spark, tmp_path, {1: FILES[1]})
    for job in (uploads.upload_segment_run, uploads.upload_report_run):
        assert sorted(r for r in job(spark, base).collect() if r.file_id == 1) == sorted(job(spark, alone).collect())

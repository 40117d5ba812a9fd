"""Clusters of records inside each of many uploaded files.

Spark groups the records by file; a file was uploaded as one stored value, so
its records fit into a task. All other files are clustered at the same time,
and none of them changes the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

STARTS, STEPS = 5, 30


class Records(NamedTuple):
    """Standardised numbers (records by columns), and for each text column its value numbers and how many values it has."""

    numbers: np.ndarray
    codes: list[np.ndarray]
    sizes: list[int]


class Centres(NamedTuple):
    """Mean numbers per cluster, and per text column the share of each value."""

    means: np.ndarray
    shares: list[np.ndarray]


def prepare(numbers: np.ndarray, texts: list[list[str | None]]) -> Records:
    """Missing numbers become the median and missing texts the most frequent value; columns without any value are left out."""
    numbers = numbers[:, ~np.isnan(numbers).all(axis=0)]
    numbers = np.where(np.isnan(numbers), np.nanmedian(numbers, axis=0) if numbers.size else 0.0, numbers)
    spread = numbers.std(axis=0)
    scaled = np.where(spread > 0, (numbers - numbers.mean(axis=0)) / np.where(spread > 0, spread, 1), 0.0)
    codes, sizes = [], []
    for column in texts:
        found, values = pd.factorize(pd.Series(column, dtype=object), sort=True)
        if len(values):
            codes.append(np.where(found < 0, np.bincount(found[found >= 0]).argmax(), found))
            sizes.append(len(values))
    return Records(scaled, codes, sizes)


def _centres(records: Records, rows: np.ndarray, labels: np.ndarray, k: int) -> Centres:
    n = np.bincount(labels, minlength=k)[:, None]
    means = np.zeros((k, records.numbers.shape[1]))
    np.add.at(means, labels, records.numbers[rows])
    shares = [np.bincount(labels * v + c[rows], minlength=k * v).reshape(k, v) / n for c, v in zip(records.codes, records.sizes)]
    return Centres(means / n, shares)


def _distances(records: Records, centres: Centres) -> np.ndarray:
    """Squared distances of all records from all centres; each text value counts as an indicator of its own."""
    x, m = records.numbers, centres.means
    found = (x**2).sum(axis=1)[:, None] - 2 * x @ m.T + (m**2).sum(axis=1)
    for code, share in zip(records.codes, centres.shares):
        found += 1 - 2 * share[:, code].T + (share**2).sum(axis=1)
    return np.maximum(found, 0)


def _k_means(records: Records, k: int, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """Cost and labels of one start; a cluster that loses all its records is given up."""
    n = len(records.numbers)
    chosen = [int(random.integers(n))]
    while len(chosen) < k:
        nearest = _distances(records, _centres(records, np.array(chosen), np.arange(len(chosen)), len(chosen))).min(axis=1)
        nearest[nearest < 1e-9] = 0
        if not nearest.any():
            break
        chosen.append(int(random.choice(n, p=nearest / nearest.sum())))
    centres, labels = _centres(records, np.array(chosen), np.arange(len(chosen)), len(chosen)), None
    for _ in range(STEPS):
        distances = _distances(records, centres)
        found = np.unique(distances.argmin(axis=1), return_inverse=True)[1]
        if labels is not None and np.array_equal(found, labels):
            break
        labels = found
        centres = _centres(records, np.arange(n), labels, labels.max() + 1)
    return float(distances.min(axis=1).sum()), labels


def silhouette(records: Records, labels: np.ndarray) -> float:
    """Mean silhouette over squared distances; -1 for a single cluster, 0 for a record alone in its cluster."""
    k = labels.max() + 1
    if k < 2:
        return -1.0
    size, at = np.bincount(labels), np.arange(len(labels))
    distances = _distances(records, _centres(records, at, labels, k))
    # the mean squared distance from a cluster's members is that from its centre plus their spread
    spread = np.bincount(labels, distances[at, labels]) / size
    mean = distances + spread
    own = mean[at, labels] * size[labels] / np.maximum(size[labels] - 1, 1)
    mean[at, labels] = np.inf
    other = mean.min(axis=1)
    return float(np.where(size[labels] > 1, (other - own) / np.maximum(np.maximum(own, other), 1e-300), 0).mean())


def cluster(records: Records) -> np.ndarray:
    """Cluster number from 0 per record: k from 3 to 6 by silhouette, min(3, n - 1) below a hundred records."""
    n = len(records.numbers)
    if n < 3 or not (records.codes or records.numbers.any()):
        return np.zeros(n, dtype=int)
    best = (-1.0, np.zeros(n, dtype=int))
    for k in [min(3, n - 1)] if n < 100 else [3, 4, 5, 6]:
        _, labels = min((_k_means(records, k, np.random.default_rng((42, k, start))) for start in range(STARTS)), key=lambda found: found[0])
        best = max(best, (silhouette(records, labels), labels), key=lambda found: found[0])
    return best[1]


def file_clusters(features: DataFrame) -> DataFrame:
    """``(file_id, row_no, cluster)`` from ``(file_id, row_no, numbers, texts)``; clusters count from 1 by their first record."""

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row_no")
        numbers = np.array([list(x) for x in rows["numbers"]], dtype=float).reshape(len(rows), -1)
        labels = cluster(prepare(numbers, [list(c) for c in zip(*rows["texts"])]))
        return pd.DataFrame({"file_id": rows["file_id"], "row_no": rows["row_no"], "cluster": pd.factorize(labels)[0] + 1})

    return features.groupBy("file_id").applyInPandas(of, "file_id long, row_no long, cluster int")

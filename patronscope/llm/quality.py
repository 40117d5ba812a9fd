"""Document quality by pairwise ranking after Bradley and Terry.

Each labelled document of the better class is preferred to one of the worse
class, and every labelled document takes part. A linear score is learned so
that the logistic function of a pair's score difference is the probability of
the preference. The score below which the share of worse documents lies, a
quantile of all learned scores, becomes the point at which a document passes.

Features come from the whole text alone: how often each kind of character
follows each other kind, how varied the words are, and how often a word
repeats the one before.

Defined results: a null text counts as empty; an empty text gets the score of
its features like any other; without labelled documents of both classes every
score is the neutral 0.5; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.operators.ranking import global_rank
from patronscope.operators.stats import quantiles_from_frequencies
from patronscope.session import scratch_path
from patronscope.sources.tables import write_table

#: Score from which a document passes.
PASS_SCORE = 0.7
#: Preferences that the model learns from at least; more if there are more labelled documents.
PAIRS = 40_000
#: Strength of the pull of all weights towards zero, per pair.
_RIDGE = 1e-3

#: Kinds: lower-case and non-ASCII letters, capitals, digits, blanks, line ends, sentence marks, other marks.
_KIND = np.full(256, 6, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[32] = _KIND[9] = 3
_KIND[10] = _KIND[13] = 4
_KIND[[44, 46, 39, 45]] = 5
_KINDS = 7
#: Numbers that describe a text.
FEATURES = _KINDS * _KINDS + 3


def features(text: bytes) -> np.ndarray:
    kinds = _KIND[np.frombuffer(text, dtype=np.uint8)]
    steps = np.bincount(kinds[:-1] * np.uint8(_KINDS) + kinds[1:], minlength=_KINDS * _KINDS)
    words = text.split()
    n = max(1, len(words))
    more = [len(set(words)) / n, sum(map(eq, words, words[1:])) / n, np.log1p(n) / 10]
    return np.concatenate([np.sqrt(steps / max(1, len(text))), more])


def _slopes(weights: np.ndarray):
    """Per task: number of preferences, slope and curvature of their logistic loss at ``weights``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, slope, curve = 0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
        for batch in batches:
            better, worse = (batch.column(c).flatten().to_numpy().reshape(-1, len(weights)) for c in ("better", "worse"))
            x = better - worse
            wrong = 1 / (1 + np.exp(np.clip(x @ weights, -30, 30)))
            n, slope, curve = n + len(x), slope + x.T @ wrong, curve + (x * (wrong * (1 - wrong))[:, None]).T @ x
        yield pa.RecordBatch.from_pydict({"n": [n], "slope": [slope.tolist()], "curve": [curve.ravel().tolist()]})

    return of


def _learn(pairs: DataFrame) -> np.ndarray:
    """Weights by Newton's method on the logistic loss of feature differences; each step is one pass over all pairs."""
    weights = np.zeros(FEATURES)
    for _ in range(25):
        parts = pairs.mapInArrow(_slopes(weights), "n long, slope array<double>, curve array<double>").collect()
        n = sum(r["n"] for r in parts)
        slope = np.sum([r["slope"] for r in parts], axis=0) / n - _RIDGE * weights
        curve = np.sum([r["curve"] for r in parts], axis=0).reshape(FEATURES, FEATURES) / n + _RIDGE * np.eye(FEATURES)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _preferences(ranked: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Pairs ``(better, worse)`` of features. Every labelled document is in one at least, and there are ``PAIRS`` at least."""
    many, few = (1, 0) if sizes[1] > sizes[0] else (0, 1)
    place = F.col("rank") - 1 - F.when(F.col("label") == 1, sizes[0]).otherwise(0)
    placed = ranked.select("label", "x", place.alias("place"))
    turns = F.explode(F.sequence(F.lit(1), F.lit(-(-PAIRS // sizes[many])))).alias("turn")
    names = {1: "better", 0: "worse"}
    first = placed.where(F.col("label") == many).select(F.col("x").alias(names[many]), "place", turns)
    first = first.select(names[many], ((F.col("place") * F.col("turn") + F.col("turn") - 1) % sizes[few]).alias("place"))
    second = placed.where(F.col("label") == few).select(F.col("x").alias(names[few]), "place")
    return first.join(second, "place").select("better", "worse")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, float] | None:
    """Learn from all documents with label 1 (better) or 0 (worse); the label shares are counted over all labelled ids."""
    spark = docs.sparkSession
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    # features are much shorter than texts, so they are taken before documents and labels meet
    found = texts.select("id", measured("text").alias("x")).join(known, "id").groupBy("id", "label").agg(F.min("x").alias("x"))
    ranked = write_table(global_rank(found, [F.col("label"), F.xxhash64("id"), F.col("id")]), scratch_path(spark, "labelled"))
    sizes = {r["label"]: r["count"] for r in ranked.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    weights = _learn(write_table(_preferences(ranked, sizes), scratch_path(spark, "preferences")))

    @F.arrow_udf("double")
    def scored(x: pa.Array) -> pa.Array:
        return pa.array(x.flatten().to_numpy().reshape(-1, FEATURES) @ weights)

    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    scores = ranked.select(F.lit("score").alias("measure"), scored("x").alias("x"), F.lit(1).cast("long").alias("n"))
    return weights, quantiles_from_frequencies(scores, [shares[0] / (shares[0] + shares[1])])["score"][0]


def score(docs: DataFrame, model: tuple[np.ndarray, float] | None, text_col: str = "text") -> Column:
    """Column of scores between 0 and 1; ``PASS_SCORE`` lies at the learned quantile."""
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        weights, passing = shared.value
        lead = np.array([features(t.as_py() or b"") @ weights for t in texts]) - passing
        return pa.array(1 / (1 + np.exp(-np.clip(lead, -30, 30)) * (1 - PASS_SCORE) / PASS_SCORE), pa.float64())

    return of(F.col(text_col).cast("binary"))

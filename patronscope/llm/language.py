"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text is reduced to its letters' bytes (ASCII letters in lower case, all other
ASCII as one blank); each run of two and of three bytes is hashed into a fixed
number of slots. The model is one row of log probabilities per language, so its
size depends on the languages and slots, not on the corpus. It is broadcast,
and batches of texts are scored as sparse lists of slots.

Defined results: a text that is null or has no letter gets ``und`` with score
zero, and so does every text if no labelled row exists; equal scores go to the
first language in sorted order; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SLOTS = 1 << 16
#: Labelled texts that a language contributes to the model, about; a hash of the text selects them.
TEXTS_PER_LANGUAGE = 4000
#: Bytes of text that are scored at a time.
_SLICE = 1 << 21

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probs: np.ndarray  # languages x SLOTS


def slots_of(data: np.ndarray) -> np.ndarray:
    """Slots of the n-grams that start at each byte: first those of two bytes, then those of three."""
    a = _LETTERS[data]
    b = np.append(a[1:], np.uint32(32))
    c = np.append(b[1:], np.uint32(32))
    pair = a | (b << np.uint32(8))
    triple = pair | (c << np.uint32(16))
    return np.concatenate([(pair * np.uint32(2654435761)) >> np.uint32(16), ((triple + np.uint32(1)) * np.uint32(2246822519)) >> np.uint32(16)])


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts, each ended by a blank, with the number of the text that each byte belongs to."""
    held, owners, size = [], [], 0
    for i, text in enumerate(texts):
        data = text.as_py() or b""
        for start in range(0, len(data), _SLICE):
            part = data[start : start + _SLICE]
            held.append(part)
            owners.append((i, len(part) + 1))
            size += len(part) + 1
            if size >= _SLICE:
                yield _joined(held, owners)
                held, owners, size = [], [], 0
    if held:
        yield _joined(held, owners)


def _joined(held: list[bytes], owners: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b" ".join(held) + b" ", dtype=np.uint8), np.array(owners)


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from labelled texts; each language contributes about ``TEXTS_PER_LANGUAGE`` of them.

    The number of labelled texts per language is counted over all rows. A
    language with fewer texts than the bound contributes all of them.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, SLOTS), dtype=np.float32))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / sizes[lang]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for data, owners in _pieces(batch.column(1)):
                slots = slots_of(data).reshape(2, -1)
                start = 0
                for i, n in owners:
                    own = slots[:, start : start + n].ravel()
                    totals.setdefault(langs[i], np.zeros(SLOTS, dtype=np.int64))
                    totals[langs[i]] += np.bincount(own, minlength=SLOTS)
                    start += n
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used], pa.int64())], ["lang", "slot", "n"])

    counts = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, slot int, n long")
    table = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.full((len(languages), SLOTS), 0.1)
    matrix[pd.Index(languages).get_indexer(table["lang"]), table["slot"]] += table["n"]
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32))


def score_texts(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Log likelihood of each text (rows) under each language (columns)."""
    total = np.zeros((len(texts), len(model.languages)))
    for data, owners in _pieces(texts):
        slots = slots_of(data).reshape(2, -1)
        starts = np.concatenate([[0], np.cumsum(owners[:, 1])[:-1]])
        for k, log_probs in enumerate(model.log_probs):
            by_byte = log_probs[slots[0]] + log_probs[slots[1]]
            np.add.at(total[:, k], owners[:, 0], np.add.reduceat(by_byte, starts, dtype=np.float64))
    return total


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Column ``struct<lang_pred, score>`` with the most probable language of each text and its posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def of(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        known = LanguageModel(*shared.value)
        has = np.array(lettered.fill_null(False).to_pylist(), dtype=bool)
        if not known.languages:
            has[:] = False
            best, score = np.zeros(len(texts), dtype=int), np.zeros(len(texts))
        else:
            total = score_texts(known, texts)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [known.languages[b] if h else UNKNOWN for b, h in zip(best, has)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(has, score, 0.0), pa.float64())], ["lang_pred", "score"])

    text = F.col(text_col)
    return of(text.cast("binary"), text.rlike(r"\p{L}"))

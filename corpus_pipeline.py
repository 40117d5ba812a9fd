"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept; its result is written as Parquet and read again. All but
the last return the columns of ``documents``; the last returns the texts as
vocabulary pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.llm import decontamination, exact_dedup, language, pieces, simhash
from patronscope.session import scratch_path
from patronscope.sources.tables import read_table, write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; labelled documents teach the languages.

    Without any label, all texts that have a letter stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language.predict(docs, model).alias("found"))
    return found.where(F.col("found.lang_pred") != language.UNKNOWN).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group whose SimHash fingerprints over three-word shingles differ by two bits at most."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining texts as pieces of the vocabulary in the folder that TOKENIZER_DIR names, with the next best segmentations."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", "lang", "source", pieces.encode(docs, model_path).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.piece_ids", F.size("coded.piece_ids").alias("n_pieces"), "coded.score", "coded.alternatives")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), scratch_path(spark, name))
    return docs

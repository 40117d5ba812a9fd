"""All stages of the corpus pipeline in a row, on documents made up for the test."""

from __future__ import annotations

import os
import random

import sentencepiece

import corpus_pipeline

GERMAN = "der die das und ist nicht ein eine mit von auf für haus straße wasser morgen abend freund arbeit jahr".split()
ENGLISH = "the and is not one with from for house street water morning evening friend work year people often small".split()


def text(seed: int, words: list[str], n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def test_each_document_meets_every_stage(spark, tmp_path):
    docs = {i: text(i, GERMAN if i % 2 else ENGLISH) for i in range(40)}
    passage = text(900, ENGLISH, 30)
    planted = {
        100: docs[4],  # exact copy: the one with the greater id stays
        101: text(901, ENGLISH, 60) + " " + passage,  # a third is a benchmark passage
        102: text(902, ENGLISH, 2000) + " " + passage,  # less than a twentieth is
        103: None,
        104: "",
        105: "12 34 !!",
        106: docs[6] + " ",  # differs from document 6 by a blank only: a near copy
        107: text(903, GERMAN, 30_000),
    }
    rows = [(i, t, "de" if i % 2 and i < 100 else "en", "made up", len(t or "")) for i, t in (docs | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(docs) - {4} | {100, 102, 107}
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i in (0, 1, 100):
        assert vocabulary.decode(list(found[i].piece_ids)) == (docs | planted)[i]


def test_an_empty_table_passes_through(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Corpus jobs over the ``documents``, ``benchmark``, ``labels`` and ``pages`` tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that applies one
operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.llm import alignment, decontamination, exact_dedup, language, packing, pieces, quality, repeats, secret_scan, simhash, urls
from patronscope.sources.tables import read_table


def held_out(folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_dedup.copy_report(read_table(spark, base_dir, "documents"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash over three-word shingles, at most two bits apart."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    model = language.train(docs.where(~held_out(4)))
    return docs.select("doc_id", held_out(4).alias("held_out"), language.predict(docs, model).alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and from which items."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", decontamination.benchmark_hits(docs, read_table(spark, base_dir, "benchmark")).alias("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as vocabulary pieces, with the two next best segmentations and a check that decoding restores it.

    ``model_path`` defaults to the 32,000-piece vocabulary in the folder that
    ``TOKENIZER_DIR`` names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents")
    coded = docs.select("doc_id", "text", pieces.encode(docs, model_path).alias("coded")).select("doc_id", "text", "coded.*")
    restored = pieces.decode(docs, model_path, "piece_ids").eqNullSafe(F.col("text"))
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "score", "alternatives", restored.alias("restored"))


#: Which sites the crawl may keep, by host and start of the path.
SITE_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep every crawled page, by the site rules or else by learned token combinations."""
    return urls.judge(read_table(spark, base_dir, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.train(docs, read_table(spark, base_dir, "labels").where(~held_out(4)))
    scored = docs.select("doc_id", held_out(4).alias("held_out"), quality.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.PASS_SCORE).cast("int"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by known format, a digest of those, and the spans of all."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = read_table(spark, base_dir, "documents").select("doc_id", secret_scan.secret_spans().alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def _vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, packed into training sequences of that length."""
    return packing.pack(read_table(spark, base_dir, "documents"), tokenizer_path or _vocabulary("byte_bpe_50k.json"), capacity=2048)


def token_alignment(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the word-marking vocabulary correspond in every document, with a digest of the groups."""
    docs = read_table(spark, base_dir, "documents")
    found = alignment.align(docs, tokenizer_path or _vocabulary("byte_bpe_50k.json"), model_path or _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of 24 words or more in every document: their number, the one with most periods, and digests of all runs and of the text without the repeats."""

    def more_periods(x: Column, y: Column) -> Column:
        first = x["length"] * y["period"] - y["length"] * x["period"]
        return F.signum(F.when(first != 0, -first).when(x["start"] != y["start"], x["start"] - y["start"]).otherwise(x["period"] - y["period"])).cast("int")

    found = docs.select("doc_id", repeats.periodic_runs(F.col("text"), shortest=24).alias("found")).select("doc_id", "found.*")
    best = found.withColumn("best", F.get(F.array_sort("runs", more_periods), F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

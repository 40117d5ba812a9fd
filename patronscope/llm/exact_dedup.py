"""Exact de-duplication of texts that stays even under huge groups of copies.

Copies are combined in three steps: inside each task before anything is
shuffled, then per content and salt, then over the salts of one content. A
text with billions of copies therefore reaches the last step as at most
``SALTS`` rows. Every step groups by the SHA-256 digest *and* the whole text,
so two texts count as equal only if they are identical.

Defined results: a null text counts as empty; a null id loses against any
other id; rows that repeat both id and text belong to one group, all of them
carry the verdict of their id, and ``deduplicate`` keeps one of them; an empty
table gives an empty result; further columns are kept by ``deduplicate`` and
may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows in which the copies of one text can reach the last step.
SALTS = 64


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _salted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: its digest, the id that stays and the number of copies."""
    rows = docs.select(F.col(id_col).alias("id"), _text(text_col).alias("content"))
    rows = _salted(rows.withColumn("digest", F.sha2("content", 256)))
    salted = rows.groupBy("digest", "content", "salt").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    merged = salted.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return merged.select("digest", F.octet_length("content").alias("n_bytes"), F.xxhash64("content").alias("check"), "keep_id", "group_size")


def copy_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id that stays for its text, the group's size and whether this row stays."""
    content = _text(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("n_bytes"), F.xxhash64(content).alias("check"))
    found = rows.join(copy_groups(docs, id_col, text_col), ["digest", "n_bytes", "check"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest id, with all its columns."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    rows = docs.select(
        _text(text_col).alias("content"),
        F.struct(F.col(text_col).isNotNull().alias("given"), *others).alias("row"),
        F.struct(F.col(id_col).alias("id")).alias("rank"),
    )
    rows = _salted(rows.withColumn("digest", F.sha2("content", 256)))
    best = [F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")]
    winners = rows.groupBy("digest", "content", "salt").agg(*best).groupBy("digest", "content").agg(*best)
    text = F.when(F.col("row.given"), F.col("content"))
    return winners.select(*[(text if c == text_col else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)])

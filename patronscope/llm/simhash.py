"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the hashed word shingles have
it set. To find all fingerprints within a distance, each emits every variant
within half that distance; two fingerprints are close enough exactly when they
meet in a variant. Equal fingerprints are merged first, so a variant gathers a
bounded number of them (65 for a distance of two), whatever the number of
copies. Inside a variant all members link to the smallest one: no pairs of a
group are listed, and no link between groups is lost.

Defined results: null and blank texts have the fingerprint zero and are linked
like any other; texts shorter than a shingle are one shingle; rows without an
id get the component of their fingerprint but are never its name, and are
never removed; rows that share an id count as one document; an empty table
gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronscope.operators.components import connected_components
from patronscope.session import scratch_path
from patronscope.sources.tables import write_table

SEED = 42
#: Shingles whose bits are counted at a time.
_SLICE = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``shingle`` words, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = list(accumulate(len(w) + 1 for w in words))
        starts = [0, *ends]
        hash_of = xxhash.xxh64_intdigest
        hashes = [hash_of(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :])]
    raw = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(raw), _SLICE):
        ones += np.unpackbits(raw[i : i + _SLICE], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint is a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col).cast("binary")).alias("fingerprint"))


def _masks(bits: int) -> list[int]:
    """All 64-bit patterns with at most ``bits`` bits set, as signed numbers."""
    masks = [sum(1 << i for i in on) for n in range(bits + 1) for on in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    Each variant links its members to its smallest member within the smaller
    half of the distance; every listed pair is checked.
    """
    near, far = distance // 2, distance - distance // 2
    mask = F.explode(F.array(*[F.lit(m) for m in _masks(far)])).alias("mask")
    variants = prints.select("fingerprint", mask).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
        F.when(F.bit_count("mask") <= near, F.col("fingerprint")).alias("centre"),
    )
    members = variants.withColumn("a", F.min("centre").over(Window.partitionBy("variant")))
    pairs = members.where(F.col("a") != F.col("fingerprint")).select("a", F.col("fingerprint").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its fingerprint and component: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits.
    """
    prints = write_table(fingerprints(docs, shingle, id_col, text_col), scratch_path(docs.sparkSession, "fingerprints"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"), distance))
    members = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = write_table(members.join(names, "component").select("fingerprint", "component_id"), scratch_path(docs.sparkSession, "components"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of each component: the one with the smallest id."""
    found = near_duplicates(docs, shingle, distance, id_col, text_col)
    surplus = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    surplus = write_table(surplus, scratch_path(docs.sparkSession, "surplus"))
    return docs.join(surplus, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])

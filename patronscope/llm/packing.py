"""Packing tokenised documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut into pieces: full ones, and the rest
as the first piece. Which lengths share a sequence is planned over the number
of pieces per length, never over the pieces themselves: best fit, longest
first, a whole group of equal sequences at a step. The plan gives the n-th
piece of each length its sequence and place, so every piece finds its own by
its rank within its length. Ranks are counted in parts of bounded size, as one
length may hold most of the pieces.

Defined results: a null text counts as empty and is a single end token; rows
with the same id are packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronscope.llm.tokens import encoder, read_byte_level
from patronscope.session import scratch_path
from patronscope.sources.tables import write_table

#: Token that ends every document.
END = 0
#: Pieces of one length that are ranked in one task, on average.
RANKED_TOGETHER = 4096
_PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint>>"
_PIECES_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


class Slots(NamedTuple):
    """Places for the pieces of each length, sorted by length and rank; each row serves the ranks up to the next row's."""

    length: np.ndarray
    rank: np.ndarray  # the first rank that the row serves, from 0
    sequence: np.ndarray  # the first sequence
    together: np.ndarray  # pieces in each sequence
    offset: np.ndarray  # place of the first piece in each sequence


def plan(histogram: dict[int, int], capacity: int) -> Slots:
    """Best fit, longest first, for ``histogram[length]`` pieces of each length."""
    spaces: list[int] = []  # open spaces in ascending order
    groups: dict[int, list[tuple[int, int]]] = {}  # by space: (first sequence, number of sequences)
    rows, new = [], 0

    def reopen(space: int, first: int, number: int) -> None:
        if space and number:
            if not groups.get(space):
                groups[space] = []
                insort(spaces, space)
            groups[space].append((first, number))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                space, first, number = capacity, new, -(-left // (capacity // length))
                new += number
            else:
                space = spaces[at]
                first, number = groups[space].pop()
                if not groups[space]:
                    spaces.pop(at)
            together = space // length
            full = min(number, left // together)
            for count, each in ((full, together), (int(number > full), min(left - full * together, together))):
                if count and each:
                    rows.append((length, rank, first, each, capacity - space))
                    reopen(space - each * length, first, count)
                    rank, left, first, number = rank + count * each, left - count * each, first + count, number - count
            reopen(space, first, number)
    return Slots(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)


def place(slots: Slots, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these ranks within their lengths."""
    row = np.searchsorted(slots.length << 44 | slots.rank, length << 44 | rank, side="right") - 1
    nth = rank - slots.rank[row]
    return slots.sequence[row] + nth // slots.together[row], slots.offset[row] + nth % slots.together[row] * length


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``(doc_id, piece, start, length, ids_crc32)``.

    ``start`` counts the document's tokens before the piece; the checksum is
    taken over the ids as little-endian unsigned 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_byte_level(tokenizer_path)))
    held: list = []

    @F.arrow_udf(_PIECES)
    def of(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(encoder(shared.value, with_special=True))
        found = []
        for text in texts:
            ids = np.append(held[0].encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
            starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
            found.append([{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])} for a, b in zip(starts, [*starts[1:], len(ids)])])
        return pa.array(found, _PIECES_ARROW)

    pieces = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(of(F.col(text_col))).alias("piece", "cut"))
    return pieces.select("doc_id", "piece", "cut.*")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece with its sequence and its place there: the columns of ``cut_documents`` and ``sequence_id, offset``."""
    spark = docs.sparkSession
    numbered = cut_documents(docs, tokenizer_path, capacity, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    pieces = write_table(numbered, scratch_path(spark, "pieces"))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length, so capacity at most
    if not histogram:
        return pieces.drop("row").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    shared = spark.sparkContext.broadcast(tuple(plan(histogram, capacity)))

    shares = spark.createDataFrame([(n, 1 + c // RANKED_TOGETHER) for n, c in histogram.items()], "length long, shares long")
    dealt = pieces.join(F.broadcast(shares), "length").withColumn("share", F.pmod(F.xxhash64("row"), "shares")).drop("shares")
    sizes = dealt.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    ranked = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("length", "share").orderBy("row")) - 1)
    ranked = ranked.join(sizes.select("length", "share", before.alias("before")), ["length", "share"])

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = place(Slots(*shared.value), length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], ["sequence_id", "offset"])

    placed = ranked.withColumn("slot", slot(F.col("length"), (F.col("before") + F.col("nth")).cast("long")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "slot.*")

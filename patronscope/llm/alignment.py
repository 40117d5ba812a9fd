"""Aligning the tokens of two tokenizers over the same texts, with corpus-wide counts of aligned token pairs.

Both tokenizers cut a text at bytes. Where both cut, a group of tokens ends;
tokens that share a byte are linked. How many documents link a pair of ids is
counted over the whole corpus, which shows each token's usual counterparts.

Both encodings are stored once. A first pass aligns the documents and adds up
pairs per task. The distinct pairs get
a minimal perfect hash, so that counts are plain vectors indexed by it; every
task sums its share of the pairs into one vector and the vectors are added up
in a tree. A second pass aligns the documents again and looks their pairs up,
comparing the stored key each time. Pairs are taken in blocks of ``PAIRS`` at
most, cut between ids of the first tokenizer; each block is one vector and one
second pass, so memory stays bounded whatever the number of pairs. Usually one
block holds them all.

Aligned is " " + text, as word-marking vocabularies put a blank first. Defined
results: null and empty texts have no tokens, nor have texts that either
tokenizer doesn't reproduce byte for byte; rows with equal texts count as
separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from patronscope.llm.perfect_hash import build, numbers
from patronscope.llm.tokens import Vocabulary, encoder, read_byte_level, slices
from patronscope.session import scratch_path
from patronscope.sources.tables import write_table

#: Distinct pairs whose counts are held in memory at a time: 20 bytes each.
PAIRS = 1 << 22
#: Vectors that are added up at most, and the branches they are added up in first.
VECTORS, BRANCHES = 1024, 32
#: Tokens that are aligned at a time.
TOKENS = 1 << 18
#: Pairs that a task gathers before it passes them on.
_GATHERED = 1 << 20
#: Entries of a count vector that travel as one row.
_SEGMENT = 1 << 16
#: A pair as one number: the first tokenizer's id stands above this many bits.
_SHIFT = 31


class Counts(NamedTuple):
    """In how many documents the pairs of a block are linked; vectors stand in the order of the hash."""

    hash: list
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray  # whether no other pair with the same first id has more


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a vocabulary stands for."""
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]


def token_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    table = [b""] * (max(vocabulary.ids.values()) + 1)
    for token, i in vocabulary.ids.items():
        table[i] = token
    return table


def _width(table) -> np.dtype:
    """The smallest unsigned type that holds every id of a vocabulary."""
    return np.min_scalar_type(len(table))


def _restored(table: pa.Array, ids: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Whether each text's tokens give its bytes."""
    joined = table.take(pa.array(np.concatenate(ids)))
    ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[np.cumsum([0, *map(len, ids)])].tolist()
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return np.array([data[a:b] == t for a, b, t in zip(ends, ends[1:], texts)])


def encoded(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, a, b)``: each document's ids by both tokenizers as packed numbers; none if either doesn't restore the text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = read_byte_level(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), token_bytes(vocabulary), model.serialized_model_proto()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, bytes_a, proto = shared.value
        first, second = encoder(vocabulary, with_special=False), sentencepiece.SentencePieceProcessor(model_proto=proto)
        tables = [pa.array(t, pa.large_binary()) for t in (bytes_a, piece_bytes(second))]
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                texts = [t.decode("utf-8", "replace") for t in part]
                whole = [b" " + t if t else t for t in part]
                a = [first.encode_to_numpy(" " + t if t else t).astype(_width(tables[0])) for t in texts]
                b = [np.array(ids, dtype=_width(tables[1])) for ids in second.encode(texts, num_threads=1)]
                same = _restored(tables[0], a, whole) & _restored(tables[1], b, whole)
                columns = [pa.array([ids.tobytes() if ok else b"" for ids, ok in zip(side, same)], pa.binary()) for side in (a, b)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), *columns], ["doc_id", "a", "b"])
                done += len(part)

    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("a", BinaryType()), StructField("b", BinaryType())])
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(encode, schema)


class Aligned(NamedTuple):
    """Consecutive documents, all in one: what the tokens' ends say about groups and links."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray  # whether a token is the last of its group
    last_b: np.ndarray
    links: np.ndarray  # the pair of ids that overlap, in order
    tokens_a: np.ndarray  # tokens, links and groups before each document, and their total at the end
    tokens_b: np.ndarray
    links_before: np.ndarray
    groups_before: np.ndarray


def aligned(a: pa.Array, b: pa.Array, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Aligned:
    """Align documents given by their ids; ``sizes_*`` are the numbers of bytes of each id."""
    sides = []
    for column, sizes in ((a, sizes_a), (b, sizes_b)):
        ids = np.frombuffer(b"".join(column.to_pylist()), dtype=_width(sizes))
        sides.append((ids, np.cumsum(sizes[ids]), np.cumsum([0, *pc.binary_length(column).to_pylist()]) // ids.itemsize))
    (ids_a, ends_a, tokens_a), (ids_b, ends_b, tokens_b) = sides
    total = int(ends_a[-1]) if len(ends_a) else 0
    cut_a, cut_b = np.zeros(total + 1, dtype=bool), np.zeros(total + 1, dtype=bool)
    cut_a[ends_a], cut_b[ends_b] = True, True
    segments = np.flatnonzero(cut_a | cut_b)  # each lies in one token of either side
    in_a, in_b = cut_a[segments], cut_b[segments]
    links = ids_a[np.cumsum(in_a) - in_a].astype(np.int64) << _SHIFT | ids_b[np.cumsum(in_b) - in_b].astype(np.int64)
    bounds = np.append(0, ends_a)[tokens_a]
    before = np.searchsorted(segments, bounds, side="right")
    return Aligned(ids_a, ids_b, cut_b[ends_a], cut_a[ends_b], links, tokens_a, tokens_b, before, np.append(0, np.cumsum(in_a & in_b))[before])


def group_texts(found: Aligned, table: pa.Array, second: int) -> list[bytes]:
    """Each document's groups as text. ``table`` has each id followed by a comma and by its group's mark, from ``second`` on those of the second tokenizer."""
    group_a, group_b = (np.cumsum(last) - last for last in (found.last_a, found.last_b))
    first_b, past_a = np.append(0, np.flatnonzero(found.last_b) + 1), np.flatnonzero(found.last_a) + 1
    codes = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    codes[np.arange(len(found.a)) + first_b[group_a]] = found.a.astype(np.int64) * 2 + found.last_a
    codes[np.arange(len(found.b)) + past_a[group_b]] = second + found.b.astype(np.int64) * 2 + found.last_b
    joined = table.take(pa.array(codes))
    ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[found.tokens_a + found.tokens_b].tolist()
    data = memoryview(joined.buffers()[2] or b"")
    return [bytes(data[a : max(a, b - 1)]) for a, b in zip(ends, ends[1:])]


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of some ``TOKENS`` tokens at most; a longer document is taken whole."""
    sizes, start = np.cumsum(pc.binary_length(batch["a"]).to_numpy(zero_copy_only=False)) // 2, 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + TOKENS, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate([n for _, n in found]), len(pairs)).astype(np.int64)


def linked_pairs(ids: DataFrame, sizes) -> DataFrame:
    """``(pair, n)``: how many documents of a task link each pair; a pair may have several rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in (p for batch in batches for p in parts(batch)):
            found = aligned(part["a"], part["b"], *sizes.value)
            pairs, place = np.unique(found.links, return_inverse=True)
            documents = np.repeat(np.arange(len(part)), np.diff(found.links_before))
            once = np.unique(documents * len(pairs) + place)
            held.append((pairs, np.bincount(once % max(1, len(pairs)), minlength=len(pairs))))
            size += len(pairs)
            if size > _GATHERED:
                held = [_merged(held)]
                size = len(held[0][0])
                if size > _GATHERED // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["pair", "n"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(held)], ["pair", "n"])

    return ids.select("a", "b").mapInArrow(gather, "pair long, n long")


def _summed(table: pa.Table) -> np.ndarray:
    return np.sum([np.frombuffer(v, dtype=np.int64) for v in table["counts"].to_pylist()], axis=0)


def count_block(pairs: DataFrame) -> Counts:
    """Total counts of the pairs in rows ``(pair, n)``: one dense vector per task, added up in a tree."""
    keys = pairs.select("pair").distinct().toArrow()["pair"].to_numpy()
    levels = build(keys)
    ordered = np.empty_like(keys)
    ordered[numbers(levels, keys)] = keys
    shared = pairs.sparkSession.sparkContext.broadcast((levels, len(keys)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, size = shared.value
        vector = np.zeros(size, dtype=np.int64)
        for batch in batches:
            np.add.at(vector, numbers(tables, batch["pair"].to_numpy()), batch["n"].to_numpy())
        for segment in range(0, size, _SEGMENT):
            yield pa.RecordBatch.from_pydict({"segment": [segment], "counts": [vector[segment : segment + _SEGMENT].tobytes()]})

    def branch_sum(table: pa.Table) -> pa.Table:
        return pa.table({"segment": table["segment"][:1], "counts": [_summed(table).tobytes()]})

    vectors = pairs.coalesce(VECTORS).mapInArrow(add, "segment long, counts binary").withColumn("branch", F.spark_partition_id() % BRANCHES)
    branches = vectors.groupBy("segment", "branch").applyInArrow(branch_sum, "segment long, counts binary")
    total = branches.groupBy("segment").applyInArrow(branch_sum, "segment long, counts binary").toArrow().sort_by("segment")
    shared.destroy()
    counts = np.frombuffer(b"".join(total["counts"].to_pylist()), dtype=np.int64)
    first = ordered >> _SHIFT
    most = np.zeros(int(first.max()) + 1, dtype=np.int64)
    np.maximum.at(most, first, counts)
    return Counts(levels, ordered, counts, counts == most[first])


def _blocks(pairs: DataFrame, size: int) -> list[tuple[int, int]]:
    """Ranges ``[from, to)`` of first ids that have about ``size`` distinct pairs at most; the driver sees one row per id."""
    rows = pairs.select("pair").distinct().groupBy(F.shiftright("pair", _SHIFT).alias("id")).count().collect()
    ranges, held = [], size
    for id_, count in sorted((r["id"], r["count"]) for r in rows):
        if held + count > size:
            ranges.append([id_, id_ + 1])
            held = 0
        ranges[-1][1] = id_ + 1
        held += count
    return [(a, b) for a, b in ranges]


def look_up(ids: DataFrame, sizes, counts, with_groups: bool) -> DataFrame:
    """Align again and look the pairs up in one block of counts; the groups are written out on demand."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (sizes_a, sizes_b) = Counts(*counts.value), sizes.value
        marks = pa.array([f"{i}{m}" for side, end in ((sizes_a, "|"), (sizes_b, ";")) for i in range(len(side)) for m in (",", end)], pa.large_string()) if with_groups else None
        for part in (p for batch in batches for p in parts(batch)):
            found = aligned(part["a"], part["b"], sizes_a, sizes_b)
            pairs, place = np.unique(found.links, return_inverse=True)
            at = np.maximum(numbers(table.hash, pairs), 0)
            known = table.keys[at] == pairs if len(table.keys) else np.zeros(len(pairs), dtype=bool)
            of_pairs = [np.where(known, x[at], 0) if len(x) else known for x in (table.best, table.counts)]
            sums = [np.diff(np.append(0, np.cumsum(x[place], dtype=np.int64))[found.links_before]) for x in of_pairs]
            totals = [np.diff(x) for x in (found.tokens_a, found.tokens_b, found.groups_before, found.links_before)]
            groups = pa.array(group_texts(found, marks, 2 * len(sizes_a)) if with_groups else [None] * len(part), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["row"], *map(pa.array, totals + sums), groups], [f.name for f in schema])

    whole = ["row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = StructType([ids.schema["doc_id"], *[StructField(c, LongType()) for c in whole], StructField("groups", StringType())])
    return ids.mapInArrow(find, schema)


def align(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text", pairs_at_once: int = PAIRS) -> DataFrame:
    """Per document its aligned groups and how usual its links are in the corpus.

    Columns: ``doc_id``; ``n_a, n_b, n_groups, n_links``, the numbers of
    tokens, groups and links; ``n_best``, links to a most usual counterpart of
    the first tokenizer's id; ``count_sum``, the links' document counts added
    up; ``groups``, ids as ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    tables = token_bytes(read_byte_level(tokenizer_path)), piece_bytes(sentencepiece.SentencePieceProcessor(model_file=model_path))
    sizes = spark.sparkContext.broadcast([np.array([len(t) for t in table]) for table in tables])
    ids = encoded(docs, tokenizer_path, model_path, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    ids = write_table(ids, scratch_path(spark, "ids"))
    pairs = write_table(linked_pairs(ids, sizes), scratch_path(spark, "pairs"))
    blocks, more = _blocks(pairs, pairs_at_once), []

    def counted(block: tuple[int, int]):
        return spark.sparkContext.broadcast(tuple(count_block(pairs.where(F.shiftright("pair", _SHIFT).between(block[0], block[1] - 1)))))

    for block in blocks[1:]:
        counts = counted(block)
        more.append(write_table(look_up(ids, sizes, counts, with_groups=False).select("row", "n_best", "count_sum"), scratch_path(spark, "counts")))
        counts.destroy()
    counts = counted(blocks[0]) if blocks else spark.sparkContext.broadcast(([], *[np.zeros(0, np.int64)] * 3))
    found = look_up(ids, sizes, counts, with_groups=True)
    if more:
        rest = reduce(DataFrame.union, more).groupBy("row").agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_sum"))
        found = found.join(rest, "row").withColumns({"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")})
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")

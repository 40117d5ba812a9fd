"""Benchmark passages inside training documents, by Wu-Manber multi-pattern search over words.

The passages are all runs of ``WINDOW`` words of the benchmark items; a shorter
item is one passage. The search looks at the last two words of the current
position: a shift table says how far the next possible match lies ahead, so
most words are never compared. Where the shift is zero, the last words select
the few passages that can end there, and a direct comparison decides.

The benchmark is the stated query set. It travels to the executors as
compressed text in blocks of at most ``BLOCK_WORDS`` words, and only one
block's search tables exist at a time in a task.

Defined results: a null or wordless document has no words and no hits; a null
or wordless item matches nothing; items that share an id are one item; a match
of an item without an id marks words but is not listed; an empty benchmark
gives no hits.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Benchmark words whose search tables a task holds at a time.
BLOCK_WORDS = 200_000

#: ASCII letters in lower case, digits and all bytes above ASCII stay; the rest separates words.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _blocks(items: Iterable[tuple[str | None, bytes]]) -> Iterator[bytes]:
    """Compressed lists of ``(id, words)``; long items are cut into overlapping parts."""
    held, size = [], 0
    for item, text in items:
        words = words_of(text)
        for start in range(0, max(1, len(words) - WINDOW + 1), BLOCK_WORDS):
            part = words[start : start + BLOCK_WORDS + WINDOW - 1]
            held.append((item, part))
            size += len(part)
            if size >= BLOCK_WORDS:
                yield zlib.compress(pickle.dumps(held))
                held, size = [], 0
    if held:
        yield zlib.compress(pickle.dumps(held))


def search_tables(items: list[tuple[str | None, list[bytes]]]) -> list[tuple]:
    """For each passage length: the length, the shift by last words, the default shift, and passages by last words."""
    owners: dict[int, dict[tuple[bytes, ...], set]] = {}
    for item, words in items:
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            owners.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set()).add(item)
    tables = []
    for length, passages in sorted(owners.items()):
        block, suffix = min(2, length), min(4, length)
        shift: dict[tuple[bytes, ...], int] = {}
        ending: dict[tuple[bytes, ...], list] = {}
        for passage, found in passages.items():
            for end in range(block, length + 1):
                key = passage[end - block : end]
                shift[key] = min(shift.get(key, length), length - end)
            ending.setdefault(passage[-suffix:], []).append((list(passage), found))
        tables.append((length, block, suffix, shift, length - block + 1, ending))
    return tables


def mark_passages(words: list[bytes], tables: list[tuple], hit: bytearray, items: set) -> None:
    """Mark the words inside any passage and add the ids of the items that the passages come from."""
    for length, block, suffix, shift, default, ending in tables:
        end = length
        while end <= len(words):
            step = shift.get(tuple(words[end - block : end]), default)
            if not step:
                for passage, found in ending.get(tuple(words[end - suffix : end]), ()):
                    if words[end - length : end] == passage:
                        hit[end - length : end] = b"\1" * length
                        items |= found
                step = 1
            end += step


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """Column ``struct<n_words, n_hit, items>``: words, words inside benchmark passages, and the items' ids as sorted text."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("binary")).where(F.col(item_text_col).isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(list(_blocks((r[0], bytes(r[1])) for r in rows.toLocalIterator())))
    held: dict[str, object] = {}

    @F.arrow_udf("struct<n_words: long, n_hit: long, items: array<string>>")
    def of(texts: pa.Array) -> pa.Array:
        marks = [bytearray(len(words_of(t.as_py() or b""))) for t in texts]
        items: list[set] = [set() for _ in marks]
        for k, block in enumerate(shared.value):
            if held.get("block") != k:
                held.update(block=k, tables=search_tables(pickle.loads(zlib.decompress(block))))
            for text, hit, found in zip(texts, marks, items):
                if hit:
                    mark_passages(words_of(text.as_py()), held["tables"], hit, found)
        listed = [sorted(x for x in found if x is not None) for found in items]
        return pa.StructArray.from_arrays(
            [pa.array([len(m) for m in marks], pa.int64()), pa.array([sum(m) for m in marks], pa.int64()), pa.array(listed, pa.list_(pa.string()))],
            ["n_words", "n_hit", "items"],
        )

    return of(F.col(text_col).cast("binary"))


def contaminated(hits: str = "hits") -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col(f"{hits}.n_hit") > 0) & (F.col(f"{hits}.n_hit") * 20 >= F.col(f"{hits}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of which less than a twentieth lies in benchmark passages."""
    return docs.select(F.struct("*").alias("row"), benchmark_hits(docs, benchmark, text_col).alias("hits")).where(~contaminated()).select("row.*")

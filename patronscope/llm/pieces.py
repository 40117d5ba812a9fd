"""Encoding texts into the pieces of a given SentencePiece vocabulary, with the n best segmentations, and decoding.

A text is a lattice: its nodes are the positions between bytes, its arcs the
vocabulary's pieces. A forward Viterbi pass gives the best score from the start
to every node. These scores are exact estimates for an A* search that runs
backwards from the end, so complete segmentations leave its queue in order of
score. No piece crosses certain pairs of bytes, such as a letter and a blank;
the lattice falls apart there into parts, mostly words. The Viterbi pass runs
over all distinct parts of a batch at once and also tells how much each part's
second-best segmentation loses. Only the parts that lose least can differ in
the n best segmentations of a text, so only those are searched.

A blank is put before the text, blanks become the vocabulary's word marks, and
bytes without a piece use the byte pieces, so decoding restores every text
exactly. Merge-based vocabularies rank their pieces instead of giving
probabilities; a piece of rank r then counts with log(1 / (r + 2)).

Defined results: a null text has null pieces; an empty one is the single blank
before it; equal scores are taken in a fixed order; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a byte piece scores below the rarest ordinary piece.
BYTE_PENALTY = 10.0
#: Bytes of text that are encoded at a time; a task needs some 50 times as much memory for them.
_SLICE = 1 << 21
#: Bytes of distinct parts that one Viterbi pass takes.
_PASS = 1 << 19
#: Bytes of a part that is searched alone.
_LONG = 1 << 12

ENCODED = "struct<piece_ids: array<int>, score: double, alternatives: array<struct<score: double, edits: array<struct<at: int, replaced: int, piece_ids: array<int>>>>>>"
_EDIT = pa.struct([("at", pa.int32()), ("replaced", pa.int32()), ("piece_ids", pa.list_(pa.int32()))])
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))


def load_vocabulary(model_path: str) -> list[tuple[int, bytes, float]]:
    """``(id, bytes, log score)`` of each piece that can stand for text; the file is read where this is called."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    raw = {i: model.get_score(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
    ranked = all(s == int(s) for s in raw.values())
    scores = {i: -math.log(2 - s) if ranked else s for i, s in raw.items()}
    lowest = min(scores.values(), default=0.0) - BYTE_PENALTY
    ordinary = [(i, model.id_to_piece(i).replace("▁", " ").encode(), s) for i, s in scores.items()]
    return ordinary + [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]), lowest) for i in ids if model.is_byte(i)]


class Paths(NamedTuple):
    """Best segmentations of many parts: their pieces one after another, and per part their number, score and lead."""

    pieces: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    leads: np.ndarray  # how much the second-best segmentation loses


class Lattice:
    """A vocabulary as a prefix tree, with the byte pairs that pieces can cross."""

    def __init__(self, vocabulary: list[tuple[int, bytes, float]]):
        self.tree: dict = {}
        self.crossed = np.zeros(1 << 16, dtype=bool)
        for piece, text, score in vocabulary:
            node = self.tree
            for byte in text:
                node = node.setdefault(byte, {})
            if -1 not in node or node[-1][1] < score:
                node[-1] = (piece, score)
            for a, b in zip(text, text[1:]):
                self.crossed[a << 8 | b] = True
        self._number_nodes()

    def _number_nodes(self) -> None:
        """The tree as arrays: a row of followers per node that has any, then the leaves."""
        inner, leaves, queue = [self.tree], [], [self.tree]
        while queue:
            for byte, child in queue.pop().items():
                if byte >= 0:
                    (inner if any(k >= 0 for k in child) else leaves).append(child)
                    queue.append(child)
        number = {id(node): i for i, node in enumerate(inner + leaves)}
        self.inner = len(inner)
        self.follow = np.full((len(inner), 256), -1, dtype=np.int32)
        for i, node in enumerate(inner):
            for byte, child in node.items():
                if byte >= 0:
                    self.follow[i, byte] = number[id(child)]
        self.piece = np.array([node[-1][0] if -1 in node else -1 for node in inner + leaves], dtype=np.int32)
        self.score = np.array([node[-1][1] if -1 in node else 0.0 for node in inner + leaves])

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether each byte begins a part, as no piece crosses from the byte before."""
        return np.append(True, ~self.crossed[data[:-1].astype(np.uint16) << 8 | data[1:]])

    def viterbi(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Paths:
        """Best segmentations of the consecutive parts that begin at ``starts``; a part of n bytes has n + 1 nodes."""
        first = starts + np.arange(len(starts))
        last = first + sizes
        owner = np.repeat(np.arange(len(starts)), sizes)
        left = np.repeat(starts + sizes, sizes) - np.arange(len(data))
        arcs = []  # by length of the piece: start nodes, tree nodes, and slices by depth of the end
        at, state, length = np.arange(len(data)), self.follow[0][data], 1
        deepest = int(sizes.max())
        while len(at):
            has = self.piece[state] >= 0
            begin, tree = at[has], state[has]
            depth = sizes[owner[begin]] - left[begin] + length
            order = np.argsort(depth.astype(np.uint16) if deepest < 1 << 16 else depth, kind="stable")
            arcs.append((begin[order] + owner[begin[order]], tree[order], np.searchsorted(depth[order], np.arange(deepest + 2))))
            more = (state < self.inner) & (left[at] > length)
            at = at[more]
            state = self.follow[state[more], data[at + length]]
            at, state, length = at[state >= 0], state[state >= 0], length + 1

        forward, backward = np.full(last[-1] + 1, -np.inf), np.full(last[-1] + 1, -np.inf)
        forward[first], backward[last] = 0.0, 0.0
        via, via_length = np.zeros(len(forward), dtype=np.int32), np.zeros(len(forward), dtype=np.int32)
        for depth in range(1, deepest + 1):
            for n, (nodes, tree, ends) in enumerate(arcs[:depth], 1):
                own = slice(ends[depth], ends[depth + 1])
                total = forward[nodes[own]] + self.score[tree[own]]
                better = total > forward[nodes[own] + n]
                to = nodes[own][better] + n
                forward[to], via[to], via_length[to] = total[better], tree[own][better], n
        for depth in range(deepest - 1, -1, -1):
            for n, (nodes, tree, ends) in enumerate(arcs[: deepest - depth], 1):
                own = slice(ends[depth + n], ends[depth + n + 1])
                backward[nodes[own]] = np.maximum(backward[nodes[own]], backward[nodes[own] + n] + self.score[tree[own]])

        steps, on_path = [], np.zeros(len(forward), dtype=bool)
        part, node = np.arange(len(starts)), last
        counts = np.zeros(len(starts), dtype=np.int64)
        while len(part):
            on_path[node] = True
            steps.append((part, self.piece[via[node]]))
            counts[part] += 1
            node = node - via_length[node]
            part, node = part[node > first[part]], node[node > first[part]]
        ends = np.cumsum(counts)
        pieces = np.empty(ends[-1], dtype=np.int32)
        for back, (part, piece) in enumerate(steps, 1):
            pieces[ends[part] - back] = piece

        lead = np.full(len(forward), np.inf)
        for n, (nodes, tree, _) in enumerate(arcs, 1):
            to = nodes + n
            other = ~(on_path[to] & (via_length[to] == n))
            nodes, to = nodes[other], to[other]
            lead[nodes] = np.minimum(lead[nodes], -(forward[nodes] + self.score[tree[other]] + backward[to]))
        return Paths(pieces, counts, forward[last], forward[last] + np.minimum.reduceat(lead, first))

    def best(self, text: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of one part as ``(score, piece ids)``, best first."""
        size = len(text)
        forward = [0.0] + [-math.inf] * size
        arcs: list[list] = [[] for _ in range(size + 1)]
        for start in range(size):
            node = self.tree
            for end in range(start, size):
                node = node.get(text[end])
                if node is None:
                    break
                if -1 in node:
                    arcs[end + 1].append((start, node[-1]))
                    forward[end + 1] = max(forward[end + 1], forward[start] + node[-1][1])
        # among equal scores, rounded as sums in another order differ in the last digits, the newest path goes first:
        # it is nearest to the start, so a text of one repeated letter doesn't have all its equal paths explored
        found, queue, order = [], [(-forward[size], 0, size, 0.0, None)], 0
        while queue and len(found) < n:
            _, _, at, behind, path = heappop(queue)
            if not at:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((behind, ids))
                continue
            for start, (piece, score) in arcs[at]:
                order -= 1
                heappush(queue, (-round(forward[start] + score + behind, 6), order, start, score + behind, (piece, path)))
        return found


def _all_paths(lattice: Lattice, data: np.ndarray, offsets: np.ndarray) -> Paths:
    """Viterbi passes over any number of parts. They take a step per byte of the longest part, so very long parts are searched alone."""
    found, a = [], 0
    long = [*np.flatnonzero(np.diff(offsets) > _LONG).tolist(), len(offsets)]
    while a < len(offsets) - 1:
        if a == long[0]:
            (score, ids), *others = lattice.best(data[offsets[a] : offsets[a + 1]].tobytes(), 2)
            lead = score - others[0][0] if others else np.inf
            found.append(Paths(np.array(ids, dtype=np.int32), np.array([len(ids)]), np.array([score]), np.array([lead])))
            a = long.pop(0) + 1
            continue
        b = min(long[0], max(a + 1, int(np.searchsorted(offsets, offsets[a] + _PASS, side="right")) - 1))
        found.append(lattice.viterbi(data[offsets[a] : offsets[b]], offsets[a:b] - offsets[a], np.diff(offsets[a : b + 1])))
        a = b
    return Paths(*map(np.concatenate, zip(*found)))


def encode_texts(lattice: Lattice, texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Piece ids of all texts one after another, their number and score per text, and the alternatives."""
    data = np.frombuffer(b" " + b" ".join(texts), dtype=np.uint8)
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    cuts = lattice.cuts(data)
    cuts[begins[:-1]] = True
    bounds = np.append(np.flatnonzero(cuts), len(data))
    arrow = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    which, parts = arrow.indices.to_numpy(), arrow.dictionary
    offsets = np.frombuffer(parts.buffers()[1], dtype=np.int32)[: len(parts) + 1].astype(np.int64)
    paths = _all_paths(lattice, np.frombuffer(parts.buffers()[2], dtype=np.uint8)[: offsets[-1]], offsets)

    counts, firsts = paths.counts[which], np.searchsorted(bounds, begins[:-1])
    ends = np.cumsum(counts)
    ids = paths.pieces[np.repeat((np.cumsum(paths.counts) - paths.counts)[which] - (ends - counts), counts) + np.arange(ends[-1])]
    scores, leads = np.add.reduceat(paths.scores[which], firsts), paths.leads[which]
    piece_starts, known, others = np.cumsum(paths.counts) - paths.counts, {}, []

    def options(part: int) -> list[tuple[float, list[int]]]:
        """The part's other segmentations with what they lose."""
        if part not in known:
            own = paths.pieces[piece_starts[part] : piece_starts[part] + paths.counts[part]].tolist()
            known[part] = [(paths.scores[part] - score, found) for score, found in lattice.best(parts[part].as_py(), n) if found != own]
        return known[part]

    for text, (a, b) in enumerate(zip(firsts.tolist(), [*firsts[1:].tolist(), len(which)])):
        close = np.argpartition(leads[a:b], n - 2)[: n - 1] if b - a > n - 1 > 0 else range((b - a) * (n > 1))
        best: list[tuple[float, tuple]] = [(0.0, ())]
        for i in sorted(a + int(i) for i in close):
            best = nsmallest(n, [x for loss, picks in best for x in [(loss, picks), *[(loss + more, (*picks, (i, found))) for more, found in options(int(which[i]))]]])
        before = ends[a] - counts[a]
        others.append([{"score": scores[text] - loss, "edits": [{"at": ends[i] - counts[i] - before, "replaced": counts[i], "piece_ids": found} for i, found in picks]} for loss, picks in best[1:]])
    return ids, np.add.reduceat(counts, firsts), scores, others


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts.drop_null():
        held.append(text.as_py())
        size += len(held[-1])
        if size >= _SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_slices(lattice: Lattice, texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """``encode_texts`` of all texts that are not null, a slice at a time."""
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0), pa.array([], _ALTERNATIVES))]
    for part in _slices(texts):
        *arrays, others = encode_texts(lattice, part, n)
        found.append((*arrays, pa.array(others, _ALTERNATIVES)))
    ids, counts, scores, others = zip(*found)
    return np.concatenate(ids), np.concatenate(counts), np.concatenate(scores), pa.concat_arrays(others)


def encode(docs: DataFrame, model_path: str, n: int = 3, text_col: str = "text") -> Column:
    """Column of type ``ENCODED``: the best segmentation and, as edits of its pieces, the next ``n - 1``."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    held: list[Lattice] = []

    @F.arrow_udf(ENCODED)
    def of(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(Lattice(shared.value))
        ids, counts, scores, others = encode_slices(held[0], texts, n)
        given = texts.is_valid().to_numpy(zero_copy_only=False)
        place = pa.array(np.where(given, np.cumsum(given) - 1, 0), mask=~given)
        sizes = np.zeros(len(texts), dtype=np.int64)
        sizes[given] = counts
        pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids), mask=texts.is_null())
        rows = [pa.array(scores).take(place), others.take(place)]
        return pa.StructArray.from_arrays([pieces, *rows], ["piece_ids", "score", "alternatives"])

    return of(F.col(text_col).cast("binary"))


def decode(docs: DataFrame, model_path: str, ids_col: str) -> Column:
    """The text that a column of piece ids stands for."""
    shared = docs.sparkSession.sparkContext.broadcast({i: text for i, text, _ in load_vocabulary(model_path)})
    held: list[pa.Array] = []

    @F.arrow_udf("binary")
    def of(ids: pa.Array) -> pa.Array:
        if not held:
            held.append(pa.array([shared.value.get(i, b"") for i in range(max(shared.value) + 1)], pa.binary()))
        joined = held[0].take(ids.flatten())
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[: len(joined) + 1]
        data = memoryview(joined.buffers()[2] or b"")
        counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = ends[np.cumsum([0, *counts])].tolist()
        return pa.array([bytes(data[a + 1 : b]) if ok else None for a, b, ok in zip(bounds, bounds[1:], ids.is_valid().to_pylist())], pa.binary())

    return of(F.col(ids_col)).cast("string")

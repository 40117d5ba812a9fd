"""Finding periodic runs of words: stretches that say the same few words over and over.

A run is a stretch of words with a smallest period q, at least three periods
long, that keeps the period on neither side any further.

Short periods are found by comparing the text with itself moved by q words.
Longer ones, per power of two t, from a string synchronising set: positions
chosen by hashes of the t words around them, so that equal surroundings are
chosen alike wherever they stand. Inside a run of period q from 2t to 4t, some
chosen position comes again q words later with the same 2t words after it.
Pairs of chosen positions with equal surroundings therefore propose all such
periods, and comparing the words confirms them. Where the text is itself a run
of a period below t / 3, surroundings don't tell positions apart and none is
chosen; those runs are known from the smaller scales, and no longer period
lies inside them alone. The set has about 2 / t positions a word, so the work
grows with the length of a text times its logarithm.

Defined results: null texts count as empty and have no runs; words are compared
byte by byte; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronscope.llm.tokens import slices

#: The smallest scale; periods below twice this are found by direct comparison.
SCALE = 8
#: Equal surroundings stand over a third of the scale apart, so this many reach past the longest period sought.
_FOLLOWERS = 12
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Runs(NamedTuple):
    """Runs by start, end and period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of numbers."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _direct(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches with this period, three periods at least."""
    same = np.flatnonzero(words[period:] == words[:-period])
    if len(same) < 2 * period:
        return same[:0], same[:0]
    breaks = np.flatnonzero(np.diff(same) > 1)
    first, last = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)]
    long = last - first + 1 >= 2 * period
    return first[long], last[long] + 1 + period


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    found, covered = values, 1
    while covered * 2 <= width:
        found = np.minimum(found[:-covered], found[covered:])
        covered *= 2
    return np.minimum(found[: len(values) - width + 1], found[width - covered :]) if covered < width else found


def _reach(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How far the words from ``at`` on, or before it, equal those ``distance`` further."""
    reached, size = 0, 64
    while True:
        if step > 0:
            a, b = words[at + reached : at + reached + size], words[at + distance + reached : at + distance + reached + size]
            a = a[: len(b)]
        else:
            low = max(0, at - reached - size)
            a, b = words[low : at - reached][::-1], words[low + distance : at + distance - reached][::-1]
        if not len(a):
            return reached
        differs = np.flatnonzero(a != b)
        if len(differs):
            return reached + int(differs[0])
        reached, size = reached + len(a), size * 2


def _proposed(marks: np.ndarray, surroundings: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of chosen positions with equal surroundings, two to four scales apart."""
    order = np.argsort(surroundings, kind="stable")
    marks, surroundings = marks[order], surroundings[order]
    found = []
    for ahead in range(1, _FOLLOWERS + 1):
        apart = marks[ahead:] - marks[:-ahead]
        fits = (surroundings[ahead:] == surroundings[:-ahead]) & (apart >= 2 * scale) & (apart < 4 * scale)
        found.append((marks[:-ahead][fits], apart[fits]))
    return np.concatenate([a for a, _ in found]), np.concatenate([d for _, d in found])


def find_runs(words: np.ndarray, longest: int) -> Runs:
    """All runs of a sequence of numbers that stand for words; ``longest`` bounds their length."""
    known: dict[tuple[int, int], int] = {}  # a stretch's smallest period is found first
    for period in range(1, min(2 * SCALE, longest // 3 + 1)):
        for start, end in zip(*map(np.ndarray.tolist, _direct(words, period))):
            known.setdefault((start, end), period)

    name, width, scale = words.astype(np.uint64), 1, SCALE
    while 6 * scale <= longest:
        while width < scale:
            name, width = _mixed(name[:-width], name[width:]), width * 2
        order = _mixed(name, name) >> np.uint64(1)
        for (start, end), period in known.items():
            if 3 * period <= scale <= end - start:
                order[start : end - scale + 1] = ~np.uint64(0)  # never chosen
        least = _window_minimum(order, scale + 1)
        chosen = (least != ~np.uint64(0)) & ((least == order[: len(least)]) | (least == order[scale:]))
        marks = np.flatnonzero(chosen)
        marks = marks[marks + 2 * scale <= len(words)]
        at, distance = _proposed(marks, _mixed(name[marks], name[marks + scale]), scale)
        done: dict[int, int] = {}  # by distance: how far the text has been compared
        for i in np.lexsort((distance, at)):
            here, apart = int(at[i]), int(distance[i])
            if here < done.get(apart, 0):
                continue
            start, end = here - _reach(words, here, apart, -1), here + apart + _reach(words, here, apart, 1)
            done[apart] = end - apart
            if end - start >= 3 * apart and known.get((start, end), apart) >= apart:
                known[start, end] = apart
        scale *= 2
    rows = np.array([(s, e, p) for (s, e), p in known.items()], dtype=np.int64).reshape(-1, 3)
    return Runs(*rows[np.lexsort((rows[:, 2], rows[:, 0]))].T)


def _in_texts(texts: list[bytes], shortest: int) -> list[tuple[list[bytes], Runs]]:
    """Words and runs of each text. Texts are searched together, longest first, with a number between them that no word has."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    found = [Runs(*[np.zeros(0, np.int64)] * 3)] * len(texts)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= max(shortest, 3)]
    numbers = pa.array([w for i in order.tolist() for w in split[i]], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = np.cumsum(sizes[order])
    a = 0
    while a < len(order):
        # texts up to half as long as the first share a search, so that long scales don't visit short texts
        b = int(np.searchsorted(-sizes[order], -(sizes[order[a]] // 2), side="right")) if sizes[order[a]] > 6 * SCALE else len(order)
        b = max(b, a + 1)
        begin = ends[a] - sizes[order[a]]
        joined = np.insert(numbers[begin : ends[b - 1]], ends[a:b] - begin, -1 - np.arange(b - a))
        runs = find_runs(joined, int(sizes[order[a]]))
        starts = ends[a:b] - sizes[order[a:b]] - begin + np.arange(b - a)
        long = runs.end - runs.start >= shortest
        runs = Runs(*[x[long] for x in runs])
        owner = np.searchsorted(starts, runs.start, side="right") - 1
        for i in np.unique(owner):
            own = owner == i
            found[order[a + i]] = Runs(runs.start[own] - starts[i], runs.end[own] - starts[i], runs.period[own])
        a = b
    return list(zip(split, found))


def _collapsed(words: list[bytes], runs: Runs) -> bytes:
    """The text without what each run repeats: its words after the first period go."""
    if len(runs.start):
        kept = np.ones(len(words), dtype=bool)
        for start, end, period in zip(*runs):
            kept[start + period : end] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(text: Column, shortest: int = 24) -> Column:
    """Runs of ``shortest`` words or more, by start and period, and the text with each run cut down to its first period.

    The column has the type ``FOUND``; starts count words from 0, and the
    remaining words are joined by single blanks.
    """

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for part in slices(texts):
            for words, found in _in_texts(part, shortest):
                runs.append([{"start": s, "length": e - s, "period": p} for s, e, p in zip(*map(np.ndarray.tolist, found))])
                collapsed.append(_collapsed(words, found))
        return pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return of(text.cast("binary"))

"""Packing, token alignment and periodic runs against plain versions over texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronscope.llm import alignment, packing, perfect_hash, queries
from patronscope.llm.repeats import periodic_runs
from patronscope.llm.tokens import encoder, read_byte_level

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, length long, `a.b` string, found string"

ODD_TEXTS = [
    None, "", " ", "\n", "one", "one", "  two  blanks\n\n and\tlines \n", "naïve café – über ½ 東京都 😀", "no break spaces here", "names like <|endoftext|> and </s> <unk>",
    "a▁b marks", "it's they'll I'M 12345 x=1;y=2", "tail blank ", "\x00 null \x1f unit", "é combining ﬁ ligature", "word\nword\r\nword", "x" * 3000, "ab " * 3000,
]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(7)
    words = ["the", "river", "Zug", "año", "data,", "(see)", "12.5", "\n", "  ", "thing", "Überraschung"]
    return [*ODD_TEXTS, *[" ".join(pick.choices(words, k=pick.choice([5, 40, 900, 5000]))) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, -1, "kept apart", "same name") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (4, "one", -1, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_cuts_as_the_tokenizer_does_and_fills_sequences(docs, texts):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    expected, total = Counter(), 0
    for i, text in [*enumerate(texts), (4, "one")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        cuts = [0, *range(len(ids) % 512 or 512, len(ids), 512), len(ids)]
        total += len(ids)
        expected.update((i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:])))
    found = packing.pack(docs, BYTE_LEVEL, capacity=512).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *[a + n for a, n in sorted(places)]]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert len(sequences) <= total // 512 + 3


def test_ids_are_those_of_the_tokenizers_library():
    texts = [*filter(None, ODD_TEXTS), *[f"a{chr(i)}b {chr(i)} 1{chr(i)}2" for i in range(1, 0x3100)], " " * 50_000 + "x", "é" * 20_000]
    for with_special in (True, False):
        tokenizer = Tokenizer.from_file(BYTE_LEVEL)
        tokenizer.encode_special_tokens = not with_special
        own = encoder(read_byte_level(BYTE_LEVEL), with_special)
        for text, expected in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            assert own.encode_to_numpy(text, allowed_special="all").tolist() == expected.ids


def test_plan_equals_best_fit_over_single_pieces():
    pick = random.Random(3)
    for _ in range(200):
        capacity = pick.choice([7, 20, 64])
        histogram = Counter(pick.randrange(1, capacity + 1) for _ in range(pick.randrange(1, 300)))
        spaces = []
        for length in sorted(histogram.elements(), reverse=True):
            fitting = min((s for s in spaces if s >= length), default=None)
            if fitting is None:
                spaces.append(capacity - length)
            else:
                spaces[spaces.index(fitting)] -= length
        lengths = np.repeat(list(histogram), list(histogram.values()))
        ranks = np.concatenate([np.arange(n) for n in histogram.values()])
        sequence, offset = packing.place(packing.plan(dict(histogram), capacity), lengths, ranks)
        assert len(set(sequence.tolist())) == len(spaces)
        filled = {(s, o + i) for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths.tolist()) for i in range(n)}
        assert len(filled) == lengths.sum() and max(o for _, o in filled) < capacity


@cache
def both_tokenizers():
    byte_level, model = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    return byte_level, model, alignment.token_bytes(read_byte_level(BYTE_LEVEL)), alignment.piece_bytes(model)


@cache
def aligned_one_by_one(text):
    """Groups and links of a text, token by token; None if a tokenizer doesn't reproduce it."""
    byte_level, model, bytes_a, bytes_b = both_tokenizers()
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    whole = (" " + text).encode()
    if b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole:
        return None
    owner_a = [n for n, i in enumerate(a) for _ in bytes_a[i]]
    owner_b = [n for n, i in enumerate(b) for _ in bytes_b[i]]
    links = [(a[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b)))]
    groups, held = [], ([], [])
    for at, (x, y) in enumerate(zip(owner_a, owner_b)):
        new_x, new_y = at == 0 or owner_a[at - 1] != x, at == 0 or owner_b[at - 1] != y
        if new_x and new_y and held[0]:
            groups.append(held)
            held = ([], [])
        if new_x:
            held[0].append(str(a[x]))
        if new_y:
            held[1].append(str(b[y]))
    return len(a), len(b), ";".join(",".join(x) + "|" + ",".join(y) for x, y in [*groups, held]), links


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS, 40])
def test_alignment_equals_token_by_token_version(docs, texts, pairs_at_once):
    plain = {i: aligned_one_by_one(t) if t else None for i, t in enumerate(texts)}
    counts = Counter(pair for i in [*plain, 4] if plain[i] for pair in set(plain[i][3]))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    found = alignment.align(docs, BYTE_LEVEL, PIECES, pairs_at_once=pairs_at_once).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        if plain[r.doc_id] is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = plain[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, groups.count(";") + 1, len(links), groups)
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 1000, 70_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 46, n))
        levels = perfect_hash.build(keys)
        assert sorted(perfect_hash.numbers(levels, keys).tolist()) == list(range(len(keys)))


def runs_by_comparison(words, shortest):
    """Runs found by moving the text along itself, shortest period first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at - start >= 2 * period:
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= shortest)


def texts_with_runs():
    pick = random.Random(5)
    for _ in range(150):
        words = [str(pick.randrange(pick.choice([1, 2, 30, 1000]))) for _ in range(pick.choice([0, 20, 200, 900]))]
        for _ in range(pick.randrange(3)):
            # a stretch that repeats, at times with smaller repeats inside its period
            period = [pick.choice("ab") for _ in range(pick.randrange(1, 9))] * pick.randrange(1, 12) + [str(pick.randrange(3))]
            at = pick.randrange(len(words) + 1)
            words[at : at + len(period) * 4] = (period * 5)[: pick.randrange(len(period) * 5)]
        yield " ".join(words)


def test_runs_equal_direct_comparison(spark):
    texts = [None, "", " \t", "x " * 30_000, *texts_with_runs()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, runs string").repartition(4)
    for r in docs.select("text", periodic_runs(F.col("text"), shortest=24).alias("found")).collect():
        words = (r.text or "").split()
        runs = [(0, len(words), 1)] if len(words) == 30_000 else runs_by_comparison(words, 24)
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert sorted((x.start, x.length, x.period) for x in r.found.runs) == runs
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_report_of_runs_names_the_one_with_most_periods(spark):
    text = " ".join(["a b c d"] * 7 + ["stop"] + ["e f g"] * 9)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = queries.repeated_passages(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 29, 27, 3, 9000)
    assert first.runs_sha256 == hashlib.sha256(b"0,28,4\n29,27,3\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d stop e f g").hexdigest()
    assert tuple(second)[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_empty_tables_give_empty_results(empty):
    assert packing.pack(empty, BYTE_LEVEL).count() == 0
    assert alignment.align(empty, BYTE_LEVEL, PIECES).count() == 0
    assert queries.repeated_passages(empty).count() == 0

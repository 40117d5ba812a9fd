"""The corpus operators against brute-force versions on small tables built here; all texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import zstandard

import corpus_pipeline
from patronscope.llm import decontamination, exact_dedup, language, pieces, quality, secret_scan, simhash, urls
from pyspark.sql import functions as F

WORDS = "river stone market winter garden letter silver engine window forest planet copper summer island bridge".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 60) for i in range(12)]
    near = texts[0].replace("river", "rivers", 1)
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(20, texts[0]), (21, texts[0]), (22, near), (23, None), (24, ""), (25, "   "), (26, "one"), (26, "one"), (None, "without an id"), (27, prose(99, 30_000))]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, salt int").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_exact_copies_keep_the_largest_id(docs, nothing):
    found = {r.doc_id: r for r in exact_dedup.copy_report(docs).collect()}
    assert (found[0].keep_id, found[0].group_size, found[0].kept) == (21, 3, False)
    assert found[21].kept and found[23].keep_id == 24 and found[25].group_size == 1
    left = exact_dedup.deduplicate(docs)
    assert left.columns == docs.columns
    assert left.count() == len({r.text or "" for r in docs.collect()})
    assert exact_dedup.copy_report(nothing).count() == exact_dedup.deduplicate(nothing).count() == 0


@pytest.mark.parametrize("distance", [2, 3])
def test_simhash_components_equal_brute_force(docs, nothing, distance):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    prints = [simhash.fingerprint((r.text or "").encode(), 3) & (2**64 - 1) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    group[i] = group[j] = min(group[i], group[j])
    want = {r.doc_id: min(x.doc_id for x, g in zip(rows, group) if g == own) for r, own in zip(rows, group)}
    found = simhash.near_duplicates(docs, 3, distance).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert simhash.near_duplicates(nothing).count() == 0


def test_long_chains_and_stars_are_one_component(spark):
    from patronscope.operators.components import connected_components

    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1 and len({found[i] for i in range(100, 140)}) == 1
    assert found[0] != found[100]


def test_benchmark_words_equal_brute_force(spark, nothing):
    items = [("a", prose(1, 20)), ("b", "Tiny passage here"), ("c", None), ("d", "..."), (None, prose(5, 14)), ("a", prose(1, 20))]
    rows = [(1, prose(2, 30) + " " + prose(1, 20).upper()), (2, prose(3, 50)), (3, "a tiny, PASSAGE here"), (4, None), (5, ""), (6, prose(5, 14))]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r.hits for r in docs.select("doc_id", decontamination.benchmark_hits(docs, benchmark).alias("hits")).collect()}
    split = lambda t: re.findall(r"[0-9a-z]+", (t or "").lower())
    for doc_id, text in rows:
        words, hit, items_found = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            size = min(13, len(passage))
            for a in range(len(passage) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == passage[a : a + size]:
                        hit |= set(range(b, b + size))
                        items_found.add(item)
        assert (found[doc_id].n_words, found[doc_id].n_hit, found[doc_id]["items"]) == (len(words), len(hit), sorted(items_found - {None}))
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == len(rows)


def test_languages_are_learned_and_letterless_texts_are_unknown(spark, nothing):
    other = "straße über mädchen schön größe führen können müssen".split()
    rows = [(i, prose(i, 20), "en") for i in range(40)] + [(100 + i, " ".join(random.Random(i).choices(other, k=20)), "de") for i in range(40)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, prose(500, 9)), (2, "über größe"), (3, "123 !"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.found for r in new.select("doc_id", language.predict(new, model).alias("found")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert language.train(new.withColumn("lang", F.lit(None).cast("string"))).languages == []


def test_pipeline_keeps_texts_without_any_language_label(spark):
    docs = spark.createDataFrame([(1, prose(1, 20), None), (2, "über", None), (3, "123 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_better_documents_rank_higher(spark):
    rows = [(i, prose(i, 40), 1) for i in range(60)] + [(100 + i, prose(i, 40).replace(" ", "%% "), 0) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    new = spark.createDataFrame([(1, prose(900, 50)), (2, prose(901, 50).replace(" ", "%% ")), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in new.select("doc_id", quality.score(new, model).alias("score")).collect()}
    assert found[1] >= quality.PASS_SCORE > found[2] and 0 <= found[3] <= 1
    assert quality.train(table, table.where("quality = 1").select("doc_id", "quality")) is None


def test_secret_spans(spark):
    # made-up credentials
    texts = ['é token = "abcdef123456" x', "AKIA" + "A" * 14, "0123456789abcdef", "token=secret=abcdefghijklmnop", "the credential zQ8xK2mV9pL4wT7r was sent", None, "key key key"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", secret_scan.secret_spans().alias("s")).collect()
    found = {r.doc_id: [tuple(s) for s in r.s] for r in rows}
    assert found == {0: [("assign", 2, 23)], 1: [("access", 0, 18)], 2: [("hex", 0, 16)], 3: [("assign", 0, 29)], 4: [("novel", 15, 31)], 5: [], 6: []}


def test_passwords_with_punctuation_are_secrets(spark):
    # invented passwords
    texts = ["password kT9$w!q2Zp#L8v@xR5&m.", "credential: xK9.mQ2.vB7.nR4.tY8.wE1", "the key contact is maria.gonzalez@mailbox.invalid today", "key: see https://www.example.com/en/help?page=2, please"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("text", secret_scan.secret_spans().alias("s"))
    assert [[r.text[x.start : x.end] for x in r.s] for r in rows.collect()] == [["kT9$w!q2Zp#L8v@xR5&m"], ["xK9.mQ2.vB7.nR4.tY8.wE1"], [], []]
    assert rows.limit(0).collect() == []


def test_a_long_text_full_of_keys_has_no_novel_spans_over_them(spark):
    text = " ".join(f"key {i:032x}" for i in range(20_000))
    spans = spark.createDataFrame([(text,)], "text string").select(secret_scan.secret_spans().alias("s")).first().s
    assert len(spans) == 20_000 and {s.kind for s in spans} == {"hex"}


def test_keys_of_many_lines_and_letters_alone_are_secrets():
    # made-up credentials
    rng = random.Random(1)
    key = [base64.b64encode(rng.randbytes(48)).decode() for _ in range(20)]
    packer = zstandard.ZstdCompressor(level=3)
    text = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(key) + "\n-----END PRIVATE KEY-----"
    assert [text[a:b] for _, a, b in secret_scan.find_secrets(text, packer)] == key
    text = "your password RqZxWbTnKvLpYd for the responsible department"
    assert [text[a:b] for _, a, b in secret_scan.find_secrets(text, packer)] == ["RqZxWbTnKvLpYd"]
    assert secret_scan.find_secrets("the key recommendations of the responsible department", packer) == []


def test_url_rules_and_learned_combinations(spark):
    listed = [urls.Rule("com", "/", "allow"), urls.Rule("bad.com", "/x/", "block")]
    pages = [(i, f"https://a{i}.bad.com/x/{i}?ad=1") for i in range(30)] + [(100 + i, f"http://b{i}.org/y/{i}") for i in range(30)]
    pages += [(200, "HTTP://Sub.COM/"), (201, None), (202, "nothing"), (203, "http://com"), (204, "http://new.bad.org/x/5?ad=2#f")]
    found = {r.page_id: r for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string"), listed).collect()}
    assert (found[3].host, found[3].path, found[3].rule, found[3].verdict) == ("a3.bad.com", "/x/3", "bad.com/x/", "block")
    assert (found[200].host, found[200].rule, found[201].host, found[202].verdict, found[203].rule) == ("sub.com", "com/", "", "allow", None)
    assert found[204].rule is None and found[204].verdict == "block" and found[100].verdict == "allow"


def test_tokens_deep_in_a_url_block_it(spark):
    listed = [urls.Rule("bad.com", "/", "block")]
    deep = "/".join("abcdefghijklmnopqrstuvwxyz")
    pages = [(i, f"https://bad.com/{deep}/casino/{i}?a=1&b=2&c=3&d=4&spin=5") for i in range(30)]
    pages += [(100 + i, f"http://b{i}.org/{deep}/{i}?a=1&b=2&c=3&d=4") for i in range(30)]
    pages += [(200, "http://c.org/v/w/x/y/z/casino/"), (201, "http://c.org/?a=1&b=2&c=3&d=4&spin=5")]
    found = {r.page_id: r.verdict for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string"), listed).collect()}
    assert found[200] == found[201] == "block"
    assert {found[100 + i] for i in range(30)} == {"allow"}


def test_pieces_restore_texts_and_equal_whole_search(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", "two  blanks\nand\ta tab", "naïve ▁ mark \U0001f600", prose(1, 8), None, "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = docs.select("doc_id", "text", pieces.encode(docs, path).alias("c"))
    for row in coded.withColumn("back", pieces.decode(docs, path, "c.piece_ids")).collect():
        assert row.back == row.text
    lattice = pieces.Lattice(pieces.load_vocabulary(path))
    for text in (prose(1, 8), "naïve", ""):
        _, _, scores, others = pieces.encode_texts(lattice, [text.encode()], 4)
        whole = [score for score, _ in lattice.best(b" " + text.encode(), 4)]
        assert np.allclose(whole, [scores[0], *[o["score"] for o in others[0]]])


def test_many_texts_are_encoded_in_little_memory():
    lattice = pieces.Lattice(pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    letters = np.random.default_rng(1).choice(np.frombuffer(b"etaoinshr   ", np.uint8), (2000, 4000))
    texts = pa.array([None, *[row.tobytes() for row in letters]], pa.binary())
    tracemalloc.start()
    ids, counts, scores, others = pieces.encode_slices(lattice, texts, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) == len(scores) == len(others) == 2000 and counts.sum() == len(ids)
    assert peak < 15 * texts.nbytes


def test_best_segmentations_equal_a_full_enumeration():
    lattice = pieces.Lattice(pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))

    def everything(text, at=0):
        if at == len(text):
            yield 0.0
        node = lattice.tree
        for end in range(at, len(text)):
            node = node.get(text[end])
            if node is None:
                break
            if -1 in node:
                yield from (node[-1][1] + rest for rest in everything(text, end + 1))

    for text in ("letters", "aaaaaaa", "a b", "ünder", "    ", "x=-1;"):
        _, _, scores, others = pieces.encode_texts(lattice, [text.encode()], 3)
        best = sorted(everything(b" " + text.encode()), reverse=True)[:3]
        assert np.allclose([scores[0], *[o["score"] for o in others[0]]], best)


@pytest.mark.parametrize("text", [" " * 100_000, "x" * 100_000, "-" * 100_000, "ab" * 5000 + " word" * 1000])
def test_long_runs_of_one_letter_end_soon(text):
    lattice = pieces.Lattice(pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    started = time.process_time()
    ids, counts, scores, others = pieces.encode_texts(lattice, [text.encode()], 3)
    assert time.process_time() - started < 30 and len(others[0]) == 2 and scores[0] >= others[0][0]["score"] - 1e-6
    spelled = {i: t for i, t, _ in pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))}
    assert b"".join(spelled[i] for i in ids.tolist()) == b" " + text.encode()


def test_pipeline_returns_the_next_best_segmentations(spark):
    docs = spark.createDataFrame([(1, prose(1, 8), "en", "web")], "doc_id long, text string, lang string, source string")
    row = corpus_pipeline.to_pieces(spark, docs, "").first()
    assert len(row.alternatives) == 2 and row.score >= row.alternatives[0].score >= row.alternatives[1].score

"""Uploaded CSV decoding and the restartable activity stream."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from patronscope.operators.touches import activity_totals, touch_type_clean, unique_touches
from patronscope.sources import uploads as U
from patronscope.streaming import touch_streams as S


def test_decode_and_cells(spark):
    # made-up CSV files for the test: UTF-8 with BOM and quotes, GB18030, and undecodable bytes
    utf = "﻿id,Name,amount\r\n1,\"Smith, J\",\"$1,200\"\r\n2,,5\r\n\r\n3,Lee\r\n".encode("utf-8")
    gb = "编号,城市\n1,北京\n2,上海\n".encode("gb18030")
    bad = b"id,x\n1,\xff\xfe\x81\n"
    files = spark.createDataFrame(
        [(1, "d1", "a.csv", bytearray(utf)), (2, "d2", "b.csv", bytearray(gb)), (3, "d3", "c.csv", bytearray(bad))],
        "file_id long, dataset string, file_name string, content binary",
    )
    dec = U.decoded_files(files)
    shapes = {r["file_id"]: r.asDict() for r in U.file_shapes(dec).collect()}
    assert shapes[1]["encoding"] == "utf-8" and shapes[1]["had_bom"] is True and shapes[1]["n_columns"] == 3 and shapes[1]["n_rows"] == 3
    assert shapes[2]["encoding"] == "gb18030" and shapes[2]["n_rows"] == 2
    assert shapes[3]["rejected"] is True and shapes[3]["n_rows"] is None
    cells = {(r["file_id"], r["row_no"], r["column_ordinal"]): (r["column_name"], r["value"]) for r in U.cells(U.file_rows(dec)).collect()}
    assert cells[(1, 1, 2)] == ("Name", "Smith, J")
    assert cells[(1, 1, 3)] == ("amount", "$1,200")
    assert cells[(1, 2, 2)] == ("Name", None)
    assert cells[(1, 3, 3)] == ("amount", None)
    assert cells[(2, 2, 2)] == ("城市", "上海")
    assert not [k for k in cells if k[0] == 3]


def test_only_other_encodings_are_decoded_in_python(spark, monkeypatch):
    # made-up contents for the test, some of them broken on purpose
    contents = [b"a,b\n1,2", U.BOM + "ä,b\n".encode(), U.BOM, b"", None, "编号\n".encode("gb18030"), b"\xed\xa0\x80", b"\xc0\x80", U.BOM + b"\xff\xff", "\U0001f600".encode()]
    files = spark.createDataFrame([(i, "d", "f", None if c is None else bytearray(c)) for i, c in enumerate(contents)], "file_id long, dataset string, file_name string, content binary")
    wanted = [U._decode_one(c) for c in contents]

    def found():
        rows = U.decoded_files(files).orderBy("file_id").collect()
        return [(r.encoding, r.had_bom, None if r.lines is None else "\n".join(r.lines)) for r in rows]

    assert found() == wanted
    # with a decoder that knows no encoding, all UTF-8 files are still read
    monkeypatch.setattr(U, "decode_content", lambda content: F.lit(None).cast(U.DECODED))
    assert [f for f in found() if f[0]] == [w for w in wanted if w[0] == "utf-8"]


def _batch_totals(df):
    return activity_totals(unique_touches(df.where(F.col("customer_id").isNotNull())).withColumn("touch_type", touch_type_clean()))


def test_activity_stream_survives_restart_and_redelivery(spark, sf_small):
    src = pd.read_parquet(os.path.join(sf_small, "touchpoints.parquet"))
    src = src.sort_values("touch_id", kind="stable")  # files hold rows of all days, so some arrive very late
    root = tempfile.mkdtemp(prefix="stream-test-")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    chunks = [src.iloc[j : j + len(src) // 4 + 1] for j in range(0, len(src), len(src) // 4 + 1)]
    schema = spark.read.parquet(os.path.join(sf_small, "touchpoints.parquet")).schema
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def write_chunk(i):
        pq.write_table(pa.Table.from_pandas(chunks[i], preserve_index=False), os.path.join(feed, f"part-{i:03d}.parquet"))

    write_chunk(0)
    write_chunk(1)
    S.start_activity_stream(S.read_feed_stream(spark, feed, schema, max_files_per_trigger=1), out, ckpt).awaitTermination()
    # a redelivery of an already processed chunk plus the rest of the feed, after a restart
    pq.write_table(pa.Table.from_pandas(chunks[1], preserve_index=False), os.path.join(feed, "part-001-again.parquet"))
    for i in range(2, len(chunks)):
        write_chunk(i)
    S.start_activity_stream(S.read_feed_stream(spark, feed, schema, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in S.activity_table(spark, out).collect())
    want = sorted(tuple(r) for r in _batch_totals(spark.read.parquet(os.path.join(sf_small, "touchpoints.parquet"))).select(*S.activity_table(spark, out).columns).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1:5] == w[1:5] and g[7:] == w[7:]
        for a, b in zip(g[5:7], w[5:7]):
            assert (a is None and b is None) or abs(a - b) < 1e-6


def test_empty_first_field_and_long_quoted_field(spark):
    # made-up CSV lines
    lines = [",a,b", 'x,"say ""hi"", then",', '"' + "long, " * 10_000 + '",end', ""]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(U.parse_fields(F.col("line"))).collect()]
    assert got == [["", "a", "b"], ["x", 'say "hi", then', ""], ["long, " * 10_000, "end"], [""]]

"""Raw uploaded CSV files stored as binary cells: decoding and long-form cells.

Each file is one row holding the whole CSV as bytes. Decoding tries UTF-8
(dropping a byte-order mark) and falls back to GB18030; a file that neither
decodes is rejected. Valid UTF-8 never leaves Spark SQL; only the other files
go through a small Arrow-batched helper (Spark's own ``decode`` only accepts
GB18030 behind a legacy setting and replaces bad bytes instead of failing), so
Python holds few files at a time. Everything after it -- splitting
lines, parsing quoted fields, numbering rows, exploding cells -- is Spark SQL
over the decoded text, so files are processed in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

BOM = b"\xef\xbb\xbf"
DECODED = StructType(
    [StructField("encoding", StringType()), StructField("had_bom", BooleanType()), StructField("text", StringType())]
)
# One CSV field after its comma: a double-quoted field (quotes doubled inside) or any run
# without commas. Possessive repeats keep long quoted fields from deep recursion.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _decode_one(data: bytes | None) -> tuple[str | None, bool, str | None]:
    if data is None:
        return None, False, None
    had_bom = data.startswith(BOM)
    body = data[len(BOM):] if had_bom else data
    for enc in ("utf-8", "gb18030"):
        try:
            return enc, had_bom, body.decode(enc)
        except UnicodeDecodeError:
            continue
    return None, had_bom, None


@F.pandas_udf(DECODED)
def decode_content(content: pd.Series) -> pd.DataFrame:
    """UTF-8 first, GB18030 when any UTF-8 sequence is invalid, else null (rejected)."""
    out = [_decode_one(None if v is None else bytes(v)) for v in content]
    return pd.DataFrame(out, columns=["encoding", "had_bom", "text"])


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parse_fields(line: Column) -> Column:
    """Array of unquoted field texts of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, _unquote)


def decoded_files(uploads: DataFrame) -> DataFrame:
    """file_id, dataset, encoding, had_bom, rejected, lines (array, header first)."""
    content = F.col("content")
    had_bom = F.substring(content, 1, len(BOM)) == F.lit(BOM)
    text = F.when(had_bom, F.substring(content, F.lit(len(BOM) + 1), F.length(content))).otherwise(content).cast("string")
    plain = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    decoded = F.struct(F.lit("utf-8").alias("encoding"), had_bom.alias("had_bom"), text.alias("text"))
    dec = uploads.select("file_id", "dataset", "file_name", F.when(plain, decoded).otherwise(decode_content(F.when(~plain, content))).alias("d"))
    return dec.select(
        "file_id",
        "dataset",
        "file_name",
        F.col("d.encoding").alias("encoding"),
        F.col("d.had_bom").alias("had_bom"),
        F.col("d.encoding").isNull().alias("rejected"),
        F.split(F.col("d.text"), r"\r?\n").alias("lines"),
    )


def header_names(files: DataFrame) -> DataFrame:
    """Column names of every decodable file, also of files without data rows: file_id, column_ordinal, column_name."""
    names = files.where(~F.col("rejected")).select("file_id", F.posexplode(parse_fields(F.element_at("lines", 1))).alias("at", "name"))
    return names.select("file_id", (F.col("at") + 1).alias("column_ordinal"), F.trim("name").alias("column_name"))


def file_rows(files: DataFrame) -> DataFrame:
    """Data rows per decodable file: file_id, dataset, header (array), row_no, fields (array)."""
    ok = files.where(~F.col("rejected"))
    header = F.transform(parse_fields(F.element_at("lines", 1)), lambda h: F.trim(h))
    body = ok.select(
        "file_id",
        "dataset",
        header.alias("header"),
        F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), lambda ln: ln != "").alias("data"),
    )
    return body.select("file_id", "dataset", "header", F.posexplode("data").alias("pos", "line")).select(
        "file_id", "dataset", "header", (F.col("pos") + 1).cast("long").alias("row_no"), parse_fields(F.col("line")).alias("fields")
    )


def file_shapes(files: DataFrame) -> DataFrame:
    """Per file: encoding, BOM flag, rejection and (header columns, data rows)."""
    header_n = F.size(parse_fields(F.element_at("lines", 1)))
    data_n = F.size(F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), lambda ln: ln != ""))
    return files.select(
        "file_id",
        "encoding",
        "had_bom",
        "rejected",
        F.when(~F.col("rejected"), header_n).cast("int").alias("n_columns"),
        F.when(~F.col("rejected"), data_n).cast("long").alias("n_rows"),
    )


def cells(rows: DataFrame) -> DataFrame:
    """One row per (file_id, row_no, column_ordinal): header name and field text (empty -> null)."""
    idx = F.sequence(F.lit(1), F.size("header"))
    pairs = F.transform(
        idx,
        lambda i: F.struct(
            i.cast("int").alias("column_ordinal"),
            F.element_at("header", i).alias("column_name"),
            F.when(i <= F.size("fields"), F.element_at("fields", i)).alias("value"),
        ),
    )
    out = rows.select("file_id", "dataset", "row_no", F.explode(pairs).alias("c"))
    value = F.col("c.value")
    return out.select(
        "file_id",
        "dataset",
        "row_no",
        F.col("c.column_ordinal").alias("column_ordinal"),
        F.col("c.column_name").alias("column_name"),
        F.when(value != "", value).alias("value"),
    )

"""Text cleaning expressions: null markers, name normalisation, value text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, TimestampNTZType, TimestampType

# Textual null markers found in CSV exports; a value equal to one of these
# after trimming is treated as missing. 'none' and '-' are kept as values.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"]


def null_if_token(col: Column) -> Column:
    """Null when the trimmed text is a null marker, else the value unchanged."""
    return F.when(F.trim(col).isin(NULL_TOKENS), F.lit(None)).otherwise(col)


def normalise_nulls(df, columns=None):
    """Replace null markers by nulls in every string column (others pass through)."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = set(columns) if columns is not None else string_cols
    return df.select(
        [null_if_token(F.col(f"`{c}`")).alias(c) if c in targets and c in string_cols else F.col(f"`{c}`") for c in df.columns]
    )


def normalise_name_expr(col: Column) -> Column:
    """Column-name normalisation for keyword matching, as a Spark expression.

    trim + lower-case, runs of white space / '-' / '/' become '_', every other
    character outside a-z, 0-9 and '_' is removed, '_' runs collapse and
    leading/trailing '_' are stripped.
    """
    out = F.lower(F.trim(col))
    out = F.regexp_replace(out, r"[\s\-/]+", "_")
    out = F.regexp_replace(out, r"[^a-z0-9_]+", "")
    out = F.regexp_replace(out, r"_+", "_")
    return F.regexp_replace(out, r"^_+|_+$", "")


_WS_SEP = re.compile(r"[\s\-/]+", re.ASCII)
_NON_WORD = re.compile(r"[^a-z0-9_]+")
_MULTI_US = re.compile(r"_+")


def normalise_name(name: str) -> str:
    """Driver-side twin of :func:`normalise_name_expr` for schema decisions."""
    out = str(name).strip(" ").lower()
    out = _WS_SEP.sub("_", out)
    out = _NON_WORD.sub("", out)
    out = _MULTI_US.sub("_", out)
    return out.strip("_")


def name_tokens(name: str) -> list[str]:
    return normalise_name(name).split("_")


def as_text(col: Column, dtype: DataType) -> Column:
    """Render a value as text the way profiles show it.

    Timestamps as 'yyyy-MM-dd HH:mm:ss' in UTC whatever the session time zone,
    integers without decimals, doubles in shortest round-trip form.
    """
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        if isinstance(dtype, TimestampType):
            col = F.to_utc_timestamp(col, F.current_timezone())
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.cast("string")
    return col.cast("string")

"""Table cleaning: null rows and columns, exact duplicates, numeric coercion,
percent rescaling and imputation.

Each decision (which columns to drop, coerce or rescale, which medians to
fill) is one aggregate over all columns at once; the cleaned table itself is a
lazy projection that the caller persists once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from patronscope.functions.numbers import parse_number
from patronscope.functions.text import normalise_nulls
from patronscope.operators.stats import long_values, multi_quantiles

COERCE_THRESHOLD = 0.8


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def drop_all_null_rows(df: DataFrame) -> DataFrame:
    return df.na.drop(how="all")


def all_null_columns(df: DataFrame) -> list[str]:
    """Columns without a single value (one aggregate job)."""
    row = df.agg(*[F.count(_c(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).collect()[0]
    return [c for i, c in enumerate(df.columns) if row[f"c{i}"] == 0]


def duplicate_counts(df: DataFrame) -> tuple[int, int]:
    """(rows, distinct rows); nulls compare equal to nulls."""
    return df.count(), df.dropDuplicates().count()


def parse_rates(df: DataFrame) -> dict[str, float]:
    """Share of all rows whose text parses as a number, per string column."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not strings:
        return {}
    row = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(parse_number(_c(c))).alias(f"p{i}") for i, c in enumerate(strings)]
    ).collect()[0]
    n = row["_n"]
    return {c: (row[f"p{i}"] / n if n else 0.0) for i, c in enumerate(strings)}


def rate_candidates(df: DataFrame) -> list[str]:
    """Numeric columns whose name suggests a rate or percentage."""
    words = ["rate", "ratio", "percent", "percentage"]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and any(w in f.name.lower() for w in words)]


@dataclass
class CleaningResult:
    table: DataFrame
    rows_before: int
    columns_before: int
    rows_after: int
    columns_after: int
    duplicates_removed: int
    coerced_columns: list[str]
    dropped_columns: list[str]
    parse_rates: dict[str, float] = field(default_factory=dict)
    rescale: list[tuple[str, float | None, float | None, bool]] = field(default_factory=list)
    medians: dict[str, float | None] = field(default_factory=dict)


def clean(df: DataFrame) -> CleaningResult:
    """Null markers -> nulls, drop empty rows/columns and duplicates, coerce, rescale, impute.

    Decisions take three passes: per-column value counts (which also give the
    all-null rows and columns), parse rates over the distinct rows (which also
    count them), and one frequency table answering both the rescaling
    quantiles and the medians.
    """
    columns_before = len(df.columns)
    nn = normalise_nulls(df)
    all_null_row = F.lit(True)
    for c in nn.columns:
        all_null_row = all_null_row & _c(c).isNull()
    counts = nn.agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(all_null_row).alias("_empty"),
        *[F.count(_c(c)).alias(f"c{i}") for i, c in enumerate(nn.columns)],
    ).collect()[0]
    rows_before = counts["_rows"]
    empty_cols = [c for i, c in enumerate(nn.columns) if counts[f"c{i}"] == 0]
    n_with_dups = rows_before - counts["_empty"]
    deduped = drop_all_null_rows(nn).drop(*empty_cols).dropDuplicates()

    strings = [f.name for f in deduped.schema.fields if isinstance(f.dataType, StringType)]
    r = deduped.agg(F.count(F.lit(1)).alias("_n"), *[F.count(parse_number(_c(c))).alias(f"p{i}") for i, c in enumerate(strings)]).collect()[0]
    n_distinct = r["_n"]
    rates = {c: (r[f"p{i}"] / n_distinct if n_distinct else 0.0) for i, c in enumerate(strings)}
    coerced = sorted(c for c, rate in rates.items() if rate >= COERCE_THRESHOLD)
    parsed = deduped.select(*[parse_number(_c(c)).alias(c) if c in coerced else _c(c) for c in deduped.columns])

    numeric = [f.name for f in parsed.schema.fields if isinstance(f.dataType, NumericType)]
    candidates = [c for c in rate_candidates(parsed)]
    medians_raw: dict[str, float | None] = {}
    bounds: dict[str, list] = {}
    if numeric:
        med_q, rate_q = multi_quantiles(long_values(parsed, numeric), [([0.5], None), ([0.75, 1.0], None)])
        medians_raw = {c: q[0] for c, q in med_q.items()}
        bounds = {c: rate_q[c] for c in candidates if c in rate_q}
    rescale_rows = []
    to_scale = []
    for c in candidates:
        q75, mx = bounds.get(c, [None, None])
        flag = q75 is not None and mx is not None and q75 > 1 and mx <= 100
        rescale_rows.append((c, q75, mx, flag))
        if flag:
            to_scale.append(c)
    scaled = parsed.select(*[(_c(c) / F.lit(100.0)).alias(c) if c in to_scale else _c(c) for c in parsed.columns])
    # dividing by 100 is linear, so the median of a rescaled column is its median / 100
    medians = {c: (m / 100.0 if (m is not None and c in to_scale) else m) for c, m in medians_raw.items()}
    fills = []
    for f in scaled.schema.fields:
        c = f.name
        if c in numeric:
            m = medians.get(c)
            fills.append((F.coalesce(_c(c).cast("double"), F.lit(m)) if m is not None else _c(c).cast("double")).alias(c))
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            fills.append(_c(c))
        else:
            fills.append(F.coalesce(_c(c).cast("string"), F.lit("Unknown")).alias(c))
    table = scaled.select(*fills)
    return CleaningResult(
        table=table,
        rows_before=rows_before,
        columns_before=columns_before,
        rows_after=n_distinct,
        columns_after=len(table.columns),
        duplicates_removed=n_with_dups - n_distinct,
        coerced_columns=coerced,
        dropped_columns=empty_cols,
        parse_rates=rates,
        rescale=rescale_rows,
        medians=medians,
    )

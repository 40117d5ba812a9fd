"""Per-column profiling of a table whose schema is not known in advance.

Two Spark passes produce every statistic:

* one wide aggregate over the table (null counts, parse rates, numeric
  min/max/mean, identifier and date pattern hits, text lengths, PII pattern
  hits) -- a single row, however many rows the table has;
* one value-frequency table ``vf(column_name, t, n, exact)`` built by unpivoting
  every column to text and counting (map-side partial aggregation), from which
  distinct counts, modes, samples and binary pairs follow.

Medians come from the frequency table of parsed values. The per-column
results are bounded by the schema width and returned as a small DataFrame
(one row per column) that the rule expressions in :mod:`catalog` work on.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from patronscope.functions import vocab
from patronscope.functions.numbers import parse_number
from patronscope.functions.text import as_text, normalise_name, normalise_name_expr
from patronscope.operators.stats import quantiles_from_frequencies
from patronscope.operators.topk import contenders, top_k_per_group

PLAIN_NUMBER = r"^[0-9]*\.?[0-9]*$"
# How every number and every date layout begins. Most texts of large columns begin otherwise and need no closer test.
NUMBER_START = r"^ *[%,£$€+\-.0-9iI]"
DATE_START = r"^[+-]?[0-9]{2,}[-/]"

STATS_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("column_name", StringType()),
        StructField("ordinal", IntegerType()),
        StructField("dtype", StringType()),
        StructField("n_rows", LongType()),
        StructField("n_null", LongType()),
        StructField("n_non_null", LongType()),
        StructField("unique_count", LongType()),
        StructField("numeric_count", LongType()),
        StructField("min_parsed", DoubleType()),
        StructField("max_parsed", DoubleType()),
        StructField("mean_parsed", DoubleType()),
        StructField("median_parsed", DoubleType()),
        StructField("sample_values", ArrayType(StringType())),
        StructField("mode_values", ArrayType(StringType())),
        StructField("mode_count", LongType()),
        StructField("distinct_lower", ArrayType(StringType())),
        StructField("id_match_count", LongType()),
        StructField("date_count", LongType()),
        StructField("length_sum", LongType()),
        StructField("email_count", LongType()),
        StructField("phone_count", LongType()),
        StructField("normalised_name", StringType()),
    ]
)


def dtype_kind(dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, NumericType):
        return "numeric"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return "other"


def _id_match(text: Column) -> Column:
    return F.trim(text).rlike("|".join(vocab.GENERATED_ID_PATTERNS))


def _date_shape(layout: str) -> str:
    """Pattern that every text in a date layout fits; the text may still name no valid date."""
    fields = {"yyyy": "[+-]?[0-9]{4,}", "'T'": "[Tt]"}
    return "^" + re.sub(r"yyyy|'T'|[A-Za-z]{2}", lambda m: fields.get(m[0], "[0-9]{2}"), layout) + "$"


def _date_match(text: Column) -> Column:
    t = F.trim(text)
    # a failed parse costs far more than a pattern test, and most values are no dates
    parsed = F.coalesce(*[F.when(t.rlike(_date_shape(fmt)), F.try_to_timestamp(t, F.lit(fmt))) for fmt in vocab.DATE_FORMATS])
    return t.rlike(DATE_START) & (F.length(t) >= 5) & ~t.rlike(PLAIN_NUMBER) & parsed.isNotNull()


def frequency_stats(vf: DataFrame, keys: list[str], ts_keys: Column | None = None, parse_keys: Column | None = None,
                    sample_k: int = 5, mode_k: int = 5, salt_buckets: int = 64, cache: bool = False,
                    median_in_aggregate: bool = True) -> tuple[DataFrame, DataFrame]:
    """Per-key statistics from a value-frequency table ``vf(keys..., t, n, exact)``.

    ``t`` is the value as text, once per key, ``n`` its rows and ``exact`` the
    number of different values shown by this text (several for timestamps).
    ``ts_keys`` marks keys that hold timestamps; ``parse_keys`` marks keys whose
    values may be parsed as numbers. Per-value tests run once (the flagged table
    is cached); one aggregate gives counts, pattern hits, numeric stats and the
    median; one top-k pass gives both the sample values and the modes.
    Returns (stats, flagged): one lazy row per key with the value-dependent
    columns of ``STATS_SCHEMA``, and the per-value table, which is cached when
    ``cache`` is set (the caller unpersists it after its action).
    """
    is_ts = ts_keys if ts_keys is not None else F.lit(False)
    may_parse = parse_keys if parse_keys is not None else F.lit(True)
    t = F.col("t")
    flagged = vf.select(
        *keys,
        "n",
        "exact",
        "t",
        F.when(may_parse & ~is_ts & t.rlike(NUMBER_START), parse_number(t)).cast("double").alias("x"),
        (~is_ts & _id_match(t)).alias("_id"),
        (is_ts | _date_match(t)).alias("_date"),
        (t.contains("@") & t.rlike(vocab.EMAIL_VALUE_PATTERN)).alias("_email"),
        t.rlike(vocab.PHONE_FIND_PATTERN).alias("_phone"),
    )
    if cache:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    n = F.col("n")
    has_x = F.col("x").isNotNull()
    agg = flagged.groupBy(*keys).agg(
        F.sum(n).alias("n_non_null"),
        F.coalesce(F.sum(F.when(has_x, n)), F.lit(0)).alias("numeric_count"),
        F.min("x").alias("min_parsed"),
        F.max("x").alias("max_parsed"),
        (F.sum(F.col("x") * n) / F.sum(F.when(has_x, n))).alias("mean_parsed"),
        (F.percentile(F.col("x"), F.lit(0.5), F.when(has_x, n).otherwise(F.lit(0))) if median_in_aggregate else F.lit(None).cast("double")).alias("median_parsed"),
        F.coalesce(F.sum(F.when(F.col("_id"), n)), F.lit(0)).alias("id_match_count"),
        F.coalesce(F.sum(F.when(F.col("_date"), n)), F.lit(0)).alias("date_count"),
        F.sum(F.char_length(t) * n).alias("length_sum"),
        F.coalesce(F.sum(F.when(F.col("_email"), n)), F.lit(0)).alias("email_count"),
        F.coalesce(F.sum(F.when(F.col("_phone"), n)), F.lit(0)).alias("phone_count"),
        F.sum("exact").alias("unique_count"),
    )
    texts = flagged.select(*keys, "t", "n")
    # samples: smallest texts; modes: highest count, then smallest text -- one top-k pass
    kinds = F.array(F.struct(F.lit("sample").alias("kind"), F.lit(0).cast("long").alias("weight")), F.struct(F.lit("mode").alias("kind"), (-n).alias("weight")))
    both = texts.select(*keys, "t", "n", F.inline(kinds))
    k = max(sample_k, mode_k)
    if cache:
        both = contenders(both, [*keys, "kind"], F.struct("weight", "t"), k, F.col("t"))
    top = top_k_per_group(
        both, [*keys, "kind"], [F.col("weight").asc(), F.col("t").asc()], k, salt_buckets=salt_buckets,
        salt_expr=F.pmod(F.xxhash64(F.col("t")), F.lit(salt_buckets)),
    )
    picks = top.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when((F.col("kind") == "sample") & (F.col("rank") <= sample_k), F.col("t")))).alias("sample_values"),
        F.max(F.when(F.col("kind") == "mode", F.col("n"))).alias("mode_count"),
        F.collect_list(F.when(F.col("kind") == "mode", F.struct(F.col("rank"), F.col("n"), F.col("t")))).alias("_modes"),
    )
    modes = F.transform(
        F.filter(F.col("_modes"), lambda m: (m["n"] == F.col("mode_count")) & (m["rank"] <= mode_k)), lambda m: m["t"]
    )
    picks = picks.select(*keys, "sample_values", "mode_count", F.sort_array(modes).alias("mode_values"))
    lowered = texts.select(*keys, F.lower(F.trim("t")).alias("lv"))
    spelt = [F.count(F.lit(1)).alias("n_lower"), F.min("lv").alias("_a"), F.max("lv").alias("_b")]
    if cache:  # most keys show more than two texts in a small part already and need no full count
        part = lowered.where(F.pmod(F.xxhash64("lv"), F.lit(64)) == 0).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lower"))
        lowered = lowered.join(F.broadcast(part.where("n_lower > 2").select(*keys)), keys, "left_anti")
    lower = lowered.distinct().groupBy(*keys).agg(*spelt).where("n_lower <= 2")
    lower = lower.select(*keys, F.array_sort(F.array_distinct(F.array("_a", "_b"))).alias("distinct_lower"))
    out = agg.join(picks, keys, "left").join(lower, keys, "left")
    return out.select(
        *keys,
        "n_non_null", "unique_count", "numeric_count", "min_parsed", "max_parsed", "mean_parsed", "median_parsed",
        "sample_values", "mode_values", "mode_count",
        "distinct_lower", "id_match_count", "date_count", "length_sum", "email_count", "phone_count",
    ), flagged


def column_stats(df: DataFrame, dataset: str, sample_k: int = 5, mode_k: int = 5, salt_buckets: int = 64) -> DataFrame:
    """One row per column of ``df`` with the raw statistics (see ``STATS_SCHEMA``).

    Every statistic is derived from the value-frequency table, so each pattern
    test runs once per distinct value and the whole profile is a single job.
    The result (one row per column) is collected and returned as a small frame.
    """
    spark: SparkSession = df.sparkSession
    fields = df.schema.fields
    kinds = {f.name: dtype_kind(f.dataType) for f in fields}
    ts_cols = [f.name for f in fields if kinds[f.name] == "timestamp"]
    parse_cols = [f.name for f in fields if kinds[f.name] in ("string", "numeric")]

    def counted(names: list[str], value) -> DataFrame:
        values = df.select(*[value(f).alias(f.name) for f in fields if f.name in names]).unpivot([], names, "column_name", "v")
        return values.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))

    # timestamps are told apart by microseconds and shown by seconds, everything else by its text
    other = [f.name for f in fields if f.name not in ts_cols]
    parts = []
    if other:
        parts.append(counted(other, lambda f: as_text(F.col(f"`{f.name}`"), f.dataType)).select("column_name", F.col("v").alias("t"), "n", F.lit(1).cast("long").alias("exact")))
    if ts_cols:
        shown = F.date_format(F.to_utc_timestamp(F.timestamp_micros("v"), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
        times = counted(ts_cols, lambda f: F.unix_micros(F.col(f"`{f.name}`")))
        parts.append(times.groupBy("column_name", shown.alias("t")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("exact")))
    vf = reduce(DataFrame.union, parts)
    is_ts = F.col("column_name").isin(ts_cols) if ts_cols else F.lit(False)
    may_parse = F.col("column_name").isin(parse_cols) if parse_cols else F.lit(False)
    per_col, flagged = frequency_stats(
        vf, ["column_name"], is_ts, may_parse, sample_k, mode_k, salt_buckets, cache=True, median_in_aggregate=False
    )
    try:
        n_rows = df.count()
        collected = {r["column_name"]: r.asDict() for r in per_col.collect()}
        numeric = [c for c, s in collected.items() if s.get("numeric_count")]
        if numeric:
            freq = flagged.where(F.col("x").isNotNull() & F.col("column_name").isin(numeric)).select(
                F.col("column_name").alias("measure"), "x", "n"
            )
            for c, q in quantiles_from_frequencies(freq, [0.5]).items():
                collected[c]["median_parsed"] = q[0]
    finally:
        flagged.unpersist()

    rows = []
    for i, f in enumerate(fields):
        s = collected.get(f.name, {})
        non_null = s.get("n_non_null") or 0
        rows.append(
            (
                dataset, f.name, i + 1, kinds[f.name], n_rows, n_rows - non_null, non_null,
                s.get("unique_count") or 0, s.get("numeric_count") or 0,
                s.get("min_parsed"), s.get("max_parsed"), s.get("mean_parsed"), s.get("median_parsed"),
                s.get("sample_values") or [], s.get("mode_values") or [], s.get("mode_count"),
                s.get("distinct_lower") if non_null else [],
                s.get("id_match_count") or 0, s.get("date_count") or 0, s.get("length_sum"),
                s.get("email_count") or 0, s.get("phone_count") or 0, normalise_name(f.name),
            )
        )
    return spark.createDataFrame(rows, STATS_SCHEMA)


def long_stats(cells: DataFrame, keys: list[str], name_col: str, row_counts: DataFrame) -> DataFrame:
    """Statistics per key of long-form text cells ``(keys..., name_col, v)``; lazy.

    ``row_counts`` gives ``name_col`` and ``n_rows`` per key, also for keys
    without cells. All values are text (as in uploaded CSV files); the result
    has the columns ``field_flags`` expects.
    """
    vf = cells.where(F.col("v").isNotNull()).groupBy(*keys, F.col("v").alias("t")).agg(F.count(F.lit(1)).alias("n"), F.lit(1).cast("long").alias("exact"))
    st, _ = frequency_stats(vf, keys)
    out = row_counts.join(st, keys, "left")
    return out.select(
        *keys,
        F.col(name_col).alias("column_name"),
        F.lit("string").alias("dtype"),
        "n_rows",
        (F.col("n_rows") - F.coalesce("n_non_null", F.lit(0))).alias("n_null"),
        F.coalesce("n_non_null", F.lit(0)).alias("n_non_null"),
        F.coalesce("unique_count", F.lit(0)).alias("unique_count"),
        F.coalesce("numeric_count", F.lit(0)).alias("numeric_count"),
        "min_parsed", "max_parsed", "mean_parsed", "median_parsed",
        F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"),
        F.coalesce("mode_values", F.array().cast("array<string>")).alias("mode_values"),
        "mode_count",
        F.coalesce("distinct_lower", F.array().cast("array<string>")).alias("distinct_lower"),
        F.coalesce("id_match_count", F.lit(0)).alias("id_match_count"),
        F.coalesce("date_count", F.lit(0)).alias("date_count"),
        "length_sum",
        F.coalesce("email_count", F.lit(0)).alias("email_count"),
        F.coalesce("phone_count", F.lit(0)).alias("phone_count"),
        normalise_name_expr(F.col(name_col)).alias("normalised_name"),
    )


def _contains_any(col: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | col.contains(w)
    return cond


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def field_flags(stats: DataFrame) -> DataFrame:
    """Derive the profile flags and the logical type from raw column statistics."""
    n = F.col("normalised_name")
    s = stats.select(
        "*",
        F.round(_ratio(F.col("n_null"), F.col("n_rows")), 4).alias("null_rate"),
        _ratio(F.col("unique_count"), F.col("n_non_null")).alias("unique_ratio_raw"),
        _ratio(F.col("numeric_count"), F.col("n_rows")).alias("numeric_rate"),
        _ratio(F.col("id_match_count"), F.col("n_non_null")).alias("id_pattern_rate"),
        _ratio(F.col("date_count"), F.col("n_non_null")).alias("date_rate"),
        F.when(F.col("n_non_null") > 0, F.col("length_sum") / F.col("n_non_null")).alias("avg_string_length"),
    )
    s = s.withColumn(
        "is_numeric",
        F.when(F.col("dtype") == "numeric", F.lit(True))
        .when(F.col("dtype") == "string", F.col("numeric_rate") >= 0.8)
        .otherwise(F.lit(False)),
    )
    s = s.withColumn(
        "binary_like",
        F.coalesce(F.size("distinct_lower") == 2, F.lit(False))
        & F.coalesce(
            F.array_join(F.col("distinct_lower"), "\u0001").isin(
                ["\u0001".join(sorted(p)) for p in vocab.BINARY_VALUE_PAIRS]
            ),
            F.lit(False),
        ),
    )
    s = s.withColumn("id_like", (F.col("unique_ratio_raw") > 0.9) & (n.contains("id") | (F.col("id_pattern_rate") >= 0.75)))
    s = s.withColumn("datetime_like", (F.col("date_rate") >= 0.75) | _contains_any(n, vocab.DATE_NAME_HINTS))
    s = s.withColumn(
        "text_like",
        ~F.col("is_numeric") & ~F.col("id_like") & F.coalesce(F.col("avg_string_length") > 30, F.lit(False)) & (F.col("unique_ratio_raw") > 0.5),
    )
    s = s.withColumn(
        "categorical",
        ~F.col("id_like")
        & ~F.col("text_like")
        & (
            ((F.col("dtype") == "string") & (F.col("unique_ratio_raw") < 0.3))
            | ((F.col("unique_count") <= 30) & ~F.col("is_numeric"))
            | ((F.col("unique_count") <= 15) & F.col("is_numeric"))
        ),
    )

    def num_stat(c: str) -> Column:
        return F.when(F.col("is_numeric"), F.col(c))

    s = (
        s.withColumn("min_value", num_stat("min_parsed"))
        .withColumn("max_value", num_stat("max_parsed"))
        .withColumn("mean_value", num_stat("mean_parsed"))
        .withColumn("median_value", num_stat("median_parsed"))
    )
    logical = (
        F.when(F.col("id_like"), "id")
        .when(F.col("binary_like"), "binary")
        .when(F.col("datetime_like"), "datetime")
        .when(_contains_any(n, vocab.MONEY_HINTS), "currency_money")
        .when(
            _contains_any(n, vocab.RATE_HINTS)
            | (F.col("is_numeric") & F.coalesce((F.col("min_value") >= 0) & (F.col("max_value") <= 1), F.lit(False))),
            "percentage_rate",
        )
        .when(F.col("is_numeric") & _contains_any(n, vocab.COUNT_HINTS), "numeric_count")
        .when(F.col("is_numeric"), "numeric_continuous")
        .when(F.col("categorical") & _contains_any(n, vocab.ORDINAL_HINTS), "ordinal_categorical")
        .when(_contains_any(n, vocab.LOCATION_HINTS), "postcode_location")
        .when(F.col("text_like"), "free_text")
        .when(F.col("categorical"), "categorical")
        .otherwise("text")
    )
    return s.withColumn("logical_type", logical)

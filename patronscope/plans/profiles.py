"""Column-profile jobs: null rates, distinct counts, numeric stats, samples, modes,
binary pairs, identifier and date patterns, logical types, identity and
approximate profiles of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from patronscope.plans import inputs
from patronscope.plans.catalog import table_profile


def shopper_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column of the customer export (null markers removed, all rows)."""
    return table_profile(spark, base_dir, inputs.PROFILES)


def _ratio4(num, den):
    return F.round(F.when(den > 0, num / den).otherwise(F.lit(0.0)), 4)


def column_null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing values per column."""
    p = shopper_profile(spark, base_dir)
    return p.select("column_name", "n_rows", "n_null", _ratio4(F.col("n_null"), F.col("n_rows")).alias("null_rate"))


def missingness_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missingness of each column: low, moderate, high or possibly structural."""
    p = shopper_profile(spark, base_dir)
    rate = F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")).otherwise(F.lit(0.0))
    cls = F.when(rate < 0.05, "low").when(rate < 0.25, "moderate").when(rate < 0.6, "high").otherwise("possibly_structural")
    return p.select("column_name", rate.alias("null_rate"), cls.alias("missingness"))


def column_distinct_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null values per column and their ratio to non-null values."""
    p = shopper_profile(spark, base_dir)
    return p.select("column_name", "n_non_null", "unique_count", _ratio4(F.col("unique_count"), F.col("n_non_null")).alias("unique_ratio"))


def column_numeric_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How numeric each column is; min, max, mean and median of its parsed values."""
    p = shopper_profile(spark, base_dir)
    return p.select("column_name", "numeric_rate", "is_numeric", "min_value", "max_value", "mean_value", "median_value")


def column_sample_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five example values per column (smallest distinct texts)."""
    return shopper_profile(spark, base_dir).select("column_name", "sample_values")


def column_mode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent value(s) per column with their count."""
    return shopper_profile(spark, base_dir).select("column_name", "mode_values", "mode_count")


def binary_like_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose values form a known two-value pair."""
    return shopper_profile(spark, base_dir).select(
        "column_name", F.col("distinct_lower").alias("distinct_values"), "binary_like"
    )


def generated_id_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each column looks like a generated identifier; id-like flag."""
    return shopper_profile(spark, base_dir).select(
        "column_name", "id_pattern_rate", F.col("unique_ratio_raw").alias("unique_ratio"), "id_like"
    )


def datetime_parse_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of values that read as dates; datetime-like flag."""
    return shopper_profile(spark, base_dir).select("column_name", "date_rate", "datetime_like")


def logical_type_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """One of twelve logical types per column."""
    return shopper_profile(spark, base_dir).select("column_name", "logical_type")


def field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole per-column profile table of the customer export; stored."""
    p = shopper_profile(spark, base_dir)
    return inputs.publish(p.select(
        "dataset",
        "column_name",
        F.round(F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")).otherwise(F.lit(0.0)), 4).alias("null_rate"),
        "unique_count",
        _ratio4(F.col("unique_count"), F.col("n_non_null")).alias("unique_ratio"),
        "numeric_rate",
        "is_numeric",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "sample_values",
        "mode_values",
        "binary_like",
        "id_like",
        "datetime_like",
        "avg_string_length",
        "logical_type",
    ), "field_profile")


# Identifier columns checked by the identity report, per table.
ID_COLUMNS = [
    (inputs.PROFILES, "customer_id"),
    (inputs.ACCOUNTS, "account_id"),
    (inputs.TOUCHES, "touch_id"),
    (inputs.TOUCHES, "customer_id"),
]


def identity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated identifiers per id column and the suggested primary id of each table."""
    rows = []
    for table in dict.fromkeys(t for t, _ in ID_COLUMNS):
        cols = [c for t, c in ID_COLUMNS if t == table]
        df = inputs.read_table(spark, base_dir, table)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            aggs += [F.count_distinct(F.col(c)).alias(f"d{i}"), F.max(F.col(c).isNull().cast("int")).alias(f"z{i}")]
        r = df.agg(*aggs).collect()[0]
        for i, c in enumerate(cols):
            n, d, z = r["_n"], r[f"d{i}"], r[f"z{i}"] or 0
            rows.append((table, c, n, n - d - z, d))
    result = spark.createDataFrame(rows, "dataset string, column_name string, n_rows long, duplicated long, n_distinct long")
    # a handful of rows: the per-table choice is a tiny window
    from pyspark.sql import Window

    w = Window.partitionBy("dataset").orderBy(F.col("duplicated").asc(), F.col("n_distinct").desc(), F.col("column_name").asc())
    return result.withColumn("is_primary", F.row_number().over(w) == 1)


def approx_profile(df: DataFrame, rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """Exact null counts with approximate distinct counts and quartiles in one pass.

    ``approx_count_distinct`` with ``rsd`` (relative standard deviation) and
    ``percentile_approx`` with ``accuracy`` (rank error about 1/accuracy of
    the non-null count) keep a fixed-size sketch per column, so the pass costs
    the same memory at any row count.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_n")]
    quant_cols = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"nn{i}"), F.approx_count_distinct(c, rsd).alias(f"ad{i}")]
        num = None
        if isinstance(f.dataType, NumericType):
            num = c.cast("double")
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            num = F.unix_micros(c).cast("double")
        if num is not None:
            quant_cols.append(f.name)
            aggs.append(F.percentile_approx(num, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    r = df.agg(*aggs).collect()[0]
    rows = []
    for i, f in enumerate(df.schema.fields):
        q = r[f"q{i}"] if f.name in quant_cols else None
        q = [float(v) if v is not None else None for v in q] if q else [None, None, None]
        rows.append((f.name, r["_n"], r["_n"] - r[f"nn{i}"], r[f"ad{i}"], q[0], q[1], q[2]))
    return spark.createDataFrame(
        rows,
        "column_name string, n_rows long, n_null long, approx_distinct long, approx_q25 double, approx_median double, approx_q75 double",
    )


def approx_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate profile of the activity feed: distinct counts and quartiles per column."""
    return approx_profile(inputs.touches(spark, base_dir))

"""Cleaning jobs on the customer-profile export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions.text import normalise_nulls
from patronscope.operators import cleaning as C
from patronscope.plans import inputs
from patronscope.session import scratch_path


def _nn(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalise_nulls(inputs.profiles(spark, base_dir))


def drop_all_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts before and after removing records in which every column is null."""
    nn = _nn(spark, base_dir)
    before = nn.agg(F.count(F.lit(1)).alias("n_before"))
    after = C.drop_all_null_rows(nn).agg(F.count(F.lit(1)).alias("n_after"))
    return spark.createDataFrame([(before.collect()[0][0], after.collect()[0][0])], "n_before long, n_after long")


def drop_all_null_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that hold no value at all once null markers are removed."""
    cols = C.all_null_columns(C.drop_all_null_rows(_nn(spark, base_dir)))
    return spark.createDataFrame([(c,) for c in cols], "column_name string")


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and duplicates removed (nulls equal to nulls)."""
    n, d = C.duplicate_counts(_nn(spark, base_dir))
    return spark.createDataFrame([(n, d, n - d)], "n_rows long, n_distinct_rows long, n_duplicates long")


def coerce_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column: share of rows that parse as numbers and whether it is coerced."""
    deduped = _nn(spark, base_dir).dropDuplicates()
    rates = C.parse_rates(deduped)
    rows = [(c, round(r, 4), r >= C.COERCE_THRESHOLD) for c, r in rates.items()]
    return spark.createDataFrame(rows, "column_name string, parse_rate double, coerced boolean")


def percent_rescale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate columns on a 0-100 scale (q75 > 1 and max <= 100) and whether they are rescaled."""
    res = C.clean(inputs.profiles(spark, base_dir))
    return spark.createDataFrame(res.rescale, "column_name string, q75 double, max_value double, rescaled boolean")


def cleaned_profiles(spark: SparkSession, base_dir: str, out_path: str | None = None) -> tuple[DataFrame, C.CleaningResult]:
    """Clean the export, persist the cleaned table and read it back."""
    res = C.clean(inputs.profiles(spark, base_dir))
    path = out_path or scratch_path(spark, "cleaned_profiles")
    res.table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), res


def impute_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned profile table: medians for numbers, 'Unknown' for text (persisted)."""
    table, _ = cleaned_profiles(spark, base_dir)
    return table.select("customer_id", "updated_at", "total_spend", "orders_12m", "email_open_rate", "gender")


def cleaning_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape before and after cleaning, duplicates removed and coerced columns."""
    res = C.clean(inputs.profiles(spark, base_dir))
    return spark.createDataFrame(
        [(res.rows_before, res.columns_before, res.rows_after, res.columns_after, res.duplicates_removed, res.coerced_columns)],
        "rows_before long, columns_before int, rows_after long, columns_after int, duplicates_removed long, coerced_columns array<string>",
    )



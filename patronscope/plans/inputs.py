"""Shared inputs of the query jobs: tables, current rows, confirmed mappings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions.text import normalise_nulls
from patronscope.operators.versions import current_rows
from patronscope.sources.tables import read_table, table_path

PROFILES = "shopper_profiles"
ACCOUNTS = "account_book"
TOUCHES = "touchpoints"
UPLOADS = "upload_files"
CAMPAIGNS = "campaign_catalog"
OVERRIDES = "role_overrides"

# Keys of the versioned exports.
PROFILE_KEY = "customer_id"
ACCOUNT_KEY = "account_id"


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROFILES)


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACCOUNTS)


def touches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TOUCHES)


def campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CAMPAIGNS)


def overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, OVERRIDES)


def current_profiles(spark: SparkSession, base_dir: str, with_versions: bool = False) -> DataFrame:
    """One current row per customer, values as exported.

    The master table is written once per version of the export (a shared
    table that every later job reads instead of re-merging the versions).
    """
    if with_versions:
        return current_rows(profiles(spark, base_dir), PROFILE_KEY, count_col="n_versions")

    def build(path: str) -> None:
        current_rows(profiles(spark, base_dir), PROFILE_KEY, count_col=None).write.mode("overwrite").parquet(path)

    return spark.read.parquet(artifact(spark, base_dir, [PROFILES], "current_profiles", build))


def current_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per account (written once per version of the account book)."""

    def build(path: str) -> None:
        current_rows(accounts(spark, base_dir), ACCOUNT_KEY, count_col=None).write.mode("overwrite").parquet(path)

    return spark.read.parquet(artifact(spark, base_dir, [ACCOUNTS], "current_accounts", build))


def clean_current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows with textual null markers turned into nulls."""
    return normalise_nulls(current_profiles(spark, base_dir))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def lit_null(dtype: str):
    return F.lit(None).cast(dtype)


_ARTIFACTS: dict[tuple, str] = {}


def table_version(spark: SparkSession, base_dir: str, table: str) -> tuple | None:
    """(modification time, bytes, files) of an input table, or None when unknown."""
    try:
        path = table_path(base_dir, table)
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(hpath)
        return (fs.getFileStatus(hpath).getModificationTime(), summary.getLength(), summary.getFileCount())
    except Exception:
        return None


def artifact(spark: SparkSession, base_dir: str, tables: list[str], name: str, build) -> str:
    """Path of a derived table (or model) built once per version of its input tables.

    ``build(path)`` writes the artifact under the shared checkpoint folder;
    later jobs in the same application reuse it while the inputs are unchanged.
    """
    from patronscope.session import scratch_path

    versions = tuple(table_version(spark, base_dir, t) for t in tables)
    key = (spark.sparkContext.applicationId, base_dir, name, versions)
    known = all(v is not None for v in versions)
    if known and key in _ARTIFACTS:
        return _ARTIFACTS[key]
    path = scratch_path(spark, name)
    build(path)
    if known:
        _ARTIFACTS[key] = path
    return path


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write a job's result table under the shared folder and return the stored table."""
    from patronscope.session import scratch_path
    from patronscope.sources.tables import write_table

    return write_table(df, scratch_path(df.sparkSession, name))


def publish_with_side(df: DataFrame, side: DataFrame, name: str, side_name: str) -> DataFrame:
    """Write a result and its side output next to each other; return the stored result."""
    from patronscope.session import scratch_path
    from patronscope.sources.tables import write_table

    folder = scratch_path(df.sparkSession, name)
    write_table(side, f"{folder}/{side_name}")
    return write_table(df, f"{folder}/{name}")

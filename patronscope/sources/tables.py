"""Parquet table access.

Every job reads its inputs by name from a base folder holding one parquet
dataset per table, so the same code runs on a laptop folder or a cluster
warehouse path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the scan lazily."""
    return spark.read.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result as parquet and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def list_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the entries of a folder that start with ``prefix`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.getPath().getName().startswith(prefix))

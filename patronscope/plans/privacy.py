"""Privacy jobs: value patterns per text column, PII inside free text, name rules
and the combined per-column privacy scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions import vocab
from patronscope.plans import inputs
from patronscope.plans.catalog import suggest, table_profile

SCANNED_TABLES = [inputs.PROFILES, inputs.ACCOUNTS]


def pii_value_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column: share of values that look like e-mail addresses or phone numbers."""
    frames = []
    for t in SCANNED_TABLES:
        p = table_profile(spark, base_dir, t).where(F.col("dtype") == "string")
        nn = F.col("n_non_null")
        email = F.when(nn > 0, F.col("email_count") / nn).otherwise(F.lit(0.0))
        phone = F.when(nn > 0, F.col("phone_count") / nn).otherwise(F.lit(0.0))
        frames.append(
            p.select("dataset", "column_name", email.alias("email_rate"), phone.alias("phone_rate")).withColumn(
                "high_risk", (F.col("email_rate") > 0.3) | (F.col("phone_rate") > 0.3)
            )
        )
    return inputs.union_all(frames)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per document: e-mail and phone-like matches counted left to right, non-overlapping."""
    text = F.col("text")
    n_emails = F.coalesce(F.regexp_count(text, F.lit(vocab.EMAIL_FIND_PATTERN)), F.lit(0)).cast("long")
    n_phones = F.coalesce(F.regexp_count(text, F.lit(vocab.PHONE_FIND_PATTERN)), F.lit(0)).cast("long")
    return docs.select("doc_id", n_emails.alias("n_emails"), n_phones.alias("n_phones")).withColumn(
        "has_pii", (F.col("n_emails") + F.col("n_phones")) > 0
    )


def document_pii_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses and phone-like digit runs inside long free text, per document."""
    return scan_documents(inputs.read_table(spark, base_dir, "documents"))


def _catalogs(spark: SparkSession, base_dir: str, tables=None) -> DataFrame:
    tables = tables or [inputs.PROFILES, inputs.ACCOUNTS, inputs.TOUCHES]
    return inputs.union_all([suggest(table_profile(spark, base_dir, t)) for t in tables])


def pii_name_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose names suggest personal, special-category or health data."""
    cat = _catalogs(spark, base_dir)
    return cat.select(
        "dataset", "column_name", "normalised_name", F.col("name_reasons").alias("reasons"),
        (F.size("name_reasons") > 0).alias("flagged"),
    )


def privacy_scan(spark: SparkSession, base_dir: str, tables=None) -> DataFrame:
    """Per column: privacy flag, risk level, reasons and whether reports leave it out."""
    cat = _catalogs(spark, base_dir, tables)
    return cat.select(
        "dataset",
        "column_name",
        F.col("is_sensitive_candidate").alias("flagged"),
        "risk_level",
        F.col("privacy_reasons").alias("reasons"),
        F.col("risk_level").isin("medium", "high").alias("excluded_from_reports"),
    )

"""Field catalogue jobs: profile every column, suggest roles and polarity, apply edits.

The catalogue has one row per (dataset, column). Statistics come from
:func:`patronscope.operators.profiling.column_stats`; role, polarity and
privacy rules are column expressions from :mod:`patronscope.operators.catalog`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions import vocab
from patronscope.functions.text import normalise_nulls
from patronscope.operators import catalog as rules
from patronscope.operators.profiling import STATS_SCHEMA, column_stats, field_flags
from patronscope.plans import inputs
from patronscope.sources.uploads import decoded_files, header_names

WAREHOUSE_TABLES = [inputs.PROFILES, inputs.ACCOUNTS, inputs.TOUCHES]


def profile_table(df: DataFrame, dataset: str) -> DataFrame:
    """Per-column statistics and flags of one table (null markers removed first)."""
    return field_flags(column_stats(normalise_nulls(df), dataset))


_PROFILE_MEMO: dict[tuple, list] = {}


def table_profile(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Profile of an input table, computed once per version of the table.

    The statistics are one small row per column; later jobs in the same
    application reuse them while the table is unchanged.
    """
    version = inputs.table_version(spark, base_dir, table)
    key = (spark.sparkContext.applicationId, base_dir, table, version)
    if version is None or key not in _PROFILE_MEMO:
        rows = column_stats(normalise_nulls(inputs.read_table(spark, base_dir, table)), table).collect()
        if version is None:
            return field_flags(spark.createDataFrame(rows, STATS_SCHEMA))
        _PROFILE_MEMO[key] = rows
    return field_flags(spark.createDataFrame(_PROFILE_MEMO[key], STATS_SCHEMA))


def suggest(profile: DataFrame) -> DataFrame:
    """Add keyword role, adjusted role, polarity, privacy and proxy flags to a profile.

    Three projections (keyword role, adjusted role, everything that depends on
    it) so the rule expressions are analysed once each.
    """
    n = F.col("normalised_name")
    stage1 = profile.select(
        "*",
        rules.keyword_role("normalised_name").alias("_kw"),
        rules.privacy_name_reasons("normalised_name").alias("name_reasons"),
        F.when(F.col("n_non_null") > 0, F.col("email_count") / F.col("n_non_null")).otherwise(F.lit(0.0)).alias("email_rate"),
        F.when(F.col("n_non_null") > 0, F.col("phone_count") / F.col("n_non_null")).otherwise(F.lit(0.0)).alias("phone_rate"),
    )
    stage2 = stage1.select("*", rules.adjust_role("_kw.role", "_kw.confidence", "normalised_name").alias("_adj")).select(
        "*",
        F.col("_adj.role").alias("suggested_role"),
        F.round(F.least(F.greatest(F.col("_adj.confidence"), F.lit(0.0)), F.lit(0.99)), 2).alias("role_confidence"),
    )
    value_high = (F.col("dtype") != "timestamp") & ((F.col("email_rate") > 0.3) | (F.col("phone_rate") > 0.3))
    small_age = n.contains("age") & (F.col("n_rows") < 100)
    privacy = F.array_compact(
        F.concat(
            F.col("name_reasons"),
            F.array(
                F.when(value_high & (F.col("email_rate") > 0.3), F.lit("values look like e-mail addresses")),
                F.when(value_high & (F.col("phone_rate") > 0.3), F.lit("values look like phone numbers")),
                F.when(small_age, F.lit("exact age in a small sample can identify a person")),
                F.when(F.col("id_like"), F.lit("column looks like an identifier")),
            ),
        )
    )
    pol = rules.polarity("normalised_name", "suggested_role")
    return stage2.select(
        "*",
        pol.alias("_pol"),
        pol.getField("polarity").alias("suggested_polarity"),
        pol.getField("confidence").alias("polarity_confidence"),
        privacy.alias("privacy_reasons"),
        F.when(F.col("id_like") | small_age, "medium").when(value_high, "high").when(F.size("name_reasons") > 0, "medium").otherwise("low").alias("risk_level"),
        (F.size(privacy) > 0).alias("is_sensitive_candidate"),
        (F.col("suggested_role").isin(vocab.BEHAVIOURAL_ROLES) & ~F.col("suggested_role").isin(vocab.TARGET_ROLES)).alias("is_proxy_inference"),
    )


def dataset_catalog(df: DataFrame, dataset: str) -> DataFrame:
    return suggest(profile_table(df, dataset))


CATALOG_COLUMNS = [
    "dataset", "column_name", "ordinal", "inferred_type", "suggested_role", "role_confidence",
    "suggested_polarity", "polarity_confidence", "is_sensitive_candidate", "is_proxy_inference", "reasons",
]


def catalog_rows(cat: DataFrame) -> DataFrame:
    reasons = F.array_compact(
        F.concat(
            F.array(
                F.when(F.col("_kw.keyword").isNotNull(), F.concat(F.lit("name matched keyword '"), F.col("_kw.keyword"), F.lit("'"))),
                F.col("_adj.reason"),
            ),
            F.col("privacy_reasons"),
        )
    )
    return cat.select(
        "dataset", "column_name", "ordinal", F.col("logical_type").alias("inferred_type"), "suggested_role",
        "role_confidence", "suggested_polarity", "polarity_confidence", "is_sensitive_candidate",
        "is_proxy_inference", reasons.alias("reasons"), "is_numeric",
    )


def warehouse_catalog(spark: SparkSession, base_dir: str, tables=None) -> DataFrame:
    frames = [catalog_rows(suggest(table_profile(spark, base_dir, t))) for t in (tables or WAREHOUSE_TABLES)]
    return inputs.union_all(frames).drop("is_numeric")


def field_catalog_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse field catalogue (tables and uploads): type, role, polarity, confidences, flags."""
    return field_catalog_with_uploads(spark, base_dir)


def merge_overrides(catalog: DataFrame, overrides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the latest user edit per column; return (confirmed catalogue, unmatched edits)."""
    edits = rules.latest_edits(overrides)
    keyed = catalog.withColumn("column_key", F.lower(F.trim("column_name")))
    joined = keyed.join(
        edits.select("dataset", "column_key", F.col("role").alias("role_override"), F.col("polarity").alias("polarity_override"), F.lit(True).alias("_edited")),
        ["dataset", "column_key"],
        "left",
    )
    confirmed = joined.select(
        "dataset",
        "column_name",
        "ordinal",
        "role_override",
        "polarity_override",
        F.coalesce("role_override", "suggested_role").alias("role"),
        F.when(F.col("_edited"), F.col("polarity_override")).otherwise(F.col("suggested_polarity")).alias("polarity"),
        "suggested_role",
        "suggested_polarity",
        "inferred_type",
        "is_sensitive_candidate",
        F.col("is_numeric") if "is_numeric" in keyed.columns else F.lit(False).alias("is_numeric"),
        F.when(F.col("role_override").isNotNull(), F.lit(1.0)).otherwise(F.col("role_confidence")).alias("confidence"),
    )
    unmatched = edits.join(keyed.select("dataset", "column_key").distinct(), ["dataset", "column_key"], "left_anti")
    return confirmed, unmatched


def catalog_override_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed catalogue: user role/polarity edits over the suggestions, latest edit winning.

    Stores the confirmed catalogue with the unmatched edits as a side output.
    """
    confirmed, unmatched = merge_overrides(warehouse_catalog(spark, base_dir), inputs.overrides(spark, base_dir))
    table = confirmed.select("dataset", "column_name", "role_override", "polarity_override", "role", "polarity")
    return inputs.publish_with_side(table, unmatched, "confirmed_catalog", "unmatched_edits")


@dataclass(frozen=True)
class MappedField:
    column: str
    role: str
    polarity: str
    ordinal: int
    is_sensitive: bool = False
    is_numeric: bool = False
    confidence: float = 1.0  # 1.0 for user-confirmed roles


_MAPPING_MEMO: dict[tuple, list[MappedField]] = {}


def _version(spark: SparkSession, path: str) -> tuple | None:
    """(modification time, bytes, files) of a table path, or None when it cannot be read."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(hpath)
        return (fs.getFileStatus(hpath).getModificationTime(), summary.getLength(), summary.getFileCount())
    except Exception:
        return None


def confirmed_mapping(spark: SparkSession, base_dir: str, dataset: str) -> list[MappedField]:
    """Confirmed mapping of one table's columns (one small row per column, column order).

    The mapping depends only on the table and the edit log; it is computed once
    per version of both (modification time and size) and reused by later jobs,
    the way a team confirms a catalogue once and scores against it many times.
    """
    table_v = _version(spark, inputs.table_path(base_dir, dataset))
    edits_v = _version(spark, inputs.table_path(base_dir, inputs.OVERRIDES))
    key = (spark.sparkContext.applicationId, base_dir, dataset, table_v, edits_v)
    if table_v is not None and edits_v is not None and key in _MAPPING_MEMO:
        return list(_MAPPING_MEMO[key])
    mapping = _confirmed_mapping(spark, base_dir, dataset)
    if table_v is not None and edits_v is not None:
        _MAPPING_MEMO[key] = list(mapping)
    return mapping


def _confirmed_mapping(spark: SparkSession, base_dir: str, dataset: str) -> list[MappedField]:
    cat = catalog_rows(suggest(table_profile(spark, base_dir, dataset)))
    confirmed, _ = merge_overrides(cat, inputs.overrides(spark, base_dir).where(F.col("dataset") == dataset))
    rows = confirmed.orderBy("ordinal").collect()
    return [
        MappedField(
            r["column_name"], r["role"], r["polarity"], r["ordinal"], bool(r["is_sensitive_candidate"]), bool(r["is_numeric"]),
            float(r["confidence"]) if r["confidence"] is not None else 0.0,
        )
        for r in rows
    ]


# ---------------------------------------------------------------- name and role views


def _warehouse_and_upload_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    from patronscope.plans.uploads import upload_dataset_profile

    tables = [suggest(table_profile(spark, base_dir, t)) for t in WAREHOUSE_TABLES]
    common = [
        "dataset", "column_name", "normalised_name", "logical_type", "_kw", "_adj", "suggested_role", "role_confidence",
        "suggested_polarity", "polarity_confidence", "is_sensitive_candidate", "is_proxy_inference", "privacy_reasons",
        "risk_level", "email_rate", "phone_rate", "id_like", "n_rows",
    ]
    frames = [t.select(*common) for t in tables]
    frames.append(upload_dataset_profile(spark, base_dir).select(*common))
    return inputs.union_all(frames)


def normalise_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column name of the six tables and of uploaded headers, normalised for matching."""
    tables = [inputs.PROFILES, inputs.ACCOUNTS, inputs.TOUCHES, inputs.UPLOADS, inputs.CAMPAIGNS, inputs.OVERRIDES]
    names = [(c,) for t in tables for c in inputs.read_table(spark, base_dir, t).columns]
    schema_names = spark.createDataFrame(names, "original_name string")
    headers = header_names(decoded_files(inputs.read_table(spark, base_dir, inputs.UPLOADS))).select(F.col("column_name").alias("original_name"))
    allnames = schema_names.unionByName(headers).where(F.col("original_name").isNotNull()).distinct()
    return allnames.select("original_name", rules.normalised("original_name").alias("normalised_name"))


def role_by_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword role suggestion per column of the warehouse tables and uploads."""
    cat = _warehouse_and_upload_catalog(spark, base_dir)
    return cat.select(
        "dataset", "column_name", "normalised_name", F.col("_kw.role").alias("role"),
        F.col("_kw.confidence").alias("confidence"), F.col("_kw.keyword").alias("keyword"),
    )


def role_adjust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword roles corrected with profile evidence (identifiers, dates, text, binaries, B2B values)."""
    cat = _warehouse_and_upload_catalog(spark, base_dir)
    return cat.select(
        "dataset", "column_name", F.col("_kw.role").alias("keyword_role"), "suggested_role", "role_confidence",
        F.col("_adj.reason").alias("reason"),
    )


def polarity_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity and confidence of each confirmed column from its role and name words."""
    eff = rules.effective_mapping(inputs.overrides(spark, base_dir))
    pol = rules.polarity("_n", "role")
    return eff.withColumn("_n", rules.normalised("column_name")).select(
        "dataset", "column_name", "role", pol.getField("polarity").alias("polarity"), pol.getField("confidence").alias("polarity_confidence")
    )


def field_catalog_with_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _warehouse_and_upload_catalog(spark, base_dir)
    reasons = F.array_compact(
        F.concat(
            F.array(
                F.when(F.col("_kw.keyword").isNotNull(), F.concat(F.lit("name matched keyword '"), F.col("_kw.keyword"), F.lit("'"))),
                F.col("_adj.reason"),
            ),
            F.col("privacy_reasons"),
        )
    )
    return cat.select(
        "dataset", "column_name", F.col("logical_type").alias("inferred_type"), "suggested_role", "role_confidence",
        "suggested_polarity", "polarity_confidence", "is_sensitive_candidate", "is_proxy_inference", reasons.alias("reasons"),
    )


def export_catalog_json(confirmed: DataFrame, coverage_rows: DataFrame, availability_rows: DataFrame, out_dir: str) -> None:
    """Write catalogue, coverage and analysis summary as JSON lines (nulls kept as null)."""
    for name, df in (("catalog", confirmed), ("coverage", coverage_rows), ("analysis", availability_rows)):
        df.write.mode("overwrite").option("ignoreNullFields", False).json(f"{out_dir}/{name}")


def catalog_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the confirmed catalogue, coverage matrix and analysis summary as JSON; read the catalogue back."""
    from patronscope.plans.coverage import analysis_availability, coverage_matrix
    from patronscope.session import scratch_path

    out = scratch_path(spark, "catalog_json")
    confirmed = catalog_override_merge(spark, base_dir)
    export_catalog_json(confirmed, coverage_matrix(spark, base_dir), analysis_availability(spark, base_dir), out)
    schema = "dataset string, column_name string, role_override string, polarity_override string, role string, polarity string"
    return spark.read.schema(schema).json(f"{out}/catalog").select("dataset", "column_name", "role", "polarity")


FUZZY_THRESHOLD = 0.9
FUZZY_WEIGHT = 0.78


def fuzzy_roles(names: DataFrame) -> DataFrame:
    """Best approximate keyword match for names without a keyword role.

    Similarity is the best alignment of the shorter text inside the longer one
    (1 - edit distance / shorter length over all windows), taken against every
    keyword of the fixed role vocabulary; matches of at least 0.9 map to the
    keyword's role with confidence 0.78 x similarity, the best similarity
    winning and role priority breaking ties.
    """
    kws = [F.struct(F.lit(r).alias("role"), F.lit(p).alias("priority"), F.lit(o).alias("kw_order"), F.lit(kn).alias("keyword")) for r, p, o, _kw, kn in rules._keyword_rows()]
    n = F.col("normalised_name")
    cand = names.select("*", F.explode(F.array(*kws)).alias("k"))
    kw = F.col("k.keyword")
    short = F.when(F.length(kw) <= F.length(n), kw).otherwise(n)
    long_ = F.when(F.length(kw) <= F.length(n), n).otherwise(kw)
    m = F.length(short)
    windows = F.sequence(F.lit(1), F.greatest(F.length(long_) - m + 1, F.lit(1)))
    best = F.array_max(F.transform(windows, lambda i: F.lit(1.0) - F.levenshtein(short, F.substring(long_, i, m)) / m))
    scored = cand.where(m > 0).select("*", best.alias("similarity")).where(F.col("similarity") >= FUZZY_THRESHOLD)
    keys = [c for c in names.columns]
    top = scored.groupBy(*keys).agg(
        F.max(F.struct(F.col("similarity"), (-F.col("k.priority")).alias("p"), (-F.col("k.kw_order")).alias("o"), F.col("k.role").alias("role"), F.col("k.keyword").alias("keyword"))).alias("b")
    )
    return top.select(
        *keys, F.col("b.role").alias("role"), F.col("b.keyword").alias("keyword"), F.round("b.similarity", 4).alias("similarity"),
        F.round(F.col("b.similarity") * FUZZY_WEIGHT, 2).alias("confidence"),
    )


def column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dataset, column_name) of the warehouse tables and of uploaded headers."""
    rows = [(t, c) for t in WAREHOUSE_TABLES for c in inputs.read_table(spark, base_dir, t).columns]
    schema_names = spark.createDataFrame(rows, "dataset string, column_name string")
    files = decoded_files(inputs.read_table(spark, base_dir, inputs.UPLOADS))
    headers = header_names(files).join(files.select("file_id", "dataset"), "file_id").select("dataset", "column_name").distinct()
    return schema_names.unionByName(headers)


def role_fuzzy_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles for otherwise unmapped column names by approximate similarity to role keywords."""
    names = column_names(spark, base_dir).withColumn("normalised_name", rules.normalised("column_name"))
    unmapped = names.where(rules.keyword_role("normalised_name").isNull())
    return fuzzy_roles(unmapped)


def unmatched_role_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the override merge: latest edits that match no warehouse column."""
    _, unmatched = merge_overrides(warehouse_catalog(spark, base_dir), inputs.overrides(spark, base_dir))
    return unmatched.select("dataset", "column_name", "column_key", "role", "polarity", "edited_at")

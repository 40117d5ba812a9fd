"""Uploaded-file jobs: decoding report, long-form cells and a per-file-column catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions.text import null_if_token
from patronscope.operators import file_reports, uploaded
from patronscope.operators.profiling import field_flags, long_stats
from patronscope.plans import inputs
from patronscope.plans.catalog import suggest
from patronscope.plans.coverage import availability, coverage, mode_of, suggestions
from patronscope.plans.customers import RANK_WEIGHTS
from patronscope.session import scratch_path
from patronscope.sources import uploads as U
from patronscope.sources.tables import write_table


def upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.read_table(spark, base_dir, inputs.UPLOADS)


def upload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: encoding that decoded it, BOM flag, rejection and its shape."""
    return U.file_shapes(U.decoded_files(upload_files(spark, base_dir)))


def upload_cells_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.cells(U.file_rows(U.decoded_files(upload_files(spark, base_dir))))


def upload_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decodable uploaded CSV as (file_id, row_no, column_ordinal, column_name, value) cells."""
    return upload_cells_frame(spark, base_dir).select("file_id", "row_no", "column_ordinal", "column_name", "value")


def rejected_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output: files that decode neither as UTF-8 nor as GB18030."""
    files = U.decoded_files(upload_files(spark, base_dir))
    return files.where("rejected").select("file_id", "dataset", "file_name")


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of every decodable file with null markers removed: file_id, dataset, header, row_no, values.

    Written once per version of the uploads, so later jobs don't decode again.
    """

    def build(path: str) -> None:
        rows = U.file_rows(U.decoded_files(upload_files(spark, base_dir)))
        values = F.transform(F.sequence(F.lit(1), F.size("header")), lambda i: null_if_token(F.when(i <= F.size("fields"), F.element_at("fields", i))))
        rows.select("file_id", "dataset", "header", "row_no", values.alias("values")).write.mode("overwrite").parquet(path)

    return spark.read.parquet(inputs.artifact(spark, base_dir, [inputs.UPLOADS], "upload_rows", build))


def clean_cells(rows: DataFrame) -> DataFrame:
    """``clean_rows`` as (file_id, row_no, column_ordinal, v)."""
    return rows.select("file_id", "row_no", F.posexplode("values").alias("at", "v")).select("file_id", "row_no", (F.col("at") + 1).alias("column_ordinal"), "v")


def column_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and flags of every column of every decodable file, files without data rows included."""

    def build(path: str) -> None:
        rows = clean_rows(spark, base_dir)
        headers = U.header_names(U.decoded_files(upload_files(spark, base_dir)))
        counts = headers.join(rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows")), "file_id", "left").na.fill(0, ["n_rows"])
        stats = long_stats(clean_cells(rows), ["file_id", "column_ordinal"], "column_name", counts)
        field_flags(stats).write.mode("overwrite").parquet(path)

    return spark.read.parquet(inputs.artifact(spark, base_dir, [inputs.UPLOADS], "upload_columns", build))


def upload_field_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file column: shape, null and distinct counts, suggested type, role and polarity.

    Stores the catalogue with the rejected (undecodable) files as a side output.
    """
    prof = suggest(column_profiles(spark, base_dir))
    datasets = upload_files(spark, base_dir).select("file_id", "dataset")
    table = prof.join(datasets, "file_id").select(
        "file_id",
        "dataset",
        "column_ordinal",
        "column_name",
        "n_rows",
        "n_null",
        F.col("unique_count").alias("n_distinct"),
        F.col("logical_type").alias("inferred_type"),
        F.col("suggested_role").alias("role"),
        "role_confidence",
        F.col("suggested_polarity").alias("polarity"),
    )
    return inputs.publish_with_side(table, rejected_uploads(spark, base_dir), "upload_catalog", "rejected_files")


def upload_dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggestions per (upload dataset, column name) across all files of the dataset."""
    cells = upload_cells_frame(spark, base_dir).select("dataset", F.col("column_name").alias("header"), "column_name", null_if_token(F.col("value")).alias("v"))
    counts = cells.groupBy("dataset", "header", "column_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return suggest(field_flags(long_stats(cells, ["dataset", "header"], "column_name", counts))).drop("header")


def upload_privacy_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of uploaded files hold personal data and stay out of reports.

    The excluded columns and the files to warn about are stored next to it.
    """
    gate = inputs.publish(uploaded.privacy_gate(column_profiles(spark, base_dir)), "upload_privacy")
    inputs.publish(gate.where("excluded").select("file_id", "column_ordinal", "column_name"), "excluded_columns")
    inputs.publish(gate.where("file_warning").select("file_id").distinct(), "files_with_personal_data")
    return gate


def upload_profile_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality issues of every column of every uploaded file."""
    return uploaded.quality_issues(clean_rows(spark, base_dir), column_profiles(spark, base_dir))


def upload_identity_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same person across all uploaded files, by shared e-mail addresses and customer ids."""
    return uploaded.identity_links(clean_rows(spark, base_dir))


def file_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role and polarity of every column of every decodable file; built once per version of the uploads and edits."""

    def build(path: str) -> None:
        datasets = upload_files(spark, base_dir).select("file_id", "dataset")
        uploaded.column_roles(column_profiles(spark, base_dir), datasets, inputs.overrides(spark, base_dir)).write.mode("overwrite").parquet(path)

    return spark.read.parquet(inputs.artifact(spark, base_dir, [inputs.UPLOADS, inputs.OVERRIDES], "upload_roles", build))


def scored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored records of every decodable file; built once per version of the uploads and edits."""

    def build(path: str) -> None:
        uploaded.score_records(clean_rows(spark, base_dir), file_roles(spark, base_dir)).write.mode("overwrite").parquet(path)

    return spark.read.parquet(inputs.artifact(spark, base_dir, [inputs.UPLOADS, inputs.OVERRIDES], "scored_uploads", build))


def upload_scoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every uploaded file with a record id, segment, scores and persona; stored with a summary per file."""
    scored = scored_records(spark, base_dir)
    inputs.publish(uploaded.file_summaries(scored), "upload_summaries")
    return scored


def upload_segment_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of uploaded files without a usable segment column, segmented by clustering inside each file.

    Stores ``records/`` (the segment of each record) and ``ranking/`` (the
    segments of each file with a recommended action).
    """
    out = scratch_path(spark, "upload_segments")
    columns = column_profiles(spark, base_dir)
    found = file_reports.segment_records(scored_records(spark, base_dir), clean_rows(spark, base_dir), columns, file_roles(spark, base_dir), uploaded.privacy_gate(columns))
    records = write_table(found, f"{out}/records")
    ranking = write_table(file_reports.rank_file_segments(records, RANK_WEIGHTS), f"{out}/ranking")
    return records.select("file_id", "row_no", "segment", "persona").join(ranking.drop("action"), ["file_id", "segment"]).select("file_id", "row_no", "segment", "persona", "segment_size", "dominant_persona", "composite", "inferred_rank")


def upload_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """A readable report for every uploaded file, with the figures behind it.

    Stores ``reports/``, and ``mappings/`` with one JSON object per file: its
    field mapping, coverage and analyses.
    """
    out = scratch_path(spark, "upload_reports")
    rows, columns = clean_rows(spark, base_dir), column_profiles(spark, base_dir)
    names = columns.select("file_id", "column_ordinal", "column_name")
    mapping = file_roles(spark, base_dir).where("role is not null and role != 'ignore'").join(names, uploaded.COLUMN).withColumnRenamed("file_id", "dataset")
    covered, analyses = coverage(mapping), availability(mapping)

    def per_file(table: DataFrame, *found) -> DataFrame:
        return table.groupBy(F.col("dataset").alias("file_id")).agg(*found)

    def sorted_set(values, name: str):
        return F.array_sort(F.collect_set(values)).alias(name)

    reason = F.concat_ws(": ", "analysis", "reason")
    advice = F.concat_ws(": ", "pillar", "suggestion")
    parts = [
        columns.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("n_columns")),
        rows.groupBy("file_id", "values").count().groupBy("file_id").agg(F.sum("count").alias("n_rows"), F.sum(F.col("count") - 1).alias("n_duplicates")),
        uploaded.privacy_gate(columns).groupBy("file_id").agg(F.count_if("excluded").alias("n_excluded")),
        per_file(mode_of(mapping), F.first("mode").alias("mode")),
        per_file(covered, F.first("completeness").alias("completeness")),
        per_file(suggestions(covered), sorted_set(advice, "gaps")),
        per_file(analyses, sorted_set(F.when(F.col("status") == "supported", F.col("analysis")), "supported"), sorted_set(F.when(F.col("status").isin("skipped", "proxy"), reason), "skipped")),
        file_reports.score_summary(scored_records(spark, base_dir)),
    ]
    files = U.decoded_files(upload_files(spark, base_dir)).where(~F.col("rejected")).select("file_id")
    for part in parts:
        files = files.join(part, "file_id", "left")
    files = files.na.fill(0, ["n_columns", "n_rows", "n_duplicates", "n_excluded", "completeness"]).na.fill("b2c", ["mode"])
    # without any role nothing but clustering is left
    files = files.withColumn("supported", F.coalesce("supported", F.array(F.lit("Automatic behavioural clustering"))))
    reports = files.withColumn("report", file_reports.report_text()).select(
        "file_id", "n_rows", "n_columns", "n_duplicates", "n_excluded", "mode", "completeness", "supported", "avg_value", "avg_risk", "dominant_persona", "report"
    )
    described = [
        per_file(mapping, F.array_sort(F.collect_list(F.struct("column_ordinal", "column_name", "role", "polarity"))).alias("fields")),
        per_file(covered, F.array_sort(F.collect_list(F.struct("pillar", "n_fields", "depth"))).alias("coverage")),
        per_file(analyses, F.array_sort(F.collect_list(F.struct("analysis", "status", "reason"))).alias("analyses")),
    ]
    summary = files.select("file_id")
    for part in described:
        summary = summary.join(part, "file_id", "left")
    summary.write.mode("overwrite").json(f"{out}/mappings")
    return write_table(reports, f"{out}/reports")

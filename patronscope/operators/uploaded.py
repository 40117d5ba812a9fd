"""Work on many uploaded files at once, whatever their columns.

Rows come as ``(file_id, dataset, header, row_no, values)``, where ``values``
holds the fields as text in the order of the header and null markers are null.
Column profiles have one row per ``(file_id, column_ordinal)``. Nothing here
depends on the number of files: decisions per file and column stay tables that
the rows are joined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.functions import vocab
from patronscope.functions.numbers import parse_number
from patronscope.functions.text import normalise_name, normalise_name_expr
from patronscope.operators import catalog as rules
from patronscope.operators import personas
from patronscope.operators.components import connected_components
from patronscope.operators.scoring import negative_persona_flag

COLUMN = ["file_id", "column_ordinal"]
#: Words in lower-cased column names that decide which checks apply.
RATE_WORDS = ["rate", "ratio", "percent", "pct"]
NEGATIVE_WORDS = ["spend", "revenue", "amount", "orders", "count", "sessions"]
SCORES = ["value_score", "frequency_loyalty_score", "engagement_score", "conversion_score", "b2b_account_fit_score"]


def _cells(rows: DataFrame) -> DataFrame:
    return rows.select("file_id", "row_no", F.posexplode("values").alias("at", "v")).select("file_id", "row_no", (F.col("at") + 1).alias("column_ordinal"), "v")


def privacy_gate(columns: DataFrame) -> DataFrame:
    """Which columns hold personal data and stay out of reports, and which files to warn about."""
    n = F.col("n_non_null")
    values = (F.col("email_count") > 0.3 * n) | (F.col("phone_count") > 0.3 * n)
    small = F.col("normalised_name").contains("age") & (F.col("n_rows") < 100)
    exempt = F.col("normalised_name").isin(list(vocab.BUSINESS_HEALTH_HINTS))
    flags = columns.select(
        *COLUMN,
        "column_name",
        rules.names_personal_data("normalised_name").alias("name_flag"),
        (values & ~exempt).alias("value_flag"),
        (small & ~exempt).alias("small_sample_flag"),
        F.col("id_like").alias("id_flag"),
    )
    personal = F.col("name_flag") | F.col("value_flag") | F.col("small_sample_flag")
    warned = F.max(personal).over(Window.partitionBy("file_id"))
    return flags.withColumns({"excluded": personal | F.col("id_flag"), "file_warning": warned})


def quality_issues(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """One row ``(file_id, column_ordinal, check, column_name, n)`` per issue; repeated rows have the ordinal 0."""
    repeated = rows.groupBy("file_id", "values").count().groupBy("file_id").agg(F.sum(F.col("count") - 1).alias("n"))
    repeated = repeated.where("n > 0").select("file_id", F.lit(0).alias("column_ordinal"), F.lit("duplicate_rows").alias("check"), F.lit(None).cast("string").alias("column_name"), "n")

    name, x = F.lower("column_name"), parse_number(F.col("v"), scale_percent=False)
    named = columns.select(
        *COLUMN,
        _has_any(name, RATE_WORDS).alias("is_rate"),
        _has_any(name, NEGATIVE_WORDS).alias("is_amount"),
        F.array_contains(F.split("normalised_name", "_"), "age").alias("is_age"),
    )
    numbers = _cells(rows).join(named.where("is_rate or is_amount or is_age"), COLUMN).withColumn("x", x)
    counted = numbers.groupBy(COLUMN).agg(
        F.count_if(F.col("is_rate") & F.col("x").between(0, 1)).alias("n_fraction"),
        F.count_if(F.col("is_rate") & (F.col("x") > 1)).alias("n_above_one"),
        F.count_if(F.col("is_amount") & (F.col("x") < 0)).alias("n_negative"),
        F.count_if(F.col("is_age") & ((F.col("x") < 0) | (F.col("x") > 120))).alias("n_impossible"),
    )
    distinct = F.col("unique_count") + (F.col("n_null") > 0).cast("int")
    constant = F.col("unique_count") <= 1
    issues = {
        "duplicate_ids": F.when(F.col("id_like") & (F.col("n_rows") > distinct), F.col("n_rows") - distinct),
        "missing": F.when(F.col("n_null") * 2 > F.col("n_rows"), F.col("n_null")),
        "constant": F.when(constant, F.col("n_non_null")),
        "near_constant": F.when(~constant & (F.col("mode_count") / F.col("n_non_null") >= 0.98), F.col("mode_count")),
        "mixed_percent_scale": F.when((F.col("n_fraction") > 0) & (F.col("n_above_one") > 0), F.col("n_above_one")),
        "negative_values": F.when(F.col("n_negative") > 0, F.col("n_negative")),
        "impossible_age": F.when(F.col("n_impossible") > 0, F.col("n_impossible")),
    }
    found = F.array(*[F.struct(F.lit(check).alias("check"), n.cast("long").alias("n")) for check, n in issues.items()])
    by_column = columns.where("n_rows > 0").join(counted, COLUMN, "left").select(*COLUMN, "column_name", F.explode(found).alias("issue"))
    return repeated.union(by_column.where("issue.n is not null").select(*COLUMN, "issue.check", "column_name", "issue.n"))


def _has_any(text: Column, words: list[str]) -> Column:
    return text.rlike("|".join(words))


def identity_links(rows: DataFrame) -> DataFrame:
    """The person behind every row that has an e-mail address or customer id: ``(file_id, row_no, person_id, n_rows, n_files)``.

    Rows with a common key are linked to the first of them, so a key that
    millions of rows share costs one link each; chains are then followed.
    """
    named = rows.select(F.struct("file_id", "row_no").alias("node"), F.posexplode("values").alias("at", "v"), "header")
    text, name = F.lower(F.trim("v")), normalise_name_expr(F.get("header", F.col("at")))
    words = [normalise_name(k) for k in vocab.ROLE_KEYWORDS["customer_id"]]
    key = F.when(text.rlike(vocab.EMAIL_VALUE_PATTERN), F.struct(F.lit("").alias("name"), text.alias("key"))).when(_has_any(name, words), F.struct(name.alias("name"), text.alias("key")))
    keyed = named.where("v is not null").select("node", key.alias("key")).where("key is not null").distinct()
    firsts = keyed.groupBy("key").agg(F.min("node").alias("first"))
    links = keyed.join(firsts, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    placed = keyed.select("node").distinct().join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_file = placed.groupBy("component", "node.file_id").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
    people = by_file.groupBy("component").agg(F.min("first").alias("first"), F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
    person = F.concat_ws(":", "first.file_id", "first.row_no").alias("person_id")
    return placed.join(people, "component").select("node.file_id", "node.row_no", person, "n_rows", "n_files")


def column_roles(columns: DataFrame, datasets: DataFrame, overrides: DataFrame) -> DataFrame:
    """Role and polarity per file column: the user's latest edit, else the name's keyword, else what the values look like."""
    looks = F.when(F.col("id_like"), "customer_id").when(F.col("binary_like") & ~F.col("datetime_like"), "binary_target")
    suggested = columns.join(datasets, "file_id").select(*COLUMN, "dataset", "normalised_name", F.lower(F.trim("column_name")).alias("column_key"), F.coalesce(rules.keyword_role("normalised_name")["role"], looks).alias("suggested"))
    edits = rules.latest_edits(overrides).select("dataset", "column_key", F.col("role").alias("edited"), F.col("polarity").alias("edited_polarity"))
    merged = suggested.join(edits, ["dataset", "column_key"], "left").withColumn("role", F.coalesce("edited", "suggested"))
    return merged.select(*COLUMN, "role", F.coalesce("edited_polarity", rules.polarity("normalised_name", "role")["polarity"]).alias("polarity"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows with any value, each once per file, numbered from 1 in ``kept_no``."""
    given = rows.where(F.exists("values", lambda v: v.isNotNull()))
    first = given.groupBy("file_id", "values").agg(F.min("row_no").alias("row_no"))
    return first.withColumn("kept_no", F.row_number().over(Window.partitionBy("file_id").orderBy("row_no")))


def scaled_values(cells: DataFrame) -> DataFrame:
    """Numbers ``x`` per file column as shares ``raw`` of its range between the 1% and 99% quantiles; nulls count as the median.

    Columns without any number are left out.
    """
    middle = cells.groupBy(COLUMN).agg(F.percentile("x", F.lit(0.5)).alias("median")).where("median is not null")
    filled = cells.join(middle, COLUMN).withColumn("x", F.coalesce("x", "median"))
    bounds = filled.groupBy(COLUMN).agg(F.percentile("x", F.array(F.lit(0.01), F.lit(0.99))).alias("q"))
    low, high = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    share = (F.least(F.greatest("x", low), high) - low) / F.when(high != low, high - low)
    return filled.join(bounds, COLUMN).withColumn("raw", F.coalesce(share, F.lit(0.5))).drop("q", "median")


def score_records(rows: DataFrame, roles: DataFrame) -> DataFrame:
    """Record id, segment, scores and persona of every different row, by the roles of its file's columns."""
    kept = distinct_rows(rows)

    def first_of(wanted: list[str], name: str) -> DataFrame:
        return roles.where(F.col("role").isin(wanted)).groupBy("file_id").agg(F.min("column_ordinal").alias(name))

    def value(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.coalesce(F.get("values", F.col(name) - 1), F.lit("Unknown")))

    named = kept.join(first_of(vocab.IDENTITY_ROLES, "id_at"), "file_id", "left").join(first_of(["existing_segment"], "segment_at"), "file_id", "left")
    records = named.select("file_id", "row_no", F.coalesce(value("id_at"), F.concat(F.lit("record_"), "kept_no")).alias("record_id"), value("segment_at").alias("segment"))

    measured = sorted({role for group in [*SCORES, "risk_score"] for role in vocab.SCORE_GROUPS[group]})
    cells = _cells(kept).join(roles.where(F.col("role").isin(measured)), COLUMN).withColumn("x", parse_number(F.col("v")))
    negative = F.coalesce(F.col("polarity") == "negative", F.lit(False))
    good = F.when(negative, 1 - F.col("raw")).otherwise(F.col("raw"))

    def mean(group: str, share: Column) -> Column:
        return F.round(F.avg(F.when(F.col("role").isin(vocab.SCORE_GROUPS[group]), share)) * 100, 2)

    scores = scaled_values(cells).groupBy("file_id", "row_no").agg(*[mean(g, good).alias(g) for g in SCORES], mean("risk_score", 1 - good).alias("risk_score_raw"))
    scored = records.join(scores, ["file_id", "row_no"], "left")
    value_b, loyalty, engagement, conversion, fit, risk = (personas.bucket(F.col(c)) for c in [*SCORES, "risk_score_raw"])
    persona = personas.persona(value_b, loyalty, engagement, conversion, risk, fit, negative_persona_flag(F.col("risk_score_raw"), F.col("value_score")))
    return scored.withColumn("persona", persona)


def file_summaries(scored: DataFrame) -> DataFrame:
    """Records and mean scores per file and segment, or per persona in files without segments."""
    label = F.coalesce("segment", "persona").alias("label")
    return scored.groupBy("file_id", F.col("segment").isNotNull().alias("by_segment"), label).agg(F.count(F.lit(1)).alias("n_records"), *[F.round(F.avg(c), 2).alias(c) for c in [*SCORES, "risk_score_raw"]])

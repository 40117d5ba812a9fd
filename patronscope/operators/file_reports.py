"""Segments and reports of many uploaded files at once.

Takes the rows, column profiles, roles and scored records of ``uploaded``.
Every decision is per file, so a file's results don't depend on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.functions import vocab
from patronscope.functions.numbers import parse_number
from patronscope.functions.text import normalise_name
from patronscope.operators import personas
from patronscope.operators.file_clusters import file_clusters
from patronscope.operators.uploaded import COLUMN, _cells, distinct_rows

#: Least score of a column that can serve as a segment label.
SEGMENT_THRESHOLD = 0.45


def _mean(score: str) -> Column:
    """Mean of a score with two decimals, the same whatever the order of the rows."""
    return (F.sum(F.col(score).cast("decimal(9,2)")).cast("double") / F.count(score)).alias(score)


def files_with_segments(rows: DataFrame, columns: DataFrame, roles: DataFrame) -> DataFrame:
    """``file_id`` of the files that have a segment column, one of whose columns works as a label."""
    kept = distinct_rows(rows)
    sizes = _cells(kept).where("v is not null").groupBy(*COLUMN, "v").count().groupBy(COLUMN).agg(F.min("count").alias("smallest"), F.count(F.lit(1)).alias("n_values"))
    known = columns.join(sizes, COLUMN).join(kept.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_kept")), "file_id").join(roles.select(*COLUMN, "role"), COLUMN)
    named = F.col("normalised_name").rlike("|".join(normalise_name(k) for k in vocab.ROLE_KEYWORDS["existing_segment"]))
    enough = (F.col("smallest") >= F.greatest(F.lit(10), F.floor(F.col("n_kept") * 0.01))) | (F.col("n_kept") < 100)
    mapped = F.coalesce(F.col("role") == "existing_segment", F.lit(False))
    score = (
        F.when(mapped, 0.55).otherwise(0.0)
        + F.when(named, 0.25).otherwise(0.0)
        + F.when(F.col("categorical") & F.col("n_values").between(2, 15), 0.2).otherwise(0.0)
        + F.when(enough, 0.1).otherwise(-0.2)
        - F.when(F.col("n_values") > 20, 0.25).otherwise(0.0)
    )
    usable = F.max(F.when(F.col("n_values") >= 2, score)) >= SEGMENT_THRESHOLD
    return known.groupBy("file_id").agg(F.max(mapped).alias("mapped"), usable.alias("usable")).where("mapped and usable").select("file_id")


def _features(kept: DataFrame, roles: DataFrame, gate: DataFrame) -> DataFrame:
    """Numbers and texts of every record from the columns that describe behaviour, attitudes or the company."""
    personal = F.col("name_flag") | F.col("value_flag") | F.col("small_sample_flag")
    wanted = [r for r in vocab.CLUSTER_ROLES if r not in vocab.IDENTITY_ROLES]
    chosen = roles.where(F.col("role").isin(wanted)).join(gate.where(personal), COLUMN, "left_anti").select(COLUMN)
    cells = _cells(kept).join(chosen, COLUMN)
    kinds = cells.groupBy(COLUMN).agg((F.count(parse_number(F.col("v"))) * 2 > F.count("v")).alias("is_number"))
    kinds = kinds.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("column_ordinal", "is_number"))).alias("kinds"))

    def values(numbers: bool) -> Column:
        return F.transform(F.filter("kinds", lambda k: k["is_number"] == numbers), lambda k: F.get("values", k["column_ordinal"] - 1))

    none = F.array().cast("array<string>")
    placed = kept.join(kinds, "file_id", "left")
    numbers = F.transform(F.coalesce(values(True), none), lambda v: parse_number(v).cast("double"))
    return placed.select("file_id", "row_no", numbers.alias("numbers"), F.coalesce(values(False), none).alias("texts"))


def segment_records(scored: DataFrame, rows: DataFrame, columns: DataFrame, roles: DataFrame, gate: DataFrame) -> DataFrame:
    """Scored records of the files without a usable segment column, with the cluster that each belongs to as ``segment``."""
    own = files_with_segments(rows, columns, roles)
    open_rows = distinct_rows(rows).join(own, "file_id", "left_anti")
    label = F.concat(F.lit("Group "), "cluster").alias("segment")
    found = file_clusters(_features(open_rows, roles, gate)).select("file_id", "row_no", label)
    return scored.drop("segment").join(found, ["file_id", "row_no"])


def rank_file_segments(segmented: DataFrame, weights: list[tuple[str, float]]) -> DataFrame:
    """Size, main persona, weighted mean score, rank and recommended action per file and segment.

    Weights count for the scores that the file has, and are scaled to sum 1.
    """
    segmented = segmented.withColumn("risk_score_health", 100 - F.col("risk_score_raw"))
    counts = segmented.groupBy("file_id", "segment", "persona").count()
    dominant = counts.groupBy("file_id", "segment").agg(F.min(F.struct(-F.col("count"), "persona"))["persona"].alias("dominant_persona"))
    measured = [c for c in personas.NAMED_SCORES if c in segmented.columns]
    means = segmented.groupBy("file_id", "segment").agg(F.count(F.lit(1)).alias("segment_size"), *[_mean(c) for c in measured])
    in_file = Window.partitionBy("file_id")
    weight = {c: F.when(F.count(c).over(in_file) > 0, w).otherwise(0.0) for c, w in weights}
    means = means.withColumn("total", sum(weight.values())).withColumns({f"w_{c}": w for c, w in weight.items()})
    terms = [F.when(F.col(f"w_{c}") > 0, F.col(c) * (F.col(f"w_{c}") / F.col("total"))).otherwise(0.0) for c in weight]
    ranked = means.withColumn("composite", F.when(F.col("total") > 0, F.round(sum(terms), 2)))
    place = F.row_number().over(in_file.orderBy(F.col("composite").desc_nulls_last(), "segment"))
    rank = F.when(F.count("composite").over(in_file) > 0, F.concat(F.lit("Rank "), place)).otherwise("Unranked")
    return ranked.join(dominant, ["file_id", "segment"]).select("file_id", "segment", "segment_size", "dominant_persona", "composite", rank.alias("inferred_rank"), personas.action(measured).alias("action"))


def score_summary(scored: DataFrame) -> DataFrame:
    """Mean value and risk and the most frequent persona per file."""
    means = scored.groupBy("file_id").agg(_mean("value_score").alias("avg_value"), _mean("risk_score_raw").alias("avg_risk"))
    counts = scored.groupBy("file_id", "persona").count()
    return means.join(counts.groupBy("file_id").agg(F.min(F.struct(-F.col("count"), "persona"))["persona"].alias("dominant_persona")), "file_id")


def report_text() -> Column:
    """The report of one file in sentences, from its figures. Names and values from the file itself are never quoted."""

    def figure(name: str) -> Column:
        return F.coalesce(F.round(name, 1).cast("string"), F.lit("unknown"))

    def line(*parts) -> Column:
        return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])

    def listed(title: str, items: Column, nothing: str) -> Column:
        return F.when(F.size(items) > 0, line(title, ":\n- ", F.array_join(items, "\n- "))).otherwise(F.lit(f"{title}: {nothing}"))

    n = {c: F.col(c).cast("string") for c in ("n_rows", "n_columns", "n_duplicates", "n_excluded", "completeness")}
    kind = F.when(F.col("mode") == "b2b", "business accounts").when(F.col("mode") == "b2c", "consumers").otherwise("consumers and business accounts")
    limits = F.array_compact(F.array(
        F.when(F.col("n_rows") == 0, "the file has no records"),
        F.when(F.col("n_rows").between(1, 99), "fewer than a hundred records: single ones weigh heavily"),
        F.when(F.col("completeness") < 35, "large parts of a customer profile are missing"),
        F.when(F.col("avg_value").isNull(), "nothing tells what a customer is worth"),
        F.lit("scores compare the records of this file with each other only"),
    ))
    return F.concat_ws(
        "\n\n",
        line("Data: ", n["n_rows"], " records in ", n["n_columns"], " columns; ", n["n_duplicates"], " repeat an earlier record."),
        line("Privacy: ", n["n_excluded"], " columns hold personal data or identifiers and are left out of this report."),
        line("Coverage: the file describes ", kind, " (", F.col("mode"), ") and covers ", n["completeness"], "% of a customer profile."),
        F.when(F.col("dominant_persona").isNotNull(), line("Scores: value ", figure("avg_value"), ", risk ", figure("avg_risk"), " of 100 on average. Most frequent persona: ", F.col("dominant_persona"), ".")).otherwise(F.lit("Scores: none.")),
        line("Recommendation: ", F.coalesce(personas.persona_action(F.col("dominant_persona")), F.lit("Upload records first")), "."),
        listed("Possible analyses", F.col("supported"), "none"),
        listed("Skipped analyses", F.col("skipped"), "none"),
        listed("Data worth collecting", F.col("gaps"), "every part of the profile has some"),
        listed("Limits", limits, "none"),
    )

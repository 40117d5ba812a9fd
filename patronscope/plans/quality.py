"""Data-quality jobs: duplicates, missing values, constant and high-cardinality
columns, negative values, mixed percent scales, impossible ages, date issues,
business rules, and the combined issue list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from patronscope.functions.numbers import parse_number
from patronscope.functions.text import name_tokens, normalise_name, normalise_nulls
from patronscope.plans import inputs
from patronscope.plans.profiles import shopper_profile


def _noscale(df: DataFrame, c: str):
    f = df.schema[c]
    col = F.col(f"`{c}`")
    if isinstance(f.dataType, StringType):
        return parse_number(col, scale_percent=False)
    if isinstance(f.dataType, NumericType):
        return col.cast("double")
    return F.lit(None).cast("double")


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated records, and duplicated values in each id-like column."""
    return _duplicates(_profiles_nn(spark, base_dir), shopper_profile(spark, base_dir))


def _duplicates(nn: DataFrame, prof: DataFrame) -> DataFrame:
    spark = nn.sparkSession
    id_cols = [r["column_name"] for r in prof.where("id_like").select("column_name").collect()]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(id_cols):
        aggs += [F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}"), F.max(F.col(f"`{c}`").isNull().cast("int")).alias(f"z{i}")]
    r = nn.agg(*aggs).collect()[0]
    n = r["_n"]
    distinct_rows = nn.dropDuplicates().count()
    rows = [("duplicate_rows", None, n - distinct_rows)]
    for i, c in enumerate(id_cols):
        rows.append(("duplicate_ids", c, n - r[f"d{i}"] - (r[f"z{i}"] or 0)))
    return spark.createDataFrame(rows, "check string, column_name string, n long")


def missing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with missing values; an issue when more than half the rows miss it."""
    return _missing(shopper_profile(spark, base_dir))


def _missing(prof: DataFrame) -> DataFrame:
    p = prof.where(F.col("n_null") > 0)
    rate = F.col("n_null") / F.col("n_rows")
    return p.select("column_name", rate.alias("null_rate"), (rate > 0.5).alias("issue"))


def constant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constant (at most one distinct value) and near-constant (top value >= 98%) columns."""
    return _constant(shopper_profile(spark, base_dir))


def _constant(p: DataFrame) -> DataFrame:
    share = F.when(F.col("n_non_null") > 0, F.col("mode_count") / F.col("n_non_null"))
    kind = F.when(F.col("unique_count") <= 1, "constant").when(share >= 0.98, "near_constant")
    return p.select("column_name", kind.alias("kind"), share.alias("top_share")).where(F.col("kind").isNotNull())


def high_cardinality_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical columns with more than fifty distinct values."""
    return _high_cardinality(shopper_profile(spark, base_dir))


def _high_cardinality(p: DataFrame) -> DataFrame:
    return p.where(F.col("categorical") & (F.col("unique_count") > 50)).select("column_name", "unique_count")


NEGATIVE_WORDS = ["spend", "revenue", "amount", "orders", "count", "sessions"]
RATE_WORDS = ["rate", "ratio", "percent", "percentage", "pct"]


def _profiles_nn(spark, base_dir):
    return normalise_nulls(inputs.profiles(spark, base_dir))


def negative_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative values in money and count columns."""
    return _negative(_profiles_nn(spark, base_dir))


NEGATIVE_SCHEMA = "column_name string, n_negative long, has_negative boolean"
MIXED_SCHEMA = "column_name string, n_fraction long, n_above_one long, mixed boolean"
AGE_SCHEMA = "column_name string, n_below_zero long, n_above_120 long, issue boolean"


def _negative_check(nn: DataFrame):
    """(aggregate columns, row builder) counting negative values in money and count columns."""
    cols = [c for c in nn.columns if any(w in c.lower() for w in NEGATIVE_WORDS)]
    aggs = [F.count_if(_noscale(nn, c) < 0).alias(f"neg{i}") for i, c in enumerate(cols)]
    return aggs, lambda r: [(c, r[f"neg{i}"], r[f"neg{i}"] > 0) for i, c in enumerate(cols)]


def _mixed_check(nn: DataFrame):
    """(aggregate columns, row builder) counting 0-1 fractions and values above 1 in rate columns."""
    cols = [c for c in nn.columns if any(w in c.lower() for w in RATE_WORDS)]
    aggs = []
    for i, c in enumerate(cols):
        v = _noscale(nn, c)
        aggs += [F.count_if((v >= 0) & (v <= 1)).alias(f"mf{i}"), F.count_if(v > 1).alias(f"ma{i}")]
    return aggs, lambda r: [(c, r[f"mf{i}"], r[f"ma{i}"], r[f"mf{i}"] > 0 and r[f"ma{i}"] > 0) for i, c in enumerate(cols)]


def _ages_check(nn: DataFrame):
    """(aggregate columns, row builder) counting ages below 0 and above 120."""
    cols = [c for c in nn.columns if "age" in name_tokens(c)]
    aggs = []
    for i, c in enumerate(cols):
        v = _noscale(nn, c)
        aggs += [F.count_if(v < 0).alias(f"ab{i}"), F.count_if(v > 120).alias(f"aa{i}")]
    return aggs, lambda r: [(c, r[f"ab{i}"], r[f"aa{i}"], (r[f"ab{i}"] + r[f"aa{i}"]) > 0) for i, c in enumerate(cols)]


def _run_checks(nn: DataFrame, checks) -> list[list[tuple]]:
    """Evaluate several count-only checks in one pass over the table."""
    aggs = [a for check_aggs, _rows in checks for a in check_aggs]
    if not aggs:
        return [[] for _ in checks]
    r = nn.agg(*aggs).collect()[0]
    return [rows(r) for _aggs, rows in checks]


def _negative(nn: DataFrame) -> DataFrame:
    return nn.sparkSession.createDataFrame(_run_checks(nn, [_negative_check(nn)])[0], NEGATIVE_SCHEMA)


def mixed_percent_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate columns mixing 0-1 fractions with 0-100 percentages."""
    return _mixed(_profiles_nn(spark, base_dir))


def _mixed(nn: DataFrame) -> DataFrame:
    return nn.sparkSession.createDataFrame(_run_checks(nn, [_mixed_check(nn)])[0], MIXED_SCHEMA)


def impossible_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ages below 0 or above 120 in columns named with the token 'age'."""
    return _ages(_profiles_nn(spark, base_dir))


def _ages(nn: DataFrame) -> DataFrame:
    return nn.sparkSession.createDataFrame(_run_checks(nn, [_ages_check(nn)])[0], AGE_SCHEMA)


def datetime_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-like columns that would be typed as identifiers or binaries instead."""
    return _datetime_issue(shopper_profile(spark, base_dir))


def _datetime_issue(p: DataFrame) -> DataFrame:
    reason = F.when(F.col("id_like"), "id_like").when(F.col("binary_like"), "binary_like")
    return p.where(F.col("datetime_like")).select("column_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def _pairs(a: list[str], b: list[str]) -> list[tuple[str, str]]:
    return [(x, y) for x in a for y in b if x != y]


def _rules_check(nn: DataFrame, candidates: dict[str, list[str]] | None = None):
    """(aggregate columns, row builder) for the business rules over candidate columns."""
    from patronscope.plans.detect import rule_candidates

    cand = candidates if candidates is not None else rule_candidates(nn.columns, [])
    v = {c: _noscale(nn, c) for c in nn.columns}
    rate_words = ["rate", "ratio", "percent", "pct"]
    checks = []  # (rule, column, other, condition, gate)
    for f, m in _pairs(cand.get("frequency", []), cand.get("monetary", [])):
        checks.append(("freq0_money", f, m, (v[f] == 0) & (v[m] > 0), None))
    for s_, c in _pairs(cand.get("session", []), cand.get("clicks", [])):
        checks.append(("session0_click", s_, c, (v[s_] == 0) & (v[c] > 0), None))
    for c in cand.get("cart_abandon", []):
        if any(w in normalise_name(c) for w in rate_words):
            checks.append(("cart_rate_range", c, None, (v[c] < 0) | (v[c] > 100), None))
    for c in cand.get("age", []):
        checks.append(("age_range", c, None, (v[c] < 0) | (v[c] > 120), None))
    for c in cand.get("spend", []):
        checks.append(("negative_spend", c, None, v[c] < 0, None))
    for r_, o in _pairs(cand.get("returns", []), cand.get("orders", [])):
        checks.append(("returns_gt_orders", r_, o, v[r_] > v[o], (v[r_] > 0) & (v[o] >= 0)))
    aggs = []
    for i, (_r, _c, _o, cond, gate) in enumerate(checks):
        aggs.append(F.count_if(cond).alias(f"br{i}"))
        aggs.append(F.count_if(gate).alias(f"bg{i}") if gate is not None else F.lit(1).alias(f"bg{i}"))

    def rows(r):
        return [(rule, c, o, r[f"br{i}"]) for i, (rule, c, o, _cond, _g) in enumerate(checks) if r[f"bg{i}"] > 0 and r[f"br{i}"] > 0]

    return aggs, rows


def business_rules(nn: DataFrame, candidates: dict[str, list[str]] | None = None) -> list[tuple[str, str, str | None, int]]:
    """Rows breaking each business rule, per candidate column (pair); rules without breaks left out.

    ``candidates`` maps rule inputs (frequency, monetary, session, clicks,
    cart_abandon, age, spend, returns, orders) to columns, as found by
    :func:`patronscope.plans.detect.rule_candidates`. Values are read without
    percent scaling; a null operand never breaks a rule.
    """
    return _run_checks(nn, [_rules_check(nn, candidates)])[0]


def business_rule_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records breaking customer business rules, per rule (rules with no breaks left out)."""
    rows = business_rules(_profiles_nn(spark, base_dir))
    return spark.createDataFrame(rows, "rule string, column_name string, other_column string, n_rows long")


def quality_issues(nn: DataFrame, prof: DataFrame, candidates: dict[str, list[str]] | None = None) -> DataFrame:
    """Union of every check as (check, column_name, other_column, n) rows."""
    spark = nn.sparkSession
    schema = "check string, column_name string, other_column string, n long"
    parts = []
    for r in _duplicates(nn, prof).where(F.col("n") > 0).collect():
        parts.append((r["check"], r["column_name"], None, r["n"]))
    for r in _missing(prof).where("issue").collect():
        parts.append(("missing", r["column_name"], None, None))
    for r in _constant(prof).collect():
        parts.append((r["kind"], r["column_name"], None, None))
    for r in _high_cardinality(prof).collect():
        parts.append(("high_cardinality", r["column_name"], None, r["unique_count"]))
    # the four count-only checks share one pass over the table
    negative, mixed, ages, rules = _run_checks(
        nn, [_negative_check(nn), _mixed_check(nn), _ages_check(nn), _rules_check(nn, candidates)]
    )
    parts += [("negative_values", c, None, n) for c, n, has in negative if has]
    parts += [("mixed_percent_scale", c, None, above) for c, _frac, above, is_mixed in mixed if is_mixed]
    parts += [("impossible_age", c, None, below + above) for c, below, above, issue in ages if issue]
    for r in _datetime_issue(prof).collect():
        parts.append(("datetime_issue", r["column_name"], None, None))
    parts += list(rules)
    return spark.createDataFrame(parts, schema)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All data-quality findings of the customer export in one issue list.

    The list is written next to the cleaned table (``cleaned/`` and
    ``quality/`` in one folder).
    """
    from patronscope.operators.cleaning import clean
    from patronscope.plans.detect import shopper_rule_candidates

    prof = shopper_profile(spark, base_dir)
    issues = quality_issues(_profiles_nn(spark, base_dir), prof, shopper_rule_candidates(spark, base_dir))
    return inputs.publish_with_side(issues, clean(inputs.profiles(spark, base_dir)).table, "quality", "cleaned")

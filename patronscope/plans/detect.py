"""Detection jobs over a table and its confirmed mapping: the existing segment
column and the columns each quality rule applies to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions import vocab
from patronscope.functions.text import normalise_name, normalise_nulls
from patronscope.plans import inputs
from patronscope.plans.catalog import confirmed_mapping, table_profile

SEGMENT_THRESHOLD = 0.45


def segment_scores(df: DataFrame, profile: DataFrame, segment_columns: list[str]) -> DataFrame:
    """Score every column with at least two values as a possible segment label."""
    seg_kw = [normalise_name(k) for k in vocab.ROLE_KEYWORDS["existing_segment"]]
    n = F.col("normalised_name")
    kw = None
    for k in seg_kw:
        cond = (n == k) | n.contains(k)
        kw = F.when(cond, F.lit(k)) if kw is None else kw.when(cond, F.lit(k))
    # smallest class size per column from one frequency pass (one row per column)
    nn = normalise_nulls(df)
    long_df = nn.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in nn.columns]).unpivot([], nn.columns, "column_name", "v")
    mins = (
        long_df.where(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("column_name")
        .agg(F.min("k").alias("min_class"))
    )
    p = profile.join(mins, "column_name", "left").where(F.col("unique_count") >= 2)
    rows = F.col("n_rows")
    enough = (F.col("min_class") >= F.greatest(F.lit(10), F.floor(rows * 0.01))) | ((rows < 100) & (F.col("min_class") >= 1))
    mapped = F.col("column_name").isin(segment_columns) if segment_columns else F.lit(False)
    score = (
        F.when(mapped, 0.55).otherwise(0.0)
        + F.when(kw.isNotNull(), 0.25).otherwise(0.0)
        + F.when(F.col("categorical") & F.col("unique_count").between(2, 15), 0.2).otherwise(0.0)
        + F.when(enough, 0.1).otherwise(-0.2)
        + F.when(F.col("unique_count") > 20, -0.25).otherwise(0.0)
    )
    return p.select("column_name", "ordinal", "unique_count", "min_class", kw.alias("hint"), mapped.alias("mapped"), F.round(score, 2).alias("score"))


def segment_column_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column most likely to be an existing segment label (score >= 0.45), or none."""
    df = inputs.profiles(spark, base_dir)
    prof = table_profile(spark, base_dir, inputs.PROFILES)
    seg = [f.column for f in confirmed_mapping(spark, base_dir, inputs.PROFILES) if f.role == "existing_segment"]
    scores = segment_scores(df, prof, seg)
    best = scores.orderBy(F.col("score").desc(), F.col("ordinal").asc()).limit(1)
    return best.select(
        F.when(F.col("score") >= SEGMENT_THRESHOLD, F.col("column_name")).alias("segment_column"),
        F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(0.99)).alias("confidence"),
        F.col("column_name").alias("best_candidate"),
        "unique_count",
        "min_class",
        "hint",
        "mapped",
    )


# Inputs of the business rules: (input, roles matched first, name keywords matched second).
RULE_INPUTS = [
    ("frequency", ["purchase_frequency"], ["frequency", "order_count", "orders", "purchase_count", "transactions"]),
    ("monetary", ["monetary_value", "avg_order_value", "clv_or_ltv", "contract_value"], ["monetary", "spend", "revenue", "sales", "amount", "order_value", "basket_value"]),
    ("session", ["session_activity", "app_engagement"], ["session", "sessions", "login", "app_open"]),
    ("clicks", ["click_activity"], ["click", "clicks"]),
    ("cart_abandon", ["cart_abandonment"], ["cart_abandon", "abandonment"]),
    ("age", ["age"], ["age", "age_group", "age_band"]),
    ("spend", ["monetary_value", "avg_order_value", "clv_or_ltv", "contract_value"], ["spend", "revenue", "sales", "amount", "order_value", "basket_value"]),
    ("returns", ["return_refund"], ["return", "returns", "refund", "refunds"]),
    ("orders", ["purchase_frequency"], ["order_count", "orders", "purchase_count", "transactions"]),
]


def _keyword_match(name: str, keyword: str) -> bool:
    n = normalise_name(name)
    k = normalise_name(keyword)
    if n == k or k in n.split("_"):
        return True
    return len(k) > 3 and k in n


def rule_candidates(columns: list[str], mapping: list) -> dict[str, list[str]]:
    """Columns per business-rule input: mapped roles first (mapping order), then name keywords."""
    out: dict[str, list[str]] = {}
    for name, roles, keywords in RULE_INPUTS:
        ordered: list[str] = []
        for f in mapping:
            if f.role in roles and f.column in columns and f.column not in ordered:
                ordered.append(f.column)
        for c in columns:
            if c not in ordered and any(_keyword_match(c, k) for k in keywords):
                ordered.append(c)
        out[name] = ordered
    return out


def shopper_rule_candidates(spark: SparkSession, base_dir: str) -> dict[str, list[str]]:
    mapping = confirmed_mapping(spark, base_dir, inputs.PROFILES)
    return rule_candidates(inputs.profiles(spark, base_dir).columns, mapping)


def candidate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns each quality rule applies to: mapped roles first, then name keywords."""
    mapping = confirmed_mapping(spark, base_dir, inputs.PROFILES)
    columns = inputs.profiles(spark, base_dir).columns
    cand = rule_candidates(columns, mapping)
    rows = []
    for name, roles, _k in RULE_INPUTS:
        role_cols = {f.column for f in mapping if f.role in roles}
        rows += [(name, i + 1, c, "role" if c in role_cols else "keyword") for i, c in enumerate(cand[name])]
    return spark.createDataFrame(rows, "rule_input string, position int, column_name string, matched_by string")

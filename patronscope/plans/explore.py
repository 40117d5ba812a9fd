"""Exploratory jobs: numeric descriptions, top categories, outliers, Spearman
correlations, group means and per-pillar value counts."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from patronscope.functions import vocab
from patronscope.functions.numbers import numeric_value
from patronscope.functions.text import as_text, normalise_nulls
from patronscope.operators.ranking import global_cumsum
from patronscope.operators.stats import long_values, quantiles_by_measure
from patronscope.operators.topk import top_k_per_group
from patronscope.plans import inputs
from patronscope.plans.catalog import confirmed_mapping
from patronscope.plans.scoring import numeric_columns as columns_of_numbers, segment_label


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _num(c: str) -> Column:
    x = F.col(f"`{c}`").cast("double")
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    spark = df.sparkSession
    vals = df.select(*[_num(c).alias(c) for c in cols])
    r = vals.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    qs = quantiles_by_measure(long_values(vals, cols), [0.25, 0.5, 0.75])

    def r2(v):
        return None if v is None else round(float(v), 2)

    rows = []
    for i, c in enumerate(cols):
        q = qs.get(c, [None, None, None])
        n = r[f"n{i}"]
        rows.append((c, n, r2(r[f"m{i}"]), r2(r[f"s{i}"]) if n >= 2 else None, r2(r[f"lo{i}"]), r2(q[0]), r2(q[1]), r2(q[2]), r2(r[f"hi{i}"])))
    return spark.createDataFrame(
        rows, "column_name string, n long, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
    )


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of every numeric column."""
    cur = inputs.current_profiles(spark, base_dir)
    return describe(cur, numeric_columns(cur))


def value_counts(df: DataFrame, cols: list[str], k: int, key_name: str = "column_name") -> DataFrame:
    """The k most frequent values (as text, null counted) per column; ties by value, null last."""
    texts = df.select(*[as_text(F.col(f"`{c}`"), df.schema[c].dataType).alias(c) for c in cols])
    vf = texts.unpivot([], cols, key_name, "value").groupBy(key_name, "value").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(vf, [key_name], [F.col("n").desc(), F.col("value").asc_nulls_last()], k)
    return top.select(key_name, F.col("rank").cast("int").alias("rank"), "value", "n")


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 values of up to 20 low-cardinality columns (at most 30 distinct values)."""
    cur = normalise_nulls(inputs.current_profiles(spark, base_dir))
    texts = cur.select(*[as_text(F.col(f"`{c}`"), cur.schema[c].dataType).alias(c) for c in cur.columns])
    vf = texts.unpivot([], cur.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = {r["column_name"]: r["d"] for r in vf.groupBy("column_name").agg(F.count("value").alias("d")).collect()}
    chosen = [c for c in cur.columns if distinct.get(c, 0) <= 30][:20]
    top = top_k_per_group(vf.where(F.col("column_name").isin(chosen)), ["column_name"], [F.col("n").desc(), F.col("value").asc_nulls_last()], 10)
    return top.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "n")


def outliers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns whose share of values beyond 3 IQR from the quartiles exceeds 2%."""
    spark = df.sparkSession
    vals = df.select(*[_num(c).alias(c) for c in cols])
    qs = quantiles_by_measure(long_values(vals, cols), [0.25, 0.75])
    fences = {c: (q[0], q[1]) for c, q in qs.items() if q[0] is not None and q[1] != q[0]}
    if not fences:
        return spark.createDataFrame([], "column_name string, outlier_share double")
    aggs = []
    for i, (c, (q1, q3)) in enumerate(fences.items()):
        iqr = q3 - q1
        out = (F.col(c) < q1 - 3 * iqr) | (F.col(c) > q3 + 3 * iqr)
        aggs += [F.count_if(out).alias(f"o{i}"), F.count(c).alias(f"n{i}")]
    r = vals.agg(*aggs).collect()[0]
    rows = []
    for i, c in enumerate(fences):
        n = r[f"n{i}"]
        share = r[f"o{i}"] / n if n else 0.0
        if share > 0.02:
            rows.append((c, share))
    return spark.createDataFrame(rows, "column_name string, outlier_share double")


def outlier_warning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns with many values beyond three interquartile ranges."""
    cur = inputs.current_profiles(spark, base_dir)
    return outliers(cur, numeric_columns(cur))


def spearman(df: DataFrame, cols: list[str]) -> DataFrame:
    """Spearman rho for every ordered column pair over rows where both are present.

    Rows are exploded to (pair, x, y) only for pairs with both values, then
    collapsed to a co-occurrence table (pair, x, y, w). Average ranks come from
    the per-pair value frequencies; the correlation is computed from weighted,
    centred sums, so a repeated value (a third of all rows) is one weighted
    row rather than a hot key.
    """
    spark = df.sparkSession
    pairs = list(combinations_with_replacement(cols, 2))
    vals = df.select(*[_num(c).alias(c) for c in cols])
    structs = [
        F.when(
            F.col(a).isNotNull() & F.col(b).isNotNull(),
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y")),
        )
        for a, b in pairs
    ]
    long = vals.select(F.explode(F.array_compact(F.array(*structs))).alias("p")).select("p.*")
    co = long.groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("w")).cache()
    try:
        def ranks(side: str) -> DataFrame:
            # average rank of each distinct value within its pair: weighted count of smaller
            # values plus (k + 1) / 2. The cumulative sum is distributed, so no task sorts
            # an unbounded set of values.
            freq = co.groupBy("a", "b", side).agg(F.sum("w").alias("k"))
            cum = global_cumsum(freq, [F.col("a"), F.col("b"), F.col(side)], "k")
            start = cum.groupBy("a", "b").agg(F.min("cum_before").alias("_start"))
            return cum.join(F.broadcast(start), ["a", "b"]).select(
                "a", "b", side, (F.col("cum_before") - F.col("_start") + (F.col("k") + 1) / 2.0).alias(f"r{side}")
            )

        ranked = co.join(ranks("x"), ["a", "b", "x"]).join(ranks("y"), ["a", "b", "y"])
        # one row per pair: the pair sizes are a tiny broadcast table
        sizes = co.groupBy("a", "b").agg(F.sum("w").alias("n"))
        centred = ranked.join(F.broadcast(sizes), ["a", "b"]).select("a", "b", "w", "n", "rx", "ry").select(
            "a", "b", "w", "n", (F.col("rx") - (F.col("n") + 1) / 2.0).alias("dx"), (F.col("ry") - (F.col("n") + 1) / 2.0).alias("dy")
        )
        sums = centred.groupBy("a", "b").agg(
            F.first("n").alias("n"),
            F.sum(F.col("w") * F.col("dx") * F.col("dy")).alias("sxy"),
            F.sum(F.col("w") * F.col("dx") * F.col("dx")).alias("sxx"),
            F.sum(F.col("w") * F.col("dy") * F.col("dy")).alias("syy"),
        )
        rho = F.when(
            (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
            F.round(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")), 2),
        )
        result = {(r["a"], r["b"]): r["rho"] for r in sums.select("a", "b", rho.alias("rho")).collect()}
    finally:
        co.unpersist()
    rows = []
    for a in cols:
        for b in cols:
            key = (a, b) if (a, b) in result or (b, a) not in result else (b, a)
            rows.append((a, b, result.get(key)))
    return spark.createDataFrame(rows, "column_a string, column_b string, rho double")


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlation for every pair of numeric columns."""
    cur = inputs.current_profiles(spark, base_dir)
    return spearman(cur, numeric_columns(cur))


def _segment_column(spark: SparkSession, base_dir: str) -> str | None:
    return next((f.column for f in confirmed_mapping(spark, base_dir, inputs.PROFILES) if f.role == "existing_segment"), None)


def group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every numeric column per customer segment."""
    cur = inputs.current_profiles(spark, base_dir)
    seg = _segment_column(spark, base_dir)
    cols = numeric_columns(cur)
    grouped = cur.select(segment_label(F.col(f"`{seg}`") if seg else None).alias("segment"), *[_num(c).alias(c) for c in cols])
    wide = grouped.groupBy("segment").agg(*[F.round(F.avg(c), 2).alias(c) for c in cols])
    return wide.unpivot(["segment"], cols, "column_name", "mean")


def _fields(spark: SparkSession, base_dir: str, dataset: str, roles) -> list[str]:
    return [f.column for f in confirmed_mapping(spark, base_dir, dataset) if f.role in set(roles)]


def demographic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common values (top 15) of each demographic field."""
    cur = normalise_nulls(inputs.current_profiles(spark, base_dir))
    cols = _fields(spark, base_dir, inputs.PROFILES, vocab.DEMOGRAPHIC_ROLES)
    return value_counts(cur, cols, 15, "field")


def geographic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common values (top 20) of each geographic field."""
    cur = normalise_nulls(inputs.current_profiles(spark, base_dir))
    cols = _fields(spark, base_dir, inputs.PROFILES, vocab.GEOGRAPHIC_ROLES)
    return value_counts(cur, cols, 20, "field")


def _counts_and_means(df: DataFrame, cols: list[str], k: int, with_median: bool) -> DataFrame:
    text_cols = [c for c in cols if not isinstance(df.schema[c].dataType, NumericType)]
    num_cols = [c for c in cols if isinstance(df.schema[c].dataType, NumericType)]
    spark = df.sparkSession
    parts = []
    if text_cols:
        vc = value_counts(df, text_cols, k, "field")
        parts.append(vc.select("field", F.lit("count").alias("kind"), "rank", "value", "n", F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("median")))
    if num_cols:
        vals = df.select(*[_num(c).alias(c) for c in num_cols])
        r = vals.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(num_cols)], *[F.avg(c).alias(f"m{i}") for i, c in enumerate(num_cols)]).collect()[0]
        med = quantiles_by_measure(long_values(vals, num_cols), [0.5]) if with_median else {}
        rows = []
        for i, c in enumerate(num_cols):
            m = r[f"m{i}"]
            md = med.get(c, [None])[0] if with_median else None
            rows.append((c, "stats" if with_median else "mean", 1, None, r[f"n{i}"], None if m is None else round(m, 2), None if md is None else round(md, 2)))
        parts.append(spark.createDataFrame(rows, "field string, kind string, rank int, value string, n long, mean double, median double"))
    if not parts:
        return spark.createDataFrame([], "field string, kind string, rank int, value string, n long, mean double, median double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def psychographic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Psychographic fields: value counts for text, mean for numbers."""
    cur = normalise_nulls(inputs.current_profiles(spark, base_dir))
    cols = _fields(spark, base_dir, inputs.PROFILES, vocab.PSYCHOGRAPHIC_ROLES)
    return _counts_and_means(cur, cols, 15, with_median=False).drop("median")


# Firmographic and buying-committee fields of the account book, as they describe the ideal customer.
ACCOUNT_ICP_FIELDS = [
    "account_id", "mrr", "industry", "company_size", "employee_count", "annual_revenue", "account_health_score", "decision_role",
    "job_title", "seniority", "technology_stack", "contract_value", "renewal_date",
]


def b2b_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firmographic fields of current accounts: mean and median of numbers, top values of text."""
    cur = normalise_nulls(inputs.current_accounts(spark, base_dir))
    return firmographic_profile(cur, [c for c in ACCOUNT_ICP_FIELDS if c in cur.columns])


def firmographic_profile(accounts: DataFrame, fields: list[str]) -> DataFrame:
    """Mean and median per numeric field (rank 1) and the top 15 values per text field.

    Text of which most values read as numbers, such as money, counts as numeric.
    """
    numbers = {c: numeric_value(F.col(f"`{c}`"), accounts.schema[c].dataType) for c in columns_of_numbers(accounts, fields)}
    return _counts_and_means(accounts.withColumns(numbers), fields, 15, with_median=True).withColumn("n", F.when(F.col("kind") == "count", F.col("n")))


# Funnel stage of each role (awareness to retention).
FUNNEL_ROLE_STAGES = {
    "campaign_exposure": "Awareness",
    "engagement": "Engagement",
    "session_activity": "Engagement",
    "page_view": "Engagement",
    "click_activity": "Engagement",
    "product_interest": "Consideration/Intent",
    "category_preference": "Consideration/Intent",
    "cart_abandonment": "Intent/Friction",
    "conversion_or_response": "Conversion",
    "binary_target": "Conversion",
    "purchase_frequency": "Retention",
    "loyalty": "Retention",
    "subscription": "Retention",
}


def funnel_signal_rows(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Per (stage, field): mean of parsed numbers, or the non-null share when nothing parses."""
    spark = df.sparkSession
    if not fields:
        return spark.createDataFrame([], "stage string, field string, signal double")
    aggs = []
    for i, (_stage, c) in enumerate(fields):
        x = numeric_value(F.col(f"`{c}`"), df.schema[c].dataType)
        aggs += [F.avg(x).alias(f"m{i}"), F.count(x).alias(f"k{i}"), F.avg(F.col(f"`{c}`").isNotNull().cast("double")).alias(f"p{i}")]
    r = df.agg(*aggs).collect()[0]
    rows = []
    for i, (stage, c) in enumerate(fields):
        v = r[f"m{i}"] if r[f"k{i}"] else r[f"p{i}"]
        rows.append((stage, c, None if v is None else round(float(v), 3)))
    return spark.createDataFrame(rows, "stage string, field string, signal double")


def funnel_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel stage and average signal of each mapped field of current customers."""
    cur = normalise_nulls(inputs.current_profiles(spark, base_dir))
    mapping = confirmed_mapping(spark, base_dir, inputs.PROFILES)
    fields = [
        (FUNNEL_ROLE_STAGES[f.role], f.column) for f in mapping
        if f.role in FUNNEL_ROLE_STAGES and f.column in cur.columns
    ]
    return funnel_signal_rows(cur, fields)

"""Jobs over the confirmed field mapping: pillar coverage, B2B/B2C mode, pillar
field lists, score methodology, collection advice, analysis availability,
role-set picks and clustering candidates.

The mapping has one row per (dataset, column); pillar and score-group role
sets are fixed-size dimensions, so they are applied as broadcast joins or
literal arrays, never as a product of two data-sized sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronscope.functions import vocab
from patronscope.operators import catalog as rules
from patronscope.plans import inputs

PILLAR_NAMES = list(vocab.PILLARS)


def effective(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed mapping from the latest user edits (null / 'ignore' roles left out)."""
    return rules.effective_mapping(inputs.overrides(spark, base_dir))


def _pillar_dim(spark: SparkSession) -> DataFrame:
    return rules.role_dim(spark, vocab.PILLARS, "pillar")


def _in_set(col: Column, roles) -> Column:
    return col.isin(list(roles))


def coverage(mapping: DataFrame) -> DataFrame:
    """Per (dataset, pillar): mapped fields, depth, depth score, proxy flag and completeness."""
    spark = mapping.sparkSession
    counts = mapping.join(F.broadcast(_pillar_dim(spark)), "role").groupBy("dataset", "pillar").agg(
        F.count(F.lit(1)).cast("int").alias("n_fields")
    )
    grid = mapping.select("dataset").distinct().select("dataset", F.explode(F.array(*[F.lit(p) for p in PILLAR_NAMES])).alias("pillar"))
    cov = grid.join(counts, ["dataset", "pillar"], "left").withColumn("n_fields", F.coalesce("n_fields", F.lit(0)))
    behav = F.max(F.when(F.col("pillar") == vocab.BEHAVIOURAL_PILLAR, F.col("n_fields"))).over(Window.partitionBy("dataset"))
    proxy = (F.col("pillar") == vocab.PSYCHOGRAPHIC_PILLAR) & (F.col("n_fields") == 0) & (behav > 0)
    n = F.col("n_fields")
    depth = (
        F.when(proxy, "proxy only").when(n >= 5, "strong").when(n >= 2, "moderate").when(n == 1, "limited").otherwise("not available")
    )
    score = F.when(proxy, 0.2).when(n >= 5, 1.0).when(n >= 2, 0.65).when(n == 1, 0.35).otherwise(0.0)
    out = cov.select("dataset", "pillar", "n_fields", depth.alias("depth"), score.alias("depth_score"), proxy.alias("proxy_only"))
    complete = F.round(F.avg("depth_score").over(Window.partitionBy("dataset")) * 100, 1)
    return out.withColumn("completeness", complete)


def coverage_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each customer-profile pillar is covered per dataset; stored."""
    return inputs.publish(coverage(effective(spark, base_dir)), "coverage_matrix")


def profile_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: consumer (b2c), business (b2b) or mixed, with a confidence."""
    return mode_of(effective(spark, base_dir))


def mode_of(m: DataFrame) -> DataFrame:
    """B2B/B2C signals and mode per dataset of a (dataset, column_name, role) mapping."""
    b2c_roles = vocab.DEMOGRAPHIC_ROLES + vocab.GEOGRAPHIC_ROLES + vocab.PSYCHOGRAPHIC_ROLES + vocab.BEHAVIOURAL_ROLES + ["customer_id", "household_id"]
    agg = m.groupBy("dataset").agg(
        F.count_distinct(F.when(_in_set(F.col("role"), vocab.B2B_ROLES), F.col("role"))).cast("int").alias("b2b_signals"),
        F.count_distinct(F.when(_in_set(F.col("role"), b2c_roles), F.col("role"))).cast("int").alias("b2c_signals"),
    )
    b2b, b2c = F.col("b2b_signals"), F.col("b2c_signals")
    mode = F.when((b2b > 0) & (b2c >= 3), "mixed_b2b_b2c").when(b2b >= 2, "b2b").otherwise("b2c")
    conf = F.round(F.greatest(b2b, b2c) / F.greatest(b2b + b2c, F.lit(1)), 2)
    return agg.select("dataset", "b2b_signals", "b2c_signals", mode.alias("mode"), conf.alias("confidence"))


def framework_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped fields feeding each profile pillar, per dataset."""
    m = effective(spark, base_dir)
    return m.join(F.broadcast(_pillar_dim(spark)), "role").select("dataset", "pillar", "column_name", "role")


def _score_group_dim(spark: SparkSession) -> DataFrame:
    return rules.role_dim(spark, vocab.SCORE_GROUPS, "score_group")


# Formula text per kind of score group.
RICHNESS_FORMULA = "share of non-missing fields in the group x 100"
RISK_FORMULA = "mean of robust min-max scaled fields (1%-99% clipped), oriented so higher = riskier, x 100"
SCORE_FORMULA = "mean of robust min-max scaled fields (1%-99% clipped, negative polarity inverted) x 100"


def scoring_methodology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields enter each score group, with weight and polarity treatment."""
    return methodology(effective(spark, base_dir))


def methodology(m: DataFrame) -> DataFrame:
    """Score-group membership, weight (1 / fields in group), polarity and formula per mapped column."""
    spark = m.sparkSession
    rows = m.join(F.broadcast(_score_group_dim(spark)), "role")
    weight = F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy("dataset", "score_group"))
    formula = (
        F.when(F.col("score_group").endswith("_richness_score") | (F.col("score_group") == "identity_completeness_score"), RICHNESS_FORMULA)
        .when(F.col("score_group") == "risk_score", RISK_FORMULA)
        .otherwise(SCORE_FORMULA)
    )
    return rows.select("dataset", "score_group", "column_name", "role", weight.alias("weight"), "polarity", formula.alias("formula"))


def _role_array(roles: list[str]) -> Column:
    return F.array(*[F.lit(r) for r in roles])


def _listed(roles: Column) -> Column:
    return F.translate(F.array_join(roles, ", "), "_", " ")


def collection_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pillar a dataset lacks or covers only by proxy: the fields that would fill it."""
    return suggestions(coverage(effective(spark, base_dir)))


def suggestions(covered: DataFrame) -> DataFrame:
    """The fields that would fill each gap of a ``coverage`` table."""
    gaps = covered.where(F.col("depth").isin("not available", "proxy only"))
    roles = F.create_map(*[x for p, r in vocab.PILLARS.items() for x in (F.lit(p), _role_array(r))])
    return gaps.select("dataset", "pillar", "depth", F.concat(F.lit("Fields to add: "), _listed(roles[F.col("pillar")])).alias("suggestion"))


_VALUE = ["monetary_value", "avg_order_value", "clv_or_ltv", "contract_value"]
#: Per analysis the role sets it needs; one role of each set must be mapped.
ANALYSES = {
    "EDA and association diagnostics": [vocab.BEHAVIOURAL_ROLES],
    "RFM value-lifecycle analysis": [_VALUE, ["purchase_frequency", "loyalty", "tenure"], ["recency"]],
    "Existing segment profiling and data-based ranking": [["existing_segment"]],
    "Behavioural, digital, and transactional profiling": [vocab.BEHAVIOURAL_ROLES],
    "Engagement and funnel analysis": [["engagement", "session_activity", "page_view", "click_activity", "email_engagement"]],
    "Risk, friction, and negative persona analysis": [["risk_or_friction", "recency", "cart_abandonment", "churn_indicator", "return_refund"]],
    "Response/conversion analysis": [["conversion_or_response", "binary_target"]],
    "Response prediction model": [["binary_target"]],
    "Geographic and environmental profiling": [vocab.GEOGRAPHIC_ROLES],
    "Demographic and socioeconomic profiling": [["age", "gender", "income", "education", "life_stage"]],
    "B2B ICP and buying-committee analysis": [vocab.B2B_ROLES],
    "ROI and marketing-effectiveness diagnostics": [["campaign_exposure", "promotion_usage", "channel", *_VALUE]],
}


def availability(mapping: DataFrame) -> DataFrame:
    """Per dataset and analysis: supported, skipped (with the missing roles) or proxy-only; plus warnings."""
    roles = F.col("roles")

    def lacks(wanted: list[str]) -> Column:
        return F.when(~F.arrays_overlap(roles, _role_array(wanted)), F.concat(F.lit("no field for "), _listed(_role_array(wanted))))

    def row(analysis: str | Column, status: Column, reason: Column) -> Column:
        return F.struct((F.lit(analysis) if isinstance(analysis, str) else analysis).alias("analysis"), status.alias("status"), reason.alias("reason"))

    rows = []
    for analysis, needed in ANALYSES.items():
        reason = F.concat_ws("; ", *[lacks(wanted) for wanted in needed])
        rows.append(row(analysis, F.when(reason == "", "supported").otherwise("skipped"), F.nullif(reason, F.lit(""))))
    no_motives, no_behaviour = lacks(vocab.PSYCHOGRAPHIC_ROLES), lacks(vocab.BEHAVIOURAL_ROLES)
    proxy = F.concat(F.lit("inferred from "), _listed(F.array_intersect(_role_array(vocab.BEHAVIOURAL_ROLES), roles)))
    status = F.when(no_motives.isNull(), "supported").when(no_behaviour.isNull(), "proxy").otherwise("skipped")
    named = F.when(status == "supported", "Direct psychographic and motivation analysis").otherwise("Psychographic and motivation analysis")
    rows.append(row(named, status, F.when(status == "proxy", proxy).otherwise(no_motives)))
    own_segments = F.array_contains(roles, "existing_segment")
    rows.append(row("Automatic behavioural clustering", F.when(own_segments, "skipped").otherwise("supported"), F.when(own_segments, F.lit("the dataset has its own segments"))))

    # roles are a fixed vocabulary, so a dataset's set is small
    analyses = mapping.groupBy("dataset").agg(F.collect_set("role").alias("roles")).select("dataset", F.explode(F.array(*rows)).alias("a")).select("dataset", "a.*")
    thin = coverage(mapping).where(F.col("completeness") < 35).select("dataset", F.concat(F.lit("only "), F.col("completeness"), F.lit("% of the profile is covered")).alias("reason")).distinct()
    personal = F.col("column_name").rlike(r"(?i)name|e-?mail|phone|address|postcode|birth")
    quoted = mapping.where(personal).groupBy("dataset").agg(F.concat(F.lit("personal data in "), F.array_join(F.array_sort(F.collect_set("column_name")), ", ")).alias("reason"))
    for about, found in (("Profile coverage", thin), ("Personal data", quoted)):
        analyses = analyses.unionByName(found.select("dataset", F.lit(about).alias("analysis"), F.lit("warning").alias("status"), "reason"))
    return analyses


def analysis_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which analyses each dataset supports, skips (and why) or covers by proxy, plus warnings."""
    return availability(effective(spark, base_dir))


# Analysis role sets for picking the first confirmed column.
ROLE_SETS = {
    "recency": ["recency"],
    "frequency": ["purchase_frequency"],
    "monetary": ["monetary_value", "avg_order_value", "clv_or_ltv"],
    "response": ["conversion_or_response", "binary_target"],
    "segment": ["existing_segment"],
}


def fields_for_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and role set: the first confirmed column carrying it and how many do."""
    m = effective(spark, base_dir)
    dim = rules.role_dim(spark, ROLE_SETS, "role_set")
    hits = m.join(F.broadcast(dim), "role")
    return hits.groupBy("dataset", "role_set").agg(
        F.min(F.struct("edited_at", "column_name")).getField("column_name").alias("column_name"),
        F.count(F.lit(1)).cast("int").alias("n_matches"),
    )


def cluster_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that may feed clustering: behavioural, not targets, not identifiers."""
    m = effective(spark, base_dir)
    ok = (
        F.col("role").isin(vocab.BEHAVIOURAL_ROLES)
        & ~F.col("role").isin(vocab.TARGET_ROLES)
        & ~F.col("role").isin(vocab.IDENTITY_ROLES)
    )
    return m.where(ok).select("dataset", "column_name", "role")

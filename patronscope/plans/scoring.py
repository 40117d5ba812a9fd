"""Customer scoring: scaled measures, group scores, risk, personas.

The confirmed field mapping decides which columns feed which score group;
scaling statistics are one small aggregate per measure; the per-customer
scores are then one projection over the current rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from patronscope.functions import vocab
from patronscope.functions.numbers import numeric_value, response_flag
from patronscope.functions.text import normalise_nulls, null_if_token
from patronscope.operators import personas as P
from patronscope.operators.scoring import (
    Measure,
    Scaling,
    group_score,
    negative_persona_flag,
    raw_scaled,
    richness_score,
    risk_scores,
    scaling_params,
)
from patronscope.plans import inputs
from patronscope.plans.catalog import MappedField, confirmed_mapping

RICHNESS_GROUPS = [
    "identity_completeness_score",
    "demographic_richness_score",
    "geographic_richness_score",
    "psychographic_richness_score",
]
NUMERIC_GROUPS = [
    "value_score",
    "frequency_loyalty_score",
    "engagement_score",
    "conversion_score",
    "profile_quality_score",
    "b2b_account_fit_score",
]
SCORE_COLUMNS = RICHNESS_GROUPS + [
    "value_score", "frequency_loyalty_score", "engagement_score", "conversion_score",
    "profile_quality_score", "b2b_account_fit_score", "risk_score_raw", "risk_score_health",
]


@dataclass
class ScoringPlan:
    key: str
    richness: dict[str, list[str]]
    numeric: dict[str, list[Measure]]
    risk: list[Measure]
    segment_column: str | None
    params: dict[str, Scaling]

    def measures(self) -> list[Measure]:
        seen: dict[str, Measure] = {}
        for ms in list(self.numeric.values()) + [self.risk]:
            for m in ms:
                seen.setdefault(m.name, m)
        return list(seen.values())


def _measure(f: MappedField) -> Measure:
    kind = "response" if f.role in vocab.TARGET_ROLES else "number"
    return Measure(f.column, f.polarity or "unknown", kind)


def measure_value(df: DataFrame, m: Measure) -> Column:
    col = F.col(f"`{m.name}`")
    dtype = df.schema[m.name].dataType
    if m.kind == "response" and isinstance(dtype, StringType):
        return response_flag(col).cast("double")
    return numeric_value(col, dtype)


def numeric_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """The columns that hold numbers: by type, or text of which over half of the present values parse."""
    texts = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    counts = [F.count(numeric_value(F.col(f"`{c}`"), df.schema[c].dataType)) * 2 > F.count(f"`{c}`") for c in texts]
    found = dict(zip(texts, df.agg(*counts).first())) if texts else {}
    return [c for c in columns if found.get(c, isinstance(df.schema[c].dataType, NumericType))]


def build_plan(current: DataFrame, mapping: list[MappedField], key: str) -> ScoringPlan:
    """Decide groups from the mapping and compute scaling statistics (one small job per stage)."""
    cols = set(current.columns)
    mapped = [f for f in mapping if f.column in cols and f.role and f.role != "ignore"]

    def members(group: str) -> list[MappedField]:
        roles = set(vocab.SCORE_GROUPS[group])
        return [f for f in mapped if f.role in roles]

    clean = normalise_nulls(current)
    numbers = set(numeric_columns(clean, [f.column for f in mapped if f.role not in vocab.TARGET_ROLES]))
    usable = [f for f in mapped if f.role in vocab.TARGET_ROLES or f.column in numbers]
    richness = {g: [f.column for f in members(g)] for g in RICHNESS_GROUPS}
    numeric = {g: [_measure(f) for f in members(g) if f in usable] for g in NUMERIC_GROUPS}
    risk = [_measure(f) for f in members("risk_score") if f in usable]
    segment = next((f.column for f in mapped if f.role == "existing_segment"), None)
    plan = ScoringPlan(key, richness, numeric, risk, segment, {})
    measures = plan.measures()
    values = clean.select(*[measure_value(clean, m).alias(m.name) for m in measures])
    plan.params = scaling_params(values, [m.name for m in measures])
    return plan


def segment_label(col: Column | None) -> Column:
    """Segment text trimmed; missing or a null marker becomes 'Unknown'."""
    if col is None:
        return F.lit("Unknown")
    return F.coalesce(null_if_token(F.trim(col)), F.lit("Unknown"))


def score_frame(current: DataFrame, plan: ScoringPlan, keep: list[str] | None = None) -> DataFrame:
    """Per-record scores, flags, buckets and persona (one projection)."""
    clean = normalise_nulls(current)
    vals = {m.name: measure_value(clean, m) for m in plan.measures()}

    def value_of(m: Measure) -> Column:
        return vals[m.name]

    cols: list[Column] = [F.col(f"`{plan.key}`")]
    cols.append(segment_label(F.col(f"`{plan.segment_column}`") if plan.segment_column else None).alias("segment"))
    for g in RICHNESS_GROUPS:
        cols.append(richness_score(plan.richness[g]).alias(g))
    for g in NUMERIC_GROUPS:
        cols.append(group_score(plan.numeric[g], plan.params, value_of).alias(g))
    raw, health = risk_scores(plan.risk, plan.params, value_of)
    cols += [raw.alias("risk_score_raw"), health.alias("risk_score_health")]
    for k in keep or []:
        cols.append(F.col(f"`{k}`"))
    scored = clean.select(*cols)
    scored = scored.withColumn("negative_persona_candidate", negative_persona_flag(F.col("risk_score_raw"), F.col("value_score")))
    scored = (
        scored.withColumn("value_bucket", P.bucket(F.col("value_score")))
        .withColumn("frequency_bucket", P.bucket(F.col("frequency_loyalty_score")))
        .withColumn("engagement_bucket", P.bucket(F.col("engagement_score")))
        .withColumn("conversion_bucket", P.bucket(F.col("conversion_score")))
        .withColumn("risk_bucket", P.bucket(F.col("risk_score_raw")))
        .withColumn("b2b_bucket", P.bucket(F.col("b2b_account_fit_score")))
    )
    return scored.withColumn(
        "persona",
        P.persona(
            F.col("value_bucket"), F.col("frequency_bucket"), F.col("engagement_bucket"), F.col("conversion_bucket"),
            F.col("risk_bucket"), F.col("b2b_bucket"), F.col("negative_persona_candidate"),
        ),
    )


def scaled_long(current: DataFrame, plan: ScoringPlan) -> DataFrame:
    """One row per (record, measure) with the clipped 0-1 value and its polarity-adjusted form."""
    clean = normalise_nulls(current)
    parts = []
    for m in plan.measures():
        if m.name not in plan.params:
            continue
        raw = raw_scaled(measure_value(clean, m), plan.params[m.name])
        scaled = (F.lit(1.0) - raw) if m.polarity == "negative" else raw
        parts.append(F.struct(F.lit(m.name).alias("measure"), raw.alias("raw_scaled"), scaled.alias("scaled")))
    return clean.select(F.col(f"`{plan.key}`"), F.explode(F.array(*parts)).alias("s")).select(
        plan.key, "s.measure", "s.raw_scaled", "s.scaled"
    )


def customer_plan(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ScoringPlan]:
    current = inputs.current_profiles(spark, base_dir)
    mapping = confirmed_mapping(spark, base_dir, inputs.PROFILES)
    return current, build_plan(current, mapping, inputs.PROFILE_KEY)


def scored_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores, buckets and persona of every current customer.

    Written once per version of the export and the edit log; segment, persona
    and ranking jobs read the stored table.
    """

    def build(path: str) -> None:
        current, plan = customer_plan(spark, base_dir)
        score_frame(current, plan).write.mode("overwrite").parquet(path)

    return spark.read.parquet(inputs.artifact(spark, base_dir, [inputs.PROFILES, inputs.OVERRIDES], "scored_customers", build))

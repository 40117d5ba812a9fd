"""Record scores: robust min-max scaling, polarity, group means, richness and risk.

Scaling needs per-measure medians and 1%/99% quantiles. They are computed in
two aggregate jobs over a long (measure, value) frequency table, collected as
one small row per measure, and inlined as literals so the per-record scoring
is a single lazy projection inside whole-stage codegen (no join, no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.operators.stats import long_values, quantiles_from_frequencies


@dataclass(frozen=True)
class Measure:
    """One scoring input: column, polarity and how its text becomes a number."""

    name: str
    polarity: str  # 'positive' | 'negative' | other (treated as positive)
    kind: str = "number"  # 'number' (parse mixed number text) | 'response' (yes/no -> 1/0)


@dataclass(frozen=True)
class Scaling:
    median: float
    lo: float
    hi: float


def scaling_params(values: DataFrame, measures: Sequence[str]) -> dict[str, Scaling]:
    """Median, then 1%/99% quantiles of median-filled values, per measure.

    ``values`` holds one numeric column per measure. Measures with no
    non-null value are absent from the result.
    """
    if not measures:
        return {}
    long_df = long_values(values, measures)
    vf = long_df.groupBy("measure", "x").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # the frequency table is small (distinct values per measure): both stages reuse it
        medians = {m: q[0] for m, q in _weighted_quantiles(vf, [0.5]).items() if q and q[0] is not None}
        if not medians:
            return {}
        bounds = _weighted_quantiles(vf.where(F.col("measure").isin(list(medians))), [0.01, 0.99], fill=medians)
    finally:
        vf.unpersist()
    return {m: Scaling(medians[m], bounds[m][0], bounds[m][1]) for m in medians if m in bounds}


def _weighted_quantiles(vf: DataFrame, probs: Sequence[float], fill: dict[str, float] | None = None) -> dict[str, list[float]]:
    """Quantiles per measure from a (measure, x, n) frequency table; nulls take ``fill``."""
    spark = vf.sparkSession
    table = vf
    if fill:
        fill_df = spark.createDataFrame(list(fill.items()), "measure string, fill_x double")
        table = vf.join(F.broadcast(fill_df), "measure", "left").select("measure", F.coalesce("x", "fill_x").alias("x"), "n")
    return quantiles_from_frequencies(table, probs)


def raw_scaled(x: Column, p: Scaling) -> Column:
    """Clip the median-filled value to [lo, hi] and map to [0, 1]; 0.5 if hi = lo."""
    if p.hi == p.lo:
        return F.lit(0.5)
    filled = F.coalesce(x, F.lit(p.median))
    clipped = F.least(F.greatest(filled, F.lit(p.lo)), F.lit(p.hi))
    return (clipped - F.lit(p.lo)) / F.lit(p.hi - p.lo)


def polarised(raw: Column, polarity: str) -> Column:
    return (F.lit(1.0) - raw) if polarity == "negative" else raw


def mean_of(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / F.lit(float(len(cols)))


def group_score(
    measures: Sequence[Measure], params: dict[str, Scaling], value_col=lambda m: F.col(f"`{m.name}`")
) -> Column:
    """Mean of polarity-adjusted scaled values x 100, 2 decimals; null if no measure has data."""
    parts = [polarised(raw_scaled(value_col(m), params[m.name]), m.polarity) for m in measures if m.name in params]
    if not parts:
        return F.lit(None).cast("double")
    return F.round(mean_of(parts) * F.lit(100.0), 2)


def risk_scores(
    measures: Sequence[Measure], params: dict[str, Scaling], value_col=lambda m: F.col(f"`{m.name}`")
) -> tuple[Column, Column]:
    """Raw risk (higher = riskier) and its health complement, both x 100 and rounded."""
    raws = []
    for m in measures:
        if m.name not in params:
            continue
        r = raw_scaled(value_col(m), params[m.name])
        raws.append(r if m.polarity == "negative" else F.lit(1.0) - r)
    if not raws:
        none = F.lit(None).cast("double")
        return none, none
    raw_mean = mean_of(raws)
    health_mean = mean_of([F.lit(1.0) - r for r in raws])
    return F.round(raw_mean * F.lit(100.0), 2), F.round(health_mean * F.lit(100.0), 2)


def richness_score(columns: Sequence[str]) -> Column:
    """Share of non-null fields in the group x 100, 2 decimals."""
    if not columns:
        return F.lit(None).cast("double")
    present = [F.col(f"`{c}`").isNotNull().cast("double") for c in columns]
    return F.round(mean_of(present) * F.lit(100.0), 2)


def negative_persona_flag(risk_raw: Column, value: Column) -> Column:
    """Risk >= 70 with value < 40; false when either score is missing."""
    return F.coalesce((risk_raw >= 70) & (value < 40), F.lit(False))

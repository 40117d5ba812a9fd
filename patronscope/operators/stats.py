"""Exact quantiles per measure, returned as small driver values.

Values are first counted, so repeated values cost one row. The counted values
are sorted over all tasks and summed up; the one or two values at each wanted
position are then picked and interpolated. No task holds all values of a
measure, and the result has one row per measure, so collecting it is bounded
by the schema width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.operators.ranking import global_cumsum


def long_values(df: DataFrame, columns: Sequence[str], key_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to (key..., measure, x) rows."""
    return df.select(*key_cols, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns]).unpivot(
        list(key_cols) if key_cols else [], list(columns), "measure", "x"
    )


def quantiles_by_measure(long_df: DataFrame, probs: Sequence[float], fill: dict[str, float] | None = None) -> dict[str, list[float]]:
    """Quantiles (linear interpolation) of non-null ``x`` per ``measure``.

    ``fill`` maps a measure to a value that every null of that measure takes
    before the quantiles are taken (e.g. median imputation); the nulls are
    counted into the frequency table instead of being materialised.
    """
    return multi_quantiles(long_df, [(probs, fill)])[0]


def multi_quantiles(long_df: DataFrame, requests: Sequence[tuple[Sequence[float], dict[str, float] | None]]) -> list[dict[str, list[float]]]:
    """Several quantile requests over one cached value-frequency table.

    Each request is (probabilities, fill) as in :func:`quantiles_by_measure`.
    """
    freq = long_df.groupBy("measure", "x").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = []
        for probs, fill in requests:
            table = freq
            if fill:
                fill_df = long_df.sparkSession.createDataFrame(list(fill.items()), "measure string, fill_x double")
                table = freq.join(F.broadcast(fill_df), "measure", "left").select("measure", F.coalesce("x", "fill_x").alias("x"), "n")
            results.append(quantiles_from_frequencies(table, probs))
        return results
    finally:
        freq.unpersist()


def quantiles_from_frequencies(freq: DataFrame, probs: Sequence[float]) -> dict[str, list[float]]:
    """Quantiles per measure from a (measure, x, n) frequency table; a value may have several rows.

    Measures without a value are left out.
    """
    counted = freq.where(F.col("x").isNotNull()).select("measure", "x", "n")
    summed = global_cumsum(counted, [F.col("measure"), F.col("x")], "n", "before")
    sizes = {r["measure"]: r for r in summed.groupBy("measure").agg(F.min("before").alias("start"), F.sum("n").alias("n")).collect()}
    wanted = {m: [p * (r["n"] - 1) for p in probs] for m, r in sizes.items()}
    places = sorted({(m, sizes[m]["start"] + k) for m, at in wanted.items() for x in at for k in (int(x), int(x) + (x > int(x)))})
    if not places:
        return {}
    # a few positions per measure
    marks = F.broadcast(freq.sparkSession.createDataFrame(places, "measure string, place long").withColumnRenamed("measure", "of"))
    hit = (F.col("measure") == F.col("of")) & (F.col("place") >= F.col("before")) & (F.col("place") < F.col("before") + F.col("n"))
    value = {(r["measure"], r["place"]): float(r["x"]) for r in summed.join(marks, hit).select("measure", "place", "x").collect()}

    def between(m: str, at: float) -> float:
        low, start = int(at), sizes[m]["start"]
        below = value[m, start + low]
        return below if at == low else (low + 1 - at) * below + (at - low) * value[m, start + low + 1]

    return {m: [between(m, x) for x in at] for m, at in wanted.items()}

"""Versioned exports: from repeated, re-exported rows to one current row per key.

Exports repeat rows exactly and re-export changed records with a later
``updated_at``. The master table is kept as the *set* of distinct versions;
the current view is a pure function of that set, so merging the same export
twice or exports in any order yields the same master.

Both steps are aggregations (distinct rows, then ``max`` of a struct led by
``updated_at``), so map-side partial aggregation collapses a hot key (a shared
guest account) before the shuffle instead of sorting it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_versions(history: DataFrame | None, export: DataFrame) -> DataFrame:
    """Add an export to the version history (set union: idempotent, order-free)."""
    combined = export if history is None else history.unionByName(export)
    return combined.dropDuplicates()


def current_rows(versions: DataFrame, key: str, ts: str = "updated_at", count_col: str | None = "n_versions") -> DataFrame:
    """One row per key: the distinct version with the greatest ``ts``.

    Among differing versions with the same greatest ``ts`` the one whose
    struct of values is greatest is kept, which makes the choice deterministic.
    ``count_col`` (if given) holds the number of distinct versions of the key.
    """
    distinct = versions.dropDuplicates()
    others = [c for c in versions.columns if c not in (key, ts)]
    latest = F.max(F.struct(F.col(ts).alias(ts), *[F.col(f"`{c}`").alias(c) for c in others])).alias("_latest")
    aggs = [latest]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = distinct.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_latest.`{c}`").alias(c) for c in versions.columns if c != key]
    if count_col:
        cols.append(F.col(count_col))
    return grouped.select(*cols)


def version_history(versions: DataFrame, key: str, ts: str = "updated_at") -> DataFrame:
    """Every version of each key with the time it was valid and what it changed.

    Adds ``valid_to`` (null for the latest), ``is_current``, ``version_no`` and
    ``changed_columns`` (null for the first version). The history is a pure
    function of the set of versions; of differing rows with equal ``key`` and
    ``ts`` the greatest is kept. Neighbours are found inside each day of a key,
    and over one row per day beyond it, so no key has to fit into one task.
    """
    others = [c for c in versions.columns if c not in (key, ts)]
    kept = versions.groupBy(F.col(f"`{key}`").alias("key"), F.col(f"`{ts}`").alias("ts")).agg(F.max(F.struct(*[F.col(f"`{c}`") for c in others])).alias("row"))
    kept = kept.withColumn("day", F.to_date("ts"))
    days = kept.groupBy("key", "day").agg(F.min("ts").alias("first"), F.max_by("row", "ts").alias("last"), F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("key").orderBy("day")
    around = days.select(
        "key", "day",
        F.lag("last").over(by_day).alias("row_before"),
        F.lead("first").over(by_day).alias("ts_after"),
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_before"),
    )
    within = Window.partitionBy("key", "day").orderBy("ts")
    placed = kept.select("*", F.lag("row").over(within).alias("previous"), F.lead("ts").over(within).alias("next"), F.row_number().over(within).alias("place"))
    placed = placed.join(around, ["key", "day"]).select("key", "ts", "row", F.coalesce("previous", "row_before").alias("previous"), F.coalesce("next", "ts_after").alias("valid_to"), (F.col("n_before") + F.col("place")).alias("version_no"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"row.`{c}`").eqNullSafe(F.col(f"previous.`{c}`")), F.lit(c)) for c in sorted(others)]))
    values = {key: F.col("key"), ts: F.col("ts")}
    return placed.select(
        *[values.get(c, F.col(f"row.`{c}`")).alias(c) for c in versions.columns],
        "valid_to", F.col("valid_to").isNull().alias("is_current"), "version_no", F.when(F.col("version_no") > 1, changed).alias("changed_columns"),
    )


def valid_at(history: DataFrame, moment, ts: str = "updated_at") -> DataFrame:
    """The versions of ``version_history`` that were valid at ``moment``: at most one per key."""
    at = F.lit(moment)
    return history.where((F.col(ts) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

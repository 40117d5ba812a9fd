"""Top-k rows per group without pulling a whole group into one task.

A plain ``row_number() over (partition by g order by ...)`` sorts every row of
a group in one task; one hot group (a third of the data) then dominates the
stage. Here rows are first ranked inside ``(group, salt)`` sub-groups, only the
k best of each sub-group survive, and the final rank runs over at most
``k * salt_buckets`` rows per group. The order must be total (add a unique
tie-breaker) so that both passes agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def contenders(df: DataFrame, group_cols: Sequence[str], order: Column, k: int, spread: Column, slices: int = 64) -> DataFrame:
    """Rows that can be among the first ``k`` of their group in ascending ``order``; only few others remain.

    The k-th row of any slice of a group stands at or behind the k-th row of the
    whole group. One slice, chosen by the hash of ``spread``, is ranked, and every
    row behind its k-th is left out. A group with a smaller slice stays whole.
    The bounds are one row per group, so groups must be few enough to broadcast.
    """
    part = df.where(F.pmod(F.xxhash64(spread), F.lit(slices)) == 0)
    bounds = top_k_per_group(part, group_cols, [order], k, "_rank").where(F.col("_rank") == k).select(*group_cols, order.alias("_bound"))
    return df.join(F.broadcast(bounds), list(group_cols), "left").where(F.col("_bound").isNull() | (order <= F.col("_bound"))).drop("_bound")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 64,
    salt_expr: Column | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_cols``; add a 1-based rank."""
    salt = salt_expr if salt_expr is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    pre = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    thinned = (
        df.withColumn("_salt", salt)
        .withColumn("_pre_rank", F.row_number().over(pre))
        .where(F.col("_pre_rank") <= k)
        .drop("_salt", "_pre_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return thinned.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)

"""Global ranking without a single-partition window.

``row_number() over (order by v)`` with no partition moves every row into one
task. :func:`global_rank` instead range-partitions on the sort key, sorts each
partition, writes that layout to the shared checkpoint folder (so partition
ids and row order are fixed even if an executor is lost and work is redone),
numbers rows inside each partition and adds the row counts of all earlier
partitions. Only one row per partition reaches the offset table, which is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank (row number) by ``order_cols``; the order must be total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    with_id = laid_out.withColumn("_mid", F.monotonically_increasing_id())
    with_id = with_id.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # one row per partition: bounded by the partition count, so broadcasting is safe
    sizes = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    return (
        with_id.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )


def quintile_from_rank(rank: Column, n: Column, descending: bool = False) -> Column:
    """Five equal-count bins of a rank among n rows (edges linear in rank).

    Ascending: max(1, ceil((r - 1) * 5 / (n - 1))); descending uses (n - r).
    With a single row every bin is 1.
    """
    pos = (n - rank) if descending else (rank - F.lit(1))
    binned = F.greatest(F.lit(1), F.ceil(pos * F.lit(5) / (n - F.lit(1))))
    return F.when(n <= 1, F.lit(1)).otherwise(binned).cast("int")


def global_cumsum(df: DataFrame, order_cols: Sequence[Column], weight: str, out_col: str = "cum_before", num_partitions: int | None = None) -> DataFrame:
    """Sum of ``weight`` over all rows strictly before each row in a total order.

    Same layout as :func:`global_rank`: range partitions, a checkpointed
    sorted layout, a running sum inside each partition (balanced by the range
    split) and broadcast per-partition totals (one row per partition).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    with_id = laid_out.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)
    )
    local = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    with_local = with_id.withColumn("_local_before", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    totals = with_id.groupBy("_part").agg(F.sum(weight).alias("_w"))
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_w").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    )
    return (
        with_local.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, F.col("_offset") + F.col("_local_before"))
        .drop("_mid", "_part", "_local_before", "_offset")
    )

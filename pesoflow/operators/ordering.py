"""Row positions over a total order without a single-partition window.

`global_positions` numbers all rows 1..n; `ordinals_within` numbers rows within each key. Both
range-partition on the order (a hot key is spread over many partitions), checkpoint the sorted
rows so partition ids and in-partition order are fixed, and read the position inside a partition
from `monotonically_increasing_id` (partition id in the upper bits, row index in the lower 33).
Only per-partition (or per-partition-and-key) counts are combined into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesoflow.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _sorted_with_ids(df: DataFrame, order: Sequence) -> DataFrame:
    checkpoint_root(df.sparkSession)
    # An RDD checkpoint keeps partition boundaries and row order, which the ids below rely on;
    # persisting first makes the eager checkpoint compute the sort once instead of twice.
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).persist()
    ranged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    mid = F.monotonically_increasing_id()
    return ranged.withColumn("_mid", mid).select(
        "*", F.shiftright(F.col("_mid"), 33).alias("_pid"), (F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).alias("_local")
    ).drop("_mid")


def global_positions(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Attach `name`, the 1-based position of each row by `order` (order must be total)."""
    rows = _sorted_with_ids(df, order)
    counts = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    out = rows.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_pid", "_local", "_offset")


def ordinals_within(df: DataFrame, keys: Sequence[str], order: Sequence, name: str) -> DataFrame:
    """Attach `name`, the 1-based position of each row within its key by `order`.

    `order` must start with the key columns and be total.
    """
    rows = _sorted_with_ids(df, order)
    parts = rows.groupBy(*keys, "_pid").agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *keys, "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = rows.join(parts, [*keys, "_pid"])
    return out.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + 1).drop(
        "_pid", "_local", "_first", "_offset"
    )

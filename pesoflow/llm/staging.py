"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and return it as read from there.

    Cuts the lineage: a lost executor costs only the tasks it was running, and every reader of the
    result reads files instead of repeating the work behind them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a written table that still fit every executor's memory as a hash table.
BROADCAST_ROWS = 1_000_000


def sized(table: DataFrame) -> DataFrame:
    """A staged table of a few numbers a row, marked for broadcast if it has `BROADCAST_ROWS` rows at
    most; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table

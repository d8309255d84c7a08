"""Input tables and versioned Parquet tables.

A published table is a folder of versions `v000001`, `v000002`, ... . A version counts once Spark's
commit marker `_SUCCESS` is in it, so a writer that dies midway leaves nothing visible, and a job
never overwrites the version it is reading: it writes the next one and readers switch to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesoflow.session import new_run_dir

#: Ids of events and transfers are hexadecimal, which Spark's default codec leaves as long as they are.
COMPRESSION = "zstd"


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(input_path(data_dir, name))


def read_input_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The same table read as a file stream: a folder of Parquet files, or one file picked out of
    its folder by name. New files dropped into the folder become later micro-batches."""
    path = input_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hpath = _fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[int]:
        fs, path = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            base = status.getPath().getName()
            if base.startswith("v") and base[1:].isdigit():
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(base[1:]))
        return sorted(found)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str) -> DataFrame | None:
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(self.version_path(name, versions[-1]))

    def _next_path(self, name: str) -> str:
        fs, path = _fs(self.spark, f"{self.root}/{name}")
        taken = []
        if fs.exists(path):
            for status in fs.listStatus(path):
                base = status.getPath().getName()
                if base.startswith("v") and base[1:].isdigit():
                    taken.append(int(base[1:]))
        return self.version_path(name, max(taken, default=0) + 1)

    def publish(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as the next version of `name` and return a DataFrame over the written files.

        The next number skips any folder an earlier failed attempt left without its commit marker.
        """
        return self.spark.read.parquet(self.publish_path(name, df, partition_by))

    def publish_path(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` as the next version of `name` and return the folder written."""
        target = self._next_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target, compression=COMPRESSION)
        return target

    def append_new(self, name: str, rows: DataFrame, key: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append the rows whose `key` the table doesn't hold yet and return the whole table.

        Stored files are never rewritten, and a rerun, also one after a write that died, adds only what
        is missing. `key` must be unique within `rows`. With `partition_by`, rows of a partition should come
        together, as each task writes a file for every partition it has rows of.
        """
        path = f"{self.root}/{name}/appended"
        schema = rows.schema
        fs, folder = _fs(self.spark, path)
        if fs.exists(folder):
            stored = self.spark.read.schema(schema).parquet(path)
            rows = rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
        rows.write.mode("append").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(schema).parquet(path)

    def read_appended(self, name: str) -> DataFrame | None:
        """A table written by `append_new`, or None before its first write."""
        path = f"{self.root}/{name}/appended"
        fs, folder = _fs(self.spark, path)
        return self.spark.read.parquet(path) if fs.exists(folder) else None

    def publish_csv(self, name: str, df: DataFrame) -> str:
        """Write `df` as the next version of `name` in fully quoted CSV (inner quotes doubled)."""
        target = self._next_path(name)
        (df.write.mode("errorifexists").option("header", True).option("quoteAll", True)
           .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(target))
        return target

    def read_csv(self, name: str, schema: str) -> DataFrame | None:
        versions = self._versions(name)
        if not versions:
            return None
        return (self.spark.read.schema(schema).option("header", True).option("escape", '"')
                .option("multiLine", True).csv(self.version_path(name, versions[-1])))


class BatchTables:
    """Tables that a streaming job appends to once per micro-batch, partitioned by batch.

    `schemas` has the columns of tables with further partitions, which leave no file while they are empty.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark, self.root, self.schemas = spark, root, schemas or {}

    def read(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        fs, folder = _fs(self.spark, path)
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(T.StructType([*self.schemas[name].fields, T.StructField("batch", T.IntegerType())]))
        return reader.parquet(path) if fs.exists(folder) and fs.listStatus(folder) else None

    def before(self, name: str, batch: int) -> DataFrame | None:
        """What earlier batches have written, or None for the first batch."""
        stored = self.read(name) if batch else None
        return None if stored is None else stored.where(F.col("batch") < batch).drop("batch")

    def unseen(self, name: str, batch: int, rows: DataFrame, key: str) -> DataFrame:
        """The rows whose `key` earlier batches have not written to `name`."""
        stored = self.before(name, batch)
        return rows if stored is None else rows.join(stored.select(key), key, "left_anti")

    def append(self, name: str, batch: int, rows: DataFrame, key: Sequence[str], partition_by: str | None = None) -> DataFrame:
        """Add the rows that an earlier attempt at the same batch has not written; returns all rows of the batch."""
        stored = self.read(name)
        if stored is not None:
            written = stored.where(F.col("batch") == batch).select(*[F.col(k).alias(f"_{k}") for k in key])
            rows = rows.join(written, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_anti").select(*rows.columns)
        # The batch is part of the path, so a batch without rows leaves files with the schema too.
        if partition_by:
            writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        else:
            writer = rows.write
        writer.mode("append").parquet(f"{self.root}/{name}/batch={batch}", compression=COMPRESSION)
        return self.read(name).where(F.col("batch") == batch).drop("batch")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row latest in `order` for every key.

    An aggregate (partial on the map side) rather than a window, so one very common key does not
    land whole in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in payload]).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload])


def upsert_by_key(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Last incoming row per key wins; keys absent from `incoming` keep their stored row.

    `order` columns rank incoming rows and are dropped from the result.
    """
    latest = latest_per_key(incoming, keys, order).drop(*[c for c in order if c not in keys])
    if current is None:
        return latest
    kept = current.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*current.columns))


def first_owner(df: DataFrame, group: Sequence[str], owner: str, order: Sequence[str], alias: str) -> DataFrame:
    """Attach, as `alias`, the `owner` value of the first row (by `order`) of each group.

    Aggregate then join back: the aggregate combines map-side and the join side has one row per
    group, so a hot group is split by adaptive skew handling instead of sorting in one task.
    """
    first = df.groupBy(*group).agg(
        F.min_by(F.col(owner), F.struct(*[F.col(c) for c in order])).alias(alias)
    )
    renamed = first.select(*[F.col(g).alias(f"_g_{g}") for g in group], alias)
    cond = None
    for g in group:
        c = df[g].eqNullSafe(renamed[f"_g_{g}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_g_{g}" for g in group])


def top_n(df: DataFrame, n: int, order: Sequence, position: str = "position", offset: int = 0) -> DataFrame:
    """Rows `offset+1 .. offset+n` by `order`, numbered from `offset+1` in `position`.

    The sort plus limit becomes a per-partition top-n before one small final merge, so only n rows
    per partition move; the numbering window then runs over at most n rows.
    """
    limited = df.orderBy(*order).offset(offset).limit(n) if offset else df.orderBy(*order).limit(n)
    return limited.withColumn(position, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the session's shared checkpoint folder and return it as read from there.

    Cuts the lineage: a lost executor costs only the tasks it was running, and the plan behind `df` runs once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Lines of text files with their numbers, for files that are read in several ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pesoflow.sources.tables import staged

#: The byte-order mark.
_MARK = "\ufeff"


def _files_with_mark(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The files that begin with a byte-order mark. The driver, which lists them for the scan as well, reads three bytes of each."""
    found, jvm = [], spark.sparkContext._jvm
    for name, in files.toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            if [stream.read() for _ in range(3)] == list(_MARK.encode()):
                found.append((name,))
        finally:
            stream.close()
    return spark.createDataFrame(found, "path string")


def _decoded(name: Column) -> Column:
    """A file's name as it is, where Spark gives it as part of a URI."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in `folder`: file_name, line_no (from 1 in each file) and line.

    LF, CR and CRLF end a line. Files are read in ranges of `spark.sql.files.maxPartitionBytes`: a line's number is its
    place in its range plus the lines of the file's earlier ranges, so no file is ever counted by one task alone.
    """
    rows = staged(spark.read.text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), _decoded(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("start")).withColumn("id", F.monotonically_increasing_id()), "lines")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("path", "start").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "path", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.join(ranges, ["path", "start"]).withColumn("line_no", (F.col("before") + F.col("id") - F.col("first") + 1).cast("int"))
    # The reader drops a byte-order mark, which is part of the first line here.
    marked = _files_with_mark(spark, ranges.where("start = 0").select("path")).withColumn("mark", F.lit(_MARK))
    return numbered.join(F.broadcast(marked), "path", "left").select(
        "file_name", "line_no", F.when(F.col("line_no") == 1, F.concat(F.coalesce("mark", F.lit("")), "value")).otherwise(F.col("value")).alias("line"))

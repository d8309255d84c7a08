"""Flat files of token ids with document offsets.

A folder written by `write_token_files` holds, for every shard, two files of the same part number:

  kind=ids/part-N...    the documents' ids, end to end, as little-endian unsigned integers
  kind=index/part-N...  per document two little-endian 64-bit integers: its id and the number of
                        ids in the shard up to its end

Shards and the documents in them are in ascending order of document id. A trainer maps the files into
memory and needs nothing else. Spark's text writer commits them, with a zero byte as its "line end":
the last byte of every chunk is zero anyway, so it is left out and put back by the writer.
"""

from __future__ import annotations

import zlib
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pesoflow.llm.tokenization import id_encoder

#: Stands in the index for a null document id.
NULL_ID = -(1 << 63)
#: Bytes of ids in one chunk handed to the writer.
CHUNK_BYTES = 4_000_000


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2,
                      spacing: str = "leading", dtype: str = "<u2") -> None:
    """Write the ids of `docs` (doc_id, text), each document followed by `end_id`, under `path`.

    A null or empty text is a document of one id. Repeated document ids are written each; a null one
    comes first and reads back as null. Other columns are ignored; an empty table writes no shard.
    """
    width = np.dtype(dtype).itemsize
    end = end_id.to_bytes(width, "little")
    if end[-1]:
        raise ValueError(f"the highest byte of end_id {end_id} in {dtype} must be zero: take a wider dtype")

    def chunks(batches):
        encoder = id_encoder(tokenizer_file, spacing, dtype)
        written, number = 0, 0
        ids, index, size = [], [], 0

        def flush():
            yield pa.RecordBatch.from_arrays(
                [pa.array(["ids", "index"]), pa.array([number, number], pa.int64()),
                 pa.array([b"".join(ids)[:-1], np.array(index, "<i8").tobytes()[:-1]], pa.binary())],
                ["kind", "number", "value"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(encoder.encode(text or "") + end)
                size += len(ids[-1])
                written += len(ids[-1]) // width
                index.append((NULL_ID if doc_id is None else doc_id, written))
                if size >= CHUNK_BYTES:
                    yield from flush()
                    ids, index, size, number = [], [], 0, number + 1
        if ids:
            yield from flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(chunks, "kind string, number long, value binary")
     .sortWithinPartitions("kind", "number")
     .select("kind", F.col("value").cast("string").alias("value"))
     .write.partitionBy("kind").option("lineSep", "\0").option("compression", "none").text(path))


def open_shard(uri: str, dtype: str) -> np.ndarray:
    """A shard's integers: mapped into memory where the path is a mounted folder, read otherwise."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return np.memmap(parts.path, dtype, mode="r")
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with store.open_input_file(inner) as f:
        return np.frombuffer(f.read(), dtype)


def shards(spark: SparkSession, path: str) -> DataFrame:
    """shard, ids_uri, index_uri and base (the ids in all earlier shards) of the files under `path`."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "part-*").load(path)
             .select("path", "length", F.regexp_extract("path", r"kind=(\w+)/part-(\d+)", 1).alias("kind"),
                     F.regexp_extract("path", r"kind=(\w+)/part-(\d+)", 2).cast("long").alias("shard")))
    of = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    both = files.groupBy("shard").agg(of("ids", "path").alias("ids_uri"), of("index", "path").alias("index_uri"),
                                      of("ids", "length").alias("bytes"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0))).drop("bytes")


def read_token_files(spark: SparkSession, path: str, dtype: str = "<u2") -> DataFrame:
    """doc_id, start (ids of all earlier documents), n_tokens and ids_crc32 of every document, as the
    files hold them. The checksum is over the ids as little-endian unsigned 32-bit integers."""
    width = np.dtype(dtype).itemsize

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, index = open_shard(row["ids_uri"], dtype), open_shard(row["index_uri"], "<i8").reshape(-1, 2)
                ends = index[:, 1]
                starts = np.concatenate([[0], ends[:-1]])
                checks = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(index[:, 0]), mask=np.asarray(index[:, 0] == NULL_ID)),
                     pa.array(starts + row["base"] // width, pa.int64()), pa.array(ends - starts, pa.int64()),
                     pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    found = shards(spark, path)
    return (found.repartition(spark.sparkContext.defaultParallelism * 4, "shard")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))

"""Web archives (WARC 1.1): written by Spark's text writer, read back in byte ranges.

A large archive is read by many tasks, each from the first record mark in its range. The mark may also
stand inside a page, so what follows it is only a candidate. A candidate names the offset at which its
successor must begin; those that a chain of successors reaches from the file's start are the records.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pesoflow.llm.staging import sized, staged

MARK, END = "WARC/1.1\r\n", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def base32_sha1(column):
    """The SHA-1 of a binary column in upper-case base 32, from its hexadecimal digits in groups of 40 bits."""
    digits = F.sha1(column)
    groups = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record for every row of `pages` (page_id, url, html) under `path`, a file for each task.

    Of pages with equal html of `least_bytes` bytes or more, that with the smallest page_id is written
    as a response and the others as revisits that refer to it, without the html. Null html is empty.
    A row without page_id is a response under the id "none", unless an equal page has an id. Repeated
    rows are written each; other columns are ignored; an empty table writes no record.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    first = staged(rows.where(F.col("size") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-pages")
    rows = rows.join(sized(first), "digest", "left")
    revisit = F.coalesce(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")), F.lit(False)) & (F.col("size") >= least_bytes)
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    block = F.concat(head, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"{MARK}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), uri(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.lit("urn:none")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), uri(F.col("first")), F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}")))
        .otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "none").text(path)


def parse_head(piece: bytes) -> tuple[dict[str, str], int, int] | None:
    """Header fields, length of the header with its blank line, and length of the block after it; None if
    the piece does not begin with a header."""
    end = piece.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = [x.partition(":") for x in piece[:end].decode("utf-8", "replace").split("\r\n")]
    fields = {name.strip().lower(): value.strip() for name, colon, value in lines if colon}
    length = fields.get("content-length", "")
    return (fields, end + 4, int(length)) if length.isascii() and length.isdigit() and "warc-type" in fields else None


def parse_record(piece: bytes) -> tuple:
    """record_id, record_type, refers_to, payload_digest and payload_bytes of a record with its whole block."""
    fields, start, length = parse_head(piece)
    head, _, payload = piece[start:start + length].partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        http = dict(x.lower().split(b": ", 1) for x in head.split(b"\r\n") if b": " in x)
        digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(http.get(b"content-length", b"0"))
    else:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    return fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-refers-to"), digest, size


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between record marks, with its file and the start of the byte range that it was read in."""
    return (spark.read.option("lineSep", MARK).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
                    F.col("value").cast("binary").alias("piece")))


def _numbered(batches):
    """Batches with every piece's number within its byte range."""
    at, n = None, 0
    for batch in batches:
        numbers = []
        for place in zip(batch.column("file").to_pylist(), batch.column("range").to_pylist()):
            n = n + 1 if place == at else 0
            at = place
            numbers.append(n)
        yield batch, numbers


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """record_id, record_type, refers_to, payload_digest and payload_bytes of every record under `path`.

    Digest and size are those of the full payload: computed from the bytes of a response, taken from the
    header of a revisit. A folder without records gives no rows.
    """
    names = [f.split(" ")[0] for f in FIELDS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64()]

    def candidates(batches):
        for batch, numbers in _numbered(batches):
            found = []
            for piece in batch.column("piece").to_pylist():
                head = parse_head(piece)
                span = head[1] + head[2] if head else None
                whole = head is not None and len(piece) >= span
                found.append((len(piece), None if head is None else len(MARK) + span + len(END), whole,
                              *(parse_record(piece) if whole else [None] * len(names))))
            columns = [pa.array(c, k) for c, k in zip(zip(*found), [pa.int64(), pa.int64(), pa.bool_(), *kinds])]
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("range"), pa.array(numbers, pa.int64()), *columns],
                                             ["file", "range", "number", "size", "span", "whole", *names])

    def numbered(batches):
        for batch, numbers in _numbered(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], ["file", "range", "piece", "number"])

    def joined(group: pa.Table) -> pa.Table:
        parts = group.sort_by("offset").column("piece").to_pylist()
        record = parse_record(MARK.encode().join(parts))
        return pa.table([pa.array([v], k) for v, k in zip(record, kinds)], names)

    in_file = Window.partitionBy("file").orderBy("range", "number")
    pieces = staged(_pieces(spark, path).mapInArrow(
        candidates, f"file string, range long, number long, size long, span long, whole boolean, {FIELDS}"), "archive-pieces")
    # A piece begins after all earlier ones and their marks; its own mark stands just before it.
    placed = pieces.withColumn("offset", F.sum(F.col("size") + len(MARK)).over(in_file) - F.col("size") - 2 * len(MARK))
    following = Window.partitionBy("file").orderBy("offset")
    chained = (placed.where("span is not null and offset >= 0").withColumn("next", F.col("offset") + F.col("span"))
               .withColumn("breaks", (~F.lag("next").over(following).eqNullSafe(F.col("offset"))).cast("int"))
               .withColumn("run", F.sum("breaks").over(following)))
    chained = staged(chained.drop("breaks"), "archive-chains")
    true = _reached(chained)

    spans = placed.select("file", "range", "number", "offset").join(
        true.where("not whole").select(F.col("file").alias("_file"), F.col("offset").alias("start"), "next"),
        (F.col("file") == F.col("_file")) & (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("next"))).drop("_file", "next")
    spans = staged(spans, "archive-spans")
    records = true.where("whole").select(*names)
    if spans.isEmpty():
        return records
    parts = (_pieces(spark, path).mapInArrow(numbered, "file string, range long, piece binary, number long")
             .join(sized(spans), ["file", "range", "number"]))
    return records.unionByName(parts.groupBy("file", "start").applyInArrow(joined, FIELDS))


def _reached(chained: DataFrame) -> DataFrame:
    """The candidates that successors reach from their file's start, by pointer jumping.

    Candidates that follow each other without a gap form a run and are passed in one step, so the number
    of rounds grows with the logarithm of the number of marks inside pages, not of records.
    """
    ends = chained.groupBy("file", "run").agg(F.max_by("next", "offset").alias("entry"))
    entered = chained.select("file", F.col("run").alias("to"), F.col("offset").alias("entry"))
    hops = staged(ends.join(entered, ["file", "entry"]).select("file", "run", "to", "entry"), "archive-hops")
    reached = staged(chained.where("offset = 0").select("file", "run", F.col("offset").alias("entry")), "archive-reached")
    while True:
        further = (reached.select("file", "run").join(hops, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
                   .join(reached, ["file", "run", "entry"], "left_anti").distinct())
        further = staged(further, "archive-reached")
        if further.isEmpty():
            break
        reached = reached.unionByName(further)
        onward = hops.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("at"))
        hops = staged(hops.join(onward, ["file", "to"]).select("file", "run", F.col("last").alias("to"), F.col("at").alias("entry"))
                      , "archive-hops").unionByName(hops)
    first = reached.groupBy("file", "run").agg(F.min("entry").alias("entry"))
    return chained.join(first, ["file", "run"]).where("offset >= entry")

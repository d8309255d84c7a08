"""Packing tokenized documents into sequences of one fixed length."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.staging import staged
from pesoflow.llm.tokenization import id_encoder

#: Sequences that a task keeps open at a time.
OPEN_WINDOWS = 64
#: Tokens of unfinished sequences that one task merges.
MERGED_TOKENS = 8_000_000
ID_BYTES = 4

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "closed boolean, ids binary")


class Window:
    """One sequence being filled: pieces of documents, end to end."""

    def __init__(self, length: int):
        self.room, self.pieces = length, []

    def add(self, doc_id, start: int, doc_tokens: int, ids: bytes) -> None:
        self.pieces.append((doc_id, start, doc_tokens, ids))
        self.room -= len(ids) // ID_BYTES


class Rows:
    """Finished windows as record batches of about 8 MB, numbered within the task."""

    def __init__(self, first_id: int):
        self.next_id, self.rows, self.size = first_id, [], 0

    def add(self, window: Window, closed: bool = True) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in window.pieces:
            n = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, n, doc_tokens, self.next_id, offset, closed, ids))
            offset += n
            self.size += len(ids) + 64
        self.next_id += 1

    def batches(self, all_rows: bool = False):
        if self.rows and (all_rows or self.size > 8_000_000):
            names = [c.split(" ")[0] for c in PIECES.split(", ")]
            kinds = [pa.int64()] * 6 + [pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*self.rows), kinds)], names)
            self.rows, self.size = [], 0


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2,
         spacing: str = "dropped", open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack the token ids of `docs` (doc_id, text), each followed by `end_id`, into sequences.

    Returns one row per piece: doc_id, start (the document's ids before it), length, doc_tokens,
    sequence_id, offset (within the sequence, gapless from 0), ids (little-endian unsigned 32-bit).

    A document fills whole sequences first. What remains goes to the open window that it fits most
    tightly; if it fits none, the fullest window is finished and a new one opened, so a task holds
    `open_windows` windows at most, whatever its input. Windows still open at a task's end are merged
    across tasks, cutting pieces wherever a sequence is full; only the last sequence of each merging
    task stays short.

    A null or empty text is a document of one id, `end_id`. Repeated rows are packed each; other
    columns are ignored; an empty table gives no rows.
    """

    def fill(batches):
        encoder = id_encoder(tokenizer_file, spacing)
        end = end_id.to_bytes(ID_BYTES, "little")
        done = Rows(TaskContext.get().partitionId() << 32)
        windows: list[Window] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total, start = len(ids) // ID_BYTES, 0
                while total - start >= length:
                    whole = Window(length)
                    whole.add(doc_id, start, total, ids[start * ID_BYTES:(start + length) * ID_BYTES])
                    done.add(whole)
                    start += length
                if start < total:
                    fitting = [w for w in windows if w.room >= total - start]
                    if fitting:
                        window = min(fitting, key=lambda w: w.room)
                    else:
                        if len(windows) >= open_windows:
                            fullest = min(windows, key=lambda w: w.room)
                            windows.remove(fullest)
                            done.add(fullest)
                        window = Window(length)
                        windows.append(window)
                    window.add(doc_id, start, total, ids[start * ID_BYTES:])
                    if not window.room:
                        windows.remove(window)
                        done.add(window)
                yield from done.batches()
        for window in windows:
            done.add(window, closed=False)
        yield from done.batches(all_rows=True)

    def merge(batches):
        done = Rows((TaskContext.get().partitionId() + (1 << 30)) << 32)
        window = Window(length)
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids")]
            for doc_id, start, total, ids in zip(*columns):
                while ids:
                    part, ids = ids[:window.room * ID_BYTES], ids[window.room * ID_BYTES:]
                    window.add(doc_id, start, total, part)
                    start += len(part) // ID_BYTES
                    if not window.room:
                        done.add(window)
                        window = Window(length)
            yield from done.batches()
        if window.pieces:
            done.add(window)
        yield from done.batches(all_rows=True)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    filled = staged(rows.mapInArrow(fill, PIECES), "packed")
    unfinished = filled.where(~F.col("closed"))
    tokens = unfinished.agg(F.sum("length")).first()[0] or 0
    merged = (unfinished.repartition(math.ceil(tokens / MERGED_TOKENS) or 1, "sequence_id")
              .sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, PIECES))
    return filled.where("closed").unionByName(merged).drop("closed")

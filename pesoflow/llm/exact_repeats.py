"""Runs of words that documents repeat exactly, without a miss.

Every window of words has an anchor: of the shorter runs inside it, the one with the lowest hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so anchors are few. Those that only one text has are left
out first, by a filter of fixed size; all windows of the others are then brought together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesoflow.llm.packs import packed, repeated, unpacked
from pesoflow.llm.wordcodes import U64, Words, in_batches, in_step, runs

#: Bits of the filter that every task loads (16 MB).
FILTER_BITS = 1 << 27
#: Windows that a task packs at a time, and how often one must occur there to be matched on the spot.
PACKED, FREQUENT = 1 << 20, 256


def least_of(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every `span` consecutive values."""
    n, width = len(values) - span + 1, 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[span - width:span - width + n])


def windows(found: Words, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of `words` words: the text's number, the position, the code and the anchor."""
    whole = runs(found.codes, words)
    if not len(whole):
        none = np.zeros(0, np.int64)
        return none, none, whole, whole
    part = (words + 1) // 2
    anchor = least_of(runs(found.codes, part), words - part + 1)
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    at = np.flatnonzero(text[:len(whole)] == text[words - 1:])
    return text[at], at - found.bounds[text[at]], whole[at], anchor[at]


def met(code: np.ndarray, doc: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Each window matched with the equal one in the smallest document; neighbouring matches are one row of both
    documents, both positions and the number of windows."""
    order = np.lexsort((at, doc, code))
    code, doc, at = code[order], doc[order], at[order]
    first = np.ones(len(code), bool)
    first[1:] = code[1:] != code[:-1]
    hub = np.maximum.accumulate(np.where(first, np.arange(len(code)), 0))
    linked = doc != doc[hub]
    doc, other, x, y = doc[linked], doc[hub][linked], at[linked].astype(np.int64), at[hub][linked].astype(np.int64)
    order = np.lexsort((x, x - y, other, doc))
    doc, other, x, y = doc[order], other[order], x[order], y[order]
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(other) != 0) | (np.diff(x) != 1) | (np.diff(y) != 1)
    start = np.flatnonzero(new)
    return [doc[start], other[start], x[start], y[start], np.diff(np.append(start, len(doc)))]


def shared_anchors(rows: DataFrame, words: int) -> np.ndarray:
    """A filter, as bytes, of the anchors that several texts of `rows` (text) have; some others pass it, too."""

    def count(batches):
        for batch in batches:
            for _, found in in_batches(batch.column("text").to_pylist()):
                text, _, _, anchor = windows(found, words)
                order = np.lexsort((text, anchor))
                text, anchor = text[order], anchor[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                each, n = np.unique(anchor[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), pa.array(n)], ["anchor", "n"])

    several = rows.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    slots = several.select(F.pmod("anchor", F.lit(FILTER_BITS)).alias("slot"))
    held = slots.groupBy(F.expr("slot div 8").alias("place")).agg(F.expr("bit_or(shiftleft(1, cast(slot % 8 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[held["place"].to_numpy()] = held["bits"].to_numpy()
    return bits


def exact_repeats(rows: DataFrame, words: int) -> DataFrame:
    """Every run of `words` words or more that a document of `rows` (doc_id, text, without nulls) repeats exactly, paired
    with the smallest document that has it: doc_id, first_word, n_words, other_id,
    other_first_word and other_n_words.

    A text that repeats itself is matched in step: its first occurrence of a run with the first one elsewhere, its second with
    the second.
    """
    shared = rows.sparkSession.sparkContext.broadcast(shared_anchors(rows, words))
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + characters // (8 * PACKED)

    def window_rows(batches):
        held, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, found in in_batches(batch.column("text").to_pylist()):
                text, at, code, anchor = windows(found, words)
                slot = anchor % U64(FILTER_BITS)
                kept = np.flatnonzero(shared.value[slot >> U64(3)] >> (slot & U64(7)).astype(np.uint8) & np.uint8(1))
                text, at, code, anchor = text[kept], at[kept], code[kept], anchor[kept]
                held.append((in_step(code, text), ids[first + text], at, anchor))
                size += len(at)
                if size >= PACKED:
                    yield from to_meet(held)
                    held, size = [], 0
        if held:
            yield from to_meet(held)

    def to_meet(held):
        code, doc, at, anchor = (np.concatenate(h) for h in zip(*held))
        often = repeated(code, FREQUENT)
        if often.any():
            # Matched here, so that of a very common run only the smallest document goes on.
            common = np.flatnonzero(often)
            own, other, x, y, n = met(code[common], doc[common], at[common])
            yield packed(own.view(U64), buckets, True, own, other, x, y << 32 | n)
            order = common[np.lexsort((at[common], doc[common], code[common]))]
            often[order[np.unique(code[order], return_index=True)[1]]] = False
        rare = ~often
        yield packed(anchor[rare], buckets, False, code[rare].view(np.int64), doc[rare], at[rare], np.zeros(rare.sum(), np.int64))

    def match_rows(table):
        doc, other, x, rest = unpacked(table.filter(table.column("matched")))
        code, own, at, _ = unpacked(table.filter(pc.invert(table.column("matched"))))
        before = [doc, other, x.astype(np.int64), rest >> 32, rest & 0xFFFFFFFF]
        return pa.table([np.concatenate(c) for c in zip(before, met(code, own, at))], names=["doc_id", "other_id", "x", "y", "n"])

    matches = (rows.mapInArrow(window_rows, "bucket long, matched boolean, a binary, b binary, c binary, d binary")
               .groupBy("bucket").applyInArrow(match_rows, "doc_id long, other_id long, x long, y long, n long"))
    pair = ["doc_id", "other_id", "shift"]
    in_order = Window.partitionBy(*pair).orderBy("x")
    reached = F.max(F.col("x") + F.col("n")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    started = matches.withColumn("shift", F.col("x") - F.col("y")).withColumn("new", F.coalesce((F.col("x") > reached).cast("int"), F.lit(1)))
    return started.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*pair, "run").agg(
        F.min("x").alias("first_word"), (F.max(F.col("x") + F.col("n")) - F.min("x") + words - 1).alias("n_words")).select(
        "doc_id", "first_word", "n_words", "other_id", (F.col("first_word") - F.col("shift")).alias("other_first_word"),
        F.col("n_words").alias("other_n_words"))

"""Documents that hold benchmark questions, re-parameterised ones included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.line_templates import digits_in
from pesoflow.llm.staging import sized, staged
from pesoflow.llm.wordcodes import U64, Words, in_batches, mixed, runs, words_of

NUMBER, NAME, UNIT = (U64(0x1111111111111111 * i) for i in (1, 2, 3))
#: Words that are units when they follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs day days week weeks month months "
         "year years hour hours minute minutes second seconds meter meters metre metres gram grams liter liters "
         "mile miles inch inches foot feet dollar dollars euro euros cent cents usd eur percent degrees c f k w kw v a hz")
#: Bits of the filter over the benchmark's windows: 4 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 25


def canonical(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' codes with typed placeholders for numbers, units and names, and which words those are.

    A name is a word that begins with a capital inside a sentence, unless all of it is in capitals.
    """
    chars, starts, ends = found.chars, found.starts, found.ends
    if not len(starts):
        return found.codes, np.zeros(0, bool)
    number = digits_in(found)
    units = np.sort(words_of([UNITS]).codes)
    after_number = np.concatenate([[False], number[:-1]])
    unit = after_number & ~number & (units[np.minimum(np.searchsorted(units, found.codes), len(units) - 1)] == found.codes)
    upper = ((chars >= 65) & (chars <= 90)) | ((chars >= 0xC0) & (chars <= 0xDE) & (chars != 0xD7))
    second = np.minimum(starts + 1, len(chars) - 1)
    title = upper[starts] & ((ends - starts == 1) | ~upper[second])
    between = np.isin(chars, np.frombuffer(".!?:;\n\0\"".encode("utf-32-le"), np.uint32))
    breaks = np.concatenate([[0], np.cumsum(between)])
    inside = np.concatenate([[False], breaks[starts[1:]] == breaks[ends[:-1]]])
    name = title & inside & ~number & ~unit
    codes = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, found.codes)))
    return codes, number | unit | name


def windows(found: Words, i: int, codes: np.ndarray, slots: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and codes of the windows of `length` words of text `i`, and whether a code is of the real words.

    Each window has a code of its real words, so that an exact copy is found whatever it is made of. A
    window of which half or more are no placeholders also has the code of its template.
    """
    a, b = found.bounds[i], found.bounds[i + 1]
    real = mixed(runs(found.codes[a:b], length) ^ NUMBER)
    filled = np.concatenate([[0], np.cumsum(slots[a:b])])
    at = np.flatnonzero(filled[length:] - filled[:-length] <= length // 2) if len(real) else np.zeros(0, np.int64)
    return (np.concatenate([at, np.arange(len(real))]), np.concatenate([runs(codes[a:b], length)[at], real]),
            np.arange(len(at) + len(real)) >= len(at))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, length: int = 8, coverage: float = 0.3) -> DataFrame:
    """One row for each document of `docs` (doc_id, text) and item of `benchmark` (item_id, text) that it
    holds: doc_id, item_id, covered (the share of the item's windows found) and reworded (whether a
    number, name or unit differs from the item's).

    Both sides are reduced to templates: numbers, units and names become typed placeholders, and each
    window of `length` consecutive words is hashed and joined. Windows that are mostly placeholders
    match by their real words only. Windows count for an item only if they
    lie in the document as they do in the item, and only if the document fills the item's placeholders
    consistently: one value of the item always has one value in the document. An item is held if
    `coverage` or more of its windows count; one that a document repeats counts once.

    An item of fewer than `length` words is one window as long as itself. Items without words, null
    texts and rows without doc_id or item_id match nothing. Repeated rows give the rows of one; other
    columns are ignored.
    """

    def parts(texts: list[str | None], lengths) -> list[tuple]:
        """(text's number, windows' length, positions and codes, the text's words, which of them fill
        placeholders) of all texts, for templates and for real words, whose only placeholders are numbers."""
        rows = []
        for first, found in in_batches(texts):
            codes, slots = canonical(found)
            for i in range(len(found.bounds) - 1):
                own = found.of(i)
                span = slice(found.bounds[i], found.bounds[i + 1])
                filled, numbers = slots[span], codes[span] == NUMBER
                for k in lengths(len(own)):
                    at, grams, real = windows(found, i, codes, slots, k)
                    rows.append((first + i, k, at[~real], grams[~real], own, filled))
                    rows.append((first + i, k, at[real], grams[real], own, numbers))
        return rows

    def as_batch(ids, rows, name):
        out = []
        for i, k, at, grams, own, filled in rows:
            for p, g in zip(at.tolist(), grams.view(np.int64).tolist()):
                out.append((ids[i], p, g, own[p:p + k][filled[p:p + k]].view(np.int64).tolist()))
        columns = list(zip(*out)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64() if name == "doc_id" else pa.string()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.int64()))],
            [name, "at", "gram", "slots"])

    def item_windows(batches):
        for batch in batches:
            rows = parts(batch.column("text").to_pylist(), lambda n: [min(n, length)] if n else [])
            yield as_batch(batch.column("item_id").to_pylist(), rows, "item_id")

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    wanted = staged(items.where("item_id is not null and text is not null").dropDuplicates(["item_id", "text"])
                    .mapInArrow(item_windows, "item_id string, at long, gram long, slots array<long>"), "item-windows")
    spark = docs.sparkSession
    bits = np.zeros(FILTER_BITS // 64, U64)
    for r in (wanted.select(F.expr(f"pmod(gram, {FILTER_BITS})").alias("bit"))
              .groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
              .toLocalIterator()):
        bits[r.word] = np.int64(r.bits).view(U64)
    kept_bits = spark.sparkContext.broadcast(bits)
    short = [r.n for r in items.select(F.size(F.split(F.trim("text"), r"[^\p{L}\p{M}\p{N}]+")).alias("n"))
             .where(F.col("n") <= length + 2).distinct().collect()]
    lengths = list(range(1, length + 1)) if short else [length]

    def document_windows(batches):
        passing = kept_bits.value
        for batch in batches:
            rows = []
            for i, k, at, grams, own, filled in parts(batch.column("text").to_pylist(), lambda n: [k for k in lengths if k <= n]):
                bit = grams & U64(FILTER_BITS - 1)
                hit = (passing[bit >> U64(6)] >> (bit & U64(63))) & U64(1) == 1
                if hit.any():
                    rows.append((i, k, at[hit], grams[hit], own, filled))
            yield as_batch(batch.column("doc_id").to_pylist(), rows, "doc_id")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = (texts.where("doc_id is not null and text is not null")
             .mapInArrow(document_windows, "doc_id long, at long, gram long, slots array<long>"))
    totals = wanted.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    matches = staged(found.join(sized(wanted.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})), "gram")
                     .withColumn("offset", F.col("at") - F.col("item_at")), "window-matches")
    place = ["doc_id", "item_id", "offset"]
    values = (matches.where(F.size("slots") > 0).select(*place, F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
              .groupBy(*place, "s.item_slots").agg(F.min("s.slots").alias("low"), F.max("s.slots").alias("high"))
              .groupBy(*place).agg(F.bool_and(F.col("low") == F.col("high")).alias("consistent"),
                                   F.bool_or(F.col("low") != F.col("item_slots")).alias("differs")))
    return (matches.join(values, place, "left").where(F.coalesce("consistent", F.lit(True)))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("item_at").alias("n"), F.bool_or(F.coalesce("differs", F.lit(False))).alias("reworded"))
            .join(sized(staged(totals, "item-totals")), "item_id")
            .select("doc_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType).alias("item_id"), (F.col("n") / F.col("windows")).alias("covered"), "reworded")
            .where(F.col("covered") >= coverage))

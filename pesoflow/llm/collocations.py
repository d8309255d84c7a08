"""Collocations: phrases whose words stand together far more often than their parts would suggest.

Phrases are counted in two passes over the texts. The first one reads every phrase as a code and keeps a
Misra-Gries summary for each hash partition of the codes. A summary's capacity exceeds the partition's mass
divided by the threshold, so what it subtracts from any count stays below the threshold and every frequent
phrase survives, together with a few rare ones. What survives is sent to the tasks as a filter of fixed size.
The second pass counts the phrases that pass it exactly, by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesoflow.llm.staging import staged
from pesoflow.llm.wordcodes import BASE, INVERSE, U64, mixed, powers

#: Longest phrase, in words.
LONGEST = 5
#: Text bytes behind one hash partition of codes.
PARTITION_BYTES = 32 << 20
#: How many times the mass divided by the threshold a summary can hold. Its error is the threshold divided by this.
SLACK = 4
#: Text bytes handled in one go.
GROUP_BYTES = 4 << 20
#: Codes that a task gathers before it sorts them, and counts that a summary gathers before it merges them.
GATHERED, MERGED = 4_000_000, 500_000
#: Phrases that a task gathers, with repeats, before it adds up their counts.
LISTED = 1_000_000
#: Bits of the filter that every task of the second pass loads (32 MB).
FILTER_BITS = 1 << 28

#: Columns of counted phrases.
COUNTED = ["part", "lang", "phrase", "n"]
HALF, LOW = U64(32), U64(0xFFFFFFFF)

#: What each byte is: 1 ends a piece, 2 stands between words, 0 belongs to a word.
KINDS = np.zeros(256, np.uint8)
KINDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 1
KINDS[[ord(c) for c in " \t"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Phrases:
    """All phrases of a few texts: codes by length, and the texts with one space after every word.

    `of_text` is the number of each text's language, `langs` has a code for each language.
    """

    def __init__(self, texts: list[bytes], of_text: np.ndarray, langs: np.ndarray):
        raw = LOWER[np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)]
        kinds = KINDS[raw]
        inside = kinds == 0
        after = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.piece = np.cumsum(kinds == 1, dtype=np.int64)[after - 1]
        self.lang = of_text[np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), after, side="right")]
        self.langs = langs
        kept = inside.copy()
        kept[after] = True
        self.text = np.where(inside, raw, np.uint8(32))[kept]
        self.ends = np.flatnonzero(self.text == 32)
        self.starts = np.concatenate([[0], self.ends + 1])[:-1]
        size = 1 << max(20, len(self.text).bit_length())
        sums = np.zeros(len(self.text) + 1, U64)
        np.cumsum((self.text.astype(U64) + U64(1)) * powers(BASE, size)[:len(self.text)], out=sums[1:])
        self.words = mixed((sums[self.ends] - sums[self.starts]) * powers(INVERSE, size)[self.starts])

    def codes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The code of every phrase of `length` words, and the number of its first word."""
        n = len(self.words) - length + 1
        if n <= 0:
            return np.zeros(0, U64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.piece[:n] == self.piece[length - 1:])
        total = self.langs[self.lang[at]] + U64(length)
        for j in range(length):
            total = total * U64(BASE) + self.words[at + j]
        return mixed(total), at

    def texts_of(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of `length` words that begin at the words `at`."""
        first, last = self.starts[at], self.ends[at + length - 1]
        offsets = np.concatenate([[0], np.cumsum(last - first)])
        chars = self.text[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], last - first)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars))


def phrases_of(batch: pa.RecordBatch) -> Iterator[tuple[Phrases, pa.Array]]:
    """The phrases of consecutive groups of texts (columns text and lang), and the names of their languages."""
    column = batch.column("lang").dictionary_encode()
    names, of_text = column.dictionary, column.indices.to_numpy(zero_copy_only=False)
    langs = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names.to_pylist()], U64)
    texts, group, first, size = batch.column("text"), [], 0, 0
    for i in range(len(texts)):
        group.append(texts[i].as_buffer().to_pybytes())
        size += len(group[-1]) + 1
        if size >= GROUP_BYTES or i == len(texts) - 1:
            yield Phrases(group, of_text[first:i + 1], langs), names
            group, first, size = [], i + 1, 0


def counted(entries: np.ndarray) -> np.ndarray:
    """Entries of 32 bits of code and 32 of count, one for each code, in ascending order."""
    if not len(entries):
        return entries
    entries = np.sort(entries)
    codes = entries >> HALF
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return (codes[first] << HALF) | np.minimum(np.add.reduceat(entries & LOW, first), LOW)


def partition_of(codes: np.ndarray, partitions: int) -> np.ndarray:
    """The hash partition of each code, by its upper half; the lower half tells it from the others there."""
    return ((codes >> HALF) * U64(partitions)) >> HALF


def code_counts(partitions: int):
    """Counts the codes of a task's phrases; one row for each hash partition and `GATHERED` codes."""
    def rows(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        codes = np.sort(np.concatenate(gathered))
        bounds = np.searchsorted(partition_of(codes, partitions), np.arange(partitions + 1, dtype=U64))
        for p in np.flatnonzero(np.diff(bounds)):
            entries = counted((codes[bounds[p]:bounds[p + 1]] << HALF) | U64(1))
            yield pa.record_batch([pa.array([p], pa.int32()), pa.array([entries.tobytes()])], names=["part", "entries"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for phrases, _ in phrases_of(batch):
                for length in range(1, LONGEST + 1):
                    gathered.append(phrases.codes(length)[0])
                    size += len(gathered[-1])
                if size >= GATHERED:
                    yield from rows(gathered)
                    gathered, size = [], 0
        if size:
            yield from rows(gathered)

    return count


class Summary:
    """A Misra-Gries summary that the counts of other tasks are merged into.

    A count is lowered by `error` in all at most. Where that would come to half the threshold, the capacity
    is doubled instead, so nothing that reaches the threshold is ever lost.
    """

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold, self.error = capacity, threshold, 0
        self.entries = np.zeros(0, U64)

    def merge(self, others: list[np.ndarray]) -> None:
        self.entries = counted(np.concatenate([self.entries, *others]))
        while len(self.entries) > self.capacity:
            counts = self.entries & LOW
            lowered = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            if 2 * (self.error + int(lowered)) > self.threshold:
                self.capacity *= 2
                continue
            self.error += int(lowered)
            self.entries = self.entries[counts > lowered] - lowered

    def frequent(self) -> np.ndarray:
        """Codes that may have reached the threshold."""
        return self.entries[(self.entries & LOW) + U64(self.error) >= U64(self.threshold)] >> HALF


def frequent_bits(capacity: int, threshold: int, bits: int):
    """Merges the counts of each hash partition and marks the codes that may be frequent in `bits` bits."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The counts are read where Arrow holds them, without a copy.
        rows = ((part.as_py(), np.frombuffer(entries.as_buffer(), U64))
                for batch in batches for part, entries in zip(batch.column("part"), batch.column("entries")))
        for part, group in groupby(rows, key=lambda row: row[0]):
            summary, gathered, size = Summary(capacity, threshold), [], 0
            for _, entries in group:
                gathered.append(entries)
                size += len(entries)
                if size >= MERGED:
                    summary.merge(gathered)
                    gathered, size = [], 0
            summary.merge(gathered)
            marked = np.zeros(bits, bool)
            marked[summary.frequent() % U64(bits)] = True
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(marked).tobytes()])], names=["part", "bits"])

    return merge


def slot_of(codes: np.ndarray, partitions: int, bits: int) -> np.ndarray:
    """The bit that stands for each code in the filter, where every hash partition has `bits` bits."""
    return partition_of(codes, partitions) * U64(bits) + (codes & LOW) % U64(bits)


def added_up(tables: list[pa.Table]) -> pa.Table:
    """Counts of the same phrase and language added up."""
    return pa.concat_tables(tables).group_by(["part", "lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(COUNTED)


def exact_counts(marked, partitions: int, bits: int):
    """Counts the phrases that pass the filter by language and text; one row of lists for each hash partition and `LISTED` phrases."""
    def passing(phrases: Phrases, names: pa.Array, length: int) -> pa.Table:
        codes, at = phrases.codes(length)
        slot = slot_of(codes, partitions, bits)
        passed = np.flatnonzero((marked.value[slot >> U64(3)] << (slot & U64(7)).astype(np.uint8)) & np.uint8(128))
        passed = passed[np.argsort(codes[passed], kind="stable")]
        codes, at = codes[passed], at[passed]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
        return pa.table([partition_of(codes[first], partitions).astype(np.int32), names.take(pa.array(phrases.lang[at[first]])),
                         phrases.texts_of(at[first], length), np.diff(np.append(first, len(codes)))], names=COUNTED)

    def lists(tables: list[pa.Table]) -> pa.RecordBatch:
        table = added_up(tables).sort_by("part").combine_chunks()
        parts, first = np.unique(table["part"].to_numpy(), return_index=True)
        offsets = pa.array(np.append(first, len(table)).astype(np.int32))
        column = lambda name: pa.ListArray.from_arrays(offsets, pa.concat_arrays(table[name].chunks))
        return pa.record_batch([pa.array(parts), column("lang"), column("phrase"), column("n")], names=COUNTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, size = [], 0
        for batch in batches:
            for phrases, names in phrases_of(batch):
                tables += [passing(phrases, names, length) for length in range(1, LONGEST + 1)]
                size += sum(map(len, tables[-LONGEST:]))
                if size >= LISTED:
                    yield lists(tables)
                    tables, size = [], 0
        if size:
            yield lists(tables)

    return count


def merged_counts(threshold: int):
    """Adds up the lists of all tasks and returns the phrases that reach the threshold."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, size = [], 0
        for batch in batches:
            lists = [batch.column(name) for name in COUNTED[1:]]
            part = batch.column("part").take(lists[0].value_parent_indices())
            tables.append(pa.table([part, *(c.flatten() for c in lists)], names=COUNTED))
            size += len(tables[-1])
            if size >= LISTED:
                tables, size = [added_up(tables)], 0
        if tables:
            total = added_up(tables)
            yield from total.filter(pc.greater_equal(total["n"], threshold)).select(COUNTED[1:]).to_batches()

    return merge


def frequent_phrases(docs: DataFrame, threshold: int) -> DataFrame:
    """Every phrase of 1 to 5 words that occurs `threshold` times in its language: lang, phrase, words, n.

    `docs` has the columns text and lang, without nulls.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 + size // PARTITION_BYTES
    bits = FILTER_BITS // partitions // 8 * 8
    # A word takes two bytes at least, and begins one phrase of each length.
    capacity = 1 + SLACK * LONGEST * min(size, PARTITION_BYTES) // 2 // threshold
    counts = docs.mapInArrow(code_counts(partitions), "part int, entries binary")
    merged = counts.repartition(partitions, "part").sortWithinPartitions("part").mapInArrow(
        frequent_bits(capacity, threshold, bits), "part int, bits binary")
    table = np.zeros(partitions * bits // 8, np.uint8)
    # One slice of the filter for each hash partition: `FILTER_BITS` bits in all, however large the corpus.
    for part, marked in merged.collect():
        table[part * bits // 8:(part + 1) * bits // 8] = np.frombuffer(marked, np.uint8)
    lists = docs.mapInArrow(exact_counts(spark.sparkContext.broadcast(table), partitions, bits),
                            "part int, lang array<string>, phrase array<string>, n array<long>")
    exact = lists.repartition(partitions, "part").mapInArrow(merged_counts(threshold), "lang string, phrase string, n long")
    return exact.withColumn("words", F.regexp_count("phrase", F.lit(" ")) + 1)


def collocations(docs: DataFrame, threshold: int = 100, top: int = 2000, covered: int = 100) -> DataFrame:
    """The `top` phrases of 2 to 5 words of every language, by how much more often they occur than by chance.

    Texts are split into pieces at punctuation and line ends and into words at spaces and tabs, with A to Z
    in lower case. A phrase counts once for every place where it stands within a piece. It needs `threshold`
    occurrences, and is dropped if a longer phrase around it has `covered` percent of them.

    Cut in two, a phrase of `a` occurrences has parts of `l` and `r`; with `n` words in the language its score
    is 1000 * a * n / (l * r), rounded down, at the cut where that is lowest (the earliest such cut).

    Returns lang, rank, phrase, a, l, r, n and score. A null language is `und`, a null text is empty. Repeated
    rows count again. An empty table, or one without a phrase that is frequent enough, gives no rows. Columns
    other than text and lang are not read.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    found = staged(frequent_phrases(docs, threshold), "phrases")
    pieces = F.regexp_count(F.col("text"), F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+"))
    totals = docs.groupBy("lang").agg(F.sum(pieces.cast("long")).alias("total"))

    longer = found.where("words > 2").select(
        "lang", F.explode(F.array(F.regexp_replace("phrase", " [^ ]+$", ""), F.regexp_replace("phrase", "^[^ ]+ ", ""))).alias("phrase"),
        F.col("n").alias("around"))
    # Phrases two or more words longer need no look: what lies between them and this one is as frequent as they are.
    around = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = found.where("words > 1").join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < covered * F.col("n"), F.lit(True)))

    cut = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring(phrase, length(first) + 2)"))
    of_part = lambda part, n: found.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    scored = parts.join(of_part("first", "l"), ["lang", "first"]).join(of_part("rest", "r"), ["lang", "rest"]).join(
        F.broadcast(totals), "lang").withColumn("score", F.expr(
            "(1000 * cast(a as decimal(20,0)) * cast(total as decimal(14,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

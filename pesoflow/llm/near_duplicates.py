"""Documents that are nearly the same text, found by order min-hashing."""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.components import connected_components
from pesoflow.llm.staging import sized, staged
from pesoflow.llm.wordcodes import BASE, U64, in_batches, mixed, occurrences, runs

#: Sketches of a document, and the shingles that each one samples. Two documents with a similarity of 0.8
#: agree in one sketch with a probability of about 0.41, so in none of 24 with one of 3 in a million.
SKETCHES, SAMPLED = 24, 4

#: Orders by which buckets choose their hubs.
HUBS = 6

#: Texts of a bucket that are compared with each other in one go, and shingles counted at a time.
BLOCK, COLUMNS = 256, 8192


def shingles(codes: np.ndarray, words: int) -> np.ndarray:
    """A document's shingles of `words` words in text order, repeated ones numbered; a shorter
    document is one shingle."""
    if 0 < len(codes) < words:
        return runs(codes, len(codes))
    return occurrences(runs(codes, words))


def text_code(codes: np.ndarray) -> np.uint64:
    """One code for all words of a text in their order."""
    at = mixed(np.arange(1, len(codes) + 1, dtype=U64)) | U64(1)
    return mixed((codes * at).sum(keepdims=True))[0]


def sketches(grams: np.ndarray) -> np.ndarray:
    """Order min-hash: each sketch takes the shingles with the smallest hashes under its own seed and
    keeps them in text order, so texts with the same shingles in another order differ."""
    taken = min(SAMPLED, len(grams))
    seeds = mixed(np.arange(1, SKETCHES + 1, dtype=U64))
    rows = max(1, (1 << 17) // len(grams))
    keys = []
    for first in range(0, SKETCHES, rows):
        own = seeds[first:first + rows]
        hashes = mixed(grams ^ own[:, None])
        at = np.argpartition(hashes, taken - 1, axis=1)[:, :taken]
        chosen = grams[np.sort(at, axis=1)]
        key = own.copy()
        for j in range(taken):
            key = mixed(key * U64(BASE) + chosen[:, j])
        keys.append(key)
    return np.concatenate(keys)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that an alignment of two texts matches in order, over all their shingles; 0 if below `least`.

    Texts this similar have few unmatched shingles, so all matches lie in a narrow band around the
    diagonal; matches outside it are left out before the longest increasing chain is sought.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(at_a) < least * (total - len(at_a)):
        return 0.0
    band = (1 - least) * total / (1 + least)
    near = np.abs(at_a - at_b) <= band + 1
    in_order = at_b[near][np.argsort(at_a[near])]
    if len(in_order) and not (np.diff(in_order) > 0).all():
        chain: list[int] = []
        for x in in_order.tolist():
            i = bisect_left(chain, x)
            chain[i:i + 1] = [x]
        matched = len(chain)
    else:
        matched = len(in_order)
    value = matched / (total - matched) if total else 0.0
    return value if value >= least else 0.0


def common_shingles(grams: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of the texts have in common."""
    together = np.concatenate(grams)
    text = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, code, times = np.unique(together, return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    shared = times[code] > 1
    text, code = text[shared], rank[code[shared]]
    order = np.argsort(code, kind="stable")
    text, code = text[order], code[order]
    common = np.zeros((len(grams), len(grams)), np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        a, b = np.searchsorted(code, [first, first + COLUMNS])
        held = np.zeros((len(grams), COLUMNS), np.float32)
        held[text[a:b], code[a:b] - first] = 1
        common += held @ held.T
    return common


def class_links(grams: list[np.ndarray], classes: np.ndarray, sides: np.ndarray | None, least: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all classes which similar texts connect, if given between
    different `sides` only. Texts with too few common shingles can't be similar and aren't aligned."""
    common, sizes = common_shingles(grams), np.array([len(g) for g in grams])
    classes = np.unique(classes, return_inverse=True)[1]
    possible = np.triu((common >= least * (sizes[:, None] + sizes - common) - 0.01) & (classes[:, None] != classes), 1)
    if sides is not None:
        possible &= sides[:, None] != sides
    found = []
    for x, y in np.argwhere(possible).tolist():
        if classes[x] != classes[y] and aligned_similarity(grams[x], grams[y], least) > 0:
            found.append((x, y))
            classes[classes == classes[y]] = classes[x]
    return found


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of its class) for every row of `docs` (doc_id, text).

    A class holds the documents that links connect; two documents are linked if the shingles of
    `words` words that an alignment matches are at least `similarity` of all shingles of both.

    Documents with the same words count as one text from the start. Texts that agree in a sketch share a
    bucket, and each is first aligned with its bucket's hub. Half of the buckets take the text that meets
    most others, which finds the original of many copies; the rest choose by `HUBS` different orders. That
    joins most classes with few alignments. Buckets that still hold several classes are then compared in
    full, in blocks spread over the tasks, so no pair of a bucket that could join two classes is left out.

    Texts without words are alike if they are equal but for white space; a null text is empty. A row
    without doc_id takes part, but a class of only such rows has a null class_id. Repeated rows are
    returned each; other columns are ignored.
    """

    def sign(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            marks, keys = np.zeros(len(texts), U64), []
            for first, found in in_batches(texts):
                for i in range(len(found.bounds) - 1):
                    codes = found.of(i)
                    if len(codes):
                        marks[first + i] = text_code(codes)
                        keys.append(sketches(shingles(codes, words)).view(np.int64))
                    else:
                        blank = (texts[first + i] or "").split()
                        marks[first + i] = int.from_bytes(blake2b(" ".join(blank).encode(), digest_size=8).digest(), "little")
                        keys.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(marks.view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "mark", "keys"])

    def word_codes(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            marks, codes = [], []
            for _, found in in_batches(texts):
                for i in range(len(found.bounds) - 1):
                    own = found.of(i)
                    if len(own):
                        marks.append(text_code(own))
                        codes.append(own.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(marks, U64).view(np.int64)), pa.array(codes, pa.binary())], ["mark", "codes"])

    def align(batches):
        for batch in batches:
            grams = [[shingles(np.frombuffer(x.as_py(), "<u4").astype(U64), words) for x in batch.column(c)]
                     for c in ("codes_a", "codes_b")]
            alike = pa.array([aligned_similarity(a, b, similarity) > 0 for a, b in zip(*grams)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(alike)

    def link_classes(table):
        """Links between the classes that two blocks of a bucket hold, or one block with itself."""
        marks, classes, own = (table.column(c).to_numpy() for c in ("mark", "class", "own"))
        found = []
        if (classes != classes[0]).any():
            grams = [shingles(np.frombuffer(x.as_py(), "<u4").astype(U64), words) for x in table.column("codes")]
            across = table.column("i")[0] != table.column("j")[0]
            found = class_links(grams, classes, own if across else None, similarity)
        return pa.table({"a": pa.array([marks[x] for x, _ in found], pa.int64()), "b": pa.array([marks[y] for _, y in found], pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = staged(rows.mapInArrow(sign, "doc_id long, mark long, keys array<long>"), "sketches")

    member = signed.select("mark", F.explode("keys").alias("key")).distinct()
    buckets = staged(member.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    member = member.join(buckets, "key")
    met = staged(member.groupBy("mark").agg(F.sum("n").alias("met")), "candidates")
    member = staged(member.join(met, "mark"), "bucket-members")
    texts = staged(rows.mapInArrow(word_codes, "mark long, codes binary").join(sized(met.select("mark")), "mark", "left_semi")
                   .dropDuplicates(["mark"]), "candidate-texts")

    order = F.when(F.col("key") % 2 == 0, -F.col("met")).otherwise(F.xxhash64("mark", F.pmod("key", F.lit(HUBS))))
    hubs = member.groupBy("key").agg(F.min_by("mark", F.struct(order, "mark")).alias("hub"))
    pairs = staged(member.join(hubs, "key").where("mark <> hub")
                   .select(F.least("hub", "mark").alias("a"), F.greatest("hub", "mark").alias("b")).distinct(), "hub-pairs")
    side = lambda name: texts.select(F.col("mark").alias(name), F.col("codes").alias(f"codes_{name}"))
    links = (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "codes_a", "codes_b")
             .mapInArrow(align, "a long, b long"))
    found = staged(connected_components(links, "a", "b"), "hub-classes")

    placed = (member.join(found, F.col("mark") == F.col("node"), "left")
              .select("key", "n", "mark", F.coalesce("component", "mark").alias("class")))
    split = staged(placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                   .where("low <> high").select("key"), "split-buckets")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("mark"), F.col("blocks"))
    met_in_blocks = (placed.join(sized(split), "key").withColumn("blocks", blocks).withColumn("own", own)
                     .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                     .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "mark", "class"))
    more = (met_in_blocks.join(texts, "mark").groupBy("key", "i", "j").applyInArrow(link_classes, "a long, b long"))
    found = connected_components(more.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))), "a", "b")
    of_row = (signed.select("doc_id", "mark").join(found, F.col("mark") == F.col("node"), "left")
              .select("doc_id", F.coalesce("component", "mark").alias("component")))
    classes = of_row.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return of_row.join(classes, "component").select("doc_id", "class_id")

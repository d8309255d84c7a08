"""Token counts of whole documents."""

from __future__ import annotations

import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.tokenization import PieceCounter

#: Words whose lengths every task gets ready-made.
FREQUENT_WORDS = 32_768
#: Distinct words a task counts before it forgets those seen once, and the longest word it counts.
COUNTED_WORDS, LONGEST_WORD = 500_000, 40

#: The counter of this worker process, kept from task to task with the words it has seen.
_kept: dict[tuple, PieceCounter] = {}


def _worker_counter(model_file: str, run: str, table) -> PieceCounter:
    if (model_file, run) not in _kept:
        _kept.clear()
        _kept[model_file, run] = PieceCounter(model_file, table.value)
    return _kept[model_file, run]


def frequent_words(docs: DataFrame, n: int = FREQUENT_WORDS) -> list[str]:
    """The corpus's most frequent space-separated words, at most `n`.

    Every task counts all of its words and passes on its own `n` most frequent; only those are added
    up. Rare words never leave their task.
    """

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(text.split(" "))
                if len(seen) > COUNTED_WORDS:
                    seen = Counter({w: c for w, c in seen.items() if c > 1})
                    if len(seen) > COUNTED_WORDS // 2:
                        seen = Counter(dict(seen.most_common(COUNTED_WORDS // 2)))
        top = [(w, c) for w, c in seen.most_common(n) if c > 1 and 0 < len(w) <= LONGEST_WORD]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()),
                                          "n": pa.array([c for _, c in top], pa.int64())})

    top = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n))
    return [r.word for r in top.collect()]


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit for every row of `docs` (doc_id, text).

    Looks words up in two tiers: a broadcast table with the lengths of the corpus's frequent words
    (at most `FREQUENT_WORDS` entries), then each worker's cache, which encodes what it misses.
    No word is shuffled for the count itself. A null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows are counted each; other columns are ignored.
    """
    spark = docs.sparkSession
    counter = PieceCounter(model_file)
    ready = {}
    for word in frequent_words(docs):
        if not (word[0].isspace() or word[-1].isspace() or word[-1] == "▁"):
            ready[word] = counter.whole(word)
    table, run = spark.sparkContext.broadcast(ready), uuid.uuid4().hex

    def count(batches):
        pieces = _worker_counter(model_file, run, table)
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.cast(pc.binary_length(text), pa.int64()),
                "n_tokens": pa.array([pieces.count(t) for t in text.to_pylist()], pa.int64()),
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))

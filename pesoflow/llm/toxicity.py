"""A toxicity score for documents, learnt from labelled ones and safe from disguised words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesoflow.llm.disguises import Restorer, character_model, suspects
from pesoflow.llm.staging import sized, staged
from pesoflow.llm.wordcodes import BASE, INVERSE, U64, Words, character_tables, in_batches, mixed, powers, table_size

#: Lengths of the word beginnings that are features beside the whole words.
BEGINNINGS = (4, 5, 6)
#: Toxic documents that a feature must occur in, and the least logarithm of how much likelier it makes them.
LEAST_SEEN, LEAST_LIFT = 4, 0.7
#: Ridge penalty of the regression.
PENALTY = 0.1


class Model(NamedTuple):
    """What a task needs to score texts."""
    characters: np.ndarray    # the character model
    features: np.ndarray      # codes, ascending
    weights: np.ndarray
    bias: float


def text_features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text's number, code) of every word and of the beginnings of longer words, repeats included."""
    lower, _ = character_tables()
    folded = np.where(found.chars > 0xFFFF, found.chars, lower[np.minimum(found.chars, 0xFFFF)])
    size = table_size(len(folded))
    sums = np.zeros(len(folded) + 1, U64)
    np.cumsum((folded.astype(U64) + U64(1)) * powers(BASE, size)[:len(folded)], out=sums[1:])
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    texts, codes = [text], [found.codes]
    for n in BEGINNINGS:
        longer = found.ends - found.starts > n
        at = found.starts[longer]
        codes.append(mixed((sums[at + n] - sums[at]) * powers(INVERSE, size)[at] + U64(n)))
        texts.append(text[longer])
    return np.concatenate(texts), np.concatenate(codes)


def restored_features(texts: list[str | None], restorer: Restorer):
    """Batches of (first text's number, number of texts, text's number in the batch, code), disguised words restored."""
    for first, found in in_batches(texts):
        text, codes = text_features(found)
        doubtful = suspects(found)
        if len(doubtful):
            clear = np.ones(len(found.bounds) - 1, bool)
            clear[doubtful] = False
            parts = [(text[clear[text]], codes[clear[text]])]
            again = [restorer.restore(texts[first + i] or "") for i in doubtful]
            for start, words in in_batches(again):
                t, c = text_features(words)
                parts.append((doubtful[start + t], c))
            text, codes = (np.concatenate(x) for x in zip(*parts))
        yield first, len(found.bounds) - 1, text, codes


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on all documents (doc_id, text) that `labels` (doc_id, toxic 0 or 1) covers.

    Features are all words and word beginnings that are typical of toxic documents. They are counted in Spark,
    and Spark fits the logistic regression over them; the driver holds one number per feature.
    """
    characters = character_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(characters)
    chosen = staged(labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
                    .where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"]), "labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = staged(texts.join(sized(chosen), "doc_id"), "labelled-documents")

    def count(batches):
        restorer = Restorer(shared.value)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, n, text, codes in restored_features(batch.column("text").to_pylist(), restorer):
                order = np.lexsort((text, codes))
                text, codes = text[order], codes[order]
                new = np.ones(len(codes), bool)
                new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
                code, at, times = np.unique(codes[new], return_inverse=True, return_counts=True)
                positive = np.bincount(at, toxic[first + text[new]], minlength=len(code)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(positive), pa.array(times)],
                                                 ["code", "positive", "n"])

    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    typical = (sample.mapInArrow(count, "code long, positive long, n long").groupBy("code")
               .agg(F.sum("positive").alias("positive"), F.sum("n").alias("n"))
               .where(F.col("positive") >= LEAST_SEEN)
               .withColumn("lift", F.log((F.col("positive") + share) / (F.col("n") + 1) / F.lit(share or 1.0)))
               .where(F.col("lift") > LEAST_LIFT))
    features = np.sort(np.array([r.code for r in typical.select("code").collect()], np.int64).view(U64))

    def present(batches):
        restorer = Restorer(shared.value)
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for first, n, text, codes in restored_features(batch.column("text").to_pylist(), restorer):
                text, at = known(features, text, codes)
                width = max(1, len(features))
                pairs = np.unique(text * width + at)
                held = np.split(pairs % width, np.searchsorted(pairs // width, np.arange(1, n)))
                yield pa.RecordBatch.from_arrays([pa.array(toxic[first:first + n], pa.int32()), pa.array(held, pa.list_(pa.int64()))],
                                                 ["toxic", "held"])

    weights, bias = logistic_regression(staged(sample.mapInArrow(present, "toxic int, held array<long>"), "features"), len(features))
    return Model(characters, features, weights, bias)


def known(features: np.ndarray, text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the texts' codes that are features, by their place among the features."""
    if not len(features):
        return text[:0], text[:0]
    at = np.minimum(np.searchsorted(features, codes), len(features) - 1)
    hit = features[at] == codes
    return text[hit], at[hit]


def logistic_regression(rows: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """Weights and bias from rows of toxic (0 or 1) and held, the features that a document has of all `width`; without
    rows of both kinds or without features, a bias only."""
    # Tasks import this module too, and each would hold the machine learning library without using it.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not width or positive in (0, n):
        return np.zeros(width), float(np.log((positive + 0.5) / (n - positive + 0.5))) if n else 0.0
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(width)], inputCol="held", outputCol="features")
    fitted = LogisticRegression(labelCol="label", regParam=PENALTY / n, standardization=False, maxIter=50, tol=1e-4).fit(
        vectors.transform(rows.select(F.col("toxic").cast("double").alias("label"), F.col("held").cast("array<string>").alias("held"))))
    return fitted.coefficients.toArray(), float(fitted.intercept)


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """`docs` (text and any other columns) with a score in `column`, 0 to 1, higher for likelier toxic.

    Disguised words are restored first, and whole texts are read. A null or empty text gets the score of
    a text without any known word. Repeated rows are scored each; a column that already has the name
    `column` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop(column)

    def score(batches):
        own = shared.value
        restorer = Restorer(own.characters)
        for batch in batches:
            totals = np.full(batch.num_rows, own.bias)
            for first, n, text, codes in restored_features(batch.column("text").to_pylist(), restorer):
                text, at = known(own.features, text, codes)
                pairs = np.unique(text * len(own.features) + at)
                if len(pairs):
                    totals[first:first + n] += np.bincount(pairs // len(own.features), own.weights[pairs % len(own.features)], minlength=n)
            scores = pa.array(1 / (1 + np.exp(-np.clip(totals, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField(column, T.DoubleType())]))

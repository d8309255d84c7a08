"""From raw documents to packed training sequences, in five stages.

Each stage takes (session, documents, data folder) and returns what goes on to the next one. All but the
last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.llm import decontamination, line_templates, near_duplicates, packing, toxicity
from pesoflow.llm.queries import TOXIC_SCORE, piece_report, tokenizer_path, toxicity_model
from pesoflow.llm.staging import sized, staged
from pesoflow.sources.tables import read_input


def without_ids(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """`docs` without the documents whose doc_id is in `ids`; rows without doc_id stay."""
    return docs.join(sized(staged(ids.select("doc_id").distinct(), label)), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below `TOXIC_SCORE`."""
    model = toxicity_model(docs, read_input(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC_SCORE).drop("_toxicity")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines whose template recurs across them."""
    return line_templates.without_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest doc_id.

    Of repeated rows one stays. Rows without doc_id all stay.
    """
    classes = staged(near_duplicates.near_duplicates(docs), "classes")
    kept = without_ids(docs, classes.where("doc_id <> class_id"), "copies")
    repeated = staged(classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return without_ids(kept, repeated, "repeated").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.contaminated_documents(docs, read_input(spark, data_dir, "benchmark"))
    return without_ids(docs, leaks, "leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 4096, one row per piece."""
    return piece_report(packing.pack(docs, tokenizer_path("word_bpe_49k.json")), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`, each stage's result written before the next one reads it."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

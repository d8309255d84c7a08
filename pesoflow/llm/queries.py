"""The corpus operators applied to whole tables, as functions of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.llm import (
    collocations, decontamination, line_templates, near_duplicates, packing, token_counts, token_files, toxicity,
    url_filters, vectors, warc, whitening,
)
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import read_input

#: Which hosts and paths are allowed or blocked whatever the classifier finds.
URL_RULES = [
    url_filters.Rule("allow", "com", "/"),
    url_filters.Rule("block", "example.com", "/en/"),
    url_filters.Rule("allow", "www.example.com", "/en/"),
    url_filters.Rule("block", "net", "/es/"),
    url_filters.Rule("block", "net", "/fr/"),
]
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(read_input(spark, data_dir, "documents"),
                                     tokenizer_path("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return piece_report(packing.pack(read_input(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json")))


def piece_report(pieces: DataFrame, *more: str) -> DataFrame:
    """Packed pieces with a checksum of their ids, and any columns named in `more`."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", *more)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to flat files and report the documents as read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_input(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest id."""
    return near_duplicates.near_duplicates(read_input(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across the corpus."""
    return line_templates.without_recurring_lines(read_input(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontamination.contaminated_documents(read_input(spark, data_dir, "documents"),
                                                  read_input(spark, data_dir, "benchmark"))


def is_held_out(doc_id) -> Column:
    """A quarter of all documents, by a checksum of their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The toxicity classifier, fitted without the held-out labels."""
    return toxicity.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and the verdict at a score of 0.3."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.with_toxicity(docs, toxicity_model(docs, read_input(spark, data_dir, "labels")), "score").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and whether it is kept, for every embedding vector."""
    return vectors.near_vectors(read_input(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report the records as read back from them."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_input(spark, data_dir, "pages"), path)
    page = lambda uri: F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language, of phrases that occur 100 times."""
    return collocations.collocations(read_input(spark, data_dir, "documents"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    model = url_filters.fit(url_filters.labelled_urls(spark))
    return url_filters.judged_urls(read_input(spark, data_dir, "pages"), "page_id", URL_RULES, model)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding vector."""
    return whitening.whitened(read_input(spark, data_dir, "embeddings"), "vec_id", "embedding")

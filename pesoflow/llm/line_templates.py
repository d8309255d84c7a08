"""Lines whose template recurs across documents: notices, menus, footers and other boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.staging import sized, staged
from pesoflow.llm.wordcodes import BASE, INVERSE, U64, Words, in_batches, mixed, powers, table_size

#: Code of a word that holds a digit.
VARIABLE = U64(0x5BD1E9955BD1E995)
#: Words at a line's start that stay as they are, and the parts that the rest is cut into.
LEADING, PARTS = 3, 4
#: Shortest line that may have one part generalised, in words.
GENERAL_WORDS = 12


def digits_in(found: Words) -> np.ndarray:
    """Whether each word holds a digit from 0 to 9."""
    count = np.concatenate([[0], np.cumsum((found.chars >= 48) & (found.chars <= 57))])
    return count[found.ends] > count[found.starts]


def line_templates(found: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every line of the texts with `least_words` words or more, its templates: the text's number,
    the line's number within the text, and the template's code.

    Templates come from a tree of fixed depth: the number of words, then the leading words, then the
    rest. Words with digits are variable fields everywhere. A long line also goes under templates in
    which one of the `PARTS` parts of the rest is a variable field.
    """
    none = np.zeros(0, np.int64)
    breaks = np.flatnonzero((found.chars == 10) | (found.chars == 0))
    if not len(breaks) or not len(found.codes):
        return none, none, none.view(U64)
    upto = np.searchsorted(found.starts, breaks)
    since = np.concatenate([[0], upto[:-1]])
    text = np.searchsorted(np.flatnonzero(found.chars == 0), breaks)
    first_of_text = np.searchsorted(text, np.arange(text[-1] + 1))
    number = np.arange(len(breaks)) - first_of_text[text]
    kept = upto - since >= least_words
    a, b, text, number = since[kept], upto[kept], text[kept], number[kept]
    n = b - a

    codes = np.where(digits_in(found), VARIABLE, found.codes)
    size = table_size(len(codes))
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(codes * powers(BASE, size)[:len(codes)])])
    shift = powers(INVERSE, size)[a]
    whole = sums[b] - sums[a]
    count = mixed(n.astype(U64))
    templates, texts, numbers = [mixed(whole * shift ^ count)], [text], [number]
    long = n >= GENERAL_WORDS
    for part in range(PARTS):
        p = a + LEADING + (n - LEADING) * part // PARTS
        q = a + LEADING + (n - LEADING) * (part + 1) // PARTS
        general = (whole - (sums[q] - sums[p])) * shift
        templates.append(mixed(general ^ count ^ U64(part + 1))[long])
        texts.append(text[long])
        numbers.append(number[long])
    return np.concatenate(texts), np.concatenate(numbers), np.concatenate(templates)


def without_recurring_lines(docs: DataFrame, documents: int = 10, least_words: int = 3) -> DataFrame:
    """`docs` (text, doc_id and any other columns) without the lines whose template occurs in
    `documents` documents or more. The document with the smallest doc_id keeps its lines, so nothing
    is lost from the corpus altogether.

    Templates are counted by a plain aggregate, however often one recurs. Lines of fewer than
    `least_words` words, blank ones included, always stay, and so do all lines of a row without
    doc_id. A null text stays null; a text may become empty. If there is a column `n_chars`, it is
    brought up to date. Repeated rows count as documents of their own and keep or lose the same lines.
    """

    def parse(batches):
        for batch in batches:
            ids, checks = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("check").to_numpy()
            for first, found in in_batches(batch.column("text").to_pylist()):
                text, number, template = line_templates(found, least_words)
                order = np.lexsort((number, template, text))
                text, number, template = text[order], number[order], template[order]
                again = np.zeros(len(text), bool)
                again[1:] = (text[1:] == text[:-1]) & (template[1:] == template[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + text]), pa.array(checks[first + text]), pa.array(number, pa.int32()),
                     pa.array(template.view(np.int64)), pa.array((~again).astype(np.int8))],
                    ["doc_id", "check", "line", "template", "is_first"])

    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.crc32(F.col("text").cast("binary")).alias("check"),
                         F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null"))
    lines = texts.mapInArrow(parse, "doc_id long, check long, line int, template long, is_first byte")
    recurring = staged(lines.groupBy("template").agg(F.sum("is_first").alias("n"), F.min("doc_id").alias("keeper"))
                       .where(F.col("n") >= documents).drop("n"), "recurring-lines")
    dropped = (lines.join(sized(recurring), "template").where("doc_id <> keeper")
               .groupBy(F.col("doc_id").alias("_id"), F.col("check").alias("_check"))
               .agg(F.collect_set("line").alias("_lines")))
    own = docs.withColumn("_text_check", F.crc32(F.col("text").cast("binary")))
    marked = own.join(dropped, (own["doc_id"] == dropped["_id"]) & (own["_text_check"] == dropped["_check"]), "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1),
                                 lambda line, i: ~F.array_contains(F.col("_lines"), i)), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)
    columns = {c: F.col(c) for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(
            F.length(kept)).cast(docs.schema["n_chars"].dataType)
    return marked.select(*[c.alias(name) for name, c in columns.items()])

"""Token counts, packing and token files against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pesoflow.llm import packing, token_counts, token_files
from pesoflow.session import new_run_dir

# Made-up texts: irregular spacing, special strings, other scripts, empty, null, repeated and long.
TEXTS = ["İstanbul ΣΑΣ straße", "don't we'll 's x", "a  b\t c\n\n d \n", "<|endoftext|> a<|endoftext|>b </s>", "x² Ⅷ ½ 3rd",
         "中文 текст, हिन्दी", "", "  ", "\n", None, "foo_bar (hello) \"q\"", "a▁b ▁ c▁", "same text", "same text",
         "Haus, HAUS! haus É. élan; ŉ, Ǆa ªb cº, ſs. क़, IT'S (x)", "word " * 9000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_ids(name: str, text: str | None) -> np.ndarray:
    from tokenizers import Tokenizer

    return np.array([*Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_counts_equal_the_library_on_whole_texts(documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    rows = token_counts.token_counts(documents(enumerate(TEXTS)), path("piece_bpe_32k.model")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in enumerate(TEXTS)}


def test_packing_holds_every_id_once_and_gapless(documents):
    pieces = packing.pack(documents(enumerate(TEXTS)), path("word_bpe_49k.json"), length=64, open_windows=2).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(TEXTS):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert (ids == whole_ids("word_bpe_49k.json", text)).all()
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        assert sum(p.length for p in own) <= 64


def test_token_files_read_back(spark, documents):
    rows = [*enumerate(TEXTS), (None, "no id")]
    target = new_run_dir(spark, "token-file-test")
    token_files.write_token_files(documents(rows).repartition(3), path("byte_bpe_50k.json"), target)
    found = token_files.read_token_files(spark, target).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    start = 0
    for r, (i, text) in zip(found, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = whole_ids("byte_bpe_50k.json", text)
        import zlib
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_an_end_id_that_the_format_cannot_hold_is_refused(documents):
    with pytest.raises(ValueError):
        token_files.write_token_files(documents([(1, "a")]), path("byte_bpe_50k.json"), "unused", end_id=50256)


def test_empty_tables(spark, documents):
    empty = documents([])
    assert token_counts.token_counts(empty, path("piece_bpe_32k.model")).count() == 0
    assert packing.pack(empty, path("word_bpe_49k.json")).count() == 0
    target = new_run_dir(spark, "token-file-test")
    token_files.write_token_files(empty, path("byte_bpe_50k.json"), target)
    assert token_files.read_token_files(spark, target).count() == 0

"""Toxicity on disguised words, vector links against brute force, and the archive round trip."""

from __future__ import annotations

import base64
import hashlib
import random
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
from invented import prose

from pesoflow.llm import toxicity, vectors, warc
from pesoflow.llm.disguises import Restorer, character_model, suspects
from pesoflow.llm.wordcodes import in_batches, words_of
from pesoflow.session import new_run_dir


def test_disguised_words_are_restored_and_scored(spark, documents):
    # Made-up training texts with a few mild insults.
    insults = ["idiot", "moron", "worthless", "stupid"]
    rows, labels = [], []
    for i in range(240):
        words = prose(i, 60)
        if i % 4 == 0:
            words[10:10] = [insults[i // 4 % 4], insults[i // 8 % 4]]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000, "my id1ot friend m0r0n"), (1001, "you w o r t h l e s s stuuupiiid"), (1002, "my good friend"), (1003, None), (1004, ""), (1005, "x" * 300_000)]
    docs = documents(rows)
    restorer = Restorer(character_model(docs))
    assert restorer.restore("an i.d.i.o.t and m0rooon") == "an idiot and moron"
    labels = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels), "check")
    assert sorted(scored.columns) == sorted(docs.columns)
    scores = {r.doc_id: r.check for r in scored.collect()}
    assert scores[1000] > 0.5 and scores[1001] > 0.5
    assert max(scores[i] for i in (1002, 1003, 1004, 1005)) < 0.3
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in range(240)]) > 0.98


def test_scoring_takes_little_memory_beside_the_texts():
    texts = [" ".join(prose(i, 600)) for i in range(800)]
    tracemalloc.start()
    for _, found in in_batches(texts):
        toxicity.text_features(found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
    # Every task imports the module, so it must not bring the machine learning library along.
    loaded = "import sys, pesoflow.llm.toxicity; sys.exit('pyspark.ml' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", loaded], cwd=Path(__file__).parents[2], timeout=60).returncode == 0


def test_long_and_symbol_only_disguises_are_read(documents):
    # Made-up text with mild insults.
    docs = documents([(i, " ".join(prose(i, 60) + ["you", "worthless", "idiot", "moron"])) for i in range(60)])
    restorer = Restorer(character_model(docs))
    plain = "you worthless idiot you worthless moron you worthless idiot you worthless moron".replace(" ", "")
    assert len(plain) > 48
    assert restorer.restore(" ".join(plain)).replace(" ", "") == plain
    assert restorer.restore(plain.replace("o", "0")) == plain
    assert len(restorer.restore("ab1" * 100_000)) == 300_000
    texts = ["a good text", "an i d ! o t", "m 0 r o n", "b ! t c h", "a b c dog", "1d!ot"]
    assert suspects(words_of(texts)).tolist() == [1, 2, 3, 5]


def test_all_labelled_documents_and_typical_words_are_learnt(spark, documents):
    # Made-up marks: each of 1,000 words stands in four toxic documents and in no other.
    rows = [(i, " ".join([f"q{chr(97 + i // 4 % 26)}x{chr(97 + i // 104 % 26)}k{chr(97 + i // 2704)}", "plain"])) for i in range(4000)]
    rows += [(i, "plain text") for i in range(4000, 13_000)]
    labels = spark.createDataFrame([(i, int(i < 4000)) for i, _ in rows], "doc_id long, toxic int")
    docs = documents(rows)
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    assert len(model.features) >= 1000
    assert min(scores[i] for i in range(4000)) > 0.5 > max(scores[i] for i in range(4000, 13_000))


def test_a_model_without_labels_scores_alike(spark, documents):
    docs = documents([(1, "a text"), (2, None)])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.s for r in toxicity.with_toxicity(docs, model, "s").collect()}) == 1
    assert toxicity.with_toxicity(documents([]), model).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 40)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 15)
    monkeypatch.setattr(vectors, "SLICE_ROWS", 4)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + rng.normal(size=8) * 0.25).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, [1.0] * 8, 1) for i in range(40)]
    odd = [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, [None] * 8, 1), (404, [], 1), (405, [1.0] * 8, None),
           (406, [float("inf")] * 8, 1), (407, [1.0, 1.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, cell string")
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    component = np.arange(len(rows))
    for _ in range(len(rows)):
        component = np.where(linked, component[None], len(rows)).min(axis=1)
    for i, r in enumerate(rows):
        got = found[r[0]]
        assert (got.n_links, got.component_id, got.kept) == (linked[i].sum() - 1, component[i], component[i] == i)
    assert all((found[r[0]].n_links, found[r[0]].component_id) == (0, r[0]) for r in odd)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_archives_read_back_with_marks_inside_pages(spark):
    # Made-up pages; some hold the record mark, or a whole record, as text.
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    rng = random.Random(1)
    html = ["<p>a</p>", "", None, "<p>a</p>", "x WARC/1.1\r\n y", record, f"{record}\r\n\r\n", f"a{record * 3}b", "WARC/1.1\r\n" * 50, "é" * 10]
    html += ["".join(rng.choice(["é", "WARC/1.1\r\n", "\r\n\r\n", record, "text "]) for _ in range(rng.randint(1, 3000))) for _ in range(30)]
    rows = [(i, "http://a.example/ b\r\n" if i % 2 else None, h, "x") for i, h in enumerate(html)]
    target = new_run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").coalesce(2), target)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        found = {r.record_id: r for r in warc.read_archives(spark, target).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first: dict[bytes, int] = {}
    assert len(found) == len(rows)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        original = first.setdefault(payload, i)
        r = found[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", f"<urn:page:{original}>"))


def test_an_empty_table_gives_no_records(spark):
    target = new_run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), target)
    assert warc.read_archives(spark, target).count() == 0

"""Collocations, URL filters and whitening against direct calculations on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pesoflow.llm import collocations, url_filters, whitening


def strongest(docs, threshold, top):
    """The same phrases by brute force."""
    counts, totals = {}, Counter()
    for text, lang in docs:
        count = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            count.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= threshold and len(p) > 1}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[p[i:i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return rows


def test_collocations_equal_a_direct_count(spark):
    rng = random.Random(4)
    words = ["ka", "Ka", "lo", "mi", "ré", "übe", "the", "x\u00a0y", "日本"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\v"]
    docs = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(60)]
    docs += [(None, "en"), ("", None), ("only.punctuation,here", "de"), ("ka " * 3000, "en"), ("mi lo ka", "fr")] + [("one rare pair", "en")] * 5
    frame = spark.createDataFrame([(t, g, 7, "x") for t, g in docs], "text string, lang string, n long, phrase string")
    got = [tuple(r) for r in collocations.collocations(frame, threshold=4, top=40).collect()]
    assert sorted(got) == sorted(strongest(docs, 4, 40))
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_a_summary_keeps_every_frequent_code():
    rng = np.random.default_rng(2)
    codes = np.concatenate([np.repeat(np.arange(20), 100), rng.integers(1000, 10**6, 40_000)]).astype(np.uint64)
    rng.shuffle(codes)
    summary = collocations.Summary(capacity=1500, threshold=100)
    for part in np.array_split(codes, 30):
        summary.merge([(part << collocations.HALF) | np.uint64(1)])
    assert set(range(20)) <= set(summary.frequent().tolist())
    assert summary.error * 2 <= 100 and len(summary.entries) <= summary.capacity


@pytest.fixture(scope="module")
def url_model(spark):
    return url_filters.fit(url_filters.labelled_urls(spark))


def test_the_longest_rule_wins(spark, url_model):
    rules = [url_filters.Rule("allow", "com", "/"), url_filters.Rule("block", "shop.com", "/en/"), url_filters.Rule("allow", "a.shop.com", "/en/")]
    urls = {
        "http://shop.com/en/1": ("shop.com", "/en/1", "shop.com/en/", "block"),
        "http://B.Shop.com/en/1?x=/": ("b.shop.com", "/en/1", "shop.com/en/", "block"),
        "x://y.A.shop.com/en/#top": ("y.a.shop.com", "/en/", "a.shop.com/en/", "allow"),
        "http://workshop.com/en/1": ("workshop.com", "/en/1", "com/", "allow"),
        "http://shop.com/EN/1": ("shop.com", "/EN/1", "com/", "allow"),
        "http://library.com": ("library.com", "", None, "allow"),
        "http://library.com?/en/": ("library.com", "", None, "allow"),
        "http://a.org/b://c/d": ("a.org", "/b://c/d", None, None),
        "shop.com/en/": ("", "", None, None),
    }
    rows = list(enumerate(urls)) + [(90, None), (91, None), (92, "http://museum.org/" + "a" * 100_000)]
    frame = spark.createDataFrame([(i, u, "h", "r") for i, u in rows], "id long, url string, host string, rule string")
    got = {r["id"]: r for r in url_filters.judged_urls(frame, "id", rules, url_model).collect()}
    assert len(got) == len(rows) and all(r["verdict"] in ("allow", "block") for r in got.values())
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert verdict in (None, got[i]["verdict"])
    assert (got[90]["host"], got[90]["path"], got[90]["rule"]) == ("", "", None)


def test_the_classifier_tells_sites_that_it_was_not_trained_on(spark, url_model):
    unwanted = ["grand-casino", "bets4you", "adult-club", "spamhouse", "cheappills24", "pornworld", "ads-exchange", "linkfarms"]
    ordinary = ["botany", "mathematics", "woodworking", "swimming-club", "old-town-bakery", "meteorology", "violin-school", "cathedral"]
    frame = spark.createDataFrame([(i, f"https://www.{s}.net/en/{i}.html") for i, s in enumerate(unwanted + ordinary)], "id long, url string")
    got = {r["id"]: r["verdict"] for r in url_filters.judged_urls(frame, "id", [], url_model).collect()}
    right = sum((got[i] == "block") == (i < len(unwanted)) for i in got)
    assert right >= 14


def test_whitening_equals_a_direct_calculation(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(80, 5)) @ rng.normal(size=(5, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, vectors[0].tolist()) for i in range(40)]
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [math.nan] * 5), (203, [math.inf] * 5), (204, [])]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "id long, v array<double>, n long, code string")
    for by_count in (True, False):
        x = np.floor(np.array([v for _, v in rows]) * 64).astype(int) + 9
        fit = x if by_count else np.unique(x, axis=0)
        n, sums = len(fit), fit.sum(axis=0)
        variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        expected = np.abs((x - sums / n) @ axes / np.sqrt(variances))[:, ::-1]
        got = whitening.whitened(frame, "id", "v", components=4, shift=9, by_count=by_count).collect()
        assert len(got) == 4 * len(rows)
        at = {i: k for k, (i, _) in enumerate(rows)}
        for r in got:
            assert r["n"] == n and r["identity_error"] < 1e-9
            assert r["deviation"] == int(((n * x[at[r["id"]]] - sums) ** 2).sum())
            assert abs(r["whitened"]) == pytest.approx(expected[at[r["id"]], r["component"] - 1], abs=1e-8)
            assert r["explained"] == pytest.approx(variances[::-1][r["component"] - 1] / variances.sum())


def test_vectors_without_variance_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    assert whitening.whitened(frame, "id", "v").count() == 0
    assert whitening.whitened(frame.limit(0), "id", "v").count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [3.0, 2.0])], "id long, v array<double>")
    assert {r["component"] for r in whitening.whitened(flat, "id", "v").collect()} == {1}

"""Toxicity and quality scores on small, made-up corpora, and the quality model's gradient."""

from __future__ import annotations

import random
import time

import numpy as np

from rfmspark.llm.quality import QualityModel, fit_quality, keep_good_documents, score_quality, train
from rfmspark.llm.toxicity import fit_toxicity, score_toxicity, segments


def corpus(spark, spoil, label):
    """400 made-up texts, every third of them spoilt and labelled so."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for k in range(400):
        text = rng.choices(words, k=rng.randint(30, 200))
        rows.append((k, " ".join(spoil(text, rng) if k % 3 == 0 else text), "c", 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, quality_score double")
    labels = spark.createDataFrame([(k, int((k % 3 == 0) == label)) for k in range(400)] + [(None, 1), (1, None), (9999, 1)], "doc_id long, mark int")
    return docs, labels


def odd_rows(spark, docs):
    rows = [(1000, None, None, None), (1001, "", None, None), (None, "x", None, None), (1002, " \n", None, None)]
    return docs.union(spark.createDataFrame(rows, docs.schema))


def plain_segments(scores, at=0):
    """The best segment, and those on its left and right."""
    sums = np.r_[0, np.cumsum(scores)]
    ranges = [(sums[b] - sums[a], a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    high, size, a, b = max(ranges, default=(0, 0, 0, 0))
    if high <= 0:
        return []
    a = -a
    return [*plain_segments(scores[:a], at), (at + a, at + b, float(high)), *plain_segments(scores[b:], at + b)]


def test_segments_equal_splitting_at_the_best_one():
    rng = np.random.default_rng(0)
    for _ in range(300):
        scores = rng.normal(0, 1, rng.integers(0, 25))
        got = segments(scores)
        expected = plain_segments(scores)
        assert [s[:2] for s in got] == [s[:2] for s in expected]
        assert np.allclose([s[2] for s in got], [s[2] for s in expected])


def test_many_segments_take_linear_time():
    falling = np.tile([1.0, -2.0], 300_000)
    rising = np.tile([2.0, -1.0], 300_000)[::-1].copy()
    start = time.perf_counter()
    assert len(segments(falling)) == 300_000
    assert len(segments(np.r_[falling, rising])) > 0
    assert time.perf_counter() - start < 30


def test_maximal_segments():
    assert segments(np.array([-1.0, 2, -1, 2, -5, 1, -1])) == [(1, 4, 3.0), (5, 6, 1.0)]
    assert segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxic_documents(spark):
    def spoil(text, rng):
        for word in ("zzvile", "zzbad!", "ZZRUDE", "zzmean"):
            text[rng.randrange(len(text))] = word
        return text

    docs, labels = corpus(spark, spoil, True)
    model = fit_toxicity(docs, labels.withColumnRenamed("mark", "toxic"))
    rows = {r.doc_id: r for r in score_toxicity(odd_rows(spark, docs), model).collect()}
    assert len(rows) == 404
    assert np.mean([(rows[k].score >= 0.5) == (k % 3 == 0) for k in range(400)]) > 0.97
    assert any("zz" in p.text for p in rows[0].passages) and not rows[1000].passages
    assert max(rows[k].score for k in (1000, 1001, None, 1002)) < 0.5
    nothing = fit_toxicity(docs, labels.limit(0).withColumnRenamed("mark", "toxic"))
    assert 0 <= score_toxicity(docs, nothing).first().score < 0.5


def test_poor_documents(spark):
    docs, labels = corpus(spark, lambda text, rng: [w.upper() + "!!" for w in text], False)
    labels = labels.withColumnRenamed("mark", "quality")
    rows = {r.doc_id: r for r in score_quality(odd_rows(spark, docs), fit_quality(docs, labels)).collect()}
    assert len(rows) == 404
    assert np.mean([(rows[k].quality_score >= 0.3) == (k % 3 != 0) for k in range(400)]) > 0.97
    kept = keep_good_documents(docs, docs, labels)
    assert kept.columns == docs.columns and 250 < kept.count() < 280
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).count() == 400


def test_gradient():
    rng = np.random.default_rng(0)
    x, before, y = rng.normal(size=(9, 4)), np.array([0, 2, 3, 9]), np.array([1.0, 0, 1])
    model: QualityModel = train(x, before, y, width=3, epochs=1)

    def loss() -> float:
        p = model.score(x, before)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    for name, slope in model.slopes(x, before, y).items():
        part = model.parts[name]
        for at in np.ndindex(part.shape):
            part[at] += 1e-5
            up = loss()
            part[at] -= 2e-5
            down = loss()
            part[at] += 1e-5
            assert abs((up - down) / 2e-5 - slope[at]) < 1e-6

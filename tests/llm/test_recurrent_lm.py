"""Counts and base scores equal plain ones; the network's gradients are right and it beats word counts on held-out text."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rfmspark.llm import recurrent_lm
from rfmspark.llm.recurrent_network import Room, _squash, _sum_by_code, gradients, run_states, score_codes, score_documents, start_weights


def test_words_of_part_of_an_array():
    texts = pa.array(["Éa b", None, " C\td ", "", "É É"])
    for start in range(5):
        found = recurrent_lm.words_of(texts.slice(start))
        words = [found.distinct[k].as_py() for k in found.place.tolist()]
        whole = ["Éa", "b", "", "", "c", "d", "", "", "É", "É", ""]
        assert words == whole[[0, 3, 4, 7, 8][start] :]
        assert found.bounds[-1] == len(words)


def small_network():
    rng = np.random.default_rng(1)
    weights = start_weights(np.arange(1.0, 12), classes=2, class_size=3, hidden=4)
    return {name: (w + rng.normal(0, 0.3, w.shape)).astype(np.float64) for name, w in weights.items()}, rng


def test_gradients_match_differences():
    weights, rng = small_network()
    codes = rng.integers(0, 11, (6, 5))
    used = rng.random((5, 5)) < 0.8
    state = rng.normal(0, 0.3, (5, 4))
    grads, _, _ = gradients(weights, codes[:-1], codes[1:], used, state)
    for name, grad in grads.items():
        for place in rng.integers(0, grad.size, 12):
            logs = []
            for step in (1e-2, -1e-2):
                moved = {k: w.copy() for k, w in weights.items()}
                moved[name].ravel()[place] += step
                logs.append(gradients(moved, codes[:-1], codes[1:], used, state)[2])
            assert grad.ravel()[place] == pytest.approx((logs[1] - logs[0]) / 2e-2, rel=2e-2, abs=3e-3), name


def test_sums_of_rows_by_code():
    rng = np.random.default_rng(2)
    for codes in (rng.integers(0, 9, 500) ** 2 // 9, np.full(300, 4), np.array([7])):
        rows, sums, expected = rng.normal(size=(3, len(codes), 2)).astype(np.float32), np.full((3, 11, 2), 5, np.float32), np.zeros((3, 11, 2))
        for k in range(3):
            np.add.at(expected[k], codes, rows[k])
        _sum_by_code(rows, codes, sums, Room())
        assert sums == pytest.approx(expected, abs=1e-4)


def test_later_windows_use_the_memory_of_the_first():
    weights = start_weights(np.arange(1.0, 641), classes=24, class_size=24, hidden=32)
    rng, room = np.random.default_rng(5), Room()
    grads = {name: np.empty_like(w) for name, w in weights.items()}
    peaks = []
    for _ in range(2):
        codes = rng.integers(0, 640, (17, 256))
        tracemalloc.start()
        gradients(weights, codes[:-1], codes[1:], np.ones((16, 256), bool), np.zeros((256, 32), np.float32), grads, room)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    # One array of a window's states alone takes half a megabyte, and there are over 20 times as many numbers in all.
    assert peaks[1] < peaks[0] / 5


def test_logistic_function_at_its_ends():
    with np.errstate(over="raise", invalid="raise"):
        assert _squash(np.array([-1e4, -2, 0, 2, 1e4], np.float32)) == pytest.approx([0, 1 / (1 + math.exp(2)), 0.5, 1 / (1 + math.exp(-2)), 1])


def test_windows_and_neighbours_dont_change_a_score():
    weights, rng = small_network()
    docs = [(k, rng.integers(0, 11, n)) for k, n in enumerate((1, 70, 3, 16, 17, 200, 1))]
    for width, steps in ((1, 1), (2, 16), (50, 7)):
        got = dict(score_documents(weights, docs, 5, width, steps))
        for key, codes in docs:
            states, _ = run_states(weights, np.r_[5, codes[:-1]][:, None], np.zeros((1, 4)))
            assert got[key] == pytest.approx(score_codes(weights, states[1:, 0], codes)[0].sum(), rel=1e-4)
    # Every code's probability, summed, is one.
    states = rng.normal(0, 0.5, (11, 4))
    assert np.exp(score_codes(weights, np.repeat(states[:1], 11, 0), np.arange(11))[0]).sum() == pytest.approx(1)


@pytest.mark.parametrize("listed", [200_000, 15])
def test_scores(spark, monkeypatch, listed):
    monkeypatch.setattr(recurrent_lm, "LISTED", listed)
    monkeypatch.setattr(recurrent_lm, "TASK_CODES", 60_000)
    rng = random.Random(3)
    # Two made-up languages: one word tells which others follow.
    words = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("n", "st")]
    texts = [" ".join(rng.choices(words[i % 2], k=rng.choice((5, 40, 80)))) for i in range(3000)]
    texts += [None, "", " \n", "Élan ÉLAN BAN ban\x1cban", "rare" * 3, "ban " * 3000, texts[0], texts[0]]
    rows = [(i, t, i % 10 == 0, "x") for i, t in enumerate(texts)] + [(None, "ban", None, "x"), (7, texts[7], False, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, word string")
    got = recurrent_lm.score_by_recurrent_model(docs.repartition(3), F.col("held"), share=1).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for _, t, _, _ in rows]
    counts = Counter(w for r, ws in zip(rows, tokens, strict=True) if not r[2] for w in ws)
    n, v = sum(counts.values()), len(counts)
    expected = [
        (r[0], bool(r[2]), len(ws), sum(counts[w] > 0 for w in ws), n, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
        for r, ws in zip(rows, tokens, strict=True)
    ]
    for a, b in zip(sorted(got, key=lambda r: (r[0] is None, r[:6])), sorted(expected, key=lambda r: (r[0] is None, r)), strict=True):
        assert tuple(a[:5]) == b[:5] and a.base_score == pytest.approx(b[5])
    held = [r for r in got if r.held_out and r.n_tokens > 2]
    assert sum(r.score for r in held) > 0.92 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)


def test_network_learns_from_all_documents(spark):
    rng = random.Random(4)
    # Two made-up languages, so that learning from more texts shows in the scores.
    words = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("n", "st")]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=60))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    held = F.col("doc_id") % 10 < 2
    usual, whole, tenth = (
        recurrent_lm.score_by_recurrent_model(docs, held, **share).where("held_out").agg(F.sum("score")).first()[0]
        for share in ({}, {"share": 1}, {"share": 0.1})
    )
    assert usual == pytest.approx(whole, rel=1e-3)
    assert usual > 0.97 * tenth


def test_without_learning_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = recurrent_lm.score_by_recurrent_model(docs, F.lit(True)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in got)
    assert recurrent_lm.score_by_recurrent_model(docs.limit(0), F.lit(False)).count() == 0

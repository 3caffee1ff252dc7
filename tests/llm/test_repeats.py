"""Removal of repeated bytes and passages against plain searches of small, made-up corpora."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from rfmspark.llm import repeats
from rfmspark.llm.passage_dedup import remove_repeated_passages
from rfmspark.llm.suffix_array import common_prefixes, suffix_array
from rfmspark.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, core string, spans int"


def corpus(seed: int) -> list[tuple]:
    """Made-up rows: shared passages, copies, a repeated row, nulls, empty and constant texts."""
    rng = random.Random(seed)
    words = ["ab", "b", "é", "cab", "\n", "a b", "ba", "x"]
    passages = [" ".join(rng.choices(words, k=rng.randint(4, 25))) for _ in range(6)]
    rows = [(i, " ".join(rng.choices(passages, k=rng.randint(0, 3)) + rng.choices(words, k=5)), "c", i) for i in range(30)]
    rows += [(40, "a" * 90, None, None), (41, None, None, None), (42, "", None, None), (43, " \t ", None, None)]
    return rows + [rows[3], (44, rows[3][1], None, 1), (None, rows[4][1], None, 1), (5, rows[4][1], None, 1)]


@pytest.mark.parametrize("leaf", [0, 3, 10**9])
def test_suffix_array_and_common_prefixes(leaf):
    rng = np.random.default_rng(leaf % 97)
    for _ in range(100):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 60)).astype(np.uint8)
        order = suffix_array(text, leaf)
        raw = bytes(text)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = common_prefixes(text, order)
        for a, b in zip(order, order[1:], strict=False):
            n = next((k for k, (x, y) in enumerate(zip(raw[a:], raw[b:], strict=False)) if x != y), len(raw) - max(a, b))
            assert shared[b] == n


@pytest.mark.parametrize("crowd", [5000, 1])
def test_repeated_bytes(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats.with_repeats, "__defaults__", (crowd, 300))
    rows, length = corpus(1), 30
    texts = [(r[1] or "").encode() for r in rows]
    places: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            places[t[i : i + length]] = places.get(t[i : i + length], 0) + 1
    expected = []
    for (key, *_), t in zip(rows, texts, strict=True):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if places[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))
        expected.append((key, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length).drop("kept", "removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("crowd", [5000, 1])
def test_repeated_passages(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats.with_repeats, "__defaults__", (crowd, 300))
    rows, length = corpus(2), 7
    documents = {(r[0], r[1] or "") for r in rows}
    by_place = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "xxhash64(cast(text as binary)) k")
    seen, expected = set(), {}
    for key, text, _ in by_place.orderBy("doc_id", "k").collect():
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            piece = tuple(words[i : i + length])
            if piece in seen:
                gone[i : i + length] = [True] * length
            seen.add(piece)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[key, text] = (key, len(words), sum(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert sorted(map(tuple, got), key=str) == sorted((expected[r[0], r[1] or ""] for r in rows), key=str)


@pytest.mark.parametrize("crowd", [5000, 1])
def test_repeated_rows_keep_their_text(spark, crowd, monkeypatch):
    """A row that stands in the table three times is one document, whose made-up words occur nowhere earlier."""
    monkeypatch.setattr(repeats.with_repeats, "__defaults__", (crowd, 300))
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(1, text)] * 3 + [(2, f"x {text} y")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.kept) for r in got) == [(1, text)] * 3 + [(2, "x y")]
    got = remove_repeated_bytes(spark.createDataFrame(rows[:3], "doc_id long, text string"), 40).collect()
    assert [r.n_removed for r in got] == [len(text)] * 3


@pytest.mark.parametrize(("unit", "window"), [("byte", 60), ("word", 10)])
def test_common_passage_is_spread(spark, unit, window):
    """However many texts share a passage, few chunks of one core meet; the texts are made up."""
    rng = random.Random(3)
    noise = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    passage = noise()
    docs = spark.createDataFrame([(k, f"{noise()} {passage} {noise()}") for k in range(60)], "doc_id long, text string")

    def judge(table):
        most = max(Counter(table["core"].to_pylist()).values())
        if most > 8:
            raise ValueError(f"{most} chunks of one core")
        return np.ones(sum(table["size"].to_pylist()), bool)

    found = repeats.with_repeats(repeats.keyed_documents(docs), unit, window, judge, keep_first=False, crowd=8)
    assert found.filter("size(repeats) > 0").count() == 60


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0

"""Highest inner products against all pairs of small, made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rfmspark.llm.inner_products import highest_inner_products


@pytest.mark.parametrize("scale", [5, 2**29])
def test_highest_inner_products(spark, scale):
    rng = np.random.default_rng(7)
    vectors = [(k, rng.integers(-scale, scale, 9).tolist(), "c") for k in range(300)]
    vectors += [(300 + k, vectors[8][1], "c") for k in range(30)] + [(400, [3, 1], "c"), (404, [], "c"), vectors[4]]
    bad = [(500, None, "c"), (501, [1, None], "c"), (None, [1] * 9, "c")]
    table = spark.createDataFrame(vectors + bad, "vec_id long, vector array<long>, lane string")
    got = highest_inner_products(table, table.filter("vec_id % 4 = 0"), k=5, block_rows=40).collect()
    known = {k: v + [0] * (9 - len(v)) for k, v, _ in vectors}
    expected = []
    for q in (k for k in known if k % 4 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v, strict=True)), k) for k, v in known.items() if k != q)[:5]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in highest_inner_products(table, table.filter("vec_id = 0")).collect()] == [(0, 1, 1, 11)]
    assert highest_inner_products(table.limit(0), table).count() == highest_inner_products(table, table.limit(0)).count() == 0

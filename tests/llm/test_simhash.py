"""SimHash fingerprints and groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from rfmspark.llm.components import connected_components
from rfmspark.llm.simhash import close_fingerprints, keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, component string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(items: list[int], distance: int) -> dict[int, int]:
    """The smallest item that each one reaches."""
    low = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if (a ^ b).bit_count() <= distance and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_of_documents(spark):
    rng = random.Random(5)
    words = ["Ab", "é", "ÉA", "b c", "dd", "e"] + [f"w{i}" for i in range(40)]
    base = [rng.choices(words, k=120) for _ in range(8)]
    rows = [(i, " ".join(w if rng.random() > 0.01 else "X" for w in base[i % 8]), "c") for i in range(40)]
    rows += [(50, None, None), (51, "", None), (52, "\n", None), (53, "one", None), (None, rows[0][1], None), rows[2], (2, "two", None)]
    prints = [plain_fingerprint(r[1]) for r in rows]
    low = plain_groups(sorted(set(prints)), 4)
    first: dict[int, int] = {}
    for (key, *_), p in zip(rows, prints, strict=True):
        if key is not None:
            first[low[p]] = min(key, first.get(low[p], key))
    expected = [(r[0], f"{p:016x}", first[low[p]]) for r, p in zip(rows, prints, strict=True)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [8192, 4])
def test_every_link_is_found(spark, crowd):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    items = set(centres.tolist())
    for c in centres.tolist():
        for flips in (1, 3, 4, 5, 8):
            items.add(c ^ sum(1 << int(b) for b in rng.choice(63, flips, replace=False)))
    items = sorted(items)
    links = close_fingerprints(spark.createDataFrame([(x,) for x in items], "fingerprint long"), 4, crowd)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {x: found.get(x, x) for x in items} == plain_groups(items, 4)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    found = connected_components(links).collect()
    assert len(found) == 300 and {r.component for r in found} == {0}

"""The prefixes found by range minima equal a trie of nested dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rfmspark.llm.conversation_trie import prefix_nodes


def plain_nodes(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
    out = set()
    for prefix, ids in members.items():
        under = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        out.add((
            min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
            sum(len(p) == len(prefix) + 1 for p in under), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("rows", [1, 3, 10_000])
def test_equals_a_plain_trie(spark, rows):
    rng = random.Random(rows)
    # Made-up turns: few different ones, so that many conversations share their openings.
    said = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "héllo 🙂"), ("userhi", "")]
    conversations = {i - 5: [rng.choice(said) for _ in range(rng.choice((1, 1, 2, 3, 9)))] for i in range(150)}
    conversations |= {1000 + i: said[:3] for i in range(60)}
    turns = [(c, None if k == 0 else k, r or None, t or None, "x") for c, ts in conversations.items() for k, (r, t) in enumerate(ts)]
    rng.shuffle(turns)
    table = spark.createDataFrame([*turns, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, path string")
    conversations |= {5000: [], 5001: []}
    without_turns = spark.createDataFrame([(5000,), (5001,), (7,)], "conv_id long")
    got = [tuple(r) for r in prefix_nodes(table.repartition(5), without_turns, rows).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_nodes(conversations)


def test_empty_table_and_turnless_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_nodes(table).count() == 0
    found = prefix_nodes(table, spark.createDataFrame([(3,), (1,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in found] == [(1, 0, None, 2, 0, 1, 0)]

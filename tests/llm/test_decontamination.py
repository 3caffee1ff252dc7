"""Edit matching against a plain dynamic programme, and planted, made-up benchmark passages."""

from __future__ import annotations

import random

from rfmspark.llm.decontamination import ItemFinder, benchmark_matches, best_distance, drop_contaminated, plain


def plain_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_and_search():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choices("abc ", k=rng.randint(1, 70)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 80)))
        assert best_distance(pattern, text) == plain_distance(pattern, text)
    for _ in range(100):
        items = ["".join(rng.choices("abcdefgh", k=rng.randint(4, 60))) for _ in range(5)]
        text = list("".join(rng.choices("abcdefgh", k=50)) + rng.choice(items) + "ab")
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "ab"])
        text = "".join(text)
        finder = ItemFinder(items, 8)
        near = {k for k, x in enumerate(items) if plain_distance(x, text) <= max(0, len(x) // 8 - 1)}
        assert set(finder.find(text)) == near


def test_leaking_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    items = [(k, " ".join(rng.choices(words, k=20)), 1) for k in range(6)] + [(7, None, 1), (8, "", 1), (9, "ab", 1)]
    noise = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(k, noise(90), "c") for k in range(20)] + [(90, None, None), (91, "", None), (None, noise(5), None)]
    rows += [(100 + k, f"{noise(50)}\n{items[k][1].upper()}! {noise(9)}", "c") for k in range(6)]
    edited = items[2][1].replace(" ", ",  ", 3)
    rows += [(200, noise(30) + " " + edited[:40] + "x" + edited[42:] + " " + noise(4000), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    table = spark.createDataFrame(items, "item_id long, text string, doc_id int")
    for block in (4_000_000, 200):
        got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, table, block_bytes=block).collect()}
        assert got == {(100 + k, k) for k in range(6)} | {(200, 2)}
    kept = drop_contaminated(docs, table)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows if (r[0] or 0) < 100}
    assert benchmark_matches(docs.limit(0), table).count() == benchmark_matches(docs, table.limit(0)).count() == 0
    assert plain(" A-b\tÉ ") == "a b é"


def test_each_row_is_decided_by_its_text(spark):
    """A made-up item leaks into a row without an id and into one that shares its id with a clean row."""
    item = "which of these rivers flows through the old town"
    rows = [(None, f"x {item} y"), (None, "clean"), (1, f"{item} z"), (1, "clean too"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_contaminated(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (1, "clean too"), (2, None)}

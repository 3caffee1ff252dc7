"""Distributed equal-count tiles against a brute-force NTILE in plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rfmspark.operators.tiling import approximate_ntile_columns, ntile_columns, ntile_columns_in_groups, tile_starts


def tile_of_position(p: int, n: int, buckets: int) -> int:
    return 1 + sum(p >= start for start in tile_starts(n, buckets))


def brute_ntile(rows, metric, buckets, split_ties, by=None):
    """Tile per id by sorting each group in Python (NULL last, ties by id)."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r.get(by) if by else 0, []).append(r)
    for members in groups.values():
        def key(r):
            v = r[metric]
            return (v is None, v if v is not None else 0, r["id"] is None, r["id"] if r["id"] is not None else 0)
        ordered = sorted(members, key=key)
        n = len(ordered)
        first_of_tie = {}
        for p, r in enumerate(ordered):
            tile = tile_of_position(p, n, buckets)
            if not split_ties:
                first_of_tie.setdefault(r[metric], tile)
                tile = first_of_tie[r[metric]]
            out[r["id"]] = tile
    return out


def _rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        value = None if rnd.random() < 0.05 else rnd.choice([1, 1, 1, 2, 3, rnd.randint(0, 50)])
        rows.append({"id": i, "g": rnd.choice(["a", "b", "c"]), "v": value})
    return rows


def test_tile_starts_follow_ntile_sizes():
    assert tile_starts(10, 4) == [3, 6, 8]
    assert tile_starts(2, 4) == [1]
    assert [tile_of_position(p, 10, 4) for p in range(10)] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_split_ties_matches_brute_force(spark):
    rows = _rows(1, 301)
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.t for r in ntile_columns(df, [("v", "t", False)], id_col="id").collect()}
    assert got == brute_ntile(rows, "v", 4, True)


def test_keep_ties_matches_brute_force(spark):
    rows = _rows(2, 257)
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.t for r in ntile_columns(df, [("v", "t", False)], id_col="id", split_ties=False).collect()}
    assert got == brute_ntile(rows, "v", 4, False)


def test_grouped_tiles_and_reverse(spark):
    rows = _rows(3, 199)
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.t for r in ntile_columns(df, [("v", "t", True)], id_col="id", by="g").collect()}
    expected = {k: 5 - v for k, v in brute_ntile(rows, "v", 4, True, by="g").items()}
    assert got == expected


def test_tiles_in_groups_without_moving_rows(spark):
    rows = [*_rows(5, 2999), {"id": None, "g": "a", "v": 1}, {"id": 5000, "g": None, "v": 2}, {"id": 5001, "g": None, "v": None}]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    expected = brute_ntile(rows, "v", 4, True, by="g")
    # The lower accuracy looks for the first rows of the tiles near the sketches' values only.
    for accuracy in (10_000, 200):
        tiled = ntile_columns_in_groups(df, [("v", "t", False), ("v", "back", True)], "id", "g", accuracy=accuracy)
        assert {r.id: (r.t, r.back) for r in tiled.collect()} == {k: (t, 5 - t) for k, t in expected.items()}
    plan = tiled._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert ntile_columns_in_groups(df.limit(0), [("v", "t", False)], "id", "g").count() == 0


def test_tiles_in_groups_are_sought_among_spans(spark):
    rnd = random.Random(6)
    spans = [{"id": i or None, "v": rnd.choice([None, 1, 2, 2, rnd.randint(0, 90)]), "g": list(range(rnd.randint(0, 3), 5))} for i in range(900)]
    rows = [{**r, "g": g} for r in spans for g in r["g"]]
    brief = spark.createDataFrame(spans, "id long, v int, g array<int>")
    unread = brief.withColumn("g", F.raise_error(F.lit("the rows were read to find the tiles")).cast("int"))
    ntile_columns_in_groups(unread, [("v", "t", False)], "id", "g", accuracy=200, spans=brief)
    tiled = ntile_columns_in_groups(brief.withColumn("g", F.explode("g")), [("v", "t", False)], "id", "g", accuracy=200, spans=brief)
    got = {(r.g, r.id): r.t for r in tiled.collect()}
    assert got == {(g, k): t for g in range(5) for k, t in brute_ntile([r for r in rows if r["g"] == g], "v", 4, True).items()}


def test_more_partitions_than_rows_and_no_rows(spark):
    rows = _rows(4, 5)
    df = spark.createDataFrame(rows, "id long, g string, v int").repartition(12)
    got = {r.id: r.t for r in ntile_columns(df, [("v", "t", False)], id_col="id", buckets=8).collect()}
    assert got == brute_ntile(rows, "v", 8, True)
    assert ntile_columns(df.limit(0), [("v", "t", False)], id_col="id").count() == 0


def test_approximate_tiles_of_many_rows(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 50 = 0, null, (id * 7919) % 1000 div 300) as v")
    both = approximate_ntile_columns(ntile_columns(df, [("v", "t", False)], "id"), [("v", "near", False)], "id")
    apart = both.selectExpr("abs(t - near) as d").groupBy("d").count().collect()
    assert {r.d for r in apart} <= {0, 1}
    assert sum(r["count"] for r in apart if r.d) <= 600

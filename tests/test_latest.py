"""Latest-record reduction of a re-sent, status-changing feed."""

from __future__ import annotations

import datetime as dt

from rfmspark.operators.latest import latest_per_key


def test_latest_per_key_keeps_newest_and_breaks_ties(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    t1 = dt.datetime(2024, 1, 2, 10, 0)
    rows = [
        ("o1", 1, t0, "Pending"),
        ("o1", 2, t1, "Delivered"),
        ("o1", 2, t1, "Delivered"),  # repeated delivery of the same record
        ("o2", 3, t0, "Pending"),
        ("o2", 4, t0, "Cancelled"),  # same time, larger record id wins
        (None, 5, t0, "Orphan"),
    ]
    df = spark.createDataFrame(rows, "order_id string, record_id long, updated_at timestamp, status string")
    order = ["updated_at", "record_id"]
    expected = {(None, 5, "Orphan"), ("o1", 2, "Delivered"), ("o2", 4, "Cancelled")}
    assert {(r.order_id, r.record_id, r.status) for r in latest_per_key(df, ["order_id"], order).collect()} == expected
    named = latest_per_key(df, ["order_id"], order, ["status", "order_id"])
    assert named.columns == ["status", "order_id"]
    assert {tuple(r) for r in named.collect()} == {(status, key) for key, _, status in expected}

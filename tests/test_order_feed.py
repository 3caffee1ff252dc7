"""Folding made-up feed records in any order, with replays, gives each order's latest state once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rfmspark.sources.sinks import read_version
from rfmspark.sources.tables import FEED_SCHEMA
from rfmspark.streaming import order_feed
from rfmspark.streaming.block_table import BlockTable


def record(number, order_id, customer, price, day=1):
    values = dict.fromkeys(FEED_SCHEMA.fieldNames())
    values |= {
        "record_id": number, "order_id": order_id, "customer_id": customer, "order_date": dt.date(2025, 1, day),
        "total_price": None if price is None else Decimal(price), "updated_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=number),
    }
    return tuple(values.values())


def test_late_repeated_and_replayed_records(spark, tmp_path):
    state = str(tmp_path)
    runs = [
        [record(5, "a", 1, 10), record(5, "a", 1, 10), record(2, "b", 1, 20, 2)],
        [record(3, "a", 1, 99), record(7, "b", 2, 30, 2), record(8, "c", None, None, 3)],
        [record(7, "b", 2, 30, 2), record(9, "c", 2, 4, 3)],
    ]
    for number in (0, 1, 1, 2, 2):
        order_feed.fold_order_records(spark, spark.createDataFrame(runs[number], FEED_SCHEMA), state, number)
    assert {(r.order_id, r.record_id) for r in order_feed.current_orders(spark, state).collect()} == {("a", 5), ("b", 7), ("c", 9)}
    base = order_feed.customer_base(spark, state, dt.date(2025, 1, 31))
    assert {(r.customerid, r.frequency, r.monetary, r.recencydays) for r in base.collect()} == {
        (1, 1, Decimal(10), 30), (2, 2, Decimal(34), 28),
    }
    order_feed.daily_revenue(spark, state)
    daily = read_version(spark, f"{state}/daily_revenue").collect()
    assert {(r.orderdate.day, r.orders, r.revenue, r.customers) for r in daily} == {
        (1, 1, Decimal(10), 1), (2, 1, Decimal(30), 1), (3, 1, Decimal(4), 1),
    }


def test_a_run_reads_only_the_blocks_it_touches(spark, tmp_path):
    state = str(tmp_path)
    first = [record(k, f"WO-{1000 + k}", k % 7, k, 1 + k % 20) for k in range(400)]
    order_feed.fold_order_records(spark, spark.createDataFrame(first, FEED_SCHEMA), state, 0, block_digits=2)
    orders = order_feed.order_table(spark, state)
    version = orders.version()
    assert sorted(version) == ["oWO-10", "oWO-11", "oWO-12", "oWO-13"]
    later = [record(900, "WO-1350", 3, 5), record(901, "WO-1400", 3, 5), record(7, "WO-1007", 0, 7, 8)]
    assert {f.split("block=")[1].split("/")[0] for f in orders.read(version, ["oWO-13", "oWO-14"]).inputFiles()} == {"oWO-13"}
    order_feed.fold_order_records(spark, spark.createDataFrame(later[:2], FEED_SCHEMA), state, 1, block_digits=2)
    changed = orders.version()
    assert {b for b in changed if changed[b] != version.get(b)} == {"oWO-13", "oWO-14"}
    customers = order_feed.customer_table(spark, state)
    totals = {r.customerid: (r.frequency, r.monetary) for r in order_feed.customer_base(spark, state).collect()}
    assert totals[3] == (58 + (350 % 7 != 3), sum(k for k in range(400) if k % 7 == 3 and k != 350) + 10)
    before = customers.version()
    # A repeated delivery changes no customer.
    order_feed.fold_order_records(spark, spark.createDataFrame(later[2:], FEED_SCHEMA), state, 2, block_digits=2)
    assert customers.version() == before
    assert order_feed.current_orders(spark, state).count() == 401


def test_records_move_once_and_unsorted(spark, tmp_path, monkeypatch):
    plans, replace = [], BlockTable.replace

    def noted(table, run, version, blocks, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return replace(table, run, version, blocks, rows)

    monkeypatch.setattr(BlockTable, "replace", noted)
    rows = [record(k, f"WO-{1000 + k % 300}", k % 7, k) for k in range(400)]
    order_feed.fold_order_records(spark, spark.createDataFrame(rows, FEED_SCHEMA), str(tmp_path), 0, block_digits=2)
    after, before = plans[0].split("Exchange")
    assert "Sort" in after and "Sort" not in before
    assert order_feed.current_orders(spark, str(tmp_path)).count() == 300
    # One block per task, give or take its edges: tasks write few files.
    assert len(order_feed.order_table(spark, str(tmp_path)).read(order_feed.order_table(spark, str(tmp_path)).version()).inputFiles()) <= 6


def test_stream_goes_on_after_a_stop(spark, tmp_path):
    source, state = f"{tmp_path}/web_orders.parquet", f"{tmp_path}/state"
    for rows in ([record(1, "a", 1, 5)], [record(2, "a", 1, 6), record(3, "b", 1, 1)]):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        order_feed.run_order_feed_stream(spark, source, state)
    assert [(r.frequency, r.monetary) for r in order_feed.customer_base(spark, state).collect()] == [(2, Decimal(7))]

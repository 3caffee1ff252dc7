"""Stages of made-up orders whose records arrive late and more than once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rfmspark.plans.lifecycle import order_life_cycles, revenue_as_reported
from rfmspark.sources.tables import FEED_SCHEMA


def feed(spark, records):
    rows = []
    for number, order, status, when, price in records:
        values = dict.fromkeys(FEED_SCHEMA.fieldNames())
        values |= {"record_id": number, "order_id": order, "order_status": status, "updated_at": when, "total_price": price and Decimal(price), "order_date": dt.date(2025, 1, 30)}
        rows.append(tuple(values.values()))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_stages(spark):
    def at(day, hour=0):
        return dt.datetime(2025, 1, day, hour)

    records = [
        (3, "a", "delivered ", at(9, 23), None), (1, "a", "Pending", at(1, 23), None), (2, "a", "SHIPPED", at(2, 1), None), (2, "a", "SHIPPED", at(2, 1), None),
        (4, "a", "Delivered", at(10), None), (5, "b", "Cancelled", at(3), None), (6, "b", "Pending", at(3), None),
    ]
    got = {(r.orderid, r.stageno, r.status, r.days, r.possible) for r in order_life_cycles(feed(spark, records)).collect()}
    assert got == {
        ("a", 1, "Pending", 1, True), ("a", 2, "Shipped", 7, True), ("a", 3, "Delivered", None, True),
        ("b", 1, "Cancelled", 0, True), ("b", 2, "Pending", None, False),
    }


def test_reported_revenue_changes_when_an_order_is_returned(spark):
    records = [(1, "a", "Delivered", dt.datetime(2025, 1, 30), 10), (2, "a", "Returned", dt.datetime(2025, 3, 2), 10), (3, "b", "Pending", dt.datetime(2025, 2, 5), 7)]
    got = [
        (r.reportdate.month, r.orders, int(r.revenue), int(r.lostrevenue), int(r.revenuechange))
        for r in revenue_as_reported(feed(spark, records), last=dt.date(2025, 4, 30)).orderBy("reportdate").collect()
    ]
    assert got == [(1, 1, 10, 0, 0), (2, 2, 17, 0, 7), (3, 2, 17, 10, 7), (4, 2, 17, 10, 7)]

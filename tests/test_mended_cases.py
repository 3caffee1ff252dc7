"""Cases with hand-written results: CSV forms, empty outputs, live views and read columns. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from rfmspark.operators.latest import merge_order_feed
from rfmspark.plans.history import month_base
from rfmspark.plans.model import rfm_base
from rfmspark.plans.strategy import combined_impact
from rfmspark.plans.views import register_model_views
from rfmspark.sources.csv_exports import parse_lines, quarantine, valid_orders, validate
from rfmspark.sources.sinks import write_table
from rfmspark.sources.tables import FEED_SCHEMA

HEADER = "OrderID,Date,CustomerID,Product,Quantity,UnitPrice,TotalPrice,OrderStatus,CouponCode,ReferralSource,PaymentMethod,TrackingNumber,ItemsInCart"


def test_csv_forms(spark):
    rest = ",2,5.00,10.00,Shipped,,web,card,,3"
    lines = [
        HEADER, ",2024-01-01,5,x" + rest, '"",2024-01-01,5,x' + rest, f'a,2024-01-01,5,"say ""hi"", you"{rest}',
        f'b,2024-01-01,5,"{"z,y" * 70_000}"{rest}', f'c,2024-01-01,5,"{chr(34) * 40_000}"{rest}', "d,2024-01-01",
    ]
    rows = [("f", k, line) for k, line in enumerate(lines, 1)]
    checked = validate(parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")))
    assert {r.line_no: r.reason for r in quarantine(checked).collect()} == {2: "missing_order_id", 3: "missing_order_id", 7: "field_count"}
    products = {r.orderid: r.product for r in valid_orders(checked).collect()}
    assert products == {"a": 'say "hi", you', "b": "z,y" * 70_000, "c": '"' * 20_000}


def test_empty_partitioned_table_keeps_its_schema(spark, tmp_path):
    df = spark.createDataFrame([], "a int, b string")
    path = write_table(df, os.path.join(tmp_path, "t"), ["b"])
    assert spark.read.parquet(path).dtypes == df.dtypes


def test_total_without_counted_lines(spark):
    lines = spark.createDataFrame([("Loyal", 3, Decimal(5), False)], "segment string, converted long, uplift decimal(38,2), in_total boolean")
    assert [tuple(r) for r in combined_impact(lines).collect()] == [("Total", None, None)]


def order(record, order_id, day, customer, price=1):
    values = dict.fromkeys(FEED_SCHEMA.fieldNames())
    values |= {"record_id": record, "order_id": order_id, "order_date": day, "customer_id": customer, "total_price": Decimal(price), "updated_at": dt.datetime(2025, 1, 1)}
    return tuple(values.values())


def test_orders_without_customer_stay_in_the_history(spark):
    day = dt.date(2024, 1, 5)
    orders = spark.createDataFrame([order(1, "a", day, None, 7), order(2, "b", day, 1, 3)], FEED_SCHEMA)
    months = month_base(orders, dt.date(2024, 1, 31), dt.date(2024, 2, 29))
    assert {(r.monthend.month, r.customerid, r.frequency, int(r.monetary)) for r in months.collect()} == {
        (1, None, 1, 7), (2, None, 1, 7), (1, 1, 1, 3), (2, 1, 1, 3),
    }
    assert {r.recencydays for r in rfm_base(orders, None).collect()} == {0}


def test_views_follow_the_feed_and_reports_read_few_columns(spark, tmp_path):
    day, folder = dt.date(2024, 1, 5), str(tmp_path)
    feed = f"{folder}/web_orders.parquet"
    spark.createDataFrame([order(1, "a", day, 1)], FEED_SCHEMA).write.parquet(feed)
    register_model_views(spark, folder)
    assert spark.table("rfmsegments").count() == 1
    spark.createDataFrame([order(2, "b", day, 2)], FEED_SCHEMA).write.mode("append").parquet(feed)
    assert spark.table("rfmbase").count() == spark.table("rfmsegments").count() == 2
    plan = rfm_base(merge_order_feed(spark.read.parquet(feed)))._jdf.queryExecution().executedPlan().toString()
    assert "customer_id" in plan and "tracking_number" not in plan and "product" not in plan

"""The reorder forecast against a plain one, and the model over a catalog table after each of two loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rfmspark import jobs
from rfmspark.plans.forecast import reorder_forecast
from rfmspark.plans.model import rfm_snapshot

BEFORE, NOW, UNTIL = dt.date(2024, 12, 31), dt.date(2025, 6, 30), dt.date(2025, 12, 31)


def test_forecast_is_no_worse_than_segment_shares(spark, tables_dir):
    orders = jobs.merged_once(spark, tables_dir.replace("sf0.001", "sf0.01"))
    found = reorder_forecast(orders, BEFORE, NOW, UNTIL)
    error = F.avg((F.col("probability") - F.col("reordered").cast("int")) ** 2)
    later = orders.where(F.col("order_date").between(F.lit(BEFORE + dt.timedelta(1)), F.lit(NOW))).select(F.col("customer_id").alias("customerid")).distinct()
    shares = (
        rfm_snapshot(orders, BEFORE).where("customerid IS NOT NULL").join(later.withColumn("again", F.lit(1)), "customerid", "left")
        .groupBy("segment").agg(F.avg(F.coalesce("again", F.lit(0))).alias("probability"))
    )
    snapshot = rfm_snapshot(orders, NOW).where("customerid IS NOT NULL")
    plain = snapshot.join(shares, "segment").join(found.select("customerid", "reordered"), "customerid")
    assert found.count() == plain.count() == snapshot.count()
    ours, theirs = found.agg(error).first()[0], plain.agg(error).first()[0]
    print("errors", ours, theirs)
    assert ours <= theirs + 0.002
    earlier = reorder_forecast(orders.where(F.col("order_date") <= F.lit(NOW)), BEFORE, NOW, UNTIL)
    assert earlier.join(found, "customerid").where(F.abs(earlier.probability - found.probability) > 1e-9).isEmpty()


def test_views_over_a_catalog_table(spark, tables_dir):
    loads = jobs.rfm_catalog_refresh_job(spark, tables_dir)
    assert {r[0] for r in loads.groupBy("load").agg(F.min("recencydays")).select("min(recencydays)").collect()} == {0}
    plain = ["customerid", "lastorderdate", "frequency", "monetary", "rscore", "fscore", "mscore", "segment"]
    second, expected = loads.where("load = 2").select(plain), jobs.rfm_segments_job(spark, tables_dir).select(plain)
    assert second.exceptAll(expected).isEmpty() and expected.exceptAll(second).isEmpty()
    assert sorted(map(str, jobs.rfm_catalog_refresh_job(spark, tables_dir).collect())) == sorted(map(str, loads.collect()))

"""How long customers stay away after an order, counting those who haven't returned yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AS_OF
from .model import CURRENT_ORDERS_SQL


def order_days(orders: DataFrame, until: dt.date = AS_OF) -> DataFrame:
    """Each customer's distinct order dates up to ``until``."""
    known = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(until)))
    return known.select("customer_id", "order_date").distinct()


def reorder_curve(orders: DataFrame, until: dt.date = AS_OF) -> DataFrame:
    """The share of customers still away by days since their last order (a Kaplan-Meier curve).

    Every order day starts a wait for the next one. The wait after a customer's
    last order is still open at ``until``: it counts as waiting for as long as it
    has lasted. First and later orders have a curve each.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    waits = order_days(orders, until).select(
        F.when(F.lag("order_date").over(by_customer).isNull(), "first").otherwise("later").alias("afterorder"),
        F.col("order_date").alias("_from"), F.lead("order_date").over(by_customer).alias("_next"),
    )
    lengths = waits.groupBy("afterorder", F.datediff(F.coalesce("_next", F.lit(until)), "_from").alias("days")).agg(
        F.count(F.lit(1)).alias("_all"), F.count("_next").alias("reordered")
    )
    # One row per length from here on.
    shorter = Window.partitionBy("afterorder").orderBy("days")
    counted = lengths.withColumn("waiting", F.sum("_all").over(shorter.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("reordered") / F.col("waiting")).over(shorter.rowsBetween(Window.unboundedPreceding, 0))
    return counted.withColumn("stillawayshare", share).where("reordered > 0").select("afterorder", "days", "waiting", "reordered", "stillawayshare")


# Reference SQL (DuckDB), over the raw tables.

REORDER_CURVE_SQL = f"""
WITH days AS (SELECT DISTINCT customer_id, order_date FROM ({CURRENT_ORDERS_SQL}) WHERE customer_id IS NOT NULL AND order_date <= DATE '{AS_OF}'),
waits AS (
  SELECT CASE WHEN row_number() OVER w = 1 THEN 'first' ELSE 'later' END AS afterorder, lead(order_date) OVER w AS next,
         coalesce(lead(order_date) OVER w, DATE '{AS_OF}') - order_date AS length
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
steps AS (
  SELECT e.afterorder, e.length AS days, (SELECT count(*) FROM waits a WHERE a.afterorder = e.afterorder AND a.length >= e.length) AS waiting,
         count(*) AS reordered
  FROM waits e WHERE next IS NOT NULL GROUP BY e.afterorder, e.length)
SELECT afterorder, CAST(days AS INTEGER) AS days, waiting, reordered,
       product(1 - reordered / waiting) OVER (PARTITION BY afterorder ORDER BY days) AS stillawayshare
FROM steps
"""

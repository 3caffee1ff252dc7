"""What customers do after an order or a campaign click: cohort retention,
re-orders after coupons, and revenue credited to campaigns.

Orders are first summed per customer and day or month, so that a customer with
a large share of all orders is a few thousand rows at most in any later step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AS_OF
from ..functions.numeric import duckdb_ratio as _r
from ..functions.numeric import pct, ratio
from ..functions.text import canonical_response_type
from ..operators.joins import join_to_customers
from .model import MODEL_SQL

#: An order is credited to a click on its day or on one of the days before it, so many days in all.
CREDIT_DAYS = 14


def cohort_retention(orders: DataFrame, until: dt.date = AS_OF) -> DataFrame:
    """Customers and revenue by month of the first order and months since.

    Orders without a customer or date, or dated after ``until``, don't count.
    """
    monthly = (
        orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(until)))
        .groupBy("customer_id", F.trunc("order_date", "month").alias("_month"))
        .agg(F.sum("total_price").alias("_s"))
        .withColumn("cohortmonth", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    grouped = monthly.groupBy(
        "cohortmonth", F.months_between("_month", "cohortmonth").cast("int").alias("monthssince")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("_s").cast("decimal(38,2)").alias("revenue"))
    first = F.when(F.col("monthssince") == 0, F.col("customers"))
    sized = grouped.withColumn("cohortsize", F.max(first).over(Window.partitionBy("cohortmonth")))
    return sized.select(
        "cohortmonth", "monthssince", "cohortsize", "customers",
        pct("customers", "cohortsize").alias("retentionpct"), "revenue",
    )


def coupon_uplift_by_segment(segments: DataFrame, orders: DataFrame) -> DataFrame:
    """How often customers order again, on a later day, after an order with a
    coupon and after one at full price. A coupon is any stored code."""
    coupon = F.col("coupon_code").isNotNull()
    daily = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.when(coupon, 1)).alias("_c"), F.count(F.when(~coupon, 1)).alias("_f"))
        .withColumn("_again", F.col("order_date") < F.max("order_date").over(Window.partitionBy("customer_id")))
    )
    totals = {
        "couponorders": F.col("_c"), "couponreorders": F.when(F.col("_again"), F.col("_c")).otherwise(0),
        "fullpriceorders": F.col("_f"), "fullpricereorders": F.when(F.col("_again"), F.col("_f")).otherwise(0),
    }
    per_customer = daily.groupBy("customer_id").agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    joined = join_to_customers(per_customer, segments.select("customerid", "segment"))
    grouped = joined.groupBy("segment").agg(*[F.sum(name).alias(name) for name in totals])
    c, cr, f, fr = (f"CAST({name} AS DECIMAL(18,0))" for name in totals)
    return grouped.select(
        "segment",
        "couponorders", "couponreorders", pct("couponreorders", "couponorders").alias("couponreorderpct"),
        "fullpriceorders", "fullpricereorders", pct("fullpricereorders", "fullpriceorders").alias("fullpricereorderpct"),
        ratio(f"(({cr} * {f} - {fr} * {c}) * 100)", f"({c} * {f})", 1, 5, num_scale=0).alias("upliftpoints"),
    )


def campaign_revenue(responses: DataFrame, orders: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Clickers of each campaign, and the orders, buyers and revenue credited to it.

    An order is credited to its customer's latest click on the order's day or
    the ``days - 1`` days before it (UTC). Every click is spread over the days
    it can earn, so clicks and orders meet by customer and day.
    """
    clicked = F.col("customer_id").isNotNull() & (canonical_response_type("response_type") == "click")
    utc_day = F.expr("date_from_unix_date(CAST(floor(unix_seconds(CAST(response_at AS TIMESTAMP)) / 86400) AS INT))")
    latest = F.max(F.struct("response_at", "response_id", "campaign"))
    credit = (
        responses.where(clicked)
        .groupBy("customer_id", utc_day.alias("_day")).agg(latest.alias("_click"))
        .select("customer_id", "_click", F.explode(F.sequence("_day", F.date_add("_day", days - 1))).alias("order_date"))
        .groupBy("customer_id", "order_date").agg(F.max("_click").alias("_click"))
        .select("customer_id", "order_date", "_click.campaign")
    )
    daily = orders.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_price").alias("_s")
    )
    earned = (
        daily.join(credit, ["customer_id", "order_date"])
        .groupBy("campaign", "customer_id").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
        .groupBy("campaign").agg(F.sum("_n").alias("orders"), F.count(F.lit(1)).alias("buyers"), F.sum("_s").alias("revenue"))
    )
    clickers = (
        responses.groupBy("campaign", "customer_id").agg(F.max(F.when(clicked, 1)).alias("_clicked"))
        .groupBy("campaign").agg(F.count("_clicked").alias("clickers"))
    )
    return clickers.join(earned, "campaign", "left").select(
        "campaign", "clickers",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("buyers", F.lit(0).cast("bigint")).alias("buyers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over the raw tables.

COHORT_RETENTION_SQL = MODEL_SQL + f""",
dated AS (SELECT *, date_trunc('month', order_date) AS m FROM current_orders
          WHERE customer_id IS NOT NULL AND order_date <= DATE '{AS_OF.isoformat()}'),
cohort AS (SELECT customer_id, min(m) AS c FROM dated GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS n FROM cohort GROUP BY c)
SELECT CAST(c AS DATE) AS cohortmonth, CAST(date_diff('month', c, m) AS INTEGER) AS monthssince, n AS cohortsize,
       count(DISTINCT customer_id) AS customers,
       {_r('count(DISTINCT customer_id) * 100', 'n', 1, 5)} AS retentionpct,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
FROM dated JOIN cohort USING (customer_id) JOIN sizes USING (c) GROUP BY c, m, n
"""

COUPON_UPLIFT_BY_SEGMENT_SQL = MODEL_SQL + f""",
marked AS (
  SELECT segment, o.coupon_code IS NOT NULL AS coupon,
         EXISTS (SELECT 1 FROM current_orders l WHERE l.customer_id = o.customer_id AND l.order_date > o.order_date) AS again
  FROM current_orders o JOIN rfm_segments ON customerid = o.customer_id WHERE o.order_date IS NOT NULL),
counted AS (
  SELECT segment, count(*) FILTER (coupon) AS c, count(*) FILTER (coupon AND again) AS cr,
         count(*) FILTER (NOT coupon) AS f, count(*) FILTER (NOT coupon AND again) AS fr
  FROM marked GROUP BY segment)
SELECT segment, c AS couponorders, cr AS couponreorders, {_r('cr * 100', 'c', 1, 5)} AS couponreorderpct,
       f AS fullpriceorders, fr AS fullpricereorders, {_r('fr * 100', 'f', 1, 5)} AS fullpricereorderpct,
       {_r('((cr * f - fr * c) * 100)', '(c * f)', 1, 5)} AS upliftpoints
FROM counted
"""

CAMPAIGN_REVENUE_SQL = MODEL_SQL + f""",
clicks AS (SELECT * FROM campaign_responses WHERE customer_id IS NOT NULL AND lower(trim(response_type)) = 'click'),
credited AS (
  SELECT o.order_id, o.customer_id, o.total_price, arg_max(c.campaign, (c.response_at, c.response_id)) AS campaign
  FROM current_orders o JOIN clicks c ON c.customer_id = o.customer_id
   AND o.order_date - CAST(c.response_at AS DATE) BETWEEN 0 AND {CREDIT_DAYS - 1}
  GROUP BY ALL)
SELECT campaign, (SELECT count(DISTINCT customer_id) FROM clicks c WHERE c.campaign = r.campaign) AS clickers,
       count(order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT campaign FROM campaign_responses) r LEFT JOIN credited USING (campaign) GROUP BY campaign
"""

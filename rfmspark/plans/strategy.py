"""Decision support built on the segments: revenue uplift projections, the
combined impact, product recommendations, segment migration and the wide
customer table for the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import NEW_SEGMENT, TOTAL_LINE
from ..functions.numeric import duckdb_ratio as _r
from ..functions.numeric import mean, pct, ratio
from ..functions.text import canonical_channel_sql, canonical_coupon_sql
from .model import MODEL_SQL, model_chain_sql


def _segment_stats(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        F.count("customerid").alias("customers"),
        F.sum("monetary").alias("_sm"),
        F.count("monetary").alias("_cm"),
    )


def revenue_uplift(segments: DataFrame, plan: DataFrame) -> DataFrame:
    """Per plan row: the segment's customers, how many convert
    (``floor(customers × rate)``) and the revenue they would bring at the
    destination segment's exact mean lifetime value.

    Both sides of the joins are at most one row per segment.
    """
    stats = _segment_stats(segments)
    src = stats.select(F.col("segment"), F.col("customers"))
    dst = stats.select(F.col("segment").alias("destination"), F.col("_sm"), F.col("_cm"))
    joined = plan.join(src, "segment", "left").join(dst, "destination", "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    with_counts = joined.withColumns(
        {"customers": customers, "converted": F.floor(customers * F.col("rate")).cast("bigint")}
    )
    return with_counts.select(
        "segment",
        "destination",
        "rate",
        "in_total",
        "customers",
        "converted",
        mean("_sm", "_cm", 2).alias("destinationavg"),
        ratio("converted * _sm", "_cm", 2, 38).alias("uplift"),
    )


def combined_impact(uplift: DataFrame) -> DataFrame:
    """The plan lines that count toward the combined impact, plus a total line, also when no line counts."""
    counted = uplift.where(F.col("in_total"))
    sums = [F.sum("converted").cast("bigint").alias("converted"), F.sum("uplift").cast("decimal(38,2)").alias("uplift")]
    total = counted.agg(*sums).select(F.lit(None).cast("string").alias("segment"), "*", F.lit(1).alias("_total"))
    rolled = counted.groupBy("segment").agg(*sums, F.lit(0).alias("_total")).unionByName(total)
    return rolled.orderBy("_total", "segment").select(
        F.when(F.col("_total") == 1, F.lit(TOTAL_LINE)).otherwise(F.col("segment")).alias("line"),
        "converted",
        "uplift",
    )


def customer_products(orders: DataFrame) -> DataFrame:
    """Orders and spend per customer and product (products as stored)."""
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "product").agg(
        F.count(F.lit(1)).alias("productorders"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("productspend"),
    )


def favourite_products(per_product: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` first rows of each customer in ``customer_products``, by orders, then spend, then name."""
    w = Window.partitionBy("customer_id").orderBy(
        F.desc("productorders"), F.desc("productspend"), F.asc("product")
    )
    return per_product.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def product_affinity(segments: DataFrame, orders: DataFrame, k: int = 1) -> DataFrame:
    """Each customer's top ``k`` products by orders, then spend, then name.

    Orders are reduced to one row per customer and product first, so the
    ranking window of even the busiest customer holds one row per product.
    """
    joined = favourite_products(customer_products(orders), k).withColumnRenamed("customer_id", "customerid").join(
        segments.select("customerid", "segment"), "customerid"
    )
    return joined.select("customerid", "segment", "product", "productorders", "productspend")


def top_products_by_segment(segments: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most ordered products of each segment."""
    per_product = customer_products(orders).withColumnRenamed("customer_id", "customerid")
    joined = per_product.join(segments.select("customerid", "segment"), "customerid")
    grouped = joined.groupBy("segment", "product").agg(
        F.sum("productorders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("productspend").cast("decimal(38,2)").alias("revenue"),
    )
    w = Window.partitionBy("segment").orderBy(F.desc("orders"), F.desc("revenue"), F.asc("product"))
    ranked = grouped.withColumn("productrank", F.row_number().over(w)).where(F.col("productrank") <= n)
    return ranked.select("segment", "productrank", "product", "orders", "customers", "revenue")


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (earlier segment, later segment); customers without an
    earlier row come from ``New``.  The NULL-id group matches itself."""
    a = after.select(F.col("customerid").alias("_aid"), F.col("segment").alias("tosegment"))
    b = before.select(F.col("customerid").alias("_bid"), F.col("segment").alias("_from"))
    joined = a.join(b, a["_aid"].eqNullSafe(b["_bid"]), "left")
    return joined.groupBy(
        F.coalesce(F.col("_from"), F.lit(NEW_SEGMENT)).alias("fromsegment"), "tosegment"
    ).agg(F.count(F.lit(1)).alias("customers"))


def customer_360(segments: DataFrame, orders: DataFrame, loyalty: DataFrame, affinity: DataFrame) -> DataFrame:
    """One wide row per customer: segment and scores, first order date,
    favourite channel, share of orders with a coupon, favourite product and
    loyalty tier.  Every input is reduced to one row per customer before the
    joins, which all share the ``customerid`` key."""
    known = orders.where(F.col("customer_id").isNotNull())
    channel = F.expr(canonical_channel_sql("referral_source"))
    coupon = F.expr(canonical_coupon_sql("coupon_code"))
    habits = known.groupBy(F.col("customer_id").alias("customerid")).agg(
        F.min("order_date").alias("firstorderdate"),
        F.count(F.lit(1)).alias("_orders"),
        F.count(coupon).alias("_coupon_orders"),
    )
    per_channel = (
        known.select(F.col("customer_id").alias("customerid"), channel.alias("_channel"))
        .where(F.col("_channel").isNotNull())
        .groupBy("customerid", "_channel")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    favourite = per_channel.groupBy("customerid").agg(
        F.expr("min_by(_channel, named_struct('n', -_n, 'c', _channel))").alias("favouritechannel")
    )
    product = affinity.select("customerid", F.col("product").alias("topproduct"))
    tiers = loyalty.select("customerid", "loyaltytier")
    out = (
        segments.where(F.col("customerid").isNotNull())
        .join(habits, "customerid", "left")
        .join(favourite, "customerid", "left")
        .join(product, "customerid", "left")
        .join(tiers, "customerid", "left")
    )
    return out.select(
        "customerid", "segment", "rscore", "fscore", "mscore", "recencydays", "frequency", "monetary",
        "firstorderdate", "favouritechannel",
        pct("_coupon_orders", "_orders", 1).alias("couponsharepct"),
        "topproduct", "loyaltytier",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over the raw tables.

_SEG_STATS = "(SELECT segment, count(customerid) AS customers, sum(monetary) AS sm, count(monetary) AS cm FROM rfm_segments GROUP BY segment)"

REVENUE_UPLIFT_SQL = MODEL_SQL + f"""
SELECT p.segment, p.destination, p.rate, p.in_total,
       CAST(coalesce(src.customers, 0) AS BIGINT) AS customers,
       CAST(floor(coalesce(src.customers, 0) * p.rate) AS BIGINT) AS converted,
       {_r('dst.sm', 'dst.cm', 2)} AS destinationavg,
       {_r('floor(coalesce(src.customers, 0) * p.rate) * dst.sm', 'dst.cm', 2, 38)} AS uplift
FROM uplift_plan p LEFT JOIN {_SEG_STATS} src ON src.segment = p.segment
LEFT JOIN {_SEG_STATS} dst ON dst.segment = p.destination
"""

COMBINED_IMPACT_SQL = f"""
WITH u AS ({REVENUE_UPLIFT_SQL})
SELECT segment AS line, converted, uplift FROM u WHERE in_total
UNION ALL
SELECT '{TOTAL_LINE}', CAST(sum(converted) AS BIGINT), CAST(sum(uplift) AS DECIMAL(38,2)) FROM u WHERE in_total
"""

_CUSTOMER_PRODUCTS = """(SELECT customer_id, product, count(*) AS productorders,
        CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS productspend
   FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id, product)"""

PRODUCT_AFFINITY_SQL = MODEL_SQL + f"""
SELECT s.customerid, s.segment, cp.product, cp.productorders, cp.productspend
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY productorders DESC, productspend DESC, product ASC) AS rk FROM {_CUSTOMER_PRODUCTS}) cp
JOIN rfm_segments s ON s.customerid = cp.customer_id
WHERE cp.rk <= 1
"""

TOP_PRODUCTS_BY_SEGMENT_SQL = MODEL_SQL + f"""
SELECT segment, CAST(productrank AS INTEGER) AS productrank, product, orders, customers, revenue FROM (
  SELECT segment, product, orders, customers, revenue,
         row_number() OVER (PARTITION BY segment ORDER BY orders DESC, revenue DESC, product ASC) AS productrank
  FROM (SELECT s.segment, o.product, count(*) AS orders, count(DISTINCT s.customerid) AS customers,
               CAST(coalesce(sum(o.total_price), 0) AS DECIMAL(38,2)) AS revenue
        FROM rfm_segments s JOIN current_orders o ON s.customerid = o.customer_id GROUP BY 1, 2))
WHERE productrank <= 10
"""

SEGMENT_MIGRATION_SQL = f"""
WITH before AS ({model_chain_sql("2025-06-30", orders_where="order_date <= DATE '2025-06-30'")} SELECT * FROM rfm_segments),
after AS ({MODEL_SQL} SELECT * FROM rfm_segments)
SELECT coalesce(b.segment, 'New') AS fromsegment, a.segment AS tosegment, count(*) AS customers
FROM after a LEFT JOIN before b ON a.customerid IS NOT DISTINCT FROM b.customerid
GROUP BY 1, 2
"""

CUSTOMER_360_SQL = MODEL_SQL + f""",
loyal AS (SELECT customerid, CASE ntile(3) OVER (ORDER BY monetary ASC NULLS LAST, customerid ASC NULLS LAST)
            WHEN 1 THEN 'Silver' WHEN 2 THEN 'Gold' ELSE 'Platinum' END AS loyaltytier
          FROM rfm_segments WHERE segment = 'Loyal'),
canon AS (SELECT customer_id, order_date,
                 {canonical_channel_sql('referral_source').replace('btrim(', 'trim(')} AS channel,
                 nullif(upper(trim(coupon_code, ' ')), '') AS coupon FROM current_orders
          WHERE customer_id IS NOT NULL),
habits AS (SELECT customer_id, min(order_date) AS firstorderdate, count(*) AS n, count(coupon) AS cn
           FROM canon GROUP BY customer_id),
fav AS (SELECT customer_id, channel FROM (
          SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel ASC) AS rk
          FROM canon WHERE channel IS NOT NULL GROUP BY customer_id, channel) WHERE rk = 1),
top AS (SELECT customer_id, product FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY productorders DESC, productspend DESC, product ASC) AS rk FROM {_CUSTOMER_PRODUCTS}) WHERE rk = 1)
SELECT s.customerid, s.segment, s.rscore, s.fscore, s.mscore, s.recencydays, s.frequency, s.monetary,
       h.firstorderdate, f.channel AS favouritechannel, {_r('h.cn * 100', 'h.n', 1, 5)} AS couponsharepct,
       t.product AS topproduct, l.loyaltytier
FROM rfm_segments s
LEFT JOIN habits h ON h.customer_id = s.customerid
LEFT JOIN fav f ON f.customer_id = s.customerid
LEFT JOIN top t ON t.customer_id = s.customerid
LEFT JOIN loyal l ON l.customerid = s.customerid
WHERE s.customerid IS NOT NULL
"""

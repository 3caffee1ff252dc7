"""One clean order table over the web feed and the marketplace exports, and
the data-quality checks run on the feed before modelling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CANONICAL_STATUSES, FUTURE_AFTER
from ..functions.numeric import duckdb_ratio as _r
from ..functions.numeric import pct, sql_literal
from ..functions.text import canonical_channel_sql, canonical_coupon_sql, canonical_status_sql
from ..sources.csv_exports import INGESTED_ORDERS_SQL, VALIDATED_LINES_SQL
from .model import CURRENT_ORDERS_SQL, model_chain_sql

UNIFIED_COLUMNS = [
    "orderid", "source", "date", "customerid", "product", "quantity", "unitprice", "totalprice",
    "orderstatus", "couponcode", "referralsource", "paymentmethod", "trackingnumber", "itemsincart",
]


def canonicalise(orders: DataFrame) -> DataFrame:
    """Canonical status, coupon and channel text; other columns unchanged."""
    return orders.withColumns(
        {
            "orderstatus": F.expr(canonical_status_sql("orderstatus")),
            "couponcode": F.expr(canonical_coupon_sql("couponcode")),
            "referralsource": F.expr(canonical_channel_sql("referralsource")),
        }
    )


def unify_order_sources(web_orders: DataFrame, marketplace_orders: DataFrame) -> DataFrame:
    """Current web orders (source ``web``) and valid marketplace orders
    (source ``marketplace``) under one schema with canonical text."""
    web = web_orders.select(
        F.col("order_id").alias("orderid"),
        F.lit("web").alias("source"),
        F.col("order_date").alias("date"),
        F.col("customer_id").alias("customerid"),
        "product",
        "quantity",
        F.col("unit_price").alias("unitprice"),
        F.col("total_price").alias("totalprice"),
        F.col("order_status").alias("orderstatus"),
        F.col("coupon_code").alias("couponcode"),
        F.col("referral_source").alias("referralsource"),
        F.col("payment_method").alias("paymentmethod"),
        F.col("tracking_number").alias("trackingnumber"),
        F.col("items_in_cart").alias("itemsincart"),
    )
    market = marketplace_orders.withColumn("source", F.lit("marketplace")).select(*UNIFIED_COLUMNS)
    return canonicalise(web.unionByName(market)).select(*UNIFIED_COLUMNS)


QUALITY_CHECKS = (
    "repeated_delivery", "superseded_record", "late_first_record", "null_order_date", "future_order_date",
    "null_customer_id", "null_total_price", "zero_total_price", "noncanonical_status",
    "noncanonical_coupon", "null_referral_source",
)


def order_quality_report(feed: DataFrame, current: DataFrame, future_after: dt.date = FUTURE_AFTER,
                         late_days: int = 2) -> DataFrame:
    """One row per data-quality check with the rows affected, the population
    checked and the percentage.

    The feed is reduced to one row per order (records, copies and the first
    record) in one aggregation, so every count below is a sum of per-order
    figures rather than a global distinct count.
    """
    per_record = feed.groupBy("order_id", "record_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("updated_at").alias("_updated_at"),
        F.first("order_date").alias("_order_date"),
    )
    late_day = f"date_add(_first._order_date, {late_days})"
    late_after = F.expr(f"make_timestamp(year({late_day}), month({late_day}), day({late_day}), 0, 0, 0, 'UTC')")
    per_order = per_record.groupBy("order_id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_records"),
        F.min_by(F.struct("_order_date", "_updated_at"), F.struct("_updated_at", "record_id")).alias("_first"),
    )
    feed_stats = per_order.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_records").alias("records"),
        F.count(F.lit(1)).alias("orders"),
        F.count(
            F.when(F.col("_first._order_date").isNotNull() & (F.col("_first._updated_at") >= late_after), 1)
        ).alias("late"),
    )
    canonical = ", ".join(sql_literal(s) for s in CANONICAL_STATUSES)
    current_stats = current.agg(
        F.count(F.lit(1)).alias("current"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("null_order_date"),
        F.count(F.when(F.col("order_date") > F.lit(future_after), 1)).alias("future_order_date"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("null_customer_id"),
        F.count(F.when(F.col("total_price").isNull(), 1)).alias("null_total_price"),
        F.count(F.when(F.col("total_price") == 0, 1)).alias("zero_total_price"),
        F.count(F.expr(f"CASE WHEN order_status IS NULL OR order_status NOT IN ({canonical}) THEN 1 END"))
        .alias("noncanonical_status"),
        F.count(F.expr(
            "CASE WHEN coupon_code IS NOT NULL AND (coupon_code = '' OR coupon_code <> upper(btrim(coupon_code, ' '))) "
            "THEN 1 END"
        )).alias("noncanonical_coupon"),
        F.count(F.when(F.col("referral_source").isNull(), 1)).alias("null_referral_source"),
    )
    stacked_feed = feed_stats.select(
        F.expr(
            "stack(3, 'repeated_delivery', rows - records, rows, "
            "'superseded_record', records - orders, orders, "
            "'late_first_record', late, orders) AS (check, affected, population)"
        )
    )
    current_checks = QUALITY_CHECKS[3:]
    stack_args = ", ".join(f"'{c}', {c}, current" for c in current_checks)
    stacked_current = current_stats.select(
        F.expr(f"stack({len(current_checks)}, {stack_args}) AS (check, affected, population)")
    )
    stacked = stacked_feed.unionByName(stacked_current)
    return stacked.select(
        "check",
        F.coalesce(F.col("affected"), F.lit(0)).cast("bigint").alias("affected"),
        F.coalesce(F.col("population"), F.lit(0)).cast("bigint").alias("population"),
        pct("affected", "population", 2, 5).alias("pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

_UNIFY_SELECT = f"""
SELECT orderid, source, date, customerid, product, quantity, unitprice, totalprice,
       {canonical_status_sql('orderstatus').replace('btrim(', 'trim(')} AS orderstatus,
       nullif(upper(trim(couponcode, ' ')), '') AS couponcode,
       {canonical_channel_sql('referralsource').replace('btrim(', 'trim(')} AS referralsource,
       paymentmethod, trackingnumber, itemsincart
FROM (
  SELECT order_id AS orderid, 'web' AS source, order_date AS date, customer_id AS customerid, product, quantity,
         unit_price AS unitprice, total_price AS totalprice, order_status AS orderstatus, coupon_code AS couponcode,
         referral_source AS referralsource, payment_method AS paymentmethod, tracking_number AS trackingnumber,
         items_in_cart AS itemsincart
  FROM ({CURRENT_ORDERS_SQL})
  UNION ALL
  SELECT orderid, 'marketplace', date, customerid, product, quantity, unitprice, totalprice, orderstatus, couponcode,
         referralsource, paymentmethod, trackingnumber, itemsincart
  FROM ({INGESTED_ORDERS_SQL}))
"""

UNIFY_ORDER_SOURCES_SQL = VALIDATED_LINES_SQL + _UNIFY_SELECT


def _all_sources_sql() -> str:
    chain = model_chain_sql()
    start = chain.index("rfm_base AS (")
    rest = chain[start:]
    rest = rest.replace(
        "SELECT customer_id AS customerid, max(order_date) AS lastorderdate, count(*) AS frequency,\n"
        "         CAST(sum(total_price) AS DECIMAL(18,2)) AS monetary,\n"
        "         CAST(DATE '2025-12-31' - max(order_date) AS INTEGER) AS recencydays\n"
        "  FROM current_orders WHERE TRUE GROUP BY customer_id",
        "SELECT customerid, max(date) AS lastorderdate, count(*) AS frequency,\n"
        "         CAST(sum(totalprice) AS DECIMAL(18,2)) AS monetary,\n"
        "         CAST(DATE '2025-12-31' - max(date) AS INTEGER) AS recencydays\n"
        "  FROM unified GROUP BY customerid",
    )
    return VALIDATED_LINES_SQL.rstrip() + f",\nunified AS ({_UNIFY_SELECT}),\n" + rest + "SELECT * FROM rfm_segments"


RFM_SEGMENTS_ALL_SOURCES_SQL = _all_sources_sql()

ORDER_QUALITY_REPORT_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
per_record AS (SELECT order_id, record_id, count(*) AS copies, any_value(updated_at) AS updated_at,
                      any_value(order_date) AS order_date FROM web_orders GROUP BY order_id, record_id),
firsts AS (SELECT order_id, order_date, updated_at FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at, record_id) AS rk FROM per_record)
           WHERE rk = 1),
f AS (SELECT (SELECT sum(copies) FROM per_record) AS rows_, (SELECT count(*) FROM per_record) AS records,
             (SELECT count(*) FROM firsts) AS orders,
             (SELECT count(*) FROM firsts WHERE order_date IS NOT NULL
                AND updated_at >= CAST(order_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
             count(*) FILTER (WHERE order_date > DATE '2025-12-31') AS future_order_date,
             count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
             count(*) FILTER (WHERE total_price IS NULL) AS null_total_price,
             count(*) FILTER (WHERE total_price = 0) AS zero_total_price,
             count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN
                ('Delivered', 'Shipped', 'Pending', 'Cancelled', 'Returned')) AS noncanonical_status,
             count(*) FILTER (WHERE coupon_code IS NOT NULL AND (coupon_code = ''
                OR coupon_code <> upper(trim(coupon_code, ' ')))) AS noncanonical_coupon,
             count(*) FILTER (WHERE referral_source IS NULL) AS null_referral_source FROM cur),
checks AS (
  SELECT 'repeated_delivery' AS "check", rows_ - records AS affected, rows_ AS population FROM f
  UNION ALL SELECT 'superseded_record', records - orders, orders FROM f
  UNION ALL SELECT 'late_first_record', late, orders FROM f
""" + "\n".join(
    f"  UNION ALL SELECT '{c}', {c}, n FROM c" for c in QUALITY_CHECKS[3:]
) + f"""
)
SELECT "check", CAST(coalesce(affected, 0) AS BIGINT) AS affected, CAST(coalesce(population, 0) AS BIGINT) AS population,
       {_r('coalesce(affected, 0) * 100', 'coalesce(population, 0)', 2, 5)} AS pct
FROM checks
"""

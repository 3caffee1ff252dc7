"""What happened to orders over time: their status changes, and revenue as it was known at each month end.

Both use the superseded feed records that the current orders no longer show. A
repeated delivery is equal to the record before it, so it neither starts a stage
nor changes what was known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HISTORY_RANGE, LOST_STATUSES, STATUS_CHANGES
from ..functions.dates import utc_date
from ..functions.numeric import sql_literal
from ..functions.text import canonical_status, canonical_status_sql, trim_spaces_sql

REPORTED_COLUMNS = ["reportdate", "ordermonth", "orders", "revenue", "lostrevenue", "revenuechange"]


def order_life_cycles(feed: DataFrame, changes: tuple[tuple[str, str], ...] = STATUS_CHANGES) -> DataFrame:
    """Every stage of every order: a run of successive records with one status.

    ``days`` are the calendar days (UTC) until the next stage, NULL for the last
    one. ``possible`` is false where no order can change from the stage before.
    """
    in_order = Window.partitionBy("order_id").orderBy("updated_at", "record_id")
    records = feed.select("order_id", "updated_at", "record_id", canonical_status("order_status").alias("status"))
    starts = records.withColumn("_before", F.lag("status").over(in_order)).where("_before IS NULL OR _before <> status")
    allowed = F.concat_ws(">", "_before", "status").isin([">".join(change) for change in changes])
    return starts.withColumn("_day", utc_date("updated_at")).select(
        F.col("order_id").alias("orderid"),
        F.row_number().over(in_order).alias("stageno"),
        "status",
        F.col("updated_at").alias("enteredat"),
        F.datediff(F.lead("_day").over(in_order), "_day").alias("days"),
        (F.col("_before").isNull() | allowed).alias("possible"),
    )


def revenue_as_reported(feed: DataFrame, first: dt.date = HISTORY_RANGE[0], last: dt.date = HISTORY_RANGE[1]) -> DataFrame:
    """Orders and revenue of each order month as they were known at each month end.

    A record counts from the month end at which it and its order's date had
    passed up to the one at which the order's next record was known. It enters
    and leaves the totals once, so no order is repeated for every month end.
    """
    in_order = Window.partitionBy("order_id").orderBy("updated_at", "record_id")
    known_from = F.greatest(F.last_day(utc_date("updated_at")), F.lit(first))
    states = feed.select(
        "order_id", "updated_at", "record_id", "order_date", "total_price", known_from.alias("_from"),
        F.expr(f"lower({trim_spaces_sql('order_status')})").isin([s.lower() for s in LOST_STATUSES]).alias("_lost"),
    ).withColumn("_until", F.lead("_from").over(in_order))
    dated = states.where("order_date IS NOT NULL").withColumn("_from", F.greatest("_from", F.last_day("order_date")))
    used = dated.where((F.col("_from") <= F.lit(last)) & (F.col("_until").isNull() | (F.col("_until") > F.col("_from"))))
    price = F.coalesce("total_price", F.lit(0))
    entry = used.select(
        F.trunc("order_date", "month").alias("ordermonth"), price.alias("_price"), F.when(F.col("_lost"), price).otherwise(0).alias("_lostprice"),
        F.inline(F.array(F.struct(F.col("_from").alias("reportdate"), F.lit(1).alias("_sign")), F.struct(F.col("_until").alias("reportdate"), F.lit(-1).alias("_sign")))),
    )
    moves = entry.where(F.col("reportdate") <= F.lit(last)).groupBy("ordermonth", "reportdate").agg(
        F.sum("_sign").alias("_n"), F.sum(F.col("_price") * F.col("_sign")).alias("_s"), F.sum(F.col("_lostprice") * F.col("_sign")).alias("_l")
    )
    # From here on there is one row per pair of months.
    months = f"sequence(0, CAST(months_between({sql_literal(last)}, min(reportdate)) AS INT))"
    grid = moves.groupBy("ordermonth").agg(
        F.expr(f"transform({months}, i -> last_day(add_months(min(reportdate), i)))").alias("_ends")
    ).select("ordermonth", F.explode("_ends").alias("reportdate"))
    so_far = Window.partitionBy("ordermonth").orderBy("reportdate")
    totals = grid.join(moves, ["ordermonth", "reportdate"], "left").select(
        "reportdate", "ordermonth", F.sum("_n").over(so_far).alias("orders"),
        F.sum("_s").over(so_far).cast("decimal(38,2)").alias("revenue"), F.sum("_l").over(so_far).cast("decimal(38,2)").alias("lostrevenue"),
    )
    own = F.max(F.when(F.col("reportdate") == F.last_day("ordermonth"), F.col("revenue"))).over(Window.partitionBy("ordermonth"))
    change = (F.col("revenue") - F.coalesce(own, F.lit(0))).cast("decimal(38,2)")
    return totals.withColumn("revenuechange", change).where("orders > 0").select(*REPORTED_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over the raw tables.

ORDER_LIFE_CYCLES_SQL = f"""
WITH records AS (SELECT DISTINCT record_id, order_id, updated_at, {canonical_status_sql('order_status').replace('btrim', 'trim')} AS status FROM web_orders),
starts AS (
  SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, record_id) AS earlier FROM records)
  WHERE earlier IS DISTINCT FROM status)
SELECT order_id AS orderid, CAST(row_number() OVER w AS INTEGER) AS stageno, status, updated_at AS enteredat,
       CAST(CAST(lead(updated_at) OVER w AS DATE) - CAST(updated_at AS DATE) AS INTEGER) AS days,
       earlier IS NULL OR (earlier, status) IN ({', '.join(str(change) for change in STATUS_CHANGES)}) AS possible
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, record_id)
"""

REVENUE_AS_REPORTED_SQL = f"""
WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS reportdate
  FROM generate_series(DATE '{HISTORY_RANGE[0].replace(day=1)}', DATE '{HISTORY_RANGE[1]}', INTERVAL 1 MONTH) t(m)),
known AS (
  SELECT reportdate, order_id,
         max_by(struct_pack(d := order_date, p := total_price, s := order_status), (updated_at, record_id)) AS r
  FROM ends JOIN web_orders ON CAST(updated_at AS DATE) <= reportdate GROUP BY reportdate, order_id),
totals AS (
  SELECT reportdate, CAST(date_trunc('month', r.d) AS DATE) AS ordermonth, count(*) AS orders, coalesce(sum(r.p), 0) AS revenue,
         coalesce(sum(r.p) FILTER (lower(trim(r.s)) IN ({', '.join(f"'{s.lower()}'" for s in LOST_STATUSES)})), 0) AS lostrevenue
  FROM known WHERE r.d <= reportdate GROUP BY 1, 2)
SELECT t.reportdate, t.ordermonth, t.orders, CAST(t.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(t.lostrevenue AS DECIMAL(38,2)) AS lostrevenue, CAST(t.revenue - coalesce(o.revenue, 0) AS DECIMAL(38,2)) AS revenuechange
FROM totals t LEFT JOIN totals o ON o.ordermonth = t.ordermonth AND o.reportdate = last_day(t.ordermonth)
"""

"""Scores and segments at every month end of the order history, and the
month-to-month segment transitions.

Orders are reduced once to per-(customer, month) partials, which are accumulated
with a running window per customer (at most one row per month).  Only these are
stored: the rows of months without orders repeat the last one's totals and are
filled in wherever the history is read.  The quartiles are cut separately inside
each month end: their first rows are found among the stored totals, and every row
is compared with them.  So the history, many times as long as the customer list, is
neither sorted nor shuffled as a whole, and a customer's rows stay together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HISTORY_RANGE, NEW_SEGMENT, SEGMENT_RULES, Band
from ..functions.bands import band_at_least
from ..functions.text import canonical_channel
from ..operators.materialize import materialize
from ..operators.tiling import ntile_columns_in_groups
from .model import model_chain_sql

HISTORY_COLUMNS = [
    "monthend", "customerid", "recencydays", "frequency", "monetary",
    "rscore", "fscore", "mscore", "rfmtotalscore", "segment",
]


def month_totals(orders: DataFrame, first: dt.date = HISTORY_RANGE[0], last: dt.date = HISTORY_RANGE[1],
                 customer: str = "customer_id", date: str = "order_date", price: str = "total_price") -> DataFrame:
    """Every customer's totals after each month with orders, and the month ends in
    ``[first, last]`` at which they hold (an array, ``monthend``)."""
    ends = _month_ends(first, last)
    dated = orders.where(F.col(date).isNotNull() & (F.col(date) <= F.lit(last)))
    month = (F.year(date) - first.year) * 12 + F.month(date) - first.month
    monthly = dated.groupBy(F.col(customer).alias("customerid"), F.greatest(month, F.lit(0)).alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(price).alias("_s"),
        F.max(date).alias("_d"),
    )
    by_month = Window.partitionBy("customerid").orderBy("_month")
    running = by_month.rowsBetween(Window.unboundedPreceding, 0)
    totals = materialize(monthly.select(
        "customerid",
        "_month",
        (F.lead("_month", 1, len(ends)).over(by_month) - F.col("_month")).alias("_months"),
        F.max("_d").over(running).alias("lastorderdate"),
        F.sum("_n").over(running).cast("bigint").alias("frequency"),
        F.sum("_s").over(running).cast("decimal(18,2)").alias("monetary"),
    ))
    held = F.slice(F.array(*map(F.lit, ends)), F.col("_month") + 1, F.col("_months"))
    return totals.select("customerid", held.alias("monthend"), "lastorderdate", "frequency", "monetary")


def _at_month_ends(totals: DataFrame) -> DataFrame:
    return totals.withColumn("monthend", F.explode("monthend")).select(
        "monthend",
        "customerid",
        F.datediff("monthend", "lastorderdate").cast("int").alias("recencydays"),
        "frequency",
        "monetary",
    )


def month_base(orders: DataFrame, first: dt.date = HISTORY_RANGE[0], last: dt.date = HISTORY_RANGE[1]) -> DataFrame:
    """RFM base per month end ``E`` in ``[first, last]``: orders dated on or
    before ``E``, recency measured to ``E``; one row per customer present."""
    return _at_month_ends(month_totals(orders, first, last))


def monthly_history(orders: DataFrame, rules: tuple[Band, ...] = SEGMENT_RULES) -> DataFrame:
    """Scores and segment of every customer at every month end."""
    totals = month_totals(orders)
    # At any month end, customers stand in the same order by recency as by the days from their last order to a fixed date.
    idle = F.datediff(F.lit(HISTORY_RANGE[1]), "lastorderdate")
    late = F.datediff(F.lit(HISTORY_RANGE[1]), "monthend")
    scored = ntile_columns_in_groups(
        _at_month_ends(totals).withColumn("_idle", F.col("recencydays") + late),
        [("_idle", "rscore", True), ("frequency", "fscore", False), ("monetary", "mscore", False)],
        id_col="customerid",
        by="monthend",
        spans=totals.withColumn("_idle", idle),
    )
    total = scored.withColumn("rfmtotalscore", F.expr("CAST(rscore + fscore + mscore AS INT)"))
    return total.withColumn("segment", band_at_least("rfmtotalscore", rules)).select(*HISTORY_COLUMNS)


def customer_transitions(history: DataFrame, first: dt.date = HISTORY_RANGE[0]) -> DataFrame:
    """Every customer's segment at each month end after ``first`` and a month earlier.

    Customers absent the month before come from New.
    A customer has one row per month end, so all of them meet in one task.
    """
    before = F.lag(F.struct("monthend", "segment")).over(Window.partitionBy("customerid").orderBy("monthend"))
    moves = history.select("monthend", "customerid", F.col("segment").alias("tosegment"), before.alias("_before"))
    month_before = F.col("_before.monthend") == F.last_day(F.add_months("monthend", -1))
    came_from = F.when(month_before, F.col("_before.segment")).otherwise(F.lit(NEW_SEGMENT)).alias("fromsegment")
    return moves.where(F.col("monthend") > F.lit(first)).select("monthend", "customerid", came_from, "tosegment")


def segment_transitions(history: DataFrame, first: dt.date = HISTORY_RANGE[0]) -> DataFrame:
    """Customers per month end, segment a month earlier and segment now."""
    moves = customer_transitions(history, first)
    return moves.groupBy("monthend", "fromsegment", "tosegment").agg(F.count(F.lit(1)).alias("customers"))


def channel_transitions(history: DataFrame, orders: DataFrame, first: dt.date = HISTORY_RANGE[0]) -> DataFrame:
    """Segment transitions per acquisition channel.

    A customer counts in every channel they had ordered through by the month
    end; orders without a channel are a channel of their own.
    """
    used = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.col("customer_id").alias("customerid"), canonical_channel("referral_source").alias("referralsource"))
        .agg(F.min("order_date").alias("_since"))
    )
    moves = customer_transitions(history, first).join(used, "customerid").where("_since <= monthend")
    return moves.groupBy("monthend", "referralsource", "fromsegment", "tosegment").agg(
        F.count(F.lit(1)).alias("customers")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the history as a union of 48 snapshots.

def _month_ends(first: dt.date = HISTORY_RANGE[0], last: dt.date = HISTORY_RANGE[1]) -> list[dt.date]:
    out = []
    y, m = first.year, first.month
    while True:
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        out.append(end)
        y, m = nxt.year, nxt.month


def _snapshot_sql(end: dt.date) -> str:
    chain = model_chain_sql(end.isoformat(), orders_where=f"order_date <= DATE '{end.isoformat()}'")
    return (
        f"({chain} SELECT DATE '{end.isoformat()}' AS monthend, customerid, recencydays, frequency, monetary, "
        f"rscore, fscore, mscore, rfmtotalscore, segment FROM rfm_segments)"
    )


RFM_MONTHLY_HISTORY_SQL = "\nUNION ALL\n".join(_snapshot_sql(e) for e in _month_ends())

SEGMENT_TRANSITION_MATRIX_SQL = f"""
WITH h AS ({RFM_MONTHLY_HISTORY_SQL})
SELECT c.monthend, coalesce(p.segment, '{NEW_SEGMENT}') AS fromsegment, c.segment AS tosegment, count(*) AS customers
FROM h c LEFT JOIN h p ON p.customerid IS NOT DISTINCT FROM c.customerid
  AND p.monthend = last_day(c.monthend - INTERVAL 1 MONTH)
WHERE c.monthend > DATE '{HISTORY_RANGE[0].isoformat()}'
GROUP BY 1, 2, 3
"""

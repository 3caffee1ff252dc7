"""The RFM model: customer base, scores and segments.

``rfm_base`` aggregates current orders per customer, ``rfm_scores`` cuts each
metric into equal-count quartiles over all customers, and ``rfm_segments``
maps the total score to a segment and its recommended action.  All three are
DataFrame-to-DataFrame functions; ``RfmModel`` chains them, materialises the
customer base once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import AS_OF, SEGMENT_RULES, Band
from ..functions.bands import band_at_least
from ..operators.materialize import materialize
from ..operators.tiling import ntile_columns

BASE_COLUMNS = ["customerid", "lastorderdate", "frequency", "monetary", "recencydays"]
SCORE_COLUMNS = [
    "customerid", "lastorderdate", "recencydays", "frequency", "monetary",
    "rscore", "fscore", "mscore",
]
SEGMENT_COLUMNS = SCORE_COLUMNS + ["rfmtotalscore", "segment", "recommendedaction"]


def _as_of_col(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def customer_partials(
    orders: DataFrame,
    customer: str = "customer_id",
    date: str = "order_date",
    price: str = "total_price",
    order_id: str | None = None,
) -> DataFrame:
    """Mergeable per-customer partials: latest date, order count, spend.

    ``frequency`` counts rows (or non-NULL ids when ``order_id`` is given),
    ``monetary`` sums the non-NULL prices and stays NULL when all are NULL.
    The aggregation combines map-side, so a customer with a large share of
    all orders is reduced inside each task before the shuffle.
    """
    freq = F.count(F.col(order_id)) if order_id else F.count(F.lit(1))
    return orders.groupBy(F.col(customer).alias("customerid")).agg(
        F.max(date).alias("lastorderdate"),
        freq.alias("frequency"),
        F.sum(price).cast("decimal(18,2)").alias("monetary"),
    )


def with_recency(partials: DataFrame, as_of=AS_OF) -> DataFrame:
    """Add ``recencydays`` = analysis date minus the latest order date.

    Without ``as_of``, the analysis date is the latest of all order dates.
    """
    if as_of is None:
        as_of = partials.agg(F.max("lastorderdate")).first()[0]
    return partials.withColumn(
        "recencydays", F.datediff(_as_of_col(as_of), F.col("lastorderdate")).cast("int")
    ).select(*BASE_COLUMNS)


def rfm_base(orders: DataFrame, as_of=AS_OF, **columns) -> DataFrame:
    """Per customer: latest order date, number of orders, total spend and
    days from the latest order to ``as_of``.

    No status or date filter: cancelled, returned and future-dated orders all
    count, and a future date gives a negative recency.  Orders with a NULL
    customer form one more row with a NULL ``customerid``.
    """
    return with_recency(customer_partials(orders, **columns), as_of)


def rfm_scores(base: DataFrame, buckets: int = 4, ties: str = "split", materialized: bool = False) -> DataFrame:
    """Score recency, frequency and monetary value 1..``buckets``.

    Each metric is sorted ascending with NULL last, then by ``customerid``
    ascending with NULL last, and cut as ``ntile(buckets)``; ``rscore`` is
    ``buckets + 1`` minus the recency tile so recent buyers score highest.
    ``ties="keep"`` instead gives every tied value the tile of its first row.
    The boundary search scans ``base`` a few times, so it is materialised
    first unless ``materialized`` says the caller already did.
    """
    if ties not in ("split", "keep"):
        raise ValueError("ties must be 'split' or 'keep'")
    base = base.select(*BASE_COLUMNS)
    if not materialized:
        base = materialize(base)
    scored = ntile_columns(
        base,
        [("recencydays", "rscore", True), ("frequency", "fscore", False), ("monetary", "mscore", False)],
        id_col="customerid",
        buckets=buckets,
        split_ties=ties == "split",
    )
    return scored.select(*SCORE_COLUMNS)


def rfm_segments(scores: DataFrame, rules: tuple[Band, ...] = SEGMENT_RULES) -> DataFrame:
    """Total score, segment and recommended action; first matching rule wins."""
    total = F.col("rscore") + F.col("fscore") + F.col("mscore")
    out = scores.withColumn("rfmtotalscore", total.cast("int"))
    out = out.withColumns(
        {
            "segment": band_at_least("rfmtotalscore", rules, "label"),
            "recommendedaction": band_at_least("rfmtotalscore", rules, "action"),
        }
    )
    return out.select(*SEGMENT_COLUMNS)


def orders_up_to(orders: DataFrame, as_of: dt.date, date: str = "order_date") -> DataFrame:
    """Orders dated on or before ``as_of``; undated orders are left out."""
    return orders.where(F.col(date) <= F.lit(as_of))


def rfm_snapshot(orders: DataFrame, as_of: dt.date, ties: str = "split", **columns) -> DataFrame:
    """Base, scores and segments as they stood on ``as_of``.

    Quartiles are taken over the customers present at that date only.
    """
    base = rfm_base(orders_up_to(orders, as_of, columns.get("date", "order_date")), as_of, **columns)
    return rfm_segments(rfm_scores(base, ties=ties))


def loyalty_tiers(segments: DataFrame, tiers: tuple[str, ...] = ("Silver", "Gold", "Platinum"),
                  segment: str = "Loyal") -> DataFrame:
    """Equal-count spend tiers inside one segment (ascending monetary)."""
    members = segments.where(F.col("segment") == F.lit(segment)).select("customerid", "monetary")
    tiled = ntile_columns(members, [("monetary", "_tile", False)], "customerid", buckets=len(tiers))
    label = F.element_at(F.array(*[F.lit(t) for t in tiers]), F.col("_tile"))
    return tiled.select("customerid", "monetary", label.alias("loyaltytier"))


class RfmModel:
    """Scores a set of orders once and serves every report from the result.

    The customer base is materialised once, on first use.
    """

    def __init__(self, orders: DataFrame, as_of=AS_OF, ties: str = "split", **columns):
        self.orders = orders
        self.as_of = as_of
        self.ties = ties
        self.columns = columns
        self._base: DataFrame | None = None
        self._scores: DataFrame | None = None
        self._segments: DataFrame | None = None

    @property
    def base(self) -> DataFrame:
        if self._base is None:
            self._base = materialize(rfm_base(self.orders, self.as_of, **self.columns))
        return self._base

    @property
    def scores(self) -> DataFrame:
        if self._scores is None:
            self._scores = rfm_scores(self.base, ties=self.ties, materialized=True)
        return self._scores

    @property
    def segments(self) -> DataFrame:
        if self._segments is None:
            self._segments = rfm_segments(self.scores)
        return self._segments


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the model tables hold, over the raw
# tables registered as views under their own names.  The window functions
# here are the single-node definition the distributed tiling must equal.

FEED_COLUMNS_SQL = (
    "order_id, record_id, order_date, customer_id, product, quantity, unit_price, total_price, "
    "order_status, coupon_code, referral_source, payment_method, tracking_number, items_in_cart, updated_at"
)

CURRENT_ORDERS_SQL = f"""
SELECT {FEED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, record_id DESC) AS _rn
  FROM web_orders) WHERE _rn = 1
"""


def _keep_ties_tile_sql(metric: str, buckets: int = 4) -> str:
    p = f"(rank() OVER (ORDER BY {metric} ASC NULLS LAST) - 1)"
    n = "count(*) OVER ()"
    q = f"({n} // {buckets})"
    r = f"({n} % {buckets})"
    return (
        f"(CASE WHEN {p} < {r} * ({q} + 1) THEN {p} // ({q} + 1) + 1 "
        f"ELSE {r} + ({p} - {r} * ({q} + 1)) // {q} + 1 END)"
    )


def _split_tile_sql(metric: str, buckets: int = 4) -> str:
    return f"ntile({buckets}) OVER (ORDER BY {metric} ASC NULLS LAST, customerid ASC NULLS LAST)"


def model_chain_sql(as_of: str = "2025-12-31", ties: str = "split", orders_where: str = "TRUE") -> str:
    """A ``WITH`` clause defining current_orders, rfm_base, rfm_scores and
    rfm_segments for one analysis date (DuckDB)."""
    tile = _split_tile_sql if ties == "split" else _keep_ties_tile_sql
    rules = SEGMENT_RULES
    seg_cases = " ".join(f"WHEN rfmtotalscore >= {b.bound} THEN '{b.label}'" for b in rules if b.bound is not None)
    act_cases = " ".join(f"WHEN rfmtotalscore >= {b.bound} THEN '{b.action}'" for b in rules if b.bound is not None)
    return f"""
WITH current_orders AS ({CURRENT_ORDERS_SQL}),
rfm_base AS (
  SELECT customer_id AS customerid, max(order_date) AS lastorderdate, count(*) AS frequency,
         CAST(sum(total_price) AS DECIMAL(18,2)) AS monetary,
         CAST(DATE '{as_of}' - max(order_date) AS INTEGER) AS recencydays
  FROM current_orders WHERE {orders_where} GROUP BY customer_id),
rfm_scores AS (
  SELECT customerid, lastorderdate, recencydays, frequency, monetary,
         CAST(5 - {tile("recencydays")} AS INTEGER) AS rscore,
         CAST({tile("frequency")} AS INTEGER) AS fscore,
         CAST({tile("monetary")} AS INTEGER) AS mscore
  FROM rfm_base),
rfm_segments AS (
  SELECT *, CASE {seg_cases} ELSE '{rules[-1].label}' END AS segment,
         CASE {act_cases} ELSE '{rules[-1].action}' END AS recommendedaction
  FROM (SELECT *, CAST(rscore + fscore + mscore AS INTEGER) AS rfmtotalscore FROM rfm_scores))
"""


MODEL_SQL = model_chain_sql()

MERGE_ORDER_FEED_SQL = CURRENT_ORDERS_SQL

RFM_BASE_SQL = MODEL_SQL + "SELECT customerid, lastorderdate, frequency, monetary, recencydays FROM rfm_base"

RFM_SCORES_SQL = MODEL_SQL + "SELECT * FROM rfm_scores"

RFM_SEGMENTS_SQL = MODEL_SQL + "SELECT * FROM rfm_segments"

RFM_SCORES_KEEP_TIES_SQL = model_chain_sql(ties="keep") + "SELECT * FROM rfm_scores"

RFM_SEGMENTS_KEEP_TIES_SQL = model_chain_sql(ties="keep") + "SELECT * FROM rfm_segments"

RFM_SNAPSHOT_SQL = (
    model_chain_sql("2025-06-30", orders_where="order_date <= DATE '2025-06-30'") + "SELECT * FROM rfm_segments"
)

LOYALTY_TIERS_SQL = MODEL_SQL + """
SELECT customerid, monetary,
       CASE ntile(3) OVER (ORDER BY monetary ASC NULLS LAST, customerid ASC NULLS LAST)
            WHEN 1 THEN 'Silver' WHEN 2 THEN 'Gold' ELSE 'Platinum' END AS loyaltytier
FROM rfm_segments WHERE segment = 'Loyal'
"""

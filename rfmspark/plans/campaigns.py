"""Campaign operators: dated contact schedules, response-based demotion and
suppression, the coupon A/B test and the campaign response funnel.

Customer tables meet the small rule tables (steps, policy, arms) through a
size-checked broadcast, because the join keys (segment, arm) have only a
handful of values and a shuffle join on them would load one task per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AB_SALT, CAMPAIGN_START, FOLLOW_UP, RESPONSE_DAYS
from ..functions.numeric import duckdb_ratio as _r
from ..functions.numeric import pct, sql_literal
from ..functions.text import canonical_response_type_sql, canonical_status_sql
from .model import MODEL_SQL, model_chain_sql


def campaign_schedule(segments: DataFrame, steps: DataFrame, start: dt.date = CAMPAIGN_START) -> DataFrame:
    """One row per customer and contact step of its segment; day 1 is ``start``."""
    customers = segments.where(F.col("customerid").isNotNull()).select("customerid", "segment")
    joined = customers.join(steps.select("segment", "step", "day", "offer"), "segment")
    return joined.select(
        "customerid", "segment", "step",
        F.expr(f"date_add({sql_literal(start)}, day - 1)").alias("contactdate"),
        "offer",
    )


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def responders(responses: DataFrame, start: dt.date = CAMPAIGN_START, days: int = RESPONSE_DAYS,
               response_type: str = "purchase") -> DataFrame:
    """Distinct customers with a response of the given type in
    ``[start, start + days)`` (UTC); repeated events count once."""
    begin = _utc_midnight(start)
    end = _utc_midnight(start + dt.timedelta(days=days))
    kind = F.expr(canonical_response_type_sql("response_type"))
    hit = (
        (kind == F.lit(response_type))
        & (F.col("response_at") >= F.lit(begin))
        & (F.col("response_at") < F.lit(end))
        & F.col("customer_id").isNotNull()
    )
    return responses.where(hit).groupBy(F.col("customer_id").alias("customerid")).agg(
        F.lit(True).alias("responded")
    )


def demote_non_responders(segments: DataFrame, responses: DataFrame, start: dt.date = CAMPAIGN_START,
                          days: int = RESPONSE_DAYS, segment: str = "At Risk", to: str = "Lost") -> DataFrame:
    """``newsegment`` is ``to`` for customers of ``segment`` with no response
    in the window, else the current segment."""
    flagged = segments.select("customerid", "segment").join(responders(responses, start, days), "customerid", "left")
    responded = F.coalesce(F.col("responded"), F.lit(False))
    new = F.when((F.col("segment") == F.lit(segment)) & ~responded, F.lit(to)).otherwise(F.col("segment"))
    return flagged.select("customerid", "segment", new.alias("newsegment"), responded.alias("responded"))


def suppression_list(segments: DataFrame, responses: DataFrame, start: dt.date = CAMPAIGN_START,
                     days: int = RESPONSE_DAYS, segment: str = "Lost") -> DataFrame:
    """Customers of ``segment`` who did not respond in the window."""
    lost = segments.where((F.col("segment") == F.lit(segment)) & F.col("customerid").isNotNull())
    return lost.join(responders(responses, start, days), "customerid", "left_anti").select(
        "customerid", "lastorderdate", "monetary"
    )


def winback_cycle(segments: DataFrame, responses: DataFrame, start: dt.date = CAMPAIGN_START,
                  days: int = RESPONSE_DAYS) -> DataFrame:
    """The updated customer table after a win-back cycle: demotions applied,
    whether each customer responded, and whether they are suppressed (Lost
    and no response)."""
    demoted = demote_non_responders(segments, responses, start, days).where(F.col("customerid").isNotNull())
    suppressed = (F.col("segment") == F.lit("Lost")) & ~F.col("responded")
    return demoted.select("customerid", "segment", "newsegment", "responded", suppressed.alias("suppressed"))


def arm_number(customer: str, salt: str, arms: int) -> F.Column:
    """Stable arm from the MD5 of ``salt:customerid``: the integer value of the
    first 15 hex digits modulo the number of arms."""
    digest = f"md5(concat({sql_literal(salt)}, ':', CAST({customer} AS STRING)))"
    return F.expr(f"CAST(pmod(CAST(conv(substr({digest}, 1, 15), 16, 10) AS BIGINT), {arms}) AS INT)")


def ab_assignment(segments: DataFrame, arms: DataFrame, salt: str = AB_SALT,
                  segment: str = "Potential Loyal") -> DataFrame:
    """Every customer of ``segment`` with a stable coupon-test arm."""
    n_arms = arms.count()
    members = segments.where((F.col("segment") == F.lit(segment)) & F.col("customerid").isNotNull())
    assigned = members.select("customerid", arm_number("customerid", salt, max(n_arms, 1)).alias("arm_no"))
    return assigned.join(arms, "arm_no").select(
        "customerid", "arm_no", "arm", F.col("coupon_code").alias("couponcode")
    )


def ab_readout(assignment: DataFrame, orders: DataFrame, arms: DataFrame,
               window: tuple[dt.date, dt.date] = FOLLOW_UP) -> DataFrame:
    """Per arm: customers, re-order rate and return rate over follow-up
    orders dated in ``[window[0], window[1])``."""
    start, end = window
    returned = F.expr(canonical_status_sql("order_status")) == F.lit("Returned")
    follow = (
        orders.where(
            (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
            & F.col("customer_id").isNotNull()
        )
        .groupBy(F.col("customer_id").alias("customerid"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.count(F.when(returned, 1)).alias("_returned"))
    )
    per_customer = assignment.select("customerid", "arm_no").join(follow, "customerid", "left")
    per_arm = per_customer.groupBy("arm_no").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_orders") > 0, 1)).alias("reorderers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_returned"), F.lit(0)).cast("bigint").alias("returned"),
    )
    out = arms.join(per_arm, "arm_no", "left").select(
        "arm",
        F.col("coupon_code").alias("couponcode"),
        F.coalesce(F.col("customers"), F.lit(0)).alias("customers"),
        F.coalesce(F.col("reorderers"), F.lit(0)).alias("reorderers"),
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("returned"), F.lit(0)).alias("returned"),
    )
    return out.select(
        "arm", "couponcode", "customers", "reorderers",
        pct("reorderers", "customers", 1).alias("reorderratepct"),
        "orders", "returned",
        pct("returned", "orders", 1).alias("returnratepct"),
    )


RESPONSE_TYPES = ("open", "click", "purchase", "unsubscribe", "bounce")
FUNNEL_COLUMNS = ("opened", "clicked", "purchased", "unsubscribed", "bounced")


def response_funnel(responses: DataFrame) -> DataFrame:
    """Per campaign: events, and distinct customers overall and per response type.

    Events are first reduced to one row per campaign and customer with a flag
    per type, so every distinct count becomes a plain count and repeated
    firings never add customers.
    """
    kind = F.expr(canonical_response_type_sql("response_type"))
    flags = {
        col: F.max(F.when(kind == F.lit(t), 1).otherwise(0)).alias(col)
        for t, col in zip(RESPONSE_TYPES, FUNNEL_COLUMNS)
    }
    per_customer = responses.groupBy("campaign", "customer_id").agg(
        F.count(F.lit(1)).alias("_events"), *flags.values()
    )
    known = F.col("customer_id").isNotNull()
    return per_customer.groupBy("campaign").agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.count("customer_id").alias("customers"),
        *[F.count(F.when(known & (F.col(c) == 1), 1)).alias(c) for c in FUNNEL_COLUMNS],
    )


def campaign_audience(schedule: DataFrame, policy: DataFrame) -> DataFrame:
    """Schedule rows with the sorted distinct coupon codes their segment may
    be offered (an empty list when none)."""
    codes = policy.groupBy("segment").agg(F.array_sort(F.collect_set("coupon_code")).alias("_codes"))
    joined = schedule.join(codes, "segment", "left")
    return joined.select(
        "customerid", "segment", "step", "contactdate", "offer",
        F.coalesce(F.col("_codes"), F.expr("CAST(array() AS ARRAY<STRING>)")).alias("couponcodes"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each operator, over the raw tables.

_RESPONDERS = """(SELECT DISTINCT customer_id FROM campaign_responses
   WHERE lower(trim(response_type, ' ')) = 'purchase'
     AND response_at >= TIMESTAMPTZ '2026-01-05 00:00:00+00' AND response_at < TIMESTAMPTZ '2026-01-19 00:00:00+00'
     AND customer_id IS NOT NULL)"""

CAMPAIGN_SCHEDULE_SQL = MODEL_SQL + """
SELECT s.customerid, s.segment, c.step, CAST(DATE '2026-01-05' + (c.day - 1) AS DATE) AS contactdate, c.offer
FROM rfm_segments s JOIN campaign_steps c ON c.segment = s.segment WHERE s.customerid IS NOT NULL
"""

DEMOTE_NON_RESPONDERS_SQL = MODEL_SQL + f"""
SELECT s.customerid, s.segment,
       CASE WHEN s.segment = 'At Risk' AND r.customer_id IS NULL THEN 'Lost' ELSE s.segment END AS newsegment
FROM rfm_segments s LEFT JOIN {_RESPONDERS} r ON r.customer_id = s.customerid
"""

SUPPRESSION_LIST_SQL = MODEL_SQL + f"""
SELECT s.customerid, s.lastorderdate, s.monetary FROM rfm_segments s
WHERE s.segment = 'Lost' AND s.customerid IS NOT NULL
  AND s.customerid NOT IN (SELECT customer_id FROM {_RESPONDERS})
"""

WINBACK_CYCLE_SQL = MODEL_SQL + f"""
SELECT s.customerid, s.segment,
       CASE WHEN s.segment = 'At Risk' AND r.customer_id IS NULL THEN 'Lost' ELSE s.segment END AS newsegment,
       r.customer_id IS NOT NULL AS responded,
       (s.segment = 'Lost' AND r.customer_id IS NULL) AS suppressed
FROM rfm_segments s LEFT JOIN {_RESPONDERS} r ON r.customer_id = s.customerid
WHERE s.customerid IS NOT NULL
"""

_SNAPSHOT = model_chain_sql("2025-06-30", orders_where="order_date <= DATE '2025-06-30'")

_ASSIGNMENT = f"""(SELECT s.customerid, CAST((('0x' || substr(md5('{AB_SALT}:' || CAST(s.customerid AS VARCHAR)), 1, 15))::UBIGINT)
      % (SELECT count(*) FROM ab_arms) AS INTEGER) AS arm_no
   FROM rfm_segments s WHERE s.segment = 'Potential Loyal' AND s.customerid IS NOT NULL)"""

AB_ASSIGNMENT_SQL = _SNAPSHOT + f"""
SELECT a.customerid, a.arm_no, b.arm, b.coupon_code AS couponcode
FROM {_ASSIGNMENT} a JOIN ab_arms b ON b.arm_no = a.arm_no
"""

AB_READOUT_SQL = _SNAPSHOT + f""",
assigned AS {_ASSIGNMENT},
follow AS (SELECT customer_id, count(*) AS n,
                  count(CASE WHEN lower(trim(order_status, ' ')) = 'returned' THEN 1 END) AS ret
           FROM current_orders WHERE order_date >= DATE '2025-07-01' AND order_date < DATE '2026-01-01'
             AND customer_id IN (SELECT customerid FROM assigned) GROUP BY customer_id),
per_arm AS (SELECT a.arm_no, count(*) AS customers, count(CASE WHEN f.n > 0 THEN 1 END) AS reorderers,
                   CAST(coalesce(sum(f.n), 0) AS BIGINT) AS orders, CAST(coalesce(sum(f.ret), 0) AS BIGINT) AS returned
            FROM assigned a LEFT JOIN follow f ON f.customer_id = a.customerid GROUP BY a.arm_no)
SELECT b.arm, b.coupon_code AS couponcode, coalesce(p.customers, 0) AS customers,
       coalesce(p.reorderers, 0) AS reorderers,
       {_r('coalesce(p.reorderers, 0) * 100', 'coalesce(p.customers, 0)', 1, 5)} AS reorderratepct,
       coalesce(p.orders, 0) AS orders, coalesce(p.returned, 0) AS returned,
       {_r('coalesce(p.returned, 0) * 100', 'coalesce(p.orders, 0)', 1, 5)} AS returnratepct
FROM ab_arms b LEFT JOIN per_arm p ON p.arm_no = b.arm_no
"""

RESPONSE_FUNNEL_SQL = """
SELECT campaign, count(*) AS events, count(DISTINCT customer_id) AS customers,
""" + ",\n".join(
    f"       count(DISTINCT CASE WHEN lower(trim(response_type, ' ')) = '{t}' THEN customer_id END) AS {c}"
    for t, c in zip(RESPONSE_TYPES, FUNNEL_COLUMNS)
) + """
FROM campaign_responses GROUP BY campaign
"""

CAMPAIGN_AUDIENCE_BUILD_SQL = MODEL_SQL + """
SELECT s.customerid, s.segment, c.step, CAST(DATE '2026-01-05' + (c.day - 1) AS DATE) AS contactdate, c.offer,
       coalesce((SELECT list_sort(list(DISTINCT p.coupon_code)) FROM coupon_policy p WHERE p.segment = s.segment),
                CAST([] AS VARCHAR[])) AS couponcodes
FROM rfm_segments s JOIN campaign_steps c ON c.segment = s.segment WHERE s.customerid IS NOT NULL
"""

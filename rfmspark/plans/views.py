"""The model as SQL views that re-read the order feed whenever they are queried.

``rfmscores`` needs each customer's place among all customers, three times over.
Customers are counted in parts: those with one value of the metric and alike
customer numbers. Parts are added up inside bands of near values, and only the
bands' sizes in one task. Place = customers in lower bands + those in lower parts
of the band + number in the part. So even a value that very many customers share
is numbered in many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ..config import AS_OF, SEGMENT_RULES
from ..functions.bands import band_at_least_sql
from ..sources.tables import FEED_SCHEMA, table_path

#: Each metric as a whole number.
METRICS = {"recencydays": "recencydays", "frequency": "frequency", "monetary": "monetary * 100"}
#: What NULL counts as: more than any value.
LAST = 2**63 - 1


def leading_digits(number: str) -> str:
    """Band of a whole number by its length and first three digits: at most 900 for each length, in order.

    Negative numbers share the first band.
    """
    digits = f"CAST({number} AS STRING)"
    return f"CASE WHEN {number} < 0 THEN 0 ELSE 1000 * length({digits}) + CAST(rpad(left({digits}, 3), 3, '0') AS INT) END"


def _value(metric: str) -> str:
    return f"coalesce(CAST({METRICS[metric]} AS BIGINT), {LAST})"


CUSTOMER_PART = leading_digits(f"coalesce(customerid, {LAST})")


def _tile(metric: str, buckets: int) -> str:
    """The equal-count tile of a customer's place; the first ``customers % buckets`` tiles hold one more."""
    number = f"row_number() OVER (PARTITION BY {_value(metric)}, {CUSTOMER_PART} ORDER BY customerid NULLS LAST)"
    place, least, longer = f"({metric}_part.lower + {number} - 1)", f"({metric}_part.customers DIV {buckets})", f"({metric}_part.customers % {buckets})"
    edge = f"({longer} * ({least} + 1))"
    return (
        f"CAST(1 + CASE WHEN {place} < {edge} THEN {place} DIV ({least} + 1) "
        f"ELSE {longer} + ({place} - {edge}) DIV greatest({least}, 1) END AS INT)"
    )


def scores_sql(buckets: int = 4) -> str:
    """The scores over ``rfmbase``."""
    values = ", ".join(f"'{metric}', {_value(metric)}" for metric in METRICS)
    joins = " ".join(
        f"JOIN parts {m}_part ON {m}_part.metric = '{m}' AND ({m}_part.value, {m}_part.part) = ({_value(m)}, {CUSTOMER_PART})" for m in METRICS
    )
    return f"""
        WITH sizes AS (
          SELECT metric, value, part, {leading_digits("value")} AS band, count(*) AS size
          FROM (SELECT {CUSTOMER_PART} AS part, stack({len(METRICS)}, {values}) AS (metric, value) FROM rfmbase) GROUP BY metric, value, part),
        bands AS (
          SELECT metric, band, sum(sum(size)) OVER (PARTITION BY metric) AS customers,
                 sum(sum(size)) OVER (PARTITION BY metric ORDER BY band) - sum(size) AS lower
          FROM sizes GROUP BY metric, band),
        parts AS (
          SELECT s.metric, s.value, s.part, b.customers,
                 b.lower + sum(s.size) OVER (PARTITION BY s.metric, s.band ORDER BY s.value, s.part) - s.size AS lower
          FROM sizes s JOIN bands b ON b.metric = s.metric AND b.band = s.band)
        SELECT customerid, lastorderdate, recencydays, frequency, monetary,
               {buckets + 1} - {_tile("recencydays", buckets)} AS rscore,
               {_tile("frequency", buckets)} AS fscore, {_tile("monetary", buckets)} AS mscore
        FROM rfmbase {joins}"""


def register_model_views(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> None:
    """Publish web_orders_current, rfmbase, rfmscores and rfmsegments for ad hoc SQL over the feed."""
    feed = table_path(tables_dir, "web_orders")
    latest = ", ".join(f"max_by({c}, struct(updated_at, record_id)) AS {c}" for c in FEED_SCHEMA.fieldNames() if c != "order_id")
    merged = f"SELECT order_id, {latest} FROM parquet.`{feed}` GROUP BY order_id"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW web_orders_current AS {merged}")
    register_views_over(spark, "web_orders_current", as_of)


def register_views_over(spark: SparkSession, orders: str, as_of: dt.date | None = None) -> None:
    """Publish rfmbase, rfmscores and rfmsegments over a table of current orders, given by name.

    Without ``as_of``, the analysis date is the latest order date at the time of each query.
    """
    today = f"DATE '{as_of.isoformat()}'" if as_of else f"(SELECT max(order_date) FROM {orders})"
    views = {
        "rfmbase": f"""
            SELECT customer_id AS customerid, max(order_date) AS lastorderdate, count(*) AS frequency,
                   CAST(sum(total_price) AS DECIMAL(18,2)) AS monetary,
                   datediff({today}, max(order_date)) AS recencydays
            FROM {orders} GROUP BY customer_id""",
        "rfmscores": scores_sql(),
        "rfmsegments": f"""
            SELECT *, {band_at_least_sql("rfmtotalscore", SEGMENT_RULES, "label")} AS segment,
                   {band_at_least_sql("rfmtotalscore", SEGMENT_RULES, "action")} AS recommendedaction
            FROM (SELECT *, rscore + fscore + mscore AS rfmtotalscore FROM rfmscores)""",
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")

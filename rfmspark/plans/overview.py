"""Customer-base overview reports: size, buyer types, value tiers, top
customers and the distribution of the RFM metrics and scores.

Reports that only need per-customer figures read the customer base (one row
per customer group, the NULL-id group included) rather than re-aggregating
the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ONE_TIME_BUYER, REPEAT_BUYER, VALUE_TIERS, Band
from ..functions.bands import band_at_least
from ..functions.numeric import mean, share
from ..functions.numeric import duckdb_ratio as _r
from .model import MODEL_SQL


def customer_overview(orders: DataFrame) -> DataFrame:
    """One row, also for no orders: distinct customers, orders, orders per
    customer and the order date range (future-dated typos included)."""
    agg = orders.agg(
        F.count_distinct("customer_id").alias("uniquecustomers"),
        F.count(F.lit(1)).alias("totalorders"),
        F.min("order_date").alias("firstorderdate"),
        F.max("order_date").alias("latestorderdate"),
    )
    return agg.select(
        "uniquecustomers",
        "totalorders",
        mean("totalorders", "uniquecustomers", 2, num_scale=0).alias("avgorderspercustomer"),
        "firstorderdate",
        "latestorderdate",
    )


def buyer_type_split(base: DataFrame) -> DataFrame:
    """One-time against repeat buyers, counting customer groups."""
    label = F.when(F.col("frequency") == 1, F.lit(ONE_TIME_BUYER)).otherwise(F.lit(REPEAT_BUYER))
    counts = base.groupBy(label.alias("customertype")).agg(F.count(F.lit(1)).alias("customercount"))
    return counts.select(
        "customertype", "customercount", share("customercount", 1, 5).alias("pctofcustomers")
    ).orderBy(F.desc("customercount"), "customertype")


def value_tiers(base: DataFrame, tiers: tuple[Band, ...] = VALUE_TIERS) -> DataFrame:
    """Customers and revenue per lifetime-spend tier; NULL spend is Minimal."""
    tier = band_at_least("monetary", tiers)
    grouped = base.groupBy(tier.alias("valuetier")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("totalrevenue"),
    )
    return grouped.select(
        "valuetier", "customers", "totalrevenue", share("totalrevenue", 1, 5).alias("pctofrevenue")
    ).orderBy(F.desc_nulls_last("totalrevenue"), "valuetier")


def top_customers_by_value(base: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest spenders; NULL spend ranks above every value."""
    return base.orderBy(F.desc_nulls_first("monetary"), F.asc_nulls_last("customerid")).limit(n).select(
        "customerid", "lastorderdate", "frequency", "monetary", "recencydays"
    )


def rfm_distribution(base: DataFrame) -> DataFrame:
    """One row: min, exact mean and max of each metric over non-NULL values."""
    agg = base.agg(
        F.min("recencydays").alias("minrecency"),
        F.sum("recencydays").alias("_sr"),
        F.count("recencydays").alias("_cr"),
        F.max("recencydays").alias("maxrecency"),
        F.min("frequency").alias("minfrequency"),
        F.sum("frequency").alias("_sf"),
        F.count("frequency").alias("_cf"),
        F.max("frequency").alias("maxfrequency"),
        F.min("monetary").alias("minmonetary"),
        F.sum("monetary").alias("_sm"),
        F.count("monetary").alias("_cm"),
        F.max("monetary").alias("maxmonetary"),
    )
    return agg.select(
        "minrecency",
        mean("_sr", "_cr", 0, num_scale=0).cast("bigint").alias("avgrecency"),
        "maxrecency",
        "minfrequency",
        mean("_sf", "_cf", 2, num_scale=0).alias("avgfrequency"),
        "maxfrequency",
        "minmonetary",
        mean("_sm", "_cm", 2).alias("avgmonetary"),
        "maxmonetary",
    )


def top_customers_by_score(segments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest total scores, ties broken by customer id."""
    return segments.orderBy(F.desc("rfmtotalscore"), F.asc_nulls_last("customerid")).limit(n).select(
        "customerid", "recencydays", "frequency", "monetary", "rscore", "fscore", "mscore", "rfmtotalscore"
    )


def score_distribution(segments: DataFrame) -> DataFrame:
    """Histogram of the total score; totals nobody has get no row."""
    return (
        segments.groupBy("rfmtotalscore")
        .agg(F.count(F.lit(1)).alias("customercount"))
        .orderBy(F.desc("rfmtotalscore"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over the raw tables.


CUSTOMER_OVERVIEW_SQL = MODEL_SQL + f"""
SELECT count(DISTINCT customer_id) AS uniquecustomers, count(*) AS totalorders,
       {_r('count(*)', 'count(DISTINCT customer_id)', 2)} AS avgorderspercustomer,
       min(order_date) AS firstorderdate, max(order_date) AS latestorderdate
FROM current_orders
"""

BUYER_TYPE_SPLIT_SQL = MODEL_SQL + f"""
SELECT customertype, count(*) AS customercount,
       {_r('count(*) * 100', 'sum(count(*)) OVER ()', 1, 5)} AS pctofcustomers
FROM (SELECT CASE WHEN frequency = 1 THEN '{ONE_TIME_BUYER}' ELSE '{REPEAT_BUYER}' END AS customertype FROM rfm_base)
GROUP BY customertype
"""

_TIER_CASE = "CASE " + " ".join(
    f"WHEN monetary >= {b.bound} THEN '{b.label}'" for b in VALUE_TIERS if b.bound is not None
) + f" ELSE '{VALUE_TIERS[-1].label}' END"

VALUE_TIERS_SQL = MODEL_SQL + f"""
SELECT valuetier, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS totalrevenue,
       {_r('sum(monetary) * 100', 'sum(sum(monetary)) OVER ()', 1, 5)} AS pctofrevenue
FROM (SELECT {_TIER_CASE} AS valuetier, monetary FROM rfm_base)
GROUP BY valuetier
"""

TOP_CUSTOMERS_BY_VALUE_SQL = MODEL_SQL + """
SELECT customerid, lastorderdate, frequency, monetary, recencydays FROM rfm_base
ORDER BY monetary DESC NULLS FIRST, customerid ASC NULLS LAST LIMIT 20
"""

RFM_DISTRIBUTION_SQL = MODEL_SQL + f"""
SELECT min(recencydays) AS minrecency,
       CAST({_r('sum(recencydays)', 'count(recencydays)', 0)} AS BIGINT) AS avgrecency,
       max(recencydays) AS maxrecency,
       min(frequency) AS minfrequency, {_r('sum(frequency)', 'count(frequency)', 2)} AS avgfrequency,
       max(frequency) AS maxfrequency,
       min(monetary) AS minmonetary, {_r('sum(monetary)', 'count(monetary)', 2)} AS avgmonetary,
       max(monetary) AS maxmonetary
FROM rfm_base
"""

TOP_CUSTOMERS_BY_SCORE_SQL = MODEL_SQL + """
SELECT customerid, recencydays, frequency, monetary, rscore, fscore, mscore, rfmtotalscore
FROM rfm_segments ORDER BY rfmtotalscore DESC, customerid ASC NULLS LAST LIMIT 20
"""

SCORE_DISTRIBUTION_SQL = MODEL_SQL + """
SELECT rfmtotalscore, count(*) AS customercount FROM rfm_segments GROUP BY rfmtotalscore
"""

"""Segment-level reports: size and value, revenue concentration, efficiency,
revenue at risk, win-back potential and the executive summary.

Each aggregates the customer-grain segment table down to at most one row per
segment, so the whole-result windows used for shares see a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    AT_RISK_SCENARIO, LOW_QUALITY_SEGMENTS, RECOVERY_RATES, RETENTION_RATES, WINBACK_SEGMENTS,
)
from ..functions.numeric import mean, pct, ratio, share, times_rate
from ..functions.numeric import duckdb_ratio as _r
from .model import MODEL_SQL


def segment_overview(segments: DataFrame) -> DataFrame:
    """Per segment: customers, share, mean recency, orders and lifetime value,
    and total revenue.  Means are exact and rounded once."""
    grouped = segments.groupBy("segment").agg(
        F.count("customerid").alias("customercount"),
        F.sum("recencydays").alias("_sr"),
        F.count("recencydays").alias("_cr"),
        F.sum("frequency").alias("_sf"),
        F.count("frequency").alias("_cf"),
        F.sum("monetary").alias("_sm"),
        F.count("monetary").alias("_cm"),
    )
    return grouped.select(
        "segment",
        "customercount",
        share("customercount", 1, 5).alias("pctofcustomers"),
        mean("_sr", "_cr", 0, num_scale=0).cast("bigint").alias("avgrecencydays"),
        mean("_sf", "_cf", 2, num_scale=0).alias("avgorders"),
        mean("_sm", "_cm", 2).alias("avglifetimevalue"),
        F.col("_sm").cast("decimal(38,2)").alias("totalsegmentrevenue"),
    ).orderBy(F.desc_nulls_last("avglifetimevalue"), "segment")


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Revenue, share of all revenue and customer value range per segment."""
    grouped = segments.groupBy("segment").agg(
        F.count("customerid").alias("customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("totalrevenue"),
        F.count("monetary").alias("_cm"),
        F.min("monetary").alias("minvalue"),
        F.max("monetary").alias("maxvalue"),
    )
    return grouped.select(
        "segment",
        "customers",
        "totalrevenue",
        share("totalrevenue", 1, 5).alias("pctoftotalrevenue"),
        mean("totalrevenue", "_cm", 2).alias("avgcustomervalue"),
        "minvalue",
        "maxvalue",
    ).orderBy(F.desc_nulls_last("totalrevenue"), "segment")


# Scale of the exact per-segment revenue per customer used for the efficiency
# index; rounding to 13 places (half up) keeps every cent of the ranking exact.
EFFICIENCY_SCALE = 13


def segment_efficiency(segments: DataFrame) -> DataFrame:
    """Revenue per customer per segment, and its ratio to the plain (unweighted)
    mean of that figure across segments."""
    grouped = segments.groupBy("segment").agg(
        F.count("customerid").alias("customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("totalrevenue"),
    )
    e = ratio("totalrevenue", "customers", EFFICIENCY_SCALE, 38)
    everything = Window.partitionBy()
    with_e = grouped.withColumn("_e", e)
    with_e = with_e.withColumns(
        {"_sum_e": F.sum("_e").over(everything), "_k": F.count("_e").over(everything)}
    )
    eff = ratio("CAST(_e AS DECIMAL(30,13)) * CAST(_k AS DECIMAL(2,0))", "_sum_e", 2, 10, num_scale=EFFICIENCY_SCALE, den_scale=EFFICIENCY_SCALE)
    return with_e.select(
        "segment",
        "customers",
        "totalrevenue",
        mean("totalrevenue", "customers", 2).alias("revenuepercustomer"),
        eff.alias("efficiencyvsavg"),
    ).orderBy(F.desc_nulls_last("revenuepercustomer"), "segment")


def revenue_at_risk(segments: DataFrame, rates=RECOVERY_RATES,
                    at_risk: tuple[str, ...] = LOW_QUALITY_SEGMENTS) -> DataFrame:
    """Always one row: At Risk and Lost customers, their revenue and the
    recovery targets at each rate (exact decimal products)."""
    risky = segments.where(F.col("segment").isin(*at_risk))
    agg = risky.agg(
        F.count("customerid").alias("customersatrisk"),
        F.sum("monetary").cast("decimal(38,2)").alias("revenueatrisk"),
    )
    targets = [
        times_rate("revenueatrisk", rate).alias(f"recovery{int(rate * 100)}pcttarget")
        for rate in rates
    ]
    return agg.select(F.lit(AT_RISK_SCENARIO).alias("scenario"), "customersatrisk", "revenueatrisk", *targets)


def winback_potential(segments: DataFrame, rates=RETENTION_RATES,
                      targets: tuple[str, ...] = WINBACK_SEGMENTS) -> DataFrame:
    """Lifetime value of At Risk and Potential Loyal, and what each retention
    rate would keep."""
    grouped = segments.where(F.col("segment").isin(*targets)).groupBy("segment").agg(
        F.count("customerid").alias("customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("totalltv"),
    )
    potentials = [
        times_rate("totalltv", rate).alias(f"potentialif{int(rate * 100)}pctretained")
        for rate in rates
    ]
    return grouped.select("segment", "customers", "totalltv", *potentials).orderBy(
        F.desc_nulls_last("totalltv"), "segment"
    )


def executive_summary(segments: DataFrame) -> DataFrame:
    """Per segment: size, mean value and mean inactivity, with the overall
    customer count, repeat rate and one-time buyers repeated on each row.

    The overall figures are sums of per-segment counts over the (at most
    five) aggregated rows, so no second pass over customers is needed.
    """
    grouped = segments.groupBy("segment").agg(
        F.count("customerid").alias("customers"),
        F.sum("monetary").alias("_sm"),
        F.count("monetary").alias("_cm"),
        F.sum("recencydays").alias("_sr"),
        F.count("recencydays").alias("_cr"),
        F.count(F.lit(1)).alias("_groups"),
        F.count(F.when(F.col("frequency") >= 2, 1)).alias("_repeat"),
        F.count(F.when(F.col("frequency") == 1, 1)).alias("_once"),
    )
    everything = Window.partitionBy()
    total = F.sum("_groups").over(everything)
    return grouped.select(
        "segment",
        "customers",
        mean("_sm", "_cm", 2).alias("avglifetimevalue"),
        mean("_sr", "_cr", 0, num_scale=0).cast("bigint").alias("avgdaysinactive"),
        total.cast("bigint").alias("totalcustomers"),
        pct("sum(_repeat) OVER ()", "sum(_groups) OVER ()", 2, 5).alias("repeatratepct"),
        F.sum("_once").over(everything).cast("bigint").alias("onetimebuyers"),
    ).orderBy(F.desc_nulls_last("avglifetimevalue"), "segment")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over the raw tables.


SEGMENT_OVERVIEW_SQL = MODEL_SQL + f"""
SELECT segment, count(customerid) AS customercount,
       {_r('count(customerid) * 100', 'sum(count(customerid)) OVER ()', 1, 5)} AS pctofcustomers,
       CAST({_r('sum(recencydays)', 'count(recencydays)', 0)} AS BIGINT) AS avgrecencydays,
       {_r('sum(frequency)', 'count(frequency)', 2)} AS avgorders,
       {_r('sum(monetary)', 'count(monetary)', 2)} AS avglifetimevalue,
       CAST(sum(monetary) AS DECIMAL(38,2)) AS totalsegmentrevenue
FROM rfm_segments GROUP BY segment
"""

SEGMENT_REVENUE_SQL = MODEL_SQL + f"""
SELECT segment, count(customerid) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS totalrevenue,
       {_r('sum(monetary) * 100', 'sum(sum(monetary)) OVER ()', 1, 5)} AS pctoftotalrevenue,
       {_r('sum(monetary)', 'count(monetary)', 2)} AS avgcustomervalue,
       min(monetary) AS minvalue, max(monetary) AS maxvalue
FROM rfm_segments GROUP BY segment
"""

SEGMENT_EFFICIENCY_SQL = MODEL_SQL + f"""
SELECT segment, customers, totalrevenue,
       {_r('totalrevenue', 'customers', 2)} AS revenuepercustomer,
       {_r('e * count(e) OVER ()', 'sum(e) OVER ()', 2, 10, EFFICIENCY_SCALE)} AS efficiencyvsavg
FROM (
  SELECT segment, customers, totalrevenue, {_r('totalrevenue', 'customers', EFFICIENCY_SCALE, 38)} AS e
  FROM (SELECT segment, count(customerid) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS totalrevenue
        FROM rfm_segments GROUP BY segment))
"""

REVENUE_AT_RISK_SQL = MODEL_SQL + f"""
SELECT '{AT_RISK_SCENARIO}' AS scenario, count(customerid) AS customersatrisk,
       CAST(sum(monetary) AS DECIMAL(38,2)) AS revenueatrisk,
       CAST(round(sum(monetary) * 0.20, 2) AS DECIMAL(38,2)) AS recovery20pcttarget,
       CAST(round(sum(monetary) * 0.35, 2) AS DECIMAL(38,2)) AS recovery35pcttarget
FROM rfm_segments WHERE segment IN ('At Risk', 'Lost')
"""

WINBACK_POTENTIAL_SQL = MODEL_SQL + """
SELECT segment, count(customerid) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS totalltv,
       CAST(round(sum(monetary) * 0.15, 2) AS DECIMAL(38,2)) AS potentialif15pctretained,
       CAST(round(sum(monetary) * 0.25, 2) AS DECIMAL(38,2)) AS potentialif25pctretained,
       CAST(round(sum(monetary) * 0.40, 2) AS DECIMAL(38,2)) AS potentialif40pctretained
FROM rfm_segments WHERE segment IN ('At Risk', 'Potential Loyal') GROUP BY segment
"""

EXECUTIVE_SUMMARY_SQL = MODEL_SQL + f"""
SELECT s.segment, s.customers, s.avglifetimevalue, s.avgdaysinactive,
       r.totalcustomers, r.repeatratepct, r.onetimebuyers
FROM (SELECT segment, count(customerid) AS customers,
             {_r('sum(monetary)', 'count(monetary)', 2)} AS avglifetimevalue,
             CAST({_r('sum(recencydays)', 'count(recencydays)', 0)} AS BIGINT) AS avgdaysinactive
      FROM rfm_segments GROUP BY segment) s,
     (SELECT count(*) AS totalcustomers,
             sum(CASE WHEN frequency = 1 THEN 1 ELSE 0 END) AS onetimebuyers,
             {_r('sum(CASE WHEN frequency >= 2 THEN 1 ELSE 0 END) * 100', 'count(*)', 2, 5)} AS repeatratepct
      FROM rfm_base) r
"""


def _count_sql(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


EXPORT_SEGMENT_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST({_count_sql(sql)} AS BIGINT) AS rows, CAST({cols} AS INTEGER) AS columns"
    for name, sql, cols in [
        ("rfm_segments", MODEL_SQL + " SELECT * FROM rfm_segments", 11),
        ("segment_overview", SEGMENT_OVERVIEW_SQL, 7),
        ("segment_revenue", SEGMENT_REVENUE_SQL, 7),
        ("segment_efficiency", SEGMENT_EFFICIENCY_SQL, 5),
        ("revenue_at_risk", REVENUE_AT_RISK_SQL, 5),
        ("winback_list", MODEL_SQL + " SELECT * FROM rfm_segments WHERE segment = 'At Risk' LIMIT 25", 11),
        ("retention_action_list",
         MODEL_SQL + " SELECT * FROM rfm_segments WHERE segment IN ('Champion', 'Loyal', 'At Risk')", 6),
        ("winback_potential", WINBACK_POTENTIAL_SQL, 6),
    ]
)

"""Acquisition channel reports.

A customer counts in every channel they ordered through.  Orders are first
reduced to one row per (customer, channel) with that pair's order count, which
turns every distinct count into a plain count and keeps the order count as the
weight for order-weighted means, so no row-multiplying ``Expand`` is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import HIGH_VALUE_SEGMENTS, LOW_QUALITY_SEGMENTS
from ..functions.numeric import mean, pct
from ..functions.text import canonical_channel
from ..operators.joins import join_to_customers


def channel_pairs(segments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer and channel as stored, with the pair's order
    count and the customer's segment and lifetime value."""
    per_pair = orders.groupBy("customer_id", "referral_source").agg(F.count(F.lit(1)).alias("_orders"))
    return join_to_customers(per_pair, segments.select("customerid", "segment", "monetary")).withColumnRenamed(
        "referral_source", "referralsource"
    )


def channel_segment_mix(segments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customers per channel (as stored) and segment."""
    pairs = channel_pairs(segments, orders)
    return pairs.groupBy("referralsource", "segment").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        F.asc_nulls_last("referralsource"), F.desc("customers"), "segment"
    )


def channel_quality(segments: DataFrame, orders: DataFrame, weight: str = "order") -> DataFrame:
    """Per channel: customers, share in high-value and low-quality segments,
    and mean lifetime value weighted per order (``weight="order"``) or per
    customer (``weight="customer"``)."""
    if weight not in ("order", "customer"):
        raise ValueError("weight must be 'order' or 'customer'")
    pairs = channel_pairs(segments, orders)
    seg = F.col("segment")
    if weight == "order":
        value_sum = F.sum(F.col("monetary") * F.col("_orders"))
        value_cnt = F.sum(F.when(F.col("monetary").isNotNull(), F.col("_orders")))
    else:
        value_sum = F.sum("monetary")
        value_cnt = F.count("monetary")
    grouped = pairs.groupBy("referralsource").agg(
        F.count(F.lit(1)).alias("totalcustomers"),
        F.count(F.when(seg.isin(*HIGH_VALUE_SEGMENTS), 1)).alias("highvaluecustomers"),
        F.count(F.when(seg.isin(*LOW_QUALITY_SEGMENTS), 1)).alias("lowqualitycustomers"),
        value_sum.alias("_vs"),
        value_cnt.alias("_vc"),
    )
    return grouped.select(
        "referralsource",
        "totalcustomers",
        "highvaluecustomers",
        pct("highvaluecustomers", "totalcustomers", 1).alias("highvaluepct"),
        "lowqualitycustomers",
        pct("lowqualitycustomers", "totalcustomers", 1).alias("lowqualitypct"),
        mean("_vs", "_vc", 2).alias("avgcustomerltv"),
    ).orderBy(F.desc_nulls_last("highvaluepct"), F.asc_nulls_last("referralsource"))


def top_channel_segments(segments: DataFrame, orders: DataFrame, n: int = 15, weight: str = "order") -> DataFrame:
    """The ``n`` channel and segment pairs with the highest mean lifetime
    value, counting a customer's value once per order by default."""
    pairs = channel_pairs(segments, orders)
    w = F.col("_orders") if weight == "order" else F.lit(1)
    grouped = pairs.groupBy("referralsource", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary") * w).alias("_vs"),
        F.sum(F.when(F.col("monetary").isNotNull(), w)).alias("_vc"),
    )
    exact = F.col("_vs").cast("decimal(30,2)") / F.col("_vc").cast("decimal(20,0)")
    return (
        grouped.withColumn("_exact", exact)
        .orderBy(F.desc_nulls_first("_exact"), F.asc_nulls_last("referralsource"), F.asc("segment"))
        .limit(n)
        .select(
            "referralsource",
            "segment",
            "customers",
            mean("_vs", "_vc", 2).alias("avglifetimevalue"),
            F.col("_vs").cast("decimal(38,2)").alias("totalrevenue"),
        )
    )


def approx_channel_reach(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and an approximate distinct-customer count per canonical channel.

    HyperLogLog++ with relative standard deviation ``rsd`` keeps a fixed-size
    sketch per channel, so the cost does not grow with the number of
    customers; at 0.01 the estimate stays well within 5% of the exact count.
    """
    channel = canonical_channel("referral_source")
    return orders.groupBy(channel.alias("referralsource")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approxcustomers"),
    )

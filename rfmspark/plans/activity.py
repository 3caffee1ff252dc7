"""Distinct customers of any period, from stored summaries of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..config import HISTORY_RANGE
from ..functions.text import canonical_channel

#: Sketches of 2 ** 14 registers: estimates have a relative standard error of 0.8%, so 5% are six times that.
SKETCH_BITS = 14
ACTIVE_DAYS = 91


def daily_channel_summaries(orders: DataFrame) -> DataFrame:
    """One row per order day and channel: orders, and a mergeable sketch of the customers."""
    dated = orders.where("order_date IS NOT NULL")
    return dated.groupBy(F.col("order_date").alias("day"), canonical_channel("referral_source").alias("referralsource")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )


def active_customers(
    summaries: DataFrame, first: dt.date = HISTORY_RANGE[0].replace(day=1), last: dt.date = HISTORY_RANGE[1], days: int = ACTIVE_DAYS
) -> DataFrame:
    """Orders and estimated customers of each channel over the ``days`` days that end on each date.

    The calendar is cut into blocks of ``days`` days, in which sketches are merged
    from the start on and from the end back. A period reaches from one block into
    the next at most, so it takes two merged sketches, not one per day.
    """
    start = first - dt.timedelta(days=days - 1)
    calendar = summaries.select("referralsource").distinct().select(
        "referralsource", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("activedate")
    )
    known = summaries.select(F.col("referralsource").alias("_channel"), "day", "orders", "customers")
    grid = calendar.join(known, F.col("referralsource").eqNullSafe(F.col("_channel")) & (F.col("activedate") == F.col("day")), "left")
    block = F.floor(F.datediff("activedate", F.lit(start)) / days)
    channel = Window.partitionBy("referralsource").orderBy("activedate")
    in_block = Window.partitionBy("referralsource", "_block")
    so_far, still = (in_block.orderBy(day).rowsBetween(Window.unboundedPreceding, 0) for day in (F.asc("activedate"), F.desc("activedate")))

    def customers(period: WindowSpec) -> Column:
        return F.when(F.count("customers").over(period) > 0, F.hll_union_agg("customers").over(period))

    merged = grid.withColumn("_block", block).select(
        "referralsource", "activedate", F.sum("orders").over(channel.rowsBetween(1 - days, 0)).alias("orders"),
        customers(so_far).alias("_here"), customers(still).alias("_rest"),
    ).withColumn("_there", F.lag("_rest", days - 1).over(channel))
    # At the end of a block both sketches are of the whole block, which changes nothing.
    both = F.hll_sketch_estimate(F.coalesce(F.hll_union("_here", "_there"), "_here", "_there"))
    return merged.where((F.col("activedate") >= F.lit(first)) & (F.col("orders") > 0)).select(
        "activedate", "referralsource", "orders", F.coalesce(both, F.lit(0)).cast("double").alias("approxcustomers")
    )

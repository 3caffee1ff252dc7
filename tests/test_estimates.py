"""Estimated and learned reports against exact figures, and orders and pairs that reports promise. Customers are made up."""

from __future__ import annotations
from itertools import permutations

from pyspark.sql import functions as F
from rfmspark.plans.channels import approx_channel_reach
from rfmspark.plans.recommendations import product_pairs


def test_pairs_of_a_busy_customer_are_split_and_complete(spark):
    baskets = {1: [f"p{k}" for k in range(12)], 2: ["p1", "p2"], 3: ["p2"]}
    bought = spark.createDataFrame([(c, p) for c, ps in baskets.items() for p in ps], "customer_id long, product string")
    expected = {}
    for products in baskets.values():
        for pair in permutations(products, 2):
            expected[pair] = expected.get(pair, 0) + 1
    for size in (3, 1000):
        pairs = product_pairs(bought, bought, size).collect()
        assert {(r.basedon, r.product): r.bothbuyers for r in pairs} == expected


def test_channel_reach_lies_within_five_percent(spark):
    sizes = {"Email": 40_000, "Instagram": 900}
    visits = [spark.range(3 * n).select((F.col("id") % n).alias("customer_id"), F.lit(c).alias("referral_source")) for c, n in sizes.items()]
    found = {r.referralsource.lower(): r for r in approx_channel_reach(visits[0].union(visits[1])).collect()}
    for channel, n in sizes.items():
        row = found[channel.lower()]
        assert row.orders == 3 * n and abs(row.approxcustomers - n) <= 0.05 * n

"""Credit for orders shared among all campaigns clicked on the way to them.

Journeys through campaigns are a Markov chain that ends with an order or without
one. A campaign's removal effect is the share of orders that would be lost if
everyone who reaches it left instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.text import canonical_response_type
from ..operators.materialize import materialize
from .cohorts import CREDIT_DAYS


def journey_steps(responses: DataFrame, orders: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Clicks on journeys: customer_id, the order day they lead to (NULL: none), campaign, place in time, journeys and revenue.

    Orders of one customer and day share their clicks: those of the day and of
    the ``days - 1`` days before. Clicks that lead to no order are one journey
    per customer.
    """
    clicks = responses.where(F.col("customer_id").isNotNull() & (canonical_response_type("response_type") == "click")).select(
        "customer_id", "campaign", "response_at", "response_id", utc_date("response_at").alias("_day")
    )
    daily = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("total_price").alias("revenue")
    )
    reach = clicks.withColumn("order_date", F.explode(F.sequence("_day", F.date_add("_day", days - 1))))
    met = reach.join(daily, ["customer_id", "order_date"], "left").drop("_day")
    by_click = ["customer_id", "campaign", "response_at", "response_id"]
    lost = met.groupBy(*by_click).agg(F.count("journeys").alias("_met")).where("_met = 0").select(*by_click, F.lit(1).cast("long").alias("journeys"))
    return met.where("journeys IS NOT NULL").unionByName(lost, allowMissingColumns=True)


def removal_effects(moves: list[tuple[str | None, str | None, bool, int]], campaigns: list[str]) -> dict[str, float]:
    """Each campaign's removal effect, from moves (campaign or None for the start, next campaign or None for the end, ordered, how many)."""
    place = {c: k for k, c in enumerate(campaigns)}
    size = len(campaigns)
    counts = np.zeros((size + 1, size + 2))
    for before, after, ordered, n in moves:
        counts[size if before is None else place[before], (size if ordered else size + 1) if after is None else place[after]] += n
    chances = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    # Expected visits of each campaign from each other one, and the chance of an order after it.
    visits = np.linalg.inv(np.eye(size) - chances[:size, :size])
    after = visits @ chances[:size, size]
    reached = chances[size, :size] @ visits / np.diag(visits)
    total = chances[size, :size] @ after
    lost = reached * after / total if total else np.zeros(size)
    return dict(zip(campaigns, lost.tolist(), strict=True))


def campaign_path_credit(responses: DataFrame, orders: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Per campaign: journeys through it, its removal effect, and its share of the revenue at the end of all journeys.

    Only the number of moves between each two campaigns reaches Spark's driver.
    """
    spark = responses.sparkSession
    steps = materialize(journey_steps(responses, orders, days))
    journey = Window.partitionBy("customer_id", "order_date").orderBy("response_at", "response_id")
    ordered = F.col("order_date").isNotNull()
    linked = steps.select("campaign", "journeys", "revenue", ordered.alias("ordered"), F.lag("campaign").over(journey).alias("before"), F.lead("campaign").over(journey).alias("after"))
    opening = linked.where("before IS NULL").select(F.lit(None).cast("string").alias("campaign"), F.col("campaign").alias("after"), "ordered", "journeys", "revenue")
    moves = linked.select("campaign", "after", "ordered", "journeys", F.lit(None).alias("revenue")).unionByName(opening).groupBy("campaign", "after", "ordered").agg(
        F.sum("journeys").alias("n"), F.sum("revenue").alias("revenue")
    ).collect()
    names = [r.campaign for r in responses.select("campaign").distinct().orderBy("campaign").collect()]
    effects = removal_effects([(r.campaign, r.after, r.ordered, r.n) for r in moves], names)
    revenue, total = float(sum(r.revenue or 0 for r in moves)), sum(effects.values())
    credit = [(name, effect, revenue * effect / total if total else 0.0) for name, effect in effects.items()]
    through = steps.groupBy("campaign", "customer_id", "order_date").agg(F.max("journeys").alias("journeys")).groupBy("campaign").agg(F.sum("journeys").alias("journeys"))
    return spark.createDataFrame(credit, "campaign string, removaleffect double, creditedrevenue double").join(through, "campaign", "left").select(
        "campaign", F.coalesce("journeys", F.lit(0).cast("long")).alias("journeys"), "removaleffect", "creditedrevenue"
    )

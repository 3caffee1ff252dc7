"""Connected components of a distributed list of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmspark.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node it can reach, for links (a, b) of longs.

    Alternates two steps that move links towards the smallest node of each
    neighbourhood, so chains shorten by half and no step holds a component in
    one task. Ends when a round changes nothing. Nodes without links to others
    are left out.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a")
        links = materialize(
            down.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low")).filter("a <> b").distinct()
        )
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now


def local_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels 0..n-1 after joining the items a[i] and b[i]; each set has its smallest item as label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels = further

"""Which customers are still active, and what they will spend, by a purchase-and-dropout model.

An active customer's order days come at a constant rate of their own. After each
of them, the first included, they leave for good with a constant probability of
their own. Rates are gamma-distributed over the customers with shape ``r`` and
rate ``alpha``, probabilities are beta-distributed with ``a`` and ``b``.

A customer matters to the model only by their number of order days and the days
between first, last and today. The likelihood is summed over customers with equal
histories, in Spark, for many parameters at once; only these sums are collected.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AS_OF
from ..operators.materialize import materialize

# The functions below travel to executors by value, so these need no installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_DAYS = 180
RESULT = "customerid long, orderdays long, activeprobability double, expectedorderdays double, expectedrevenue double"
#: Bounds of the logarithms of r, alpha, a and b.
LOWEST, HIGHEST = np.array([-7.0, -3.0, -7.0, -7.0]), np.array([7.0, 14.0, 7.0, 9.0])


def customer_histories(orders: DataFrame, until: dt.date = AS_OF) -> DataFrame:
    """Per customer: order days, days from the first to the last and to ``until``, and revenue."""
    dated = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(until)))
    daily = dated.groupBy("customer_id", "order_date").agg(F.sum("total_price").alias("_s"))
    return daily.groupBy(F.col("customer_id").alias("customerid")).agg(
        F.count(F.lit(1)).alias("orderdays"), F.datediff(F.max("order_date"), F.min("order_date")).alias("active"),
        F.datediff(F.lit(until), F.min("order_date")).alias("observed"), F.coalesce(F.sum("_s"), F.lit(0)).cast("double").alias("revenue"),
    )


def _sums_of_logs(start: float, most: int) -> np.ndarray:
    """Sums of log(start + i) over i below 0, 1, ... ``most``."""
    return np.r_[0.0, np.cumsum(np.log(start + np.arange(most)))]


def log_likelihood(parameters: np.ndarray, again: np.ndarray, active: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Of each history, given the logarithms of the parameters; ``again`` counts the order days after the first."""
    r, alpha, a, b = np.exp(parameters)
    most = int(again.max()) + 1
    stayed = _sums_of_logs(b, most)[again + 1] - _sums_of_logs(a + b, most)[again + 1]
    here = -(r + again) * np.log(alpha + observed)
    left = np.log(a / (b + again)) - (r + again) * np.log(alpha + active)
    return _sums_of_logs(r, most)[again] + r * math.log(alpha) + stayed + np.logaddexp(here, left)


def highest(total: Callable[[np.ndarray], np.ndarray], steps: int = 40) -> np.ndarray:
    """Where a smooth function is highest, by Newton's method; ``total`` takes many points at once."""
    grid = np.stack(np.meshgrid([-1.0, 1.0], [1.0, 3.0, 5.0, 7.0], [-2.0, 0.0, 2.0], [-1.0, 1.0, 3.0], indexing="ij"), -1).reshape(-1, 4)
    values = total(grid)
    at, value = grid[np.argmax(values)], values.max()
    unit, h = np.eye(4), 1e-3
    pairs = [(i, j) for i in range(4) for j in range(i)]
    around = h * np.concatenate([unit, -unit, [unit[i] + unit[j] for i, j in pairs], [-unit[i] - unit[j] for i, j in pairs]])
    for _ in range(steps):
        up, down, both, neither = np.split(total(at + around), [4, 8, 8 + len(pairs)])
        slope = (up - down) / (2 * h)
        bend = np.diag((up + down - 2 * value) / h**2)
        for k, (i, j) in enumerate(pairs):
            bend[i, j] = bend[j, i] = (both[k] + neither[k] - up[i] - down[i] - up[j] - down[j] + 2 * value) / (2 * h**2)
        # Directions that bend upwards are turned round, and flat ones kept short.
        size, direction = np.linalg.eigh(bend)
        size = np.maximum(np.abs(size), 1e-6 * np.abs(size).max() + 1e-12)
        step = direction @ ((direction.T @ slope) / size)
        step *= min(1.0, 3 / np.abs(step).max())
        tries = np.clip(at + step * np.array([1, 0.5, 0.2, 0.05, 0.01])[:, None], LOWEST, HIGHEST)
        values = total(tries)
        gained = values.max() - value
        if gained > 0:
            at, value = tries[np.argmax(values)], values.max()
        if gained <= 1e-9 * abs(value):
            break
    return at


def fit(histories: DataFrame) -> np.ndarray:
    """Logarithms of the most likely parameters."""
    kinds = materialize(histories.groupBy("orderdays", "active", "observed").agg(F.count(F.lit(1)).alias("customers")))

    def total(points: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(points))
            for batch in batches:
                if batch.num_rows:
                    days, active, observed, customers = (c.to_numpy() for c in batch.columns)
                    sums += [log_likelihood(p, days - 1, active, observed) @ customers for p in points]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(points)), pa.int32()), pa.array(sums)], names=["point", "total"])

        found = kinds.mapInArrow(add, "point int, total double").groupBy("point").agg(F.sum("total").alias("total")).collect()
        return np.array([r.total for r in sorted(found)])

    return highest(total)


def outlook(parameters: np.ndarray, again: np.ndarray, active: np.ndarray, observed: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Each history's probability of being active still, and the order days to expect in the next ``days``."""
    r, alpha, a, b = np.exp(parameters)
    shape, rate = r + again, alpha + observed
    here = 1 / (1 + a / (b + again) * np.exp(shape * np.log(rate / (alpha + active))))
    # An active customer who leaves with probability p has f(p) order days to come. Its mean over p is f(0) plus that of
    # the rest, added up in even steps of the logit of p, where the beta density falls off on both sides.
    width = min(0.1, 1 / math.sqrt(a))
    logit = np.arange(-30, 30, width)
    p, log_p, log_q = 1 / (1 + np.exp(-logit)), -np.logaddexp(0, -logit), -np.logaddexp(0, logit)
    most = int(again.max()) + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b) + _sums_of_logs(b, most)[again + 1] - _sums_of_logs(a + b, most)[again + 1]
    at_once = shape * days / rate
    density = np.exp(a * log_p + (b + again + 1)[:, None] * log_q - log_beta[:, None])
    orders = -np.expm1(-shape[:, None] * np.log1p(p * days / rate[:, None])) / p
    return here, here * (at_once + ((orders - at_once[:, None]) * density).sum(1) * width)


def customer_value_forecast(orders: DataFrame, until: dt.date = AS_OF, days: int = FORECAST_DAYS) -> DataFrame:
    """Per customer: the probability of being active on ``until``, and order days and revenue to expect in the ``days`` after.

    Orders of any status count; those without a customer or date, or dated after
    ``until``, don't. Revenue is the customer's mean per order day so far.
    """
    histories = materialize(customer_histories(orders, until))
    if histories.isEmpty():
        return orders.sparkSession.createDataFrame([], RESULT)
    parameters = fit(histories)

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                ids, count, active, observed, revenue = (c.to_numpy() for c in part.columns)
                kinds, kind = np.unique(np.stack([count - 1, active, observed]), axis=1, return_inverse=True)
                here, expected = (x[kind.ravel()] for x in outlook(parameters, *kinds, days))
                columns = [ids, count, here, expected, expected * revenue / count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[x.split()[0] for x in RESULT.split(", ")])

    return histories.mapInArrow(forecast, RESULT)

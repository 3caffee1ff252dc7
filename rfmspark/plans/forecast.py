"""How likely each customer is to order again, learned from the period before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["orders", "recency", "recent", "spend", "pace"]


def customer_features(orders: DataFrame, as_of: dt.date, until: dt.date) -> DataFrame:
    """Customers with orders up to ``as_of``: what is known then, and whether they ordered again up to ``until``."""
    known = F.col("order_date") <= F.lit(as_of)
    recent = F.col("order_date") > F.lit(as_of - dt.timedelta(days=182))
    customers = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(until))).groupBy("customer_id").agg(
        F.log1p(F.count_if(known)).alias("orders"),
        F.log1p(F.datediff(F.lit(as_of), F.max(F.when(known, F.col("order_date"))))).alias("recency"),
        F.log1p(F.count_if(known & recent)).alias("recent"),
        F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.sum(F.when(known, F.col("total_price"))).cast("double"), F.lit(0.0)))).alias("spend"),
        F.max(~known).alias("reordered"),
    )
    pace = F.col("orders") * F.col("recency")
    return customers.where(F.col("orders") > 0).withColumn("pace", pace)


def reorder_forecast(orders: DataFrame, before: dt.date, as_of: dt.date, until: dt.date) -> DataFrame:
    """Each customer's chance at ``as_of`` of ordering again up to ``until``, and whether they did.

    A logistic regression learns from the customers known at ``before`` who of
    them ordered again up to ``as_of``; later orders have no influence on it.
    Without such customers the chance is 0.5.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = assembler.transform(customer_features(orders, before, as_of)).select("features", F.col("reordered").cast("double").alias("label"))
    now = assembler.transform(customer_features(orders, as_of, until)).withColumnRenamed("customer_id", "customerid")
    if past.isEmpty():
        return now.select("customerid", F.lit(0.5).alias("probability"), "reordered")
    model = LogisticRegression(regParam=1e-4).fit(past)
    return model.transform(now).select("customerid", vector_to_array("probability")[1].alias("probability"), "reordered")

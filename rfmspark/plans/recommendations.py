"""Products that buyers of a customer's favourite also bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .model import MODEL_SQL
from .strategy import customer_products


def product_pairs(based: DataFrame, bought: DataFrame, per_part: int = 1000) -> DataFrame:
    """How many customers ordered both products, for each product in ``based`` and any other.

    Both inputs hold customer_id and product once each. A customer's products
    are dealt to parts of about ``per_part`` by their hash, each of which meets
    all of ``based``, so no task pairs a very busy customer's products alone.
    """
    parts = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / per_part).cast("int").alias("parts"))
    dealt = bought.join(parts, "customer_id").withColumn("part", F.pmod(F.hash("product"), "parts")).drop("parts")
    spread = based.withColumnRenamed("product", "basedon").join(parts, "customer_id").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        spread.join(dealt, ["customer_id", "part"]).where("product <> basedon")
        .groupBy("basedon", "product").agg(F.count("*").alias("bothbuyers"))
    )


def product_recommendations(orders: DataFrame, per_customer: int = 3) -> DataFrame:
    """For each customer, the products they never ordered that are closest to their favourite.

    Closeness is the share of customers who ordered both among those who
    ordered either; ties go by name. A customer of n products meets at most
    n - 1 of them among the candidates, so only the first n - 1 +
    ``per_customer`` candidates are looked up. Products are paired by numbers, as
    their names would make up most of what is shuffled.
    """
    products = materialize(customer_products(orders))
    names = materialize(products.select(F.col("product").alias("name")).distinct().withColumn("product", F.monotonically_increasing_id()))
    numbered = materialize(products.withColumnRenamed("product", "name").join(names, "name"))
    bought = numbered.select("customer_id", "product")
    best = F.min(F.struct(-F.col("productorders"), -F.col("productspend"), "name", "product"))
    favourites = numbered.groupBy("customer_id").agg(best["product"].alias("basedon"))
    based = bought.join(favourites.select(F.col("basedon").alias("product")).distinct(), "product")
    pairs = product_pairs(based, bought)
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    counted = pairs.join(buyers, "product").join(buyers.toDF("basedon", "basedonbuyers"), "basedon").withColumn(
        "eitherbuyers", F.col("buyers") + F.col("basedonbuyers") - F.col("bothbuyers")
    )
    closeness = F.col("bothbuyers").cast("decimal(18,0)") / F.col("eitherbuyers").cast("decimal(18,0)")
    nearest = Window.partitionBy("basedon").orderBy(closeness.desc(), "name")
    ranked = counted.join(names, "product").select("basedon", "product", "bothbuyers", "eitherbuyers", F.row_number().over(nearest).alias("place"))
    places = bought.groupBy("customer_id").agg(F.count("*").alias("n")).join(favourites, "customer_id").select(
        "customer_id", "basedon", F.explode(F.sequence(F.lit(1), (F.col("n") - 1 + per_customer).cast("int"))).alias("place")
    )
    fresh = places.join(ranked, ["basedon", "place"]).join(bought, ["customer_id", "product"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    kept = fresh.withColumn("productrank", rank).where(F.col("productrank") <= per_customer)
    return kept.join(names, "product").join(names.toDF("basedonname", "basedon"), "basedon").select(
        F.col("customer_id").alias("customerid"), "productrank", F.col("name").alias("product"), F.col("basedonname").alias("basedon"),
        "bothbuyers", "eitherbuyers",
    )


#: What the recommendations equal (DuckDB), over the raw tables.
PRODUCT_RECOMMENDATIONS_SQL = MODEL_SQL + """
, bought AS (SELECT customer_id, product, count(*) AS n, coalesce(sum(total_price), 0) AS spend
             FROM current_orders WHERE customer_id IS NOT NULL GROUP BY ALL),
favourite AS (SELECT customer_id, first(product ORDER BY n DESC, spend DESC, product) AS basedon FROM bought GROUP BY ALL),
buyers AS (SELECT product, count(*) AS buyers FROM bought GROUP BY ALL),
shared AS (SELECT a.product AS basedon, b.product, count(*) AS bothbuyers
           FROM bought a JOIN bought b USING (customer_id) WHERE a.product <> b.product GROUP BY ALL),
candidates AS (
  SELECT f.customer_id, s.product, f.basedon, s.bothbuyers, p.buyers + q.buyers - s.bothbuyers AS eitherbuyers
  FROM favourite f JOIN shared s USING (basedon) JOIN buyers p ON p.product = s.product JOIN buyers q ON q.product = f.basedon
  ANTI JOIN bought o ON o.customer_id = f.customer_id AND o.product = s.product)
SELECT customer_id AS customerid,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY bothbuyers / eitherbuyers DESC, product) AS INTEGER) AS productrank,
       product, basedon, bothbuyers, eitherbuyers
FROM candidates QUALIFY productrank <= 3
"""

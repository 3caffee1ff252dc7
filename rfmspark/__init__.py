"""Customer value analytics on Spark.

From an order feed the library scores every customer on recency, frequency
and monetary value (RFM), groups customers into segments and reports on
revenue concentration, coupons, acquisition channels and repeat purchases,
with win-back lists, campaign audiences and revenue projections.  Every
operator is a DataFrame transformation; the heavy work runs in Spark.
"""

__all__ = ["config", "jobs"]

"""Customers' past segments: as periods that are extended month by month, and beside their orders."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import HISTORY_RANGE, NEW_SEGMENT
from ..functions.numeric import sql_literal
from .history import RFM_MONTHLY_HISTORY_SQL

PERIOD_COLUMNS = ["customerid", "segment", "validfrom", "validto", "months"]


class SegmentPeriods:
    """The period table under one folder, as it stands at ``monthend``.

    Closed periods never change: each month end adds a folder with those that it
    ended. Open periods, one per customer, are written anew each time.
    """

    def __init__(self, spark: SparkSession, path: str, monthend: dt.date, closed: list[str], opened: str) -> None:
        self.spark, self.path, self.monthend, self.closed, self.opened = spark, path, monthend, closed, opened

    @classmethod
    def build(cls, history: DataFrame, path: str, until: dt.date) -> SegmentPeriods:
        """Write the periods of a monthly history up to the month end ``until``."""
        spark = history.sparkSession
        by_customer = Window.partitionBy("customerid").orderBy("monthend")
        months = history.where(F.col("customerid").isNotNull() & (F.col("monthend") <= F.lit(until))).select("customerid", "monthend", "segment")
        starts = months.withColumn("_before", F.lag("segment").over(by_customer)).where("_before IS NULL OR _before <> segment")
        periods = starts.select("customerid", "segment", F.col("monthend").alias("validfrom"), F.lead("monthend").over(by_customer).alias("validto"))
        return cls._write(spark, path, until, [], periods)

    def extend(self, month: DataFrame, monthend: dt.date) -> SegmentPeriods:
        """Add the next month end, given every customer's segment at it. Reads the open periods only."""
        now = month.where("customerid IS NOT NULL").select("customerid", F.col("segment").alias("_now"))
        met = self.spark.read.parquet(self.opened).join(now, "customerid", "full")
        changed = F.col("_now").isNotNull() & ~F.col("segment").eqNullSafe(F.col("_now"))
        ended = F.struct("segment", "validfrom", F.lit(monthend).alias("validto"))
        started = F.struct(F.col("_now").alias("segment"), F.lit(monthend).alias("validfrom"), F.lit(None).cast("date").alias("validto"))
        kept = F.struct("segment", "validfrom", F.lit(None).cast("date").alias("validto"))
        periods = met.select("customerid", F.inline(F.when(changed, F.array(ended, started)).otherwise(F.array(kept)))).where("segment IS NOT NULL")
        return self._write(self.spark, self.path, monthend, self.closed, periods)

    @classmethod
    def _write(cls, spark: SparkSession, path: str, monthend: dt.date, closed: list[str], periods: DataFrame) -> SegmentPeriods:
        folder = os.path.join(path, f"until={monthend.isoformat()}", str(uuid.uuid4()))
        periods.withColumn("open", F.col("validto").isNull()).write.partitionBy("open").parquet(folder)
        found = {r.open for r in spark.read.schema("open boolean").parquet(folder).distinct().collect()}
        opened = os.path.join(folder, "open=true")
        if True not in found:
            spark.createDataFrame([], "customerid bigint, segment string, validfrom date, validto date").write.mode("overwrite").parquet(opened)
        return cls(spark, path, monthend, [*closed, *([os.path.join(folder, "open=false")] if False in found else [])], opened)

    def table(self) -> DataFrame:
        """All periods; an open one has no ``validto`` and lasts until the table's month end."""
        periods = self.spark.read.parquet(*self.closed, self.opened)
        end = F.coalesce(F.col("validto"), F.last_day(F.add_months(F.lit(self.monthend), 1)))
        return periods.withColumn("months", F.months_between(end, "validfrom").cast("int")).select(*PERIOD_COLUMNS)


def orders_with_segment(orders: DataFrame, history: DataFrame, last: dt.date = HISTORY_RANGE[1]) -> DataFrame:
    """Every order with its customer's segment at the last month end before its date.

    Customers without an earlier month end are New. Later orders take the month
    end ``last``; orders without a customer or date have no segment. Once present,
    a customer is in every later month end, so orders and history meet by
    customer and month: no customer's orders are all in one task.
    """
    before = F.when(F.col("order_date").isNotNull(), F.least(F.last_day(F.add_months("order_date", -1)), F.lit(last)))
    dated = orders.select("order_id", "customer_id", "order_date", "total_price", before.alias("_month"))
    known = history.select(F.col("customerid").alias("customer_id"), F.col("monthend").alias("_month"), "monthend", "segment", "rfmtotalscore")
    new = F.when(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull(), F.lit(NEW_SEGMENT))
    return dated.join(known, ["customer_id", "_month"], "left").select(
        F.col("order_id").alias("orderid"), F.col("customer_id").alias("customerid"), F.col("order_date").alias("orderdate"),
        F.col("total_price").alias("totalprice"), F.col("monthend").alias("segmentdate"), F.coalesce("segment", new).alias("segment"), "rfmtotalscore",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each table, over the raw tables.

SEGMENT_PERIODS_SQL = f"""
WITH h AS (SELECT customerid, monthend, segment FROM ({RFM_MONTHLY_HISTORY_SQL}) WHERE customerid IS NOT NULL),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY customerid ORDER BY monthend) AS run
  FROM (SELECT *, CAST(segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customerid ORDER BY monthend) AS INTEGER) AS starts FROM h))
SELECT customerid, any_value(segment) AS segment, min(monthend) AS validfrom,
       lead(min(monthend)) OVER (PARTITION BY customerid ORDER BY min(monthend)) AS validto, CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY customerid, run
"""

ORDERS_WITH_SEGMENT_SQL = f"""
WITH h AS ({RFM_MONTHLY_HISTORY_SQL}),
o AS (SELECT order_id, arg_max(struct_pack(c := customer_id, d := order_date, p := total_price), (updated_at, record_id)) AS r FROM web_orders GROUP BY order_id)
SELECT order_id AS orderid, r.c AS customerid, r.d AS orderdate, r.p AS totalprice, monthend AS segmentdate,
       CASE WHEN r.c IS NOT NULL AND r.d IS NOT NULL THEN coalesce(segment, {sql_literal(NEW_SEGMENT)}) END AS segment, rfmtotalscore
FROM o ASOF LEFT JOIN h ON h.customerid = r.c AND h.monthend < r.d
"""

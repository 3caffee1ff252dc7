"""Keeping current orders, the customer base and daily revenue up to date
from the order feed, in batch runs or as a Structured Streaming query.

Each run (a micro-batch, or one incremental batch job) is *folded* into two
block tables under a state folder:

* ``orders``: every order's latest record. Orders numbered one after the other
  share a block, so new records touch the last blocks and those of the few older
  orders whose status changed;
* ``customers``: each customer's totals, and their orders and revenue per day.

A run reads only the blocks that its records belong to. What it changes in an
order is carried over to the customer as a difference, so the order history is
never summed again. A run that is replayed after a failure starts from the state
before it: replays are harmless. An order whose records arrive months apart, or
out of order, still ends on its latest record, with no lateness limit.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import AS_OF
from ..operators.materialize import materialize
from ..plans.model import BASE_COLUMNS, CURRENT_ORDERS_SQL, with_recency
from ..sources.sinks import output_root, write_version
from ..sources.tables import FEED_SCHEMA, RESPONSES_SCHEMA, check_schema
from .block_table import BlockTable

ORDER_KEY = ["updated_at", "record_id"]
#: Digits at the end of an order number that don't count for its block: 100,000 orders share one.
BLOCK_DIGITS = 5
CUSTOMER_BLOCKS = 64
DAY = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("priced", T.LongType()),
    ]
)
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.LongType()),
        T.StructField("lastorderdate", T.DateType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(18, 2)),
        T.StructField("days", T.ArrayType(DAY)),
    ]
)


def state_folder(spark: SparkSession, name: str, source: str) -> str:
    """A stable state folder per job and source under the shared output root."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return os.path.join(output_root(spark), "rfm_state", f"{name}-{tag}")


def _runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The run folders under ``path``, or None before the first run."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def finish(query: StreamingQuery, timeout_s: float | None) -> None:
    """Wait until the query has read its whole source; raise if it hasn't in ``timeout_s``."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the stream has not read its whole source in {timeout_s} seconds; run it again to go on")


def order_table(spark: SparkSession, state: str) -> BlockTable:
    return BlockTable(spark, os.path.join(state, "orders"), FEED_SCHEMA)


def customer_table(spark: SparkSession, state: str) -> BlockTable:
    return BlockTable(spark, os.path.join(state, "customers"), CUSTOMER_SCHEMA)


def _order_block(digits: int) -> Column:
    """The order number without its last digits, as a folder name."""
    return F.concat(F.lit("o"), F.expr(f"regexp_replace(left(coalesce(order_id, ''), length(order_id) - {digits}), '[^0-9A-Za-z-]', '_')"))


def _customer_block(customer: str) -> Column:
    return F.concat(F.lit("c"), F.pmod(F.xxhash64(customer), F.lit(CUSTOMER_BLOCKS)))


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        F.col("customer_id").alias("customerid"),
        "order_date",
        F.lit(sign).alias("orders"),
        (F.col("total_price") * F.lit(sign)).alias("revenue"),
        F.when(F.col("total_price").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).alias("priced"),
    )


def _per_day(contributions: DataFrame) -> DataFrame:
    """Contributions added up per customer and day, without those that cancel out."""
    return contributions.groupBy("customerid", "order_date").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.sum("priced").cast("bigint").alias("priced"),
    ).where("orders <> 0 OR revenue <> 0 OR priced <> 0")


def _touched(rows: DataFrame, block: Column) -> list[str]:
    return [r.block for r in rows.select(block.alias("block")).distinct().collect()]


def fold_order_records(spark: SparkSession, records: DataFrame, state: str, run: int, block_digits: int = BLOCK_DIGITS) -> None:
    """Fold one run of feed records into the state folder (see module doc).

    ``block_digits`` must stay the same for a state folder.
    """
    records = check_schema(records, FEED_SCHEMA, "order feed")
    block = _order_block(block_digits)
    orders = order_table(spark, state)
    version, touched = orders.version(before=run), _touched(records, block)
    before = F.struct(*ORDER_KEY, "customer_id", "order_date", "total_price")
    both = records.withColumn("was", F.lit(None)).unionByName(orders.read(version, touched).withColumn("was", before))
    # Records move once, to where their block is written: about one block per task, so that a task's rows fit its memory.
    placed = both.withColumn("block", block).repartitionByRange(max(1, len(touched)), "block", "order_id")
    latest = placed.groupBy("block", "order_id").agg(
        F.max_by(F.struct(*[c for c in FEED_SCHEMA.fieldNames() if c != "order_id"]), F.struct(*ORDER_KEY)).alias("now"), F.max("was").alias("was")
    ).select("order_id", "now.*", "was", "block")
    written = orders.replace(run, version, touched, latest)

    newer = F.struct(*ORDER_KEY) > F.struct(*[f"was.{c}" for c in ORDER_KEY])
    changed = written.where(F.col("was").isNull() | newer)
    undone = changed.where(F.col("was").isNotNull()).select("was.*")
    _fold_customers(spark, materialize(_per_day(_contribution(changed, 1).unionByName(_contribution(undone, -1)))), state, run)


def _fold_customers(spark: SparkSession, changes: DataFrame, state: str, run: int) -> None:
    """Add changes per customer and day to the totals. A customer has at most one entry a day, however many orders."""
    customers = customer_table(spark, state)
    version, touched = customers.version(before=run), _touched(changes, _customer_block("customerid"))
    days = _per_day(customers.read(version, touched).select("customerid", F.inline("days")).unionByName(changes))
    totals = days.groupBy("customerid").agg(
        F.max("order_date").alias("lastorderdate"),
        F.sum("orders").alias("frequency"),
        F.when(F.sum("priced") > 0, F.sum("revenue")).cast("decimal(18,2)").alias("monetary"),
        F.sort_array(F.collect_list(F.struct("order_date", "orders", "revenue", "priced"))).alias("days"),
    )
    customers.replace(run, version, touched, totals.withColumn("block", _customer_block("customerid")).hint("rebalance", "block"))


def current_orders(spark: SparkSession, state: str) -> DataFrame:
    """The current-orders table: each order's latest record over all runs."""
    orders = order_table(spark, state)
    return orders.read(orders.version()).select(*_CURRENT_COLUMNS)


_CURRENT_COLUMNS = ["order_id"] + [c for c in FEED_SCHEMA.fieldNames() if c != "order_id"]


def customer_base(spark: SparkSession, state: str, as_of=AS_OF) -> DataFrame:
    """The customers' totals over all runs, with the recency at ``as_of``."""
    customers = customer_table(spark, state)
    return with_recency(customers.read(customers.version()), as_of).select(*BASE_COLUMNS)


def daily_revenue(spark: SparkSession, state: str) -> DataFrame:
    """Bring the table ``daily_revenue`` up to date and return it: orders, revenue and distinct customers per order day."""
    customers = customer_table(spark, state)
    days = customers.read(customers.version()).select("customerid", F.inline("days")).where(F.col("order_date").isNotNull())
    daily = days.groupBy(F.col("order_date").alias("orderdate")).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.when(F.sum("priced") > 0, F.sum("revenue")).cast("decimal(38,2)").alias("revenue"),
        F.count("customerid").alias("customers"),
    )
    return write_version(daily, os.path.join(state, "daily_revenue"))


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a file or a folder of part files) read as a stream in
    file order."""
    parent = os.path.dirname(path.rstrip("/"))
    pattern = path.rstrip("/")[:-1] + "[" + path.rstrip("/")[-1] + "]"
    reader = spark.readStream.schema(schema).option("basePath", parent)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_order_feed_stream(spark: SparkSession, source: str, state: str, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Consume everything the feed holds now (``availableNow``), folding each
    micro-batch into ``state``; progress lives in the query's checkpoint, so
    a stopped query resumes where it left off."""
    stream = stream_source(spark, source, FEED_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: fold_order_records(spark, df, state, batch_id))
        .option("checkpointLocation", checkpoint or os.path.join(state, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


# --- campaign responses -------------------------------------------------------

def fold_response_batch(spark: SparkSession, batch: DataFrame, state: str, run: int) -> None:
    """Per-run event counts per campaign, UTC day, type and customer."""
    batch = check_schema(batch, RESPONSES_SCHEMA, "campaign responses")
    pairs = batch.groupBy(
        "campaign",
        F.to_date(F.to_utc_timestamp("response_at", F.current_timezone())).alias("responsedate"),
        F.expr("lower(btrim(response_type, ' '))").alias("responsetype"),
        "customer_id",
    ).agg(F.count(F.lit(1)).alias("events"))
    pairs.write.mode("overwrite").parquet(os.path.join(state, "pairs", f"run={run}"))


def run_response_stream(spark: SparkSession, source: str, state: str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    stream = stream_source(spark, source, RESPONSES_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: fold_response_batch(spark, df, state, batch_id))
        .option("checkpointLocation", checkpoint or os.path.join(state, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def response_counts(spark: SparkSession, state: str) -> DataFrame:
    """Bring the table ``response_counts`` up to date and return it: events and customers per campaign, UTC day and type."""
    runs = _runs(spark, os.path.join(state, "pairs"))
    if runs is None:
        return spark.createDataFrame([], "campaign string, responsedate date, responsetype string, "
                                         "events bigint, customers bigint")
    per_customer = runs.groupBy("campaign", "responsedate", "responsetype", "customer_id").agg(
        F.sum("events").alias("events")
    )
    counts = per_customer.groupBy("campaign", "responsedate", "responsetype").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("customer_id").alias("customers"),
    )
    return write_version(counts, os.path.join(state, "response_counts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what the streamed tables equal once the whole feed
# has been consumed.

DAILY_REVENUE_SQL = f"""
SELECT order_date AS orderdate, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM ({CURRENT_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY order_date
"""

CAMPAIGN_RESPONDERS_SQL = """
SELECT campaign, CAST(response_at AT TIME ZONE 'UTC' AS DATE) AS responsedate, lower(trim(response_type, ' ')) AS responsetype,
       count(*) AS events, count(DISTINCT customer_id) AS customers
FROM campaign_responses GROUP BY 1, 2, 3
"""

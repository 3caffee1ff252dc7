"""Folding tracking events that fire more than once into single reactions, as they arrive.

A reaction is a run of equal events with short gaps. Reactions are kept in
blocks of customers; each micro-batch joins its events to those of the blocks it
touches. A late event may therefore extend a reaction, or close the gap between
two, however old they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import canonical_response_type, canonical_response_type_sql
from ..sources.tables import RESPONSES_SCHEMA, check_schema
from .block_table import BlockTable
from .order_feed import finish, stream_source

GAP_SECONDS = 120
BLOCKS = 64
KEY = ["customerid", "campaign", "channel", "responsetype"]
SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.LongType()),
        *[T.StructField(name, T.StringType()) for name in KEY[1:]],
        T.StructField("reactionat", T.TimestampType()),
        T.StructField("lastat", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def reaction_table(spark: SparkSession, state: str) -> BlockTable:
    return BlockTable(spark, os.path.join(state, "reactions"), SCHEMA)


def join_reactions(reactions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join reactions of one kind that begin at most ``gap_seconds`` after an earlier one's last event."""
    earlier = Window.partitionBy(*KEY).orderBy("reactionat", "lastat")
    until = F.max("lastat").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.unix_micros("reactionat") - F.unix_micros(until) > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    return reactions.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        *KEY, "_run"
    ).agg(F.min("reactionat").alias("reactionat"), F.max("lastat").alias("lastat"), F.sum("events").alias("events")).drop("_run")


def fold_events(spark: SparkSession, batch: DataFrame, state: str, run: int) -> None:
    """Join one run of events to the stored reactions. A run that is replayed starts from the state before it."""
    events = check_schema(batch, RESPONSES_SCHEMA, "campaign responses").where("customer_id IS NOT NULL").groupBy(
        F.col("customer_id").alias("customerid"), "campaign", "channel", canonical_response_type("response_type").alias("responsetype"),
        F.col("response_at").alias("reactionat"), F.col("response_at").alias("lastat"),
    ).agg(F.count(F.lit(1)).alias("events"))
    block = F.concat(F.lit("c"), F.pmod(F.xxhash64("customerid"), F.lit(BLOCKS)))
    table = reaction_table(spark, state)
    version = table.version(before=run)
    touched = [r.block for r in events.select(block.alias("block")).distinct().collect()]
    joined = join_reactions(table.read(version, touched).unionByName(events))
    table.replace(run, version, touched, joined.withColumn("block", block).hint("rebalance", "block"))


def run_reaction_stream(spark: SparkSession, source: str, state: str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Consume all responses that the source holds now; a stopped query goes on from its checkpoint."""
    query = (
        stream_source(spark, source, RESPONSES_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: fold_events(spark, df, state, batch_id))
        .option("checkpointLocation", checkpoint or os.path.join(state, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def reactions(spark: SparkSession, state: str) -> DataFrame:
    table = reaction_table(spark, state)
    return table.read(table.version())


# Reference SQL (DuckDB): the reactions once all responses have been read.

REACTIONS_SQL = f"""
WITH e AS (SELECT customer_id AS customerid, campaign, channel, {canonical_response_type_sql('response_type').replace('btrim', 'trim')} AS responsetype, response_at
           FROM campaign_responses WHERE customer_id IS NOT NULL),
s AS (SELECT *, CASE WHEN response_at - lag(response_at) OVER w <= INTERVAL {GAP_SECONDS} SECOND THEN 0 ELSE 1 END AS starts
      FROM e WINDOW w AS (PARTITION BY customerid, campaign, channel, responsetype ORDER BY response_at)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY customerid, campaign, channel, responsetype ORDER BY response_at ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT customerid, campaign, channel, responsetype, min(response_at) AS reactionat, max(response_at) AS lastat, count(*) AS events
FROM r GROUP BY customerid, campaign, channel, responsetype, run
"""

"""Reactions from events that arrive in any order, in several runs and again after a failure."""

from __future__ import annotations

import datetime as dt
import random

from compare import compare, duckdb_over
from rfmspark import jobs
from rfmspark.sources.tables import RESPONSES_SCHEMA
from rfmspark.streaming import reactions

START = dt.datetime(2025, 12, 1)


def event(number, seconds, customer=1, kind="click"):
    return (number, customer, "c", "email", kind, START + dt.timedelta(seconds=seconds))


def test_a_late_event_joins_two_reactions(spark, tmp_path):
    state = str(tmp_path)
    runs = [
        [event(1, 0), event(2, 240), event(3, 1000), event(4, 0, None), event(5, 0, 2)],
        [event(6, 120, kind=" CLICK"), event(7, 241, kind="open"), event(8, 1121)],
    ]
    for number in (0, 1, 1):
        reactions.fold_events(spark, spark.createDataFrame(runs[number], RESPONSES_SCHEMA), state, number)
    got = {(r.customerid, r.responsetype, (r.reactionat - START).seconds, (r.lastat - START).seconds, r.events) for r in reactions.reactions(spark, state).collect()}
    assert got == {(1, "click", 0, 240, 3), (1, "click", 1000, 1000, 1), (1, "click", 1121, 1121, 1), (1, "open", 241, 241, 1), (2, "click", 0, 0, 1)}


def test_stream_in_small_shuffled_batches(spark, tmp_path, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/campaign_responses.parquet").collect()
    random.Random(1).shuffle(rows)
    source, state = f"{tmp_path}/campaign_responses.parquet", f"{tmp_path}/state"
    for part in range(3):
        spark.createDataFrame(rows[part::3], RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        reactions.run_reaction_stream(spark, source, state)
    whole = duckdb_over(odd_dir)
    for found in (reactions.reactions(spark, state), jobs.stream_campaign_reactions_job(spark, odd_dir, f"{tmp_path}/once")):
        ok, msg = compare(found, whole, reactions.REACTIONS_SQL)
        assert ok, msg

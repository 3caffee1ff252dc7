"""Segment periods and orders beside their customer's past segment."""

from __future__ import annotations

import datetime as dt

from compare import compare, duckdb_over
from rfmspark import jobs
from rfmspark.plans import periods

ENDS = [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31), dt.date(2025, 4, 30)]


def test_periods_grow_month_by_month(spark, tmp_path):
    segments = {1: "AABB", 2: "ABAA", 3: " BBB", 4: "   A", None: "AABA"}
    rows = [(c, ENDS[k], s) for c, line in segments.items() for k, s in enumerate(line) if s != " "]
    history = spark.createDataFrame(rows, "customerid long, monthend date, segment string")
    stored = periods.SegmentPeriods.build(history, str(tmp_path), ENDS[0])
    seen = set()
    for end in ENDS[1:]:
        stored = stored.extend(history.where(history.monthend == end), end)
        table = {tuple(r) for r in stored.table().collect()}
        # Periods that have ended stay as they were.
        assert {r for r in seen if r[3]} <= table
        seen = table
    assert seen == {
        (1, "A", ENDS[0], ENDS[2], 2), (1, "B", ENDS[2], None, 2), (2, "A", ENDS[0], ENDS[1], 1), (2, "B", ENDS[1], ENDS[2], 1),
        (2, "A", ENDS[2], None, 2), (3, "B", ENDS[1], None, 3), (4, "A", ENDS[3], None, 1),
    }
    whole = periods.SegmentPeriods.build(history, str(tmp_path), ENDS[3])
    assert {tuple(r) for r in whole.table().collect()} == seen


def test_tables_match_sql(spark, tables_dir):
    con = duckdb_over(tables_dir)
    for job, sql in ((jobs.segment_periods_job, periods.SEGMENT_PERIODS_SQL), (jobs.orders_with_segment_job, periods.ORDERS_WITH_SEGMENT_SQL)):
        ok, msg = compare(job(spark, tables_dir), con, sql)
        assert ok, msg

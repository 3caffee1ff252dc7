"""Keep the latest version of each keyed record.

A feed that re-sends records and emits a new record on every status change is
collapsed to one row per key: the row with the greatest ordering key.  The
reduction is a grouped ``max_by`` rather than a ``row_number`` window, so each
map task first combines its own rows per key (partial aggregation).  Even a
key holding a large share of all records then reaches the shuffle as one row
per map task instead of all of its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import FEED_SCHEMA, check_schema


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    Rows that tie on the whole ``order`` tuple must be identical (repeated
    deliveries); any of them is then the same answer.  NULL key values form
    their own group.  Columns and their order are kept.  Each column is picked
    on its own, so those that a query doesn't use are never read.  A caller that
    uses all of certain ``columns`` names them: they are then picked together,
    which carries the ordering key once instead of once for each column.
    """
    latest = F.struct(*order)
    if columns is not None:
        row = F.max_by(F.struct(*(c for c in columns if c not in key)), latest)
        return df.groupBy(*key).agg(row.alias("_row")).select(*key, "_row.*").select(*columns)
    picked = [F.max_by(c, latest).alias(c) for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*picked).select(*df.columns)


def merge_order_feed(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current orders: each order's record with the latest ``updated_at``,
    ties broken by the larger ``record_id``.

    Text is kept exactly as stored and no row is dropped for NULLs, future
    dates or zero totals; the output does not depend on arrival order or on
    how often a record was re-delivered.  A caller that uses all of certain
    ``columns`` gets them faster by naming them.
    """
    feed = check_schema(feed, FEED_SCHEMA, "order feed")
    return latest_per_key(feed, ["order_id"], ["updated_at", "record_id"], columns)

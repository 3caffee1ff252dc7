"""Calendar dates of timestamps in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: str) -> Column:
    return F.expr(f"date_from_unix_date(CAST(floor(unix_seconds(CAST({timestamp} AS TIMESTAMP)) / 86400) AS INT))")

"""First-match-wins banding of a column into labels, as SQL ``CASE``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import Band
from .numeric import sql_literal


def _case(value: str, bands: tuple[Band, ...], op: str, out) -> str:
    parts = ["CASE"]
    fallback = "NULL"
    for i, band in enumerate(bands):
        if band.bound is None:
            fallback = out(i, band)
            continue
        parts.append(f"WHEN {value} {op} {sql_literal(band.bound)} THEN {out(i, band)}")
    parts.append(f"ELSE {fallback} END")
    return " ".join(parts)


def band_at_least_sql(value: str, bands: tuple[Band, ...], field: str = "label") -> str:
    """Label of the first band whose lower bound ``value`` reaches; NULL
    values fall through to the catch-all band."""
    return _case(value, bands, ">=", lambda i, b: sql_literal(getattr(b, field)))


def band_at_least(value: str, bands: tuple[Band, ...], field: str = "label") -> Column:
    return F.expr(band_at_least_sql(value, bands, field))


def band_at_most(value: str, bands: tuple[Band, ...]) -> Column:
    """Label of the first band whose inclusive upper bound ``value`` stays within."""
    return F.expr(_case(value, bands, "<=", lambda i, b: sql_literal(b.label)))


def band_order_at_most(value: str, bands: tuple[Band, ...]) -> Column:
    """Position (0-based) of the band ``band_at_most`` picks, for sorting."""
    return F.expr(_case(value, bands, "<=", lambda i, b: str(i)))

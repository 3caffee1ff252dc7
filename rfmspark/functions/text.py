"""Canonical forms of the free-text order columns.

Feeds and exports spell statuses, coupon codes and channels in several ways
(other case, stray spaces, empty strings).  These expressions map them to one
spelling so that grouping is stable.  Applying any of them twice changes
nothing.  Trimming removes the space character only, not tabs or other
blanks such as a no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import CANONICAL_CHANNELS, CANONICAL_STATUSES
from .numeric import sql_literal


def trim_spaces_sql(col: str) -> str:
    return f"btrim({col}, ' ')"


def _canonical_choice_sql(col: str, choices: tuple[str, ...]) -> str:
    trimmed = trim_spaces_sql(col)
    cases = " ".join(
        f"WHEN {sql_literal(c.lower())} THEN {sql_literal(c)}" for c in choices
    )
    return f"(CASE lower({trimmed}) {cases} ELSE {trimmed} END)"


def canonical_status_sql(col: str) -> str:
    """Trimmed status; known statuses written in their canonical spelling."""
    return _canonical_choice_sql(col, CANONICAL_STATUSES)


def canonical_channel_sql(col: str) -> str:
    """Trimmed channel; known channels written in their canonical spelling."""
    return _canonical_choice_sql(col, CANONICAL_CHANNELS)


def canonical_coupon_sql(col: str) -> str:
    """Trimmed, upper-cased coupon code; an empty code becomes NULL."""
    return f"nullif(upper({trim_spaces_sql(col)}), '')"


def canonical_response_type_sql(col: str) -> str:
    """Campaign response type compared after trimming and lower-casing."""
    return f"lower({trim_spaces_sql(col)})"


def canonical_status(col: str) -> Column:
    return F.expr(canonical_status_sql(col))


def canonical_channel(col: str) -> Column:
    return F.expr(canonical_channel_sql(col))


def canonical_coupon(col: str) -> Column:
    return F.expr(canonical_coupon_sql(col))


def canonical_response_type(col: str) -> Column:
    return F.expr(canonical_response_type_sql(col))

"""Exact decimal arithmetic, written as Spark SQL expressions.

Spark's ``avg`` of a decimal keeps only a few extra digits, so ``round`` on
its result rounds twice, and Python floats turn expressions into doubles.  The
helpers here divide exactly and round once, half away from zero, so money and
percentages come out to the cent whatever the data size.

Each helper takes SQL text (column names or expressions) and returns SQL
text; ``expr`` turns the result into a Column.  Building one SQL string per
expression keeps the expression tree out of many small Python-to-JVM calls.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def expr(sql: str) -> Column:
    return F.expr(sql)


def sql_literal(value) -> str:
    """A Spark SQL literal that keeps the value's exact type and digits."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L" if abs(value) > 2**31 - 1 else str(value)
    if isinstance(value, Decimal):
        text = format(value, "f")
        whole, _, frac = text.lstrip("-").partition(".")
        precision = min(38, max(1, len(whole)) + len(frac))
        return f"CAST('{text}' AS DECIMAL({precision},{len(frac)}))"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return repr(value) + "D"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def floor_div_sql(x: str, y: str) -> str:
    """Exact ``floor(x / y)`` for non-negative integers held as decimals.

    Decimal division rounds at a limited scale, so its floor can be off by one
    near an integer; one multiplication each way corrects that.  Exact up to
    38 digits, far beyond ``long``.
    """
    x = f"CAST({x} AS DECIMAL(38,0))"
    y = f"CAST({y} AS DECIMAL(38,0))"
    q = f"CAST(floor({x} / {y}) AS DECIMAL(38,0))"
    return (
        f"(CASE WHEN ({q} + 1) * {y} <= {x} THEN {q} + 1 "
        f"WHEN {q} * {y} > {x} THEN {q} - 1 ELSE {q} END)"
    )


def ratio_sql(
    num: str,
    den: str,
    digits: int,
    precision: int = 18,
    num_scale: int = 2,
    den_scale: int = 0,
) -> str:
    """``num / den`` rounded once, half away from zero, to ``digits`` places.

    ``num`` and ``den`` may carry at most ``num_scale`` and ``den_scale``
    decimals (money has 2, counts 0).  Both are scaled by the same power of
    ten to integers ``A`` and ``B``; the result is
    ``floor((2·A·10^d + B) / (2·B))`` with the sign put back, which is exact.
    A zero or NULL divisor, or a NULL numerator, gives NULL.
    """
    scale = 10 ** max(num_scale, den_scale)
    a = f"CAST(abs({num}) * {scale} AS DECIMAL(38,0))"
    b = f"CAST(abs({den}) * {scale} AS DECIMAL(38,0))"
    q = floor_div_sql(f"{a} * {2 * 10 ** digits} + {b}", f"{b} * 2")
    signed = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{q} ELSE {q} END)"
    if digits == 0:
        out = f"CAST({signed} AS DECIMAL({precision},0))"
    else:
        out = f"CAST(CAST({signed} AS DECIMAL(38,{digits})) / {10 ** digits}L AS DECIMAL({precision},{digits}))"
    return f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL ELSE {out} END)"


def ratio(num: str, den: str, digits: int, precision: int = 18, num_scale: int = 2, den_scale: int = 0) -> Column:
    return expr(ratio_sql(num, den, digits, precision, num_scale, den_scale))


def pct(part: str, whole: str, digits: int = 1, precision: int = 5, scale: int = 2) -> Column:
    """``100 × part / whole`` rounded once to ``digits`` places.

    ``part`` and ``whole`` may carry up to ``scale`` decimals.
    """
    return ratio(f"({part}) * 100", whole, digits, precision, num_scale=scale, den_scale=scale)


def mean(total: str, count: str, digits: int = 2, precision: int = 18, num_scale: int = 2) -> Column:
    """Exact mean of an aggregated sum and an integer count, rounded once."""
    return ratio(total, count, digits, precision, num_scale=num_scale, den_scale=0)


def times_rate(amount: str, rate, digits: int = 2, precision: int = 38) -> Column:
    """``amount × rate`` in exact decimal, rounded half away from zero."""
    return expr(
        f"CAST(round({amount} * {sql_literal(Decimal(str(rate)))}, {digits}) AS DECIMAL({precision},{digits}))"
    )


def share(col_name: str, digits: int = 1, precision: int = 5, scale: int = 2) -> Column:
    """A grouped value's percentage of the sum over all groups.

    Applied after aggregation, so the whole-result window only ever sees one
    row per group.
    """
    return pct(col_name, f"sum({col_name}) OVER ()", digits, precision, scale)


def duckdb_ratio(num: str, den: str, digits: int, precision: int = 18, scale: int = 2) -> str:
    """DuckDB SQL for the same exact rounding as :func:`ratio_sql`.

    Used by the reference SQL that states what a report returns; integer
    arithmetic on ``HUGEINT`` keeps it exact (DuckDB's decimal division
    returns a double).
    """
    factor = 10 ** scale
    a = f"CAST(abs({num}) * {factor} AS HUGEINT)"
    b = f"CAST(abs({den}) * {factor} AS HUGEINT)"
    q = f"(({a} * {2 * 10 ** digits} + {b}) // ({b} * 2))"
    signed = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST('{format(Decimal(1).scaleb(-digits), 'f')}' AS DECIMAL({digits + 1},{digits}))"
    out = f"CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{digits}))"
    return f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL ELSE {out} END)"

"""Marketplace CSV exports delivered as one row per text line.

Each file's first line is its header; the columns are bound by header name,
per file, so exports may order and spell their columns differently.  Fields
follow CSV quoting (a quoted field may hold commas; a doubled quote is one
quote) and an empty field is NULL.  Every data line is validated; valid lines
become typed orders and the rest go to a quarantine with the first rule they
break.  Parsing is a JVM regular expression per line, so it runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CSV_COLUMNS
from ..operators.latest import latest_per_key

# One CSV field after its comma: a quoted field with doubled inner quotes, or
# plain text. Matched against the line with a comma before it, so that an empty
# first field counts. It never steps back, so long fields need no deep stack.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

REJECT_REASONS = ("field_count", "missing_order_id", "bad_customer_id", "bad_date", "bad_number")

INTEGER_COLUMNS = ("quantity", "itemsincart")
MONEY_COLUMNS = ("unitprice", "totalprice")
TEXT_COLUMNS = ("product", "orderstatus", "couponcode", "referralsource", "paymentmethod", "trackingnumber")

ORDER_COLUMNS = [
    "orderid", "date", "customerid", "product", "quantity", "unitprice", "totalprice", "orderstatus",
    "couponcode", "referralsource", "paymentmethod", "trackingnumber", "itemsincart", "file_name", "line_no",
]


def _fields_sql(line: str) -> str:
    return f"regexp_extract_all(concat(',', {line}), '{CSV_FIELD_PATTERN}', 1)"


def _unquote_sql(raw: str) -> str:
    """A raw field as text: quotes removed and doubled quotes undone; an
    empty field, quoted or not, is NULL."""
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN NULL "
        f"WHEN length({raw}) >= 2 AND startswith({raw}, '\"') AND endswith({raw}, '\"') "
        f"THEN nullif(replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"'), '') "
        f"ELSE {raw} END"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Bind every data line to its file's header.

    Returns one row per line that is not a header, not empty and not equal to
    its file's header line, with the raw line, the field count, the header
    width and each known column's text (NULL when the header lacks it).
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").alias("_header_line"),
        F.expr(
            f"transform({_fields_sql('line')}, h -> lower(btrim({_unquote_sql('h')}, ' ')))"
        ).alias("_names"),
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    bound = data.join(headers, "file_name", "left")
    bound = bound.where(F.col("_header_line").isNull() | (F.col("line") != F.col("_header_line")))
    bound = bound.withColumn("_raw", F.expr(_fields_sql("line")))
    cols = {}
    for name in CSV_COLUMNS:
        pos = f"array_position(_names, '{name}')"
        raw = f"CASE WHEN {pos} > 0 THEN try_element_at(_raw, CAST({pos} AS INT)) END"
        cols[f"_t_{name}"] = F.expr(_unquote_sql(raw))
    return bound.withColumns(cols).withColumns(
        {"_nfields": F.size("_raw"), "_nheader": F.size("_names")}
    )


def _reason() -> F.Column:
    digits = r"^[0-9]+$"
    money = r"^[0-9]+(\\.[0-9]{1,2})?$"
    bad_number = " OR ".join(
        [f"(_t_{c} IS NOT NULL AND NOT _t_{c} RLIKE '{digits}')" for c in INTEGER_COLUMNS]
        + [f"(_t_{c} IS NOT NULL AND NOT _t_{c} RLIKE '{money}')" for c in MONEY_COLUMNS]
    )
    cust = "btrim(_t_customerid, ' ')"
    return F.expr(
        "CASE "
        "WHEN _nheader IS NULL OR _nfields <> _nheader THEN 'field_count' "
        "WHEN _t_orderid IS NULL THEN 'missing_order_id' "
        f"WHEN _t_customerid IS NULL OR NOT {cust} RLIKE '{digits}' THEN 'bad_customer_id' "
        "WHEN _t_date IS NULL OR NOT _t_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
        "  OR try_to_date(_t_date, 'yyyy-MM-dd') IS NULL THEN 'bad_date' "
        f"WHEN {bad_number} THEN 'bad_number' "
        "END"
    )


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``_reason``: the first failing rule, or NULL for a valid line."""
    return parsed.withColumn("_reason", _reason())


def valid_orders(validated: DataFrame) -> DataFrame:
    """Typed orders from valid lines, one per order id: the line with the
    greatest (file_name, line_no)."""
    ok = validated.where(F.col("_reason").isNull())
    typed = ok.select(
        F.col("_t_orderid").alias("orderid"),
        F.expr("try_to_date(_t_date, 'yyyy-MM-dd')").alias("date"),
        F.expr("try_cast(btrim(_t_customerid, ' ') AS BIGINT)").alias("customerid"),
        F.col("_t_product").alias("product"),
        F.expr("try_cast(_t_quantity AS INT)").alias("quantity"),
        F.expr("try_cast(_t_unitprice AS DECIMAL(18,2))").alias("unitprice"),
        F.expr("try_cast(_t_totalprice AS DECIMAL(18,2))").alias("totalprice"),
        F.col("_t_orderstatus").alias("orderstatus"),
        F.col("_t_couponcode").alias("couponcode"),
        F.col("_t_referralsource").alias("referralsource"),
        F.col("_t_paymentmethod").alias("paymentmethod"),
        F.col("_t_trackingnumber").alias("trackingnumber"),
        F.expr("try_cast(_t_itemsincart AS INT)").alias("itemsincart"),
        "file_name",
        "line_no",
    )
    return latest_per_key(typed, ["orderid"], ["file_name", "line_no"]).select(*ORDER_COLUMNS)


def quarantine(validated: DataFrame) -> DataFrame:
    """Every rejected line with the first rule it breaks, unchanged."""
    return validated.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", F.col("_reason").alias("reason"), "line"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same rules written with DuckDB's regexp and
# list functions, over the raw line table.

_D_FIELDS = "regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"


def _d_unquote(raw: str) -> str:
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN NULL "
        f"WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN nullif(replace({raw}[2:length({raw}) - 1], '\"\"', '\"'), '') ELSE {raw} END"
    )


_D_COLS = ",\n".join(
    f"  {_d_unquote(f'CASE WHEN list_position(names, {chr(39)}{c}{chr(39)}) > 0 THEN raw[list_position(names, {chr(39)}{c}{chr(39)})] END')} AS t_{c}"
    for c in CSV_COLUMNS
)

_D_BAD_NUMBER = " OR ".join(
    [f"(t_{c} IS NOT NULL AND NOT regexp_full_match(t_{c}, '[0-9]+'))" for c in INTEGER_COLUMNS]
    + [f"(t_{c} IS NOT NULL AND NOT regexp_full_match(t_{c}, '[0-9]+(\\.[0-9]{{1,2}})?'))" for c in MONEY_COLUMNS]
)

VALIDATED_LINES_SQL = f"""
WITH h AS (SELECT file_name, line AS header_line,
                  list_transform({_D_FIELDS}, lambda x: lower(trim(x, ' '))) AS names
           FROM order_csv_lines WHERE line_no = 1),
d AS (SELECT l.file_name, l.line_no, l.line, h.header_line, h.names, {_D_FIELDS.replace('line,', 'l.line,')} AS raw
      FROM order_csv_lines l LEFT JOIN h ON h.file_name = l.file_name
      WHERE l.line_no > 1 AND l.line <> '' AND (h.header_line IS NULL OR l.line <> h.header_line)),
p AS (SELECT file_name, line_no, line, len(raw) AS nfields, len(names) AS nheader,
{_D_COLS}
      FROM d),
v AS (SELECT *, CASE
        WHEN nheader IS NULL OR nfields <> nheader THEN 'field_count'
        WHEN t_orderid IS NULL THEN 'missing_order_id'
        WHEN t_customerid IS NULL OR NOT regexp_full_match(trim(t_customerid, ' '), '[0-9]+') THEN 'bad_customer_id'
        WHEN t_date IS NULL OR NOT regexp_full_match(t_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             OR try_strptime(t_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
        WHEN {_D_BAD_NUMBER} THEN 'bad_number'
      END AS reason FROM p)
"""

ORDER_CSV_QUARANTINE_SQL = VALIDATED_LINES_SQL + """
SELECT file_name, line_no, reason, line FROM v WHERE reason IS NOT NULL
"""

INGESTED_ORDERS_SQL = """
SELECT t_orderid AS orderid, CAST(strptime(t_date, '%Y-%m-%d') AS DATE) AS date,
       CAST(trim(t_customerid, ' ') AS BIGINT) AS customerid, t_product AS product,
       CAST(t_quantity AS INTEGER) AS quantity, CAST(t_unitprice AS DECIMAL(18,2)) AS unitprice,
       CAST(t_totalprice AS DECIMAL(18,2)) AS totalprice, t_orderstatus AS orderstatus,
       t_couponcode AS couponcode, t_referralsource AS referralsource, t_paymentmethod AS paymentmethod,
       t_trackingnumber AS trackingnumber, CAST(t_itemsincart AS INTEGER) AS itemsincart, file_name, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY t_orderid ORDER BY file_name DESC, line_no DESC) AS rk
      FROM v WHERE reason IS NULL) WHERE rk = 1
"""

INGEST_ORDER_CSV_SQL = VALIDATED_LINES_SQL + INGESTED_ORDERS_SQL

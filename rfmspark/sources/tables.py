"""Readers for the shop's raw tables.

Every reader takes the folder that holds the tables as an argument and returns
a lazy DataFrame; nothing is read until an action runs, so Catalyst prunes the
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("total_price", T.DecimalType(18, 2)),
        T.StructField("order_status", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("referral_source", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
        T.StructField("items_in_cart", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("response_type", T.StringType()),
        T.StructField("response_at", T.TimestampType()),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


POLICY_SCHEMA = _struct(("segment", T.StringType()), ("coupon_code", T.StringType()))
PLAN_SCHEMA = _struct(
    ("segment", T.StringType()),
    ("destination", T.StringType()),
    ("rate", T.DecimalType(5, 4)),
    ("in_total", T.BooleanType()),
)
STEPS_SCHEMA = _struct(
    ("segment", T.StringType()),
    ("step", T.IntegerType()),
    ("day", T.IntegerType()),
    ("offer", T.StringType()),
)
ARMS_SCHEMA = _struct(
    ("arm_no", T.IntegerType()), ("arm", T.StringType()), ("coupon_code", T.StringType())
)


class SchemaMismatch(ValueError):
    """A table's columns or types differ from what the job expects."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail fast when a source lacks a column or carries it with another type.

    Extra columns are allowed and dropped; the result has exactly the
    expected columns in the expected order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def read_feed(spark: SparkSession, data_dir: str | None = None, table: str = "web_orders") -> DataFrame:
    """The raw order feed, schema-checked: a Parquet folder in ``data_dir`` or, without one, a catalog table."""
    df = spark.read.parquet(table_path(data_dir, table)) if data_dir else spark.table(table)
    return check_schema(df, FEED_SCHEMA, "web_orders")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "order_csv_lines"))
    return check_schema(df, CSV_LINES_SCHEMA, "order_csv_lines")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "campaign_responses"))
    return check_schema(df, RESPONSES_SCHEMA, "campaign_responses")


def _read_rules(spark: SparkSession, data_dir: str, name: str, expected: T.StructType) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return check_schema(df, expected, name)


def read_coupon_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_rules(spark, data_dir, "coupon_policy", POLICY_SCHEMA)


def read_uplift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_rules(spark, data_dir, "uplift_plan", PLAN_SCHEMA)


def read_campaign_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_rules(spark, data_dir, "campaign_steps", STEPS_SCHEMA)


def read_ab_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_rules(spark, data_dir, "ab_arms", ARMS_SCHEMA)

"""Current orders as a catalog table that loads of feed records are merged into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.latest import merge_order_feed
from ..operators.materialize import require_checkpoint_dir
from .tables import FEED_SCHEMA


def replace_orders(spark: SparkSession, table: str, orders: DataFrame) -> None:
    """Write ``orders`` as a new version and point the table to it; readers see the last version until then."""
    folder = f"{require_checkpoint_dir(spark)}/orders-{uuid.uuid4()}"
    orders.write.parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, folder, "parquet")


def start_orders(spark: SparkSession, table: str) -> None:
    """An orders table without rows, in a namespace that is made where it is missing."""
    if "." in table:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {table.rpartition('.')[0]}")
    replace_orders(spark, table, spark.createDataFrame([], FEED_SCHEMA))


def load_records(spark: SparkSession, table: str, records: DataFrame) -> None:
    """Merge feed records into the table: each order keeps its latest record."""
    replace_orders(spark, table, merge_order_feed(spark.table(table).unionByName(records), FEED_SCHEMA.fieldNames()))

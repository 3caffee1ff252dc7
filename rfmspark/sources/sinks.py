"""Writing tables and reports to Parquet folders.

Outputs go under a folder the caller names.  Jobs that are not given one
write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach; nothing here invents a machine-local path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import require_checkpoint_dir


def output_root(spark: SparkSession) -> str:
    """The folder for tables: the session's checkpoint folder, which all executors share."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or os.path.dirname(require_checkpoint_dir(spark).rstrip("/"))


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return os.path.join(out_dir or os.path.join(output_root(spark), "rfm_tables"), name)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as a Parquet folder, replacing earlier output.

    An empty DataFrame still writes a file that keeps the schema.
    """
    df.write.mode(mode).partitionBy(*(partition_by or [])).parquet(path)
    if partition_by and mode == "overwrite" and df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode(mode).parquet(path)
    return path


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as the current version of the table under ``path`` and return the written rows.

    Each version has its own folder and is listed once it is complete. A run
    that fails changes nothing, and results that read an earlier version keep
    working. Earlier versions stay until the storage's own clean-up takes them.
    """
    spark, folder = df.sparkSession, f"rows-{uuid.uuid4()}"
    written = write_table(df, os.path.join(path, folder), partition_by)
    listed = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("written"))
    listed.coalesce(1).write.mode("append").parquet(os.path.join(path, "versions"))
    return spark.read.parquet(written)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that ``write_version`` keeps under ``path``."""
    versions = spark.read.schema("folder string, written timestamp").parquet(os.path.join(path, "versions"))
    return spark.read.parquet(os.path.join(path, versions.agg(F.max_by("folder", "written")).first()[0]))


def write_report(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: Sequence[str] | None = None) -> str:
    """Write a report for downstream tools as Parquet or CSV with a header."""
    if fmt == "parquet":
        return write_table(df, path, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path

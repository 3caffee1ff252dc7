"""Materialising intermediate results that several passes read.

A DataFrame that later steps scan many times (the customer base during
scoring, the monthly snapshots) is checkpointed into the cluster's shared
checkpoint folder: the lineage is cut, so a lost executor costs a re-read of
the written files instead of a recomputation of the whole feed merge.  The
folder is the session's ``spark.checkpoint.dir`` or, where that is unset, a
folder beside the tables in the session's warehouse, which is shared as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and for tables that jobs write."""
    if not spark.sparkContext.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return a DataFrame that reads it back.

    The checkpoint keeps the input's partitioning, so a later join on the same
    key needs no shuffle.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

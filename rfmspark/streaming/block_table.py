"""A table kept in blocks of rows, of which a run reads and replaces only those that it touches.

Every run writes the blocks that it changes to a new folder and then a version:
a small table that says in which folder each block is current. Readers see the
last version until the next one is complete, and a run that is repeated after a
failure starts from the version before it. Superseded folders stay until the
storage's own clean-up takes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BlockTable:
    """Rows with a string column ``block``, under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def version(self, before: int | None = None) -> dict[str, str]:
        """The folder of each block in the last version, or in the last one of the runs before ``before``."""
        try:
            versions = self.spark.read.schema("block string, folder string, run int").parquet(os.path.join(self.path, "versions"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        if before is not None:
            versions = versions.where(F.col("run") < before)
        last = versions.agg(F.max("run")).first()[0]
        return {} if last is None else {r.block: r.folder for r in versions.where(F.col("run") == last).collect()}

    def read(self, version: dict[str, str], blocks: Iterable[str] | None = None) -> DataFrame:
        """The rows of the given blocks, of all if none are given; no other file is opened."""
        wanted = version if blocks is None else {b: version[b] for b in blocks if b in version}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        folders = [os.path.join(self.path, folder, f"block={block}") for block, folder in sorted(wanted.items())]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, run: int, version: dict[str, str], blocks: Iterable[str], rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the whole content of ``blocks`` and make them current; returns the written rows, with any further columns.

        Every task writes a file for each block that it has rows of, so a block's rows should lie in few partitions.
        """
        folder = f"rows-{run}-{uuid.uuid4()}"
        path = os.path.join(self.path, folder)
        rows.write.partitionBy("block").parquet(path)
        kept = rows.select("block").schema
        found = {r.block for r in self.spark.read.schema(kept).option("basePath", path).parquet(path).distinct().collect()}
        changed = {b: f for b, f in version.items() if b not in set(blocks)} | dict.fromkeys(found, folder)
        listed = self.spark.createDataFrame(sorted(changed.items()), "block string, folder string")
        listed.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, "versions", f"run={run}"))
        return self.spark.read.schema(rows.schema).parquet(path)

"""Versions of stored tables. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rfmspark.sources.sinks import read_version, write_version


def test_failed_run_keeps_the_last_version(spark, tmp_path):
    path = str(tmp_path / "t")
    write_version(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_version(spark.range(9).where(F.col("id") < F.raise_error(F.lit("made to fail")).cast("long")), path)
    assert read_version(spark, path).count() == 3


def test_earlier_results_outlive_a_rerun(spark, tmp_path):
    path = str(tmp_path / "t")
    first = write_version(spark.range(3), path)
    write_version(spark.range(5).withColumn("part", F.col("id") % 2), path, ["part"])
    assert first.count() == 3
    assert {tuple(r) for r in read_version(spark, path).collect()} == {(k, k % 2) for k in range(5)}

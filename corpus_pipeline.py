"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept and the
folder of tables; all but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmspark.llm.decontamination import drop_contaminated
from rfmspark.llm.line_templates import keep_own_lines
from rfmspark.llm.packing import pack_documents
from rfmspark.llm.quality import keep_good_documents
from rfmspark.llm.simhash import keep_one_of_each_group
from rfmspark.operators.materialize import require_checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return keep_own_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near duplicates keep one document."""
    return keep_one_of_each_group(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is a new Parquet table in the session's shared folder."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

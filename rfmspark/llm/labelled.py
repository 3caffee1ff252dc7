"""Labelled documents for fitting the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents, by a checksum of the id, whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Columns text and label (0 or 1) of at most ``most`` labelled rows, none of them held out.

    The rows are those whose ids have the lowest hashes, so the sample stays the
    same while the table does. Rows without an id, text or label aren't used.
    """
    known = labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most)
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    texts = docs.select("doc_id", "text").filter("text is not null")
    return texts.join(F.broadcast(chosen), texts.doc_id == chosen.labelled_id).select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

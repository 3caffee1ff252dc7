"""Removing long byte strings that occur anywhere else in the corpus.

Suffix arrays find the repeats: the chunks in which a repeat is possible meet in
shards (see ``repeats``), each shard's array is built by induced sorting, and
neighbours in it whose common prefix reaches the wanted length are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rfmspark.llm.arrays import text_bytes
from rfmspark.llm.repeats import covered, keyed_documents, with_repeats
from rfmspark.llm.suffix_array import common_prefixes, suffix_array

RESULT = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, "
    "removed array<struct<start: long, end: long>>"
)


def repeated_in_shard(table: pa.Table, length: int) -> np.ndarray:
    """Whether each window of the shard's chunks occurs in two places at least."""
    text, bounds = text_bytes(table["symbols"].combine_chunks())
    sizes, places = table["size"].to_numpy(), table["places"].to_numpy()
    # Two places are as good as more: a window is repeated if its equals have two in all.
    weight = np.zeros(len(text), np.uint8)
    starts = np.repeat(bounds[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    weight[starts] = np.repeat(np.minimum(places, 2), sizes)
    order = suffix_array(text)
    same = (common_prefixes(text, order) >= length)[order]
    same[0] = False
    first = np.flatnonzero(~same)
    total = np.add.reduceat(weight[order], first, dtype=np.int64)
    repeated = np.empty(len(text), bool)
    repeated[order] = np.repeat(total > 1, np.diff(np.r_[first, len(text)]))
    return repeated[starts]


def remove_repeated_bytes(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes, null as empty; a repeat lies within one
    document, may overlap another and is judged on the input. Returns one row
    per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the remaining bytes, which may part a character) and
    removed (the runs' start and end bytes). Repeated rows are repeats of each
    other; other input columns are not read.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))
            for key, body, repeats in zip(*columns, strict=True):
                data = np.frombuffer(body, np.uint8)
                gone = covered(len(data), length, repeats)
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).reshape(-1, 2)
                kept = data[~gone].tobytes() if len(edges) else body
                rows.append({
                    "doc_id": key, "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": len(edges),
                    "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept,
                    "removed": [{"start": a, "end": b} for a, b in edges.tolist()],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), span]
    schema = pa.schema(list(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "removed"), kinds, strict=True)))
    found = with_repeats(
        keyed_documents(docs, doc_id, text), "byte", length, lambda t: repeated_in_shard(t, length), keep_first=False
    )
    return found.mapInArrow(rewrite, RESULT)


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``remove_repeated_bytes`` leaves of the documents table, as counts and digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_bytes(docs).drop("kept", "removed")

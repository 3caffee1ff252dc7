"""Removing passages of words that occur earlier in the corpus, by fixed-block anchors.

The chunks in which a repeat is possible meet in shards (see ``repeats``). There,
an index holds the hashes of non-overlapping blocks, and every rolling window of
a block's length probes it. A repeated passage holds a whole block of its
earlier copy, so no repeat is missed; hits are extended to whole windows, and
neighbouring windows to maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmspark.llm.arrays import WindowHash, text_bytes, word_bounds
from rfmspark.llm.repeats import covered, keyed_documents, with_repeats

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary"


def repeated_in_shard(table: pa.Table, length: int) -> np.ndarray:
    """Whether each window of the shard's chunks also starts at an earlier place."""
    data, offsets = text_bytes(table["symbols"].combine_chunks())
    starts, ends, bounds = word_bounds(data, offsets)
    words = WindowHash().load(data.astype(np.uint64) + np.uint64(1)).of(starts, ends)
    hasher = WindowHash().load(words)
    block = max(1, (length + 1) // 2)
    rolling = hasher.all_of(block)
    n_blocks = np.diff(bounds) // block
    blocks = np.repeat(bounds[:-1], n_blocks) + block * (np.arange(n_blocks.sum()) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks))
    index = np.unique(rolling[blocks])
    at = np.minimum(np.searchsorted(index, rolling), len(index) - 1)
    probed = np.bincount(at[index[at] == rolling], minlength=len(index))
    hit = (index[at] == rolling) & (probed[at] > 1)

    sizes = table["size"].to_numpy()
    windows = np.repeat(bounds[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    row = np.repeat(np.arange(len(sizes)), sizes)
    hits_before = np.r_[0, np.cumsum(hit)]
    extend = np.flatnonzero(hits_before[windows + length - block + 1] > hits_before[windows])
    whole = hasher.of(windows[extend], windows[extend] + length)
    doc = table["doc_id"].combine_chunks()
    known = np.asarray(doc.is_valid())
    in_run = windows[extend] - bounds[row[extend]]
    place = [table[c].to_numpy()[row[extend]] for c in ("start", "text_key")]
    order = np.lexsort(
        [in_run + place[0], place[1], np.asarray(doc.fill_null(0))[row[extend]], known[row[extend]], whole]
    )
    later = np.zeros(len(order), bool)
    later[1:] = whole[order][1:] == whole[order][:-1]
    repeated = np.zeros(len(windows), bool)
    repeated[extend[order[later]]] = True
    return repeated


def remove_repeated_passages(docs: DataFrame, length: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words covered by a window of ``length`` words that also starts earlier.

    Words are runs outside space and U+0009 to U+000D, taken as they stand;
    null is no words. Earlier means in a document with a smaller id (null comes
    first; equal ids go by a hash of the text), or earlier in the same one.
    Rows that agree in id and text are one document and all keep what it keeps.
    Returns one row per input row: doc_id, n_words, n_removed, kept_sha256 and
    kept, the remaining words joined by one space. Other columns are not read.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))
            for key, body, repeats in zip(*columns, strict=True):
                words = body.split()
                gone = covered(len(words), length, repeats)
                kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if repeats else b" ".join(words)
                rows.append((key, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
    found = with_repeats(
        keyed_documents(docs, doc_id, text), "word", length, lambda t: repeated_in_shard(t, length), keep_first=True
    )
    return found.mapInArrow(rewrite, RESULT).withColumn("kept", F.col("kept").cast("string"))


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``remove_repeated_passages`` leaves of the documents table, as counts and digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).drop("kept")

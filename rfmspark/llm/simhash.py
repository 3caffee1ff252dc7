"""SimHash near-duplicates by a grid over per-segment bit counts.

A fingerprint is cut into two-bit segments and mapped to the vector of their bit
counts. The Manhattan distance of two vectors is never more than the number of
differing bits, so a range join of the vectors finds every pair in reach, and
the pairs it leaves are compared exactly. The grid splits the vector into two
blocks more than bits may differ: two vectors within reach agree in at least two
whole blocks, so each pair of blocks gives a cell in which they meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmspark.llm.components import connected_components, local_components
from rfmspark.llm.repeats import keyed_documents
from rfmspark.operators.materialize import materialize

BITS = 64


def fingerprint(text: bytes, size: int = 4) -> int:
    """SimHash of the lower-cased word shingles: a bit is 1 if set in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends.tolist()[min(size, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)], np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 4096):
        part = np.unpackbits(hashes[k : k + 4096].view(np.uint8), bitorder="little").reshape(-1, BITS)
        set_bits += part.sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """Columns doc_id, text_key and fingerprint (as a signed long) of ``keyed_documents``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))],
                names=["doc_id", "text_key", "fingerprint"],
            )

    return docs.mapInArrow(compute, "doc_id long, text_key long, fingerprint long")


def _cells(distance: int) -> list[int]:
    """For each pair of blocks, a mask over the two-bit counts in them."""
    edges = np.linspace(0, BITS // 2, distance + 3).round().astype(int).tolist()
    blocks = [sum(3 << 2 * k for k in range(a, b)) for a, b in itertools.pairwise(edges)]
    return [a | b for a, b in itertools.combinations(blocks, 2)]


def _close_pairs(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of a cell, as few as hold its sets together. Rows come sorted by cell."""

    def link(table: pa.Table) -> pa.RecordBatch:
        cell, part, prints = (table[c].to_numpy() for c in ("cell", "part", "fingerprint"))
        prints = prints.view(np.uint64)
        odd = np.uint64(0x5555555555555555)
        high, low = (prints >> np.uint64(1)) & odd, prints & odd
        counts = ((high & low) << np.uint64(1)) | (high ^ low)
        labels, first = np.arange(len(prints)), np.arange(len(prints))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        held = step = 0
        while len(first):
            step += 1
            first = first[first + step < len(prints)]
            first = first[(cell[first] == cell[first + step]) & (part[first] == part[first + step])]
            differ = counts[first] ^ counts[first + step]
            twice = (differ >> np.uint64(1)) & ~differ & odd
            near = first[np.bitwise_count(differ & odd) + 2 * np.bitwise_count(twice) <= distance]
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
            found.append((near, near + step))
            held += len(near)
            if held > 1_000_000:
                labels = local_components(labels, *map(np.concatenate, zip(*found, strict=True)))
                found, held = [], 0
        if found:
            labels = local_components(labels, *map(np.concatenate, zip(*found, strict=True)))
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        prints = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        cell, part = batch.column("cell").to_numpy(), batch.column("part").to_numpy()
        cut = int(np.argmax((cell == cell[-1]) & (part == part[-1]))) if len(cell) else 0
        if cut:
            held[-1] = batch.slice(0, cut)
            yield link(pa.Table.from_batches(held))
            held = [batch.slice(cut)]
    if held:
        yield link(pa.Table.from_batches(held))


def close_fingerprints(prints: DataFrame, distance: int = 4, crowd: int = 8192) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints with at most ``distance`` differing bits.

    Pairs that others connect may be left out. A cell of more than ``crowd``
    fingerprints is dealt out as pairs of its parts, so that no task holds it.
    """
    odd = F.lit(0x5555555555555555)
    high, low = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(odd), F.col("fingerprint").bitwiseAND(odd)
    counts = F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))
    masks = [mask - (mask >> 63 << 64) for mask in _cells(distance)]
    cells = F.array(*[F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(mask))) for k, mask in enumerate(masks)])
    rows = prints.select("fingerprint", F.explode(cells).alias("cell"))
    parts = rows.groupBy("cell").count().filter(F.col("count") > crowd).select("cell", F.ceil(F.col("count") / crowd * 2).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.least(k, own) * F.col("parts") + F.greatest(k, own))
    dealt = rows.join(parts, "cell", "left").select(
        "fingerprint", "cell", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("part")
    )
    return (
        dealt.repartition("cell", "part")
        .sortWithinPartitions("cell", "part")
        .mapInArrow(lambda batches: _close_pairs(batches, distance), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, size: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents with the group of texts that their SimHash links them to.

    ASCII letters are lower-cased; words are runs outside space and U+0009 to
    U+000D; a text of fewer than ``size`` words is one shingle; a text without
    words, or null, has fingerprint zero. Documents link at ``distance`` or
    fewer differing bits. Returns one row per input row: doc_id, text_key (a
    hash of the text), fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id in reach (null if the group has none), and group_key,
    which all texts of a group share. Other columns are not read.
    """
    prints = materialize(fingerprints(keyed_documents(docs, doc_id, text), size))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    parts = connected_components(close_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(lowest, "component").select("fingerprint", "component_id", F.col("component").alias("group_key"))
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group_key"
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every row of the documents table."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id stays, once."""
    groups = near_duplicate_groups(docs, size, distance)
    named = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = groups.groupBy("group_key").agg(first).select("first.doc_id", "first.text_key")
    kept = kept.select(named.alias("kept_id"), F.col("text_key").alias("kept_key"))
    keyed = docs.withColumns({"kept_id": named, "kept_key": F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))})
    once = keyed.join(kept, ["kept_id", "kept_key"], "left_semi").dropDuplicates(["kept_id", "kept_key"])
    return once.select(docs.columns)

"""The prefix trie of conversations: which openings they share, and what caching these would save.

Conversations are sorted by their turns, so the members of every prefix stand
next to each other. The number of turns shared with the conversation before is
kept for each. Over these numbers a table of minima of all power-of-two ranges
gives any range's minimum at once, and each prefix finds the first and the last
of its members by two binary searches of its own.

The sorted conversations are cut into blocks that are searched apart. Prefixes
that reach beyond their block are few (those of a block's first and last
conversation), and their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmspark.llm.arrays import text_bytes
from rfmspark.operators.materialize import materialize

#: Bytes that stand for a turn in the sort key.
TURN = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODES = pa.schema([
    *[(name, pa.int64()) for name in RESULT[:-1]], ("ends_sha256", pa.string()),
    # Only for prefixes that reach beyond the block: their key, the code points before their last turn, and their ends' ids.
    ("prefix", pa.binary()), ("chars_before", pa.int64()), ("ends", pa.string()), ("first_end", pa.int64()),
    # Where the parent reaches beyond the block: its key.
    ("parent", pa.binary()), ("block", pa.int64()),
])
NODE_TYPES = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in NODES)


class RangeMinima:
    """The minimum of any range of an array, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while (step := 1 << len(self.levels) - 1) < len(self.levels[-1]):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima of the ranges [first, last]."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many values from ``start`` on are at least ``least``, up to the first that isn't."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at < len(self.levels[k])
            fits[fits] = self.levels[k][at[fits]] >= least[fits]
            at[fits] += 1 << k
        return at - start

    def reach_left(self, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many values before ``end`` are at least ``least``, back to the last that isn't."""
        at = end.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at >= 1 << k
            fits[fits] = self.levels[k][at[fits] - (1 << k)] >= least[fits]
            at[fits] -= 1 << k
        return end - at


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sort keys have in common from the start."""
    return len(commonprefix([a, b])) // TURN


def _shared_with_previous(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row but the first, the turns shared with the row before."""
    turns = data.reshape(-1, TURN).view(np.uint64)
    length = np.diff(bounds)
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(row)) - bounds[row]
    before = np.maximum(row - 1, 0)
    other = np.minimum(bounds[before] + place, bounds[row] - 1).clip(0)
    differs = np.flatnonzero((place >= length[before]) | (turns != turns[other]).any(1))
    first = np.r_[differs, len(row)][np.searchsorted(differs, bounds[:-1])]
    return np.minimum(length, first - bounds[:-1])[1:]


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each prefix of the path, from no turn to ``depth`` turns."""
    running, keys = hashlib.blake2b(digest_size=TURN), []
    for d in range(depth + 1):
        running.update(path[TURN * (d - 1) : TURN * d] if d else b"")
        keys.append(running.digest())
    return keys


def block_nodes(batch: pa.RecordBatch, before: int, after: int, block: int) -> pa.RecordBatch:
    """All prefixes of sorted conversations (conv_id, path, sizes).

    ``before`` and ``after`` are the turns that the first and last one share with
    their neighbours outside the block, -1 where there is none.
    """
    ids = batch.column("conv_id").to_numpy()
    data, offsets = text_bytes(batch.column("path"))
    bounds = offsets // TURN
    length, rows = np.diff(bounds), len(ids)
    sizes = np.r_[0, np.cumsum(batch.column("sizes").flatten().to_numpy(zero_copy_only=False).astype(np.int64))]
    shared = np.r_[before, _shared_with_previous(data, bounds), after]
    inner = RangeMinima(shared[1:rows])

    # A prefix is looked for at the first conversation of the block that starts with it.
    lowest = np.r_[0, shared[1:rows] + 1]
    found = length - lowest + 1
    base = np.cumsum(found) - found
    row = np.repeat(np.arange(rows), found)
    depth = np.arange(len(row)) - base[row] + lowest[row]

    def node_at(place: np.ndarray, deep: np.ndarray) -> np.ndarray:
        first = place - inner.reach_left(place, deep)
        return base[first] + deep - lowest[first]

    first, last = row - inner.reach_left(row, depth), row + inner.reach_right(row, depth)
    goes_on_left, goes_on_right = (first == 0) & (depth <= before), (last == rows - 1) & (depth <= after)
    members = last - first + 1
    least = RangeMinima(ids).of(first, last)
    leaves = np.r_[0, np.cumsum(shared[1:] < length)]
    chars = np.r_[0, np.cumsum(sizes[bounds[:-1] + np.maximum(shared[:-1], 0)] - sizes[bounds[:-1]])]
    chars_before = sizes[bounds[row] + np.maximum(depth - 1, 0)] - sizes[bounds[row]]
    saved = chars[last + 1] - chars[first + ~goes_on_left]
    below = np.flatnonzero(depth > 0)
    parent = np.full(len(row), -1)
    parent[below] = node_at(row[below], depth[below] - 1)
    children = np.bincount(parent[below[~goes_on_left[below]]], minlength=len(row))

    # Conversations that end at a prefix are its first members, and equal.
    copies = np.r_[False, (shared[1:rows] == length[1:]) & (length[1:] == length[:-1])]
    heads = np.flatnonzero(~copies)
    text = list(map(str, ids.tolist()))
    ends = np.full(len(row), None, object)
    first_end = np.full(len(row), None, object)
    for head, stop, at in zip(heads.tolist(), np.r_[heads[1:], rows].tolist(), node_at(heads, length[heads]).tolist(), strict=True):
        ends[at], first_end[at] = ",".join(text[head:stop]), int(ids[head])

    keys = np.full(len(row), None, object)
    paths = batch.column("path")
    for place, reach in ((0, before), (rows - 1, after)):
        if reach >= 0:
            deep = np.arange(reach + 1)
            keys[node_at(np.full(reach + 1, place), deep)] = _prefix_keys(paths[place].as_py(), reach)
    whole = ~(goes_on_left | goes_on_right)
    digests = [(hashlib.sha256(e.encode()).hexdigest() if e else NO_ENDS) if w else None for e, w in zip(ends, whole, strict=True)]
    values = [
        least, depth, pa.array(least[parent], mask=parent < 0), members, children, leaves[last + 1] - leaves[first],
        np.where(whole, saved - (members - 1) * chars_before, saved), digests,
        keys, chars_before, np.where(whole, None, ends), first_end, np.where(parent < 0, None, keys[parent]), np.full(len(row), block),
    ]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, NODES, strict=True)], schema=NODES)


def sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Columns conv_id, path (16 bytes a turn) and sizes (code points a turn), sorted over all partitions."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    each = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("t")
    )
    if conversations is not None:
        each = each.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = materialize(whole.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes")))
    return materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))


def _shared_across_partitions(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition with rows, the turns its first and last row share with the partitions beside it; -1 at the ends."""
    ends = paths.groupBy(F.spark_partition_id().alias("p")).agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()
    ends.sort(key=lambda r: r.p)
    between = [-1, *(shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(ends, ends[1:], strict=False)), -1]
    return {r.p: (between[k], between[k + 1]) for k, r in enumerate(ends)}


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per prefix over its sorted lists of ids, read in turn."""
    prefix, running = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([prefix], pa.binary()), pa.array([running.hexdigest()])], names=["prefix", "digest"])

    for batch in batches:
        for key, ends in zip(*(batch.column(c).to_pylist() for c in ("prefix", "ends")), strict=True):
            if key != prefix:
                if running:
                    yield done()
                prefix, running = key, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
    if running:
        yield done()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, rows: int = 10_000) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are
    ordered by turn, null first, and ties by content; null roles and texts are
    empty, and turns without a conv_id are left out. ``conversations`` may list
    further conv_ids, which have no turns. Other columns are not read.

    Returns per opening: conv_id, the smallest of its members, which are the
    conversations that start with it; depth, its number of turns;
    parent_conv_id, the conv_id of the opening one turn shorter (null for the
    empty one); n_convs, its members; n_children, the openings one turn longer;
    n_leaves, those at or below it that no other continues; saved_tokens, the
    code points that needn't be read again at or below it if every opening is
    read once; ends_sha256, the SHA-256 of the comma-joined ids of the
    conversations that end with it. Without conversations there is no row.

    ``rows`` conversations are searched at a time. One conversation is one row,
    of about 20 bytes a turn.
    """
    paths = sorted_paths(turns, conversations)
    across = _shared_across_partitions(paths)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        before, last_shared = across.get(partition, (-1, -1))
        held, number = None, partition << 33
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                block = batch.slice(at, rows)
                if held:
                    after = shared_turns(held.column("path")[-1].as_py(), block.column("path")[0].as_py())
                    yield block_nodes(held, before, after, number)
                    before, number = after, number + 1
                held = block
        if held:
            yield block_nodes(held, before, last_shared, number)

    nodes = materialize(paths.mapInArrow(search, NODE_TYPES))
    parts = nodes.where("prefix is not null")
    digests = (
        parts.where("ends is not null").select("prefix", "first_end", "ends")
        .repartition("prefix").sortWithinPartitions("prefix", "first_end").mapInArrow(_hash_ends, "prefix binary, digest string")
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    firsts = [F.first(c).alias(c) for c in ("depth", "parent", "chars_before")]
    joined = materialize(
        parts.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), *firsts, *sums)
        .withColumn("saved_tokens", F.expr("saved_tokens - (n_convs - 1) * chars_before"))
        .join(digests, "prefix", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS)))
    )
    parents = joined.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("joined_parent"))
    # Many prefixes may hang on one that reaches beyond its block; they look it up by block, so no key grows large.
    inside = nodes.where("prefix is null")
    asked = inside.where("parent is not null").select("parent", "block").distinct().join(parents, "parent")
    known = inside.join(asked, ["parent", "block"], "left").withColumn("parent_conv_id", F.coalesce("joined_parent", "parent_conv_id"))
    above = joined.join(parents, "parent", "left").withColumnRenamed("joined_parent", "parent_conv_id")
    return known.select(*RESULT).unionByName(above.select(*RESULT))

"""Finding every window of the corpus that occurs more than once.

A window is ``window`` consecutive symbols (bytes or words) of one document.
Comparing all windows would shuffle the corpus many times over, so they meet in
shards instead:

1. Each window picks an anchor from its own content: the place in its first
   ``4/5 * window`` symbols whose short hash is smallest. Consecutive windows
   with one anchor form a run. All windows of a run contain the symbols that
   follow the anchor, its core. Equal windows have equal anchors and cores.
2. Runs whose core occurs once in the corpus hold no repeated window. Of the
   others, runs with equal texts are stored once, as a chunk with its number
   of places and its first place.
3. A core shared by very many different chunks is crowded. Its runs are cut to
   narrower ones with longer cores, which go through step 2 in their place; if
   a core is still crowded, to single windows, which are their own cores.
4. Chunks with equal cores go to one shard, where the caller's function finds
   the repeated windows.
5. The findings return to all runs of a chunk and are joined to their texts.

Documents are told apart by id and text; rows that agree in both are equal
places of their own. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmspark.llm.arrays import WindowHash, slices, text_bytes, word_bounds
from rfmspark.operators.materialize import materialize

#: Text handled at once in a task, in bytes.
BATCH = 200_000

RUNS = "doc_id long, text_key long, start int, size int, core long, chunk long"
CHUNKS = "core long, chunk long, places long, doc_id long, text_key long, start int, size int, symbols binary"
FOUND = "core long, chunk long, doc_id long, text_key long, start int, spans array<int>"


class Sequence:
    """The symbols of packed texts: their values, and where texts and symbols begin."""

    def __init__(self, column: pa.Array, unit: str, hasher: WindowHash) -> None:
        self.data, offsets = text_bytes(column)
        if unit == "byte":
            self.bounds, self.symbols = offsets, self.data.astype(np.uint64) + np.uint64(1)
            self.starts = self.ends = None
        else:
            self.starts, self.ends, self.bounds = word_bounds(self.data, offsets)
            self.symbols = hasher.load(self.data.astype(np.uint64) + np.uint64(1)).of(self.starts, self.ends)

    def text(self, start: int, end: int) -> bytes:
        """The text of symbols [start, end); words are joined as they stand, by one space."""
        if self.starts is None:
            return self.data[start:end].tobytes()
        if start >= end:
            return b""
        return b" ".join(self.data[self.starts[start] : self.ends[end - 1]].tobytes().split())


def _lowest(values: np.ndarray, reach: int) -> np.ndarray:
    """For each i, the place of the smallest of values[i : i + reach], the first if tied.

    Values are compared by their highest bits; the place takes the lowest ones.
    """
    bits = np.uint64(max(1, len(values).bit_length()))
    best, width = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64), 1
    while width < reach:
        step = min(width, reach - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    return (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _cut_runs(start: np.ndarray, size: np.ndarray, anchor: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs cut wherever the distance to the anchor is a multiple of ``width``.

    Equal windows lie at equal distances, so they stay together. Returns each
    piece's run, start and size, and the start of the ``window - width + 1``
    symbols that all its windows contain.
    """
    ahead = anchor - start
    pieces = ahead // width - (ahead - size + 1) // width + 1
    run = np.repeat(np.arange(len(start)), pieces)
    piece = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    last = ahead[run] % width + width * piece
    skip = np.maximum(0, last - width + 1)
    return run, start[run] + skip, np.minimum(size[run], last + 1) - skip, start[run] + last


def find_runs(
    batches: Iterator[pa.RecordBatch], unit: str, window: int, cuts: tuple[tuple[np.ndarray, int], ...] = ()
) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor, with hashes of their cores and texts.

    Each of ``cuts`` in turn keeps only the runs with the given cores, cut to
    narrower ones of the given width.
    """
    reach = max(1, 4 * window // 5)
    core_size = window - reach + 1
    gram = min(16, core_size)
    words, hasher = WindowHash(), WindowHash()
    for batch in slices(batches, "text", BATCH):
        seq = Sequence(batch.column("text"), unit, words)
        n_starts = np.maximum(0, np.diff(seq.bounds) - window + 1)
        if not n_starts.sum():
            continue
        hasher.load(seq.symbols)
        anchors = _lowest(hasher.all_of(gram), reach)
        row = np.repeat(np.arange(len(n_starts)), n_starts)
        windows = np.arange(len(row)) + np.repeat(seq.bounds[:-1] - np.cumsum(n_starts) + n_starts, n_starts)
        anchor = anchors[windows]
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
        size = np.diff(np.r_[first, len(row)])
        start, anchor, row = windows[first], anchor[first], row[first]
        core = hasher.of(anchor, anchor + core_size).view(np.int64)
        for crowded, width in cuts:
            of = np.flatnonzero(np.isin(core, crowded))
            run, start, size, shared = _cut_runs(start[of], size[of], anchor[of], width)
            anchor, row = anchor[of[run]], row[of[run]]
            core = hasher.of(shared, shared + window - width + 1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row)),
                batch.column("text_key").take(pa.array(row)),
                pa.array((start - seq.bounds[row]).astype(np.int32)),
                pa.array(size.astype(np.int32)),
                pa.array(core),
                pa.array(hasher.of(start, start + size + window - 1).view(np.int64)),
            ],
            names=["doc_id", "text_key", "start", "size", "core", "chunk"],
        )


def _cut_chunks(batches: Iterator[pa.RecordBatch], unit: str, window: int) -> Iterator[pa.RecordBatch]:
    """Texts of the wanted runs; of rows that agree in id and text, only the first is cut."""
    words, seen = WindowHash(), set()
    schema = pa.schema(
        [(n, pa.binary() if t == "binary" else pa.int32() if t == "int" else pa.int64()) for n, t in map(str.split, CHUNKS.split(", "))]
    )
    for batch in slices(batches, "text", BATCH):
        seq = Sequence(batch.column("text"), unit, words)
        out = []
        ids, keys, wants = (batch.column(c).to_pylist() for c in ("doc_id", "text_key", "wanted"))
        for doc_id, text_key, base, wanted in zip(ids, keys, seq.bounds.tolist(), wants, strict=False):
            if (doc_id, text_key) in seen:
                continue
            seen.add((doc_id, text_key))
            for run in wanted:
                begin, size = base + run["start"], run["size"]
                text = seq.text(begin, begin + size + window - 1)
                out.append((run["core"], run["chunk"], run["places"], doc_id, text_key, run["start"], size, text))
        columns = zip(*out, strict=True) if out else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Sorted chunks in tables of about ``size`` bytes that never part a core."""
    held: list[pa.RecordBatch] = []
    held_bytes = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        held_bytes += batch.column("symbols").nbytes
        if held_bytes < size:
            continue
        keys = batch.column("core").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if not cut:
            continue
        held[-1] = batch.slice(0, cut)
        yield pa.Table.from_batches(held)
        held = [batch.slice(cut)]
        held_bytes = held[0].column("symbols").nbytes
    if held:
        yield pa.Table.from_batches(held)


def _each_once(table: pa.Table) -> pa.Table:
    """Sorted chunks without those that another task has cut from a repeated row as well."""
    core, chunk = table["core"].to_numpy(), table["chunk"].to_numpy()
    new = np.r_[True, (core[1:] != core[:-1]) | (chunk[1:] != chunk[:-1])]
    return table if new.all() else table.filter(pa.array(new))


def _found(table: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
    """One row per chunk; spans holds the start and length of each run of repeated windows."""
    sizes = table["size"].to_numpy()
    bounds = np.r_[0, np.cumsum(sizes)]
    row = np.repeat(np.arange(len(sizes)), sizes)
    new_row = np.r_[True, row[1:] != row[:-1]]
    opens = np.flatnonzero(repeated & (new_row | ~np.r_[False, repeated[:-1]]))
    closes = np.flatnonzero(repeated & np.r_[new_row[1:] | ~repeated[1:], True]) + 1
    of = row[opens]
    spans = np.stack([opens - bounds[of], closes - opens], axis=1).astype(np.int32)
    offsets = (2 * np.searchsorted(of, np.arange(len(sizes) + 1))).astype(np.int32)
    names = ["core", "chunk", "doc_id", "text_key", "start"]
    columns = [table[n].combine_chunks() for n in names]
    columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(spans.ravel()))], names=[*names, "spans"]
    )


def keyed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, text (UTF-8 bytes) and text_key, which with doc_id tells documents apart."""
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )


def _shared_runs(
    docs: DataFrame, unit: str, window: int, widths: list[int], crowd: int, cuts: tuple[tuple[np.ndarray, int], ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """The runs whose core occurs twice at least, and their chunks; runs of crowded cores are cut to ``widths`` in turn."""
    runs = docs.mapInArrow(lambda batches: find_runs(batches, unit, window, cuts), RUNS)
    shared = runs.groupBy("core").count().filter("count > 1").select("core")
    runs = materialize(runs.join(shared, "core", "left_semi"))
    chunks = materialize(
        runs.groupBy("core", "chunk").agg(
            F.count("*").alias("places"), F.min(F.struct("doc_id", "text_key", "start", "size")).alias("first")
        )
    )
    if not widths:
        return runs, chunks
    # Each has more than ``crowd`` chunks, so they are few beside the corpus and can go to every task.
    crowded = materialize(chunks.groupBy("core").count().filter(F.col("count") > crowd).select("core"))
    cores = np.array([r.core for r in crowded.collect()], np.int64)
    if not len(cores):
        return runs, chunks
    narrower = _shared_runs(docs, unit, window, widths[1:], crowd, (*cuts, (cores, widths[0])))
    return tuple(
        x.join(F.broadcast(crowded), "core", "left_anti").unionByName(y) for x, y in zip((runs, chunks), narrower, strict=True)
    )


def with_repeats(
    docs: DataFrame,
    unit: str,
    window: int,
    judge: Callable[[pa.Table], np.ndarray],
    keep_first: bool,
    crowd: int = 5000,
    shard_bytes: int = 2_000_000,
) -> DataFrame:
    """Documents with their repeated windows.

    ``docs`` comes from ``keyed_documents``; ``unit`` is byte or word.
    ``judge`` gets the chunks of a shard and says of each of their windows, one
    after the other, whether it is repeated. With ``keep_first``, the first
    place of a window (by id, text and start) doesn't count as repeated, and
    ``judge`` decides only for the first place of each chunk.

    Adds repeats: an array of (start, spans), null if there are none, where
    spans holds pairs of an offset from start and a number of window starts.
    """
    widths = sorted({1, max(1, window // 25)}, reverse=True)
    runs, chunks = _shared_runs(docs, unit, window, widths, crowd)
    wanted = (
        chunks.select("core", "chunk", "places", "first.*")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "size", "core", "chunk", "places")).alias("wanted"))
    )
    texts = _by_document(docs, wanted, "inner").mapInArrow(lambda batches: _cut_chunks(batches, unit, window), CHUNKS)
    found = (
        texts.repartition("core")
        .sortWithinPartitions("core", "chunk")
        .mapInArrow(lambda batches: (_found(t, judge(t)) for t in map(_each_once, _shards(batches, shard_bytes))), FOUND)
    )
    spans = F.col("f.spans")
    if keep_first:
        is_first = F.struct("r.doc_id", "r.text_key", "r.start").eqNullSafe(F.struct("f.doc_id", "f.text_key", "f.start"))
        spans = F.when(is_first, spans).otherwise(F.array(F.lit(0), F.col("r.size")))
    repeats = (
        runs.alias("r")
        .join(found.alias("f"), ["core", "chunk"])
        .select("r.doc_id", "r.text_key", "r.start", spans.alias("spans"))
        .filter(F.size("spans") > 0)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "spans")).alias("repeats"))
    )
    return _by_document(docs, repeats, "left")


def _by_document(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on id and text; the id may be null."""
    named = other.withColumnsRenamed({"doc_id": "other_id", "text_key": "other_key"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_key") == F.col("other_key"))
    return docs.join(named, same, how).drop("other_id", "other_key")


def covered(n: int, window: int, repeats: list[dict] | None) -> np.ndarray:
    """Which of a document's n symbols lie in a repeated window."""
    depth = np.zeros(n + 1, np.int64)
    for run in repeats or ():
        spans = np.array(run["spans"]).reshape(-1, 2)
        begin = run["start"] + spans[:, 0]
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + spans[:, 1] + window - 1, -1)
    return np.cumsum(depth[:-1]) > 0

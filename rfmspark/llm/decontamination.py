"""Finding benchmark items in documents despite small edits, by the pigeonhole rule.

An item with a budget of k edits is cut into k + 1 pieces. A copy within the
budget leaves one piece at least untouched, so the exact hits of all pieces
name every place to look at; each is verified by Myers' bit-parallel distance.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGNS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain(text: str) -> str:
    """Lower-case text without ASCII signs, its words joined by one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(SIGNS).split()).decode()


def best_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn the pattern into some part of the text."""
    masks: dict[str, int] = {}
    for k, sign in enumerate(pattern):
        masks[sign] = masks.get(sign, 0) | 1 << k
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = every, 0, len(pattern)
    best = distance
    for sign in text:
        equal = masks.get(sign, 0)
        cross = equal | down
        equal |= ((equal & up) + up) ^ up
        rise, fall = (down | ~(equal | up)) & every, up & equal
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(cross | rise)) & every, rise & cross
    return best


class ItemFinder:
    """The pieces of some items, ready to look for in texts."""

    def __init__(self, items: list[str], piece: int) -> None:
        self.items = [plain(x) for x in items]
        self.budget = [max(0, len(x) // piece - 1) for x in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, (text, budget) in enumerate(zip(self.items, self.budget, strict=True)):
            edges = np.linspace(0, len(text), budget + 2).astype(int).tolist()
            for a, b in zip(edges, edges[1:], strict=False):
                if b > a:
                    pieces.setdefault(text[a:b], []).append((item, b))
        self.pieces = ahocorasick.Automaton()
        for text, places in pieces.items():
            self.pieces.add_word(text, places)
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items that the text holds within their budgets, and their distances."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        text = plain(text)
        if not len(self.pieces):
            return found
        for end, places in self.pieces.iter(text):
            for item, piece_end in places:
                begin = end + 1 - piece_end
                if found.get(item) == 0 or (item, begin) in tried:
                    continue
                tried.add((item, begin))
                pattern, budget = self.items[item], self.budget[item]
                if text.startswith(pattern, max(0, begin)):
                    distance = 0
                elif budget:
                    distance = best_distance(pattern, text[max(0, begin - budget) : begin + len(pattern) + budget])
                else:
                    continue
                if distance <= min(budget, found.get(item, budget)):
                    found[item] = distance
        return found


def benchmark_matches(
    docs: DataFrame, items: DataFrame, piece: int = 16, block_bytes: int = 4_000_000, least: int = 16
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id and distance.

    Both texts are compared in lower case without ASCII signs. An item of n
    characters may differ by n // ``piece`` - 1 edits; one shorter than ``least``
    names no passage and matches nothing, like a null text. ``docs`` has doc_id
    and text, ``items`` item_id and text; other columns are not read. Repeated
    rows give repeated pairs. The items go to the tasks in blocks of
    ``block_bytes``, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(F.length("text") >= least)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / block_bytes))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    result = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [r for r in rows if len(plain(r.text)) >= least]
        shared = spark.sparkContext.broadcast(rows)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder([r.text for r in shared.value], piece)
            for batch in batches:
                out: tuple[list, list, list] = [], [], []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    for item, distance in finder.find(text.as_py() or "").items():
                        for column, value in zip(out, (key, shared.value[item].item_id, distance), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["doc_id", "item_id", "distance"])

        part = texts.mapInArrow(find, "doc_id long, item_id long, distance long")
        result = part if result is None else result.union(part)
    return result


def benchmark_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a row of the documents table and a benchmark item that it holds."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, items)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Their texts alone decide; ids may be null or repeated."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = benchmark_matches(texts, items).select(F.col("doc_id").alias("found_text")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_text"], "left_anti")

"""Exact search for the highest inner products, longest vectors first.

Vectors are rotated so that the leading coordinates hold most of their length.
A partial sum over these, plus the product of the lengths of what is left
(Cauchy-Schwarz), bounds a score from above; pairs whose bound stays under the
scores found so far are never computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmspark.operators.materialize import materialize

BLOCK = "block long, ids binary, vectors binary"
#: Stands below every score; unlike the lowest long, it can be negated.
NO_SCORE = -(2**63) + 1


def _packed(batches: Iterator[pa.RecordBatch], size: int, width: int) -> Iterator[pa.RecordBatch]:
    """Rows of (id, vector) as matrices of up to ``size`` rows and ``width`` columns."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            matrix = np.zeros((part.num_rows, width), np.int64)
            lengths = part.column(1).value_lengths().to_numpy()
            matrix[np.arange(width) < lengths[:, None]] = part.column(1).flatten().to_numpy()
            ids = part.column(0).to_numpy()
            key = int(ids[0]) ^ int(matrix[0].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([key]), pa.array([ids.tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())], names=["block", "ids", "vectors"]
            )


class BestOf:
    """The ``k`` highest scores found so far for each query of a block, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, turn: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.turn = queries, query_ids, turn
        self.parts = self._partial(queries)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _partial(self, vectors: np.ndarray) -> np.ndarray:
        """Leading coordinates, length of the rest, and a margin for rounding; their product bounds a score from above."""
        turned = vectors @ self.turn
        lead = max(1, turned.shape[1] // 2)
        rest, whole = (np.linalg.norm(x, axis=1) for x in (turned[:, lead:], turned))
        return np.c_[turned[:, :lead], rest, 1e-4 * whole]

    def offer(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Score the vectors, longest first, against the queries whose bound still reaches their k-th score."""
        exact = float(np.abs(self.queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**52
        kind = np.float64 if exact else np.int64
        order = np.lexsort([ids, -np.linalg.norm(vectors.astype(float), axis=1)])
        vectors, ids = vectors[order], ids[order]
        parts, vectors, queries = self._partial(vectors), vectors.astype(kind), self.queries.astype(kind)
        for at in range(0, len(ids), 512):
            near = self.parts @ parts[at : at + 512].T >= self.scores[:, -1:]
            rows, columns = np.flatnonzero(near.any(axis=1)), at + np.flatnonzero(near.any(axis=0))
            if len(rows):
                self._merge(rows, (queries[rows] @ vectors[columns].T).astype(np.int64), ids[columns])

    def _merge(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        least, last = self.scores[rows, -1:], self.ids[rows, -1:]
        better = (scores > least) | ((scores == least) & (ids < last))
        better &= self.query_ids[rows, None] != ids
        rows, scores = rows[better.any(axis=1)], scores[better.any(axis=1)]
        q, v = np.nonzero(better[better.any(axis=1)])
        held = np.repeat(np.arange(len(rows)), k)
        q, score, found = np.r_[held, q], np.r_[self.scores[rows].ravel(), scores[q, v]], np.r_[self.ids[rows].ravel(), ids[v]]
        by = np.lexsort([found, -score, q])
        best = by[np.searchsorted(q[by], np.arange(len(rows)))[:, None] + np.arange(k)]
        self.scores[rows], self.ids[rows] = score[best], found[best]

    def result(self) -> pa.RecordBatch:
        q, place = np.nonzero(self.scores > NO_SCORE)
        columns = self.query_ids[q], self.ids[q, place], self.scores[q, place]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 4096) -> DataFrame:
    """For each query its ``k`` highest inner products with vectors of other ids: query_id, rank, vec_id and score.

    Both inputs have vec_id (long) and vector (array of long); rows with a null
    in either take no part, and rows that agree in both are one. Shorter vectors
    count as ending in zeros. Ties go to the smaller vec_id. Blocks of vectors
    are dealt out to tasks, and each task gets every block of queries.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = (x.select("vec_id", "vector").filter(usable).distinct() for x in (vectors, queries))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    width = max((x.agg(F.max(F.size("vector"))).first()[0] or 1) for x in (vectors, queries))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for packed in _packed(batches, block_rows, width):
            matrix = np.frombuffer(packed.column(2)[0].as_py(), np.int64).reshape(-1, width).astype(float)
            total += matrix.T @ matrix
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["products"])

    sums = vectors.mapInArrow(products, "products binary").toLocalIterator()
    turn = np.linalg.svd(sum((np.frombuffer(r[0]).reshape(width, width) for r in sums), np.zeros((width, width))))[0]

    pack = lambda x: x.mapInArrow(lambda batches: _packed(batches, block_rows, width), BLOCK)
    by_length = vectors.withColumn("length", length)
    by_length = by_length.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")).select("vec_id", "vector")
    blocks = materialize(pack(by_length))
    lanes = max(1, min(1000, blocks.count() // 2))
    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))
    asked = pack(queries).select(
        F.xxhash64("ids").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, best = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.column("lane")[row].as_py(), batch.column("query_block")[row].as_py()
                if block != asking:
                    if best:
                        yield best.result()
                    query_ids, asked_for = (np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in ("query_ids", "query_vectors"))
                    asking, best = block, BestOf(asked_for.reshape(-1, width), query_ids, turn, k)
                ids, matrix = (np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in ("ids", "vectors"))
                best.offer(matrix.reshape(-1, width), ids)
        if best:
            yield best.result()

    # The left side of the join is streamed, so a block of queries meets all vectors of a lane in a row.
    found = asked.join(dealt, "lane").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector of the embeddings table.

    A component x counts as floor(64 * x). Vectors with null or non-finite
    components take no part.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = table.filter(~unusable).select("vec_id", whole.alias("vector"))
    return highest_inner_products(vectors, vectors.filter("vec_id % 20 = 0"))

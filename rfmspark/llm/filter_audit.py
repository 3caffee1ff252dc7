"""What each text filter removes, alone and behind the others, in any order.

Removing documents is a game: a coalition of filters is worth the documents that
fail at least one of them. Every figure follows from these worths. A filter's
step in an order is the difference of two coalitions, and its fair share of all
removals (its Shapley value) comes from the game's potential.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
#: The measures of a coalition: all documents it removes, the good ones and the toxic ones.
MEASURES = ("documents", "good", "toxic")
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of one text: few words, few different words, many capitals, signs of markup or code."""
    words = F.array_remove(F.split(text, WORD_GAP), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def potentials(worth: np.ndarray) -> np.ndarray:
    """The potential of every coalition (a bit mask along the last axis), times the number of orders.

    A coalition's potential is its worth plus the potentials without each member
    in turn, over its number of members. Times that number's factorial it is whole.
    """
    filters = (worth.shape[-1] - 1).bit_length()
    orders = math.factorial(filters)
    potential = np.zeros_like(worth)
    for coalition in range(1, worth.shape[-1]):
        without = [coalition ^ 1 << f for f in range(filters) if coalition >> f & 1]
        potential[..., coalition] = (orders * worth[..., coalition] + potential[..., without].sum(-1)) // len(without)
    return potential


def order_steps(counts: np.ndarray, names: str) -> list[tuple]:
    """One row (order, step and the figures of ``RESULT``) per order of the filters and step.

    ``counts`` has a row per measure and a column per set of failed filters.
    """
    sets = np.arange(1 << len(names))
    worth = counts @ ((sets[:, None] & sets) != 0)
    potential = potentials(worth[0])
    every = len(sets) - 1
    rows = []
    for order in itertools.permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (worth[:, after] - worth[:, before]).tolist()
            rows.append((
                "".join(names[x] for x in order), step, int(counts[0].sum() - worth[0, after]), removed,
                int(worth[0, 1 << f]) - removed, int(worth[0, every] - worth[0, every ^ 1 << f]), good, toxic,
                int(potential[every] - potential[every ^ 1 << f]),
            ))
            before = after
    return rows


def failed_sets(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part: str, doc_id: str, text: str) -> DataFrame:
    """Columns part, failed (bit mask, the last bit for copies), documents, good and toxic."""
    failed = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    marked = docs.select(
        F.col(doc_id).alias("doc"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
        F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"),
    )
    known = labels.groupBy(F.col("doc_id").alias("doc")).agg(
        *[F.coalesce(F.max((F.col(label) == 1).cast("int")), F.lit(0)).alias(to) for label, to in (("quality", "good"), ("toxic", "toxic"))]
    )
    kinds = ["digest", "part", "failed", "good", "toxic"]
    copies = marked.join(known, "doc", "left").fillna(0, ["good", "toxic"]).groupBy(*kinds).agg(
        F.count("*").alias("rows"), F.count("doc").alias("ids"), F.min("doc").alias("least")
    )
    # Copies are counted by kind before they meet, so a text has at most a few rows per part here.
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"), *kinds[1:])) == 1
    late = F.col("ids") - F.when(first & F.col("least").isNotNull(), 1).otherwise(0)
    both = F.array(
        F.struct(F.col("failed"), (F.col("rows") - F.col("late")).alias("n")),
        F.struct((F.col("failed") + (1 << len(filters))).alias("failed"), F.col("late").alias("n")),
    )
    return copies.withColumn("late", late).select("part", "good", "toxic", F.inline(both)).groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    copies: str = "E",
    part: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """What every filter removes at every step of every order, for each part of the documents.

    ``filters`` maps one-letter names to failure conditions; the last filter,
    ``copies``, removes texts equal to that of a smaller id anywhere in the table,
    and of rows that repeat an id with its text all but one. Rows without an id
    are never copies. A null text is empty, a null part an empty string, and a
    null condition no failure. ``labels`` (doc_id, quality, toxic) may be partial;
    an id with several labels counts as good or toxic if one of them says so.

    Returns one row per part, order and step, zeros included: documents kept
    after the step and removed at it; redundant, those that fail its filter but
    went earlier; unique_fails, those that fail no other filter; good and toxic
    ones removed at it; and shapley, the filter's removals summed over all orders.
    A table without rows has no parts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    filters = filters or text_filters(body)
    names = "".join(filters) + copies
    counted = failed_sets(docs, labels, filters, part, doc_id, text)
    per_part = counted.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("sets"))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        fields = [x.split()[0] for x in RESULT.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((len(MEASURES), 1 << len(names)), np.int64)
                for found in row["sets"]:
                    counts[:, found["failed"]] = [found[m] for m in MEASURES]
                columns = zip(*[(row["part"], *step) for step in order_steps(counts, names)], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=fields)

    return per_part.mapInArrow(steps, RESULT)


def filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters act together on each source of the documents table."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)

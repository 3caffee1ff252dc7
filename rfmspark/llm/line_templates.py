"""Dropping boilerplate lines that recur across documents, variable fields aside.

Lines are parsed like log messages by a tree of fixed depth: by their number of
tokens, then by their leading tokens. Within a leaf, a line joins the template
it agrees with best, and tokens that differ become variable fields. All lines of
a template agree in most of their words, however many join it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmspark.operators.materialize import materialize

#: A token with a digit is a variable field; this stands for it.
FIELD = b"\0"
DIGIT = re.compile(rb"\d")
PLACE = "doc_id long, named_id string, text_key long, line int, leaf long"


def line_tokens(line: bytes, depth: int) -> tuple[list[bytes], list[bytes]]:
    """The tokens of a line, and those of them that name its leaf.

    Where more than half of the tokens hold digits, the numbers are what the
    line says: it has no fields, and all its tokens name the leaf.
    """
    words = line.split()
    if not DIGIT.search(line):
        return words, words[:depth]
    tokens = [FIELD if DIGIT.search(w) else w for w in words]
    return (words, words) if 2 * tokens.count(FIELD) > len(words) else (tokens, tokens[:depth])


def signed_hash(text: bytes) -> int:
    value = xxhash.xxh64_intdigest(text)
    return value - (value >> 63 << 64)


class Leaf:
    """The templates of the lines with one length and the same leading tokens, which are left out here."""

    def __init__(self, length: int) -> None:
        self.tokens, self.names = np.zeros((4, length), np.int64), np.zeros(4, np.int64)
        #: The most words that a line of each template has.
        self.words = np.zeros(4, np.int64)
        self.count = 0

    def place(self, tokens: np.ndarray, name: int, alike: float) -> int:
        """The name of the template that the line joins; its own if it starts one. Zero is a variable field.

        Fields agree with nothing: the words that stay fixed must be ``alike``
        of the words of each line in the template.
        """
        known = self.tokens[: self.count]
        same = ((known == tokens) & (tokens != 0)).sum(axis=1)
        words = np.maximum(self.words[: self.count], np.count_nonzero(tokens))
        fits = same >= alike * words
        if fits.any():
            best = int(np.where(fits, same, -1).argmax())
            known[best][known[best] != tokens] = 0
            self.words[best] = words[best]
            return int(self.names[best])
        if self.count == len(self.names):
            self.tokens, self.names, self.words = (np.concatenate([x, np.zeros_like(x)]) for x in (self.tokens, self.names, self.words))
        self.tokens[self.count], self.names[self.count], self.words[self.count] = tokens, name, np.count_nonzero(tokens)
        self.count += 1
        return name


def _templates(batches: Iterator[pa.RecordBatch], depth: int, alike: float) -> Iterator[pa.RecordBatch]:
    """The template of each line; lines come sorted by leaf."""
    leaf_key, leaf = None, None
    for batch in batches:
        keys, lines = batch.column("leaf").to_pylist(), batch.column("line_key").to_pylist()
        names = []
        for key, line, tokens in zip(keys, lines, batch.column("tokens"), strict=True):
            values = tokens.values.to_numpy()[depth:]
            if key != leaf_key or leaf.tokens.shape[1] != len(values):
                leaf_key, leaf = key, Leaf(len(values))
            names.append(leaf.place(values, line, alike))
        yield pa.RecordBatch.from_arrays([batch.column("line_key"), pa.array(names, pa.int64())], names=["line_key", "template"])


def _parse(batches: Iterator[pa.RecordBatch], depth: int, with_tokens: bool) -> Iterator[pa.RecordBatch]:
    """Lines and their leaves: of whole texts or, with their tokens, those numbered in ``busy``."""
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64()] + [pa.int64(), pa.list_(pa.int64())] * with_tokens
    names = ["doc_id", "named_id", "text_key", "line", "leaf"] + ["line_key", "tokens"] * with_tokens
    for batch in batches:
        rows = []
        keys = [batch.column(c).to_pylist() for c in ("doc_id", "named_id", "text_key")]
        wanted = batch.column("busy").to_pylist() if with_tokens else [None] * batch.num_rows
        for *key, text, busy in zip(*keys, batch.column("text"), wanted, strict=True):
            lines = (text.as_py() or "").encode("utf-8", "replace").split(b"\n")
            for number in busy if with_tokens else range(len(lines)):
                words, leading = line_tokens(lines[number], depth)
                if words:
                    leaf = signed_hash(b"%d " % len(words) + b" ".join(leading))
                    row = (*key, number, leaf)
                    if with_tokens:
                        row += signed_hash(b" ".join(words)), [0 if w == FIELD else signed_hash(w) for w in words]
                    rows.append(row)
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def drop_recurring_lines(docs: DataFrame, least_documents: int = 5, depth: int = 4, alike: float = 0.8) -> DataFrame:
    """The documents without lines whose template recurs in ``least_documents`` documents or more.

    Tokens are split at white space; one with a digit is a variable field from
    the start, save in lines that are numbers for the most part, which recur
    only as they stand. Lines of one template have the same first ``depth``
    tokens, and at least ``alike`` of the words after these agree in all of
    them. The first place of a recurring template, by doc_id (null
    first), text and line, stays, so that no text is lost altogether. Blank
    lines stay.

    Returns all columns of ``docs``, with text rewritten, and n_lines and
    n_dropped (which replace columns of these names). Null texts stay null.
    Documents are told apart by doc_id and text; rows that agree in both are
    one document.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    hidden = {c: f"own_{k}" for k, c in enumerate(own) if c not in ("doc_id", "text")}
    keyed = docs.select(own).withColumnsRenamed(hidden).withColumns({
        "text_key": F.xxhash64("text"), "named_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
    })
    lines = keyed.select(F.col("doc_id").cast("long"), "named_id", "text_key", "text").mapInArrow(
        lambda batches: _parse(batches, depth, False), PLACE
    )
    # Lines of one template share a leaf, so a leaf with fewer lines holds none that recurs.
    crowded = lines.groupBy("leaf").count().filter(F.col("count") >= least_documents).select("leaf")
    busy = materialize(
        lines.join(crowded, "leaf", "left_semi").groupBy("named_id", "text_key").agg(F.collect_set("line").alias("busy"))
    )
    parsed = keyed.join(busy, ["named_id", "text_key"]).mapInArrow(
        lambda batches: _parse(batches, depth, True), PLACE + ", line_key long, tokens array<long>"
    )
    templates = (
        parsed.select("leaf", "line_key", "tokens").dropDuplicates(["leaf", "line_key"])
        .repartition("leaf")
        .sortWithinPartitions("leaf", "line_key")
        .mapInArrow(lambda batches: _templates(batches, depth, alike), "line_key long, template long")
    )
    place = F.struct("doc_id", "text_key", "line").alias("place")
    named = parsed.select(place, "named_id", "text_key", "line_key").join(templates, "line_key")
    named = materialize(named.select("place", "named_id", "text_key", "template"))
    recurring = (
        named.groupBy("template", "named_id", "text_key")
        .agg(F.min("place").alias("place"))
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min("place").alias("first"))
        .filter(F.col("documents") >= least_documents)
    )
    dropped = (
        named.join(recurring, "template")
        .filter(~F.col("place").eqNullSafe(F.col("first")))
        .groupBy("named_id", "text_key")
        .agg(F.collect_set("place.line").alias("dropped"))
    )
    kept = F.filter(F.split("text", "\n"), lambda x, k: ~F.array_contains("dropped", k))
    return (
        keyed.join(dropped, ["named_id", "text_key"], "left")
        .withColumns({
            "n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)),
            "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")),
            "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        })
        .select(*[F.col(hidden.get(c, c)).alias(c) for c in own], "n_lines", "n_dropped")
    )


def recurring_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without recurring lines: doc_id, n_lines, n_dropped and the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def keep_own_lines(docs: DataFrame) -> DataFrame:
    """The documents without recurring lines; those of which nothing else was left go."""
    found = drop_recurring_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    return found.filter(~F.coalesce(emptied, F.lit(False))).select(docs.columns)

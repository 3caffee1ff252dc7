"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Each document goes to the open sequence whose choice keeps the counts of open
sequences most even over the gaps that are left: the sum of their squares is
smallest. No gap then piles up without documents that fit it.
"""

from __future__ import annotations

import os
import re
import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rfmspark.operators.materialize import materialize

#: Letters of one case mapping and one composition each, then signs that no pattern of the tokenizer joins to them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-Þà-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of each string without ASCII white space.

    For tokenizers that never join such strings. Plain words skip the
    normalizer and go to the vocabulary's model in parts.
    """

    def __init__(self, tokenizer_file: str, most: int = 1_000_000) -> None:
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.signs = {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, text: str) -> bytes:
        if (ids := self.parts.get(text)) is None:
            signs = text.encode().decode("latin-1").translate(self.signs)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(signs)], "<u4").tobytes()
            if len(self.parts) < self.most:
                self.parts[text] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := PLAIN_WORD.fullmatch(text):
            ids = self._part(plain[1].lower()) + self._part(plain[2])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < self.most:
            self[word] = ids
        return ids


def words_of_worker(tokenizer_file: str) -> WordIds:
    """The ids that earlier tasks of this Python worker have looked up already, at most ``WordIds.most`` words.

    Functions travel to the workers by value, with new globals for each task, so
    the ids are kept in a module of their own.
    """
    kept = sys.modules.setdefault("kept_word_ids", types.ModuleType("kept_word_ids"))
    if tokenizer_file not in vars(kept):
        vars(kept)[tokenizer_file] = WordIds(tokenizer_file)
    return vars(kept)[tokenizer_file]


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids and a final id 0, cut into pieces of at most ``length`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of_worker(tokenizer_file)
        names = [x.split()[0] for x in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = b"".join(map(words.__getitem__, (body.as_py() or b"").split())) + bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(cut, PIECES)


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, none longer than ``size``, placed from the longest on."""
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    counts = np.zeros(size + 1, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        # Twice the change of the sum, less a constant, for every gap from n on.
        change = counts[: size - n + 1] - counts[n:]
        change[counts[n:] == 0] = np.iinfo(np.int64).max
        gap = n + int(np.argmin(change))
        if counts[gap] and change[gap - n] <= counts[size - n] + 1:
            sequence[item] = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence[item] = size, used
            used += 1
        offset[item] = size - gap
        if gap > n:
            open_by_gap[gap - n].append(int(sequence[item]))
            counts[gap - n] += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    group_size: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place all documents in as few sequences of ``length`` tokens as the rule finds.

    A document is its token ids, without special ones, and a final id 0; a null
    or empty text is that id alone. Only longer documents are cut. Pieces are
    dealt at random into groups of about ``group_size`` that are packed apart,
    so at most a few sequences per group stay part-filled. Returns one row per
    piece: doc_id, piece, start, length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit integers), sequence_id and offset. Repeated rows are
    packed once each; other columns are not read.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, length, doc_id, text))
    groups = max(1, round(pieces.count() / group_size))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), length)
        first = table["group"].to_numpy() << 32
        return table.drop(["group"]).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("group").applyInArrow(place, PIECES + ", sequence_id long, offset long")


def packing_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the documents table lies in sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"))

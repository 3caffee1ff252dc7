"""Scoring documents by a recurrent language model that learns from the same table.

All words of the learning documents are counted. The network predicts the most
frequent words by themselves and all others by the class of their ending; within
such a class a word has the share of its count. So the model knows every word
that was ever seen, while the network stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmspark.llm.arrays import slices, text_bytes
from rfmspark.llm.recurrent_network import Weights, learn, score_documents, start_weights
from rfmspark.operators.materialize import materialize

#: The network's word classes, their size, the classes of endings and the length of its state.
CLASSES, CLASS_SIZE, ENDINGS, HIDDEN = 24, 24, 64, 32
#: At most so many words' counts go to every task; the counts of all others are joined.
LISTED = 200_000
#: What is added to every count.
PRIOR = 0.1
#: Learning rate of each round.
RATES = (0.01, 0.01, 0.005, 0.0025)
#: Codes that one task learns from, about, in all rounds together.
TASK_CODES = 1_000_000

SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<string>, times array<long>"


class Words(NamedTuple):
    """The words of some texts, each text closed by an empty word."""

    distinct: pa.Array
    #: Of each word, its place in ``distinct``.
    place: np.ndarray
    #: Where each text's words begin, and the end.
    bounds: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Words between ASCII white space, with A-Z in lower case; a null text has none."""
    data, offsets = text_bytes(texts)
    # Arrow's ASCII functions misread slices of an array, so they get one of its own.
    own = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)])
    split = pc.ascii_split_whitespace(pc.ascii_lower(own))
    parts = split.flatten()
    is_word = pc.greater(pc.binary_length(parts), 0).to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(is_word)][np.cumsum(pc.list_value_length(split).to_numpy())]
    coded = parts.filter(pa.array(is_word)).dictionary_encode()
    # The empty word comes last in ``distinct`` and after each text's words.
    distinct = pa.concat_arrays([coded.dictionary, pa.array([""], pa.large_string())])
    place = np.insert(coded.indices.to_numpy(), ends, len(distinct) - 1)
    return Words(distinct, place, np.r_[0, ends + np.arange(1, len(ends) + 1)])


def ending_class(words: pa.Array) -> np.ndarray:
    """A class below ``ENDINGS`` for each word, by its last two bytes."""
    data, offsets = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.frombuffer(words.buffers()[1], np.int64)
    start, end = offsets[words.offset : words.offset + len(words)], offsets[words.offset + 1 : words.offset + len(words) + 1]
    padded = np.r_[data, np.zeros(2, np.uint8)].astype(np.uint32)
    last, before = (np.where(end - start > back, padded[end - 1 - back], 0) for back in (0, 1))
    return ((last * 256 + before) * np.uint32(2654435761) >> 16) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """Columns word (empty: the end of a text), ending and n over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16_000_000):
            words = words_of(batch.column("text"))
            n = np.bincount(words.place, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays(
                [words.distinct.cast(pa.string()), pa.array(ending_class(words.distinct).astype(np.int32)), pa.array(n)], names=["word", "ending", "n"]
            )

    return texts.select("text").mapInArrow(count, "word string, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words from the lowest count on that leaves at most ``most`` of them; counts are told apart to an eighth of a power of two."""
    sizes = counts.groupBy(F.floor(F.log2("n") * 8)).agg(F.min("n").alias("n"), F.count("*").alias("words")).collect()
    least, left = math.inf, most
    for size in sorted(sizes, key=lambda r: -r.n):
        left -= size.words
        if left < 0:
            break
        least = size.n
    return counts.where(F.col("n") >= least)


class Vocabulary:
    """Codes and counts of words: the most frequent ones listed, the others by class."""

    def __init__(self, counts: DataFrame) -> None:
        listed = sorted(_most_frequent(counts, LISTED).collect(), key=lambda r: (-r.n, r.word))
        self.listed = pa.array([r.word for r in listed], pa.large_string())
        self.counts = np.array([r.n for r in listed], np.float64)
        own = CLASSES * CLASS_SIZE
        frequent = {r.ending: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
        n, words = (np.array([frequent[e][c] if e in frequent else 0 for e in range(ENDINGS)], np.float64) for c in ("n", "words"))
        self.tokens, self.words = int(n.sum()), int(words.sum())
        # What the network predicts as words of their own leaves the classes of endings.
        coded = np.array([r.ending for r in listed[:own]], np.int64)
        n -= np.bincount(coded, self.counts[:own], ENDINGS)
        words -= np.bincount(coded, minlength=ENDINGS)
        self.code_counts = np.r_[self.counts[:own], np.zeros(own - len(coded)), n]
        #: Log 10 of what a count is divided by: for each ending, and over all words.
        self.ending_total = np.log10(n + PRIOR * (words + 1))
        self.total = math.log10(self.tokens + PRIOR * (self.words + 1))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the list, or -1, and its code for the network."""
        place = pc.index_in(words, value_set=self.listed).fill_null(-1).to_numpy()
        own = CLASSES * CLASS_SIZE
        return place, np.where((place >= 0) & (place < own), place, own + ending_class(words))

    @property
    def end(self) -> int:
        """The code of a text's end."""
        return int(self.look_up(pa.array([""], pa.large_string()))[1][0])


def _learn_from(docs: DataFrame, vocabulary: Vocabulary, share: float) -> Weights:
    """The network after one pass over the given share of the documents, in rounds.

    In each round every task learns from its documents by itself, starting from
    the average of what the tasks had learnt the round before.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4_000_000):
            words = words_of(batch.column("text"))
            codes = vocabulary.look_up(words.distinct)[1].astype("<i2")[words.place]
            cut = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(2 * words.bounds), pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([cut.cast(pa.binary()), batch.column("round")], names=["codes", "round"])

    order = F.pmod(F.xxhash64(F.lit("order"), "doc_id", "text"), F.lit(2**20)) / 2**20
    chosen = docs.withColumn("round", F.floor(order / share * len(RATES)).cast("int")).where(F.col("round") < len(RATES))
    tasks = max(1, round(vocabulary.tokens * share / TASK_CODES))
    coded = materialize(chosen.select("text", "round").mapInArrow(encode, "codes binary, round int").repartition(tasks))
    weights, end = start_weights(vocabulary.code_counts, CLASSES, CLASS_SIZE, HIDDEN), vocabulary.end

    for number, rate in enumerate(RATES):

        def improve(batches: Iterator[pa.RecordBatch], weights: Weights = weights, rate: float = rate) -> Iterator[pa.RecordBatch]:
            docs = ((None, np.frombuffer(c.as_py(), "<i2").astype(np.int64)) for batch in batches for c in batch.column("codes"))
            learnt, seen = learn(weights, docs, end, rate=rate)
            if seen:
                values = [(w.astype(np.float64) * seen).tobytes() for w in learnt.values()]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_pydict({"task": [task] * len(values), "name": list(learnt), "seen": [seen] * len(values), "total": values})

        parts, left = coded.where(F.col("round") == number).mapInArrow(improve, "task long, name string, seen long, total binary"), tasks
        while left > 1:
            parts, left = parts.withColumn("task", F.floor(F.col("task") / 32)).groupBy("task", "name").applyInArrow(_add_up, parts.schema), -(-left // 32)
        found = {r.name: (np.frombuffer(r.total) / r.seen) for r in parts.collect()}
        weights = {name: found[name].reshape(w.shape).astype(np.float32) if found else w for name, w in weights.items()}
    return weights


def _add_up(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(t) for t in table["total"].to_pylist()], axis=0)
    return pa.table({"task": table["task"][:1], "name": table["name"][:1], "seen": [pc.sum(table["seen"]).as_py()], "total": [total.tobytes()]})


def _score(docs: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """Scores less the counts of unlisted words, and these words."""
    own, end = CLASSES * CLASS_SIZE, vocabulary.end
    logs = np.log10(vocabulary.counts + PRIOR)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray]]:
        for batch in slices(batches, "text", 4_000_000):
            words = words_of(batch.column("text"))
            place, code = vocabulary.look_up(words.distinct)
            known = place >= 0
            log = np.where(known, np.r_[logs, 0][place], 0.0)
            in_class = np.where(code >= own, log - np.r_[np.zeros(own), vocabulary.ending_total][code], 0.0)
            first, codes = words.bounds[:-1], code[words.place]
            sums = [np.add.reduceat(x[words.place], first).tolist() for x in (known.astype(np.int64), log - vocabulary.total, in_class)]
            # Unlisted words, each once per text.
            at = np.flatnonzero(~known[words.place])
            text = np.searchsorted(words.bounds, at, "right") - 1
            pairs, times = np.unique(text * len(words.distinct) + words.place[at], return_counts=True)
            rare = words.distinct.take(pa.array(pairs % len(words.distinct))).to_pylist()
            cuts = np.searchsorted(pairs, np.arange(len(first) + 1) * len(words.distinct)).tolist()
            ids, held, times = batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), times.tolist()
            for k, (a, b) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist(), strict=False)):
                some = slice(cuts[k], cuts[k + 1])
                yield [ids[k], held[k], b - a, *(s[k] for s in sums), rare[some], times[some]], codes[a:b]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        rows: list[list] = []

        def filled() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in SCORED.split(", ")])

        for row, log in score_documents(weights, documents(batches), end):
            row[5] += log / math.log(10)
            rows.append(row)
            if len(rows) == 1000:
                yield filled()
                rows.clear()
        if rows:
            yield filled()

    return docs.mapInArrow(score, SCORED)


def score_by_recurrent_model(docs: DataFrame, held_out: Column, share: float = 1.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log 10 probability of every document under a model of those that aren't held out.

    Tokens are a text's words between ASCII white space, with A-Z in lower case,
    and one end; a null text has only the end. Word counts come from all learning
    documents, and the network learns from each of them once. A ``share`` below 1
    lets it learn from that part only, chosen by hash.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens
    that occur in learning documents), train_tokens (tokens of all of these),
    base_score, by each token's own share with ``PRIOR`` added to counts, and
    score, by the model. Without learning documents every token is unknown.
    Repeated rows are scored alike; a null ``held_out`` means false. Other
    columns are not read.
    """
    table = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    learning = table.where(~F.col("held_out"))
    counts = materialize(count_words(learning))
    vocabulary = Vocabulary(counts)
    weights = _learn_from(learning, vocabulary, share)
    scored = materialize(_score(table, vocabulary, weights).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    missing = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("log"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known")
    )
    return scored.join(missing, "row", "left").fillna(0, ["log", "known"]).select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("log")).alias("base_score"), (F.col("score") + F.col("log")).alias("score"),
    )


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table; a tenth of the documents, by a checksum of the id, is never learnt from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tenth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return score_by_recurrent_model(docs, tenth)

"""Document quality by attention over passages (multiple-instance learning).

Every passage of a text is measured and encoded; gated attention learns, from
labels of whole documents, which passages tell the quality, and the weighted sum
of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmspark.llm.arrays import WindowHash, slices, text_bytes, word_bounds
from rfmspark.llm.labelled import held_out, sigmoid, training_sample

PASSAGE_WORDS = 64
#: Classes of bytes: small and capital ASCII letters, digits, parts of other letters, sentence signs, other signs.
KINDS = np.full(256, 5)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 0, 1, 2, 3
KINDS[[ord(c) for c in ".,;:?'\"-()"]] = 4
FEATURES = 14


def measure(column: pa.Array, hasher: WindowHash, words_hasher: WindowHash) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``PASSAGE_WORDS`` words, and the number of passages before each text.

    A text without words is one passage of zeros.
    """
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_bounds(data, offsets)
    n_words = np.diff(bounds)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    before = np.r_[0, np.cumsum(n_passages)]
    inside = np.arange(before[-1]) - np.repeat(before[:-1], n_passages)
    low = np.repeat(bounds[:-1], n_passages) + inside * PASSAGE_WORDS
    high = np.minimum(low + PASSAGE_WORDS, np.repeat(bounds[1:], n_passages))

    def share(flags: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags)]
        return (sums[high] - sums[low]) / np.maximum(1, total)

    size = high - low
    text = hasher.load(data.astype(np.uint64) + np.uint64(1))
    word = text.of(starts, ends)
    triple = words_hasher.load(word).of(np.arange(len(word)), np.minimum(np.arange(len(word)) + 3, len(word)))
    owner = np.repeat(np.arange(len(n_words)), n_words)
    key = triple ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    letters = ends - starts
    columns = [share(letters, size) / 10, share(again, size), share(same, size), share(letters == 1, size), share(letters > 25, size)]
    kind = KINDS[data]
    first = np.minimum(starts, max(0, len(data) - 1))
    for k in range(6):
        sums = np.r_[0, np.cumsum(kind == k)]
        columns.append(share(sums[ends] - sums[starts], share(letters, np.ones(len(size)))))
    columns += [share(kind[first] == 5, size), share(kind[ends - 1] == 5, size), np.log1p(size) / 4]
    return np.stack(columns, axis=1).astype(np.float64), before


@dataclass
class QualityModel:
    """Encoder, gated attention and score of a document, with the features' scale."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Codes, gates, attention and document vectors of passages x, text i owning before[i]:before[i + 1]."""
        p, first = self.parts, before[:-1]
        code = np.tanh((x - self.mean) / self.scale @ p["encode"] + p["encode_0"])
        content, gate = np.tanh(code @ p["content"]), sigmoid(code @ p["gate"])
        raw = (content * gate) @ p["attend"]
        n = np.diff(before)
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), n))
        weight /= np.repeat(np.add.reduceat(weight, first), n)
        return code, content, gate, weight, np.add.reduceat(weight[:, None] * code, first)

    def score(self, x: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        return sigmoid(self.forward(x, before)[-1] @ self.parts["score"] + self.parts["score_0"])

    def slopes(self, x: np.ndarray, before: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p, n = self.parts, np.diff(before)
        code, content, gate, weight, whole = self.forward(x, before)
        error = (sigmoid(whole @ p["score"] + p["score_0"]) - y) / len(y)
        d_whole = np.repeat(error[:, None] * p["score"], n, axis=0)
        pull = (d_whole * code).sum(axis=1)
        d_raw = weight * (pull - np.repeat(np.add.reduceat(weight * pull, before[:-1]), n))
        d_content = d_raw[:, None] * p["attend"] * gate * (1 - content**2)
        d_gate = d_raw[:, None] * p["attend"] * content * gate * (1 - gate)
        d_code = (weight[:, None] * d_whole + d_content @ p["content"].T + d_gate @ p["gate"].T) * (1 - code**2)
        return {
            "encode": ((x - self.mean) / self.scale).T @ d_code, "encode_0": d_code.sum(axis=0), "content": code.T @ d_content,
            "gate": code.T @ d_gate, "attend": (content * gate).T @ d_raw, "score": whole.T @ error, "score_0": error.sum(keepdims=True),
        }


def train(x: np.ndarray, before: np.ndarray, y: np.ndarray, width: int = 12, epochs: int = 30, batch: int = 128) -> QualityModel:
    """Fit by Adam on small batches of whole documents; the same input gives the same model."""
    rng = np.random.default_rng(0)
    shapes = {"encode": (x.shape[1], width), "encode_0": (width,), "content": (width, width), "gate": (width, width), "attend": (width,), "score": (width,), "score_0": (1,)}
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, {k: rng.normal(0, 0.3, s) for k, s in shapes.items()})
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            chosen, step = order[at : at + batch], step + 1
            n = np.diff(before)[chosen]
            own = np.r_[0, np.cumsum(n)]
            rows = np.repeat(before[chosen] - own[:-1], n) + np.arange(own[-1])
            rate = 0.01 * (1 - epoch / epochs)
            for k, slope in model.slopes(x[rows], own, y[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                model.parts[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 8_000, most_passages: int = 500) -> QualityModel:
    """Learn from at most ``most`` labelled rows; held-out ones are not read.

    Rows with over ``most_passages`` passages aren't learnt from, which bounds
    what the driver gets; all of them are scored.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = WindowHash(), WindowHash()
        for batch in slices(batches, "text", 500_000):
            x, before = measure(batch.column("text"), *hashers)
            values = pa.ListArray.from_arrays(pa.array((before * FEATURES).astype(np.int32)), pa.array(x.ravel().astype(np.float32)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), values], names=["label", "features"])

    sample = training_sample(docs, labels, "quality", most).mapInArrow(measured, "label int, features array<float>")
    rows = sample.filter(F.size("features") <= most_passages * FEATURES).toArrow().combine_chunks()
    if not rows.num_rows:
        return train(np.zeros((1, FEATURES)), np.array([0, 1]), np.ones(1), epochs=1)
    features = pa.concat_arrays(rows["features"].chunks)
    x = features.flatten().to_numpy().astype(np.float64).reshape(-1, FEATURES)
    before = np.r_[0, np.cumsum(features.value_lengths().to_numpy())] // FEATURES
    return train(x, before, rows["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and quality_score (0 to 1, which replaces a column of that name).

    Null and empty texts are scored as one passage without words.
    """
    kept = [c for c in docs.columns if c != "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = WindowHash(), WindowHash()
        for batch in slices(batches, "text", 500_000):
            scores = model.score(*measure(batch.column("text"), *hashers))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*kept, "quality_score"])

    fields = docs.select(kept).schema.add("quality_score", "double")
    return docs.select(kept).mapInArrow(score, fields)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each row of the documents table is of good quality, by what the labels table marks."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    score = F.col("quality_score")
    return scores.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, all_docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, by a model learnt from the labelled rows of ``all_docs``."""
    return score_quality(docs, fit_quality(all_docs, labels)).filter(F.col("quality_score") >= least).select(docs.columns)

"""Finding toxic passages as maximum-scoring segments of token log-odds.

Tokens and their beginnings get log-odds between toxic and other documents,
smoothed by a Dirichlet prior of the pooled counts. One linear scan of a text
finds all its maximal segments, and the statistics of extreme scores say how
likely chance alone gives such a segment in a clean text of that length.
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
from rfmspark.operators.materialize import materialize

#: Lengths in bytes of the word beginnings that count as tokens beside the word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Every byte that isn't part of a word: ASCII other than lower-case letters.
NO_LETTER = np.array([b < 128 and not 97 <= b <= 122 for b in range(256)])


def tokens(column: pa.Array, hasher: WindowHash) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of lower-case texts, one row per word, with the words' bounds and the texts' first words."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_bounds(np.where(NO_LETTER[data], np.uint8(32), data), offsets)
    hasher.load(data.astype(np.uint64) + np.uint64(1))
    parts = [hasher.of(starts, ends) ^ np.uint64(1)]
    parts += [hasher.of(starts, np.minimum(ends, starts + size)) for size in BEGINNINGS]
    return np.stack(parts, axis=1), starts, ends, bounds


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score): none can be extended or cut for a higher score.

    Each candidate keeps the place of the last one before it whose sum starts
    lower, so the search for it skips what was passed over before and takes
    linear time in all.
    """
    sums = np.r_[0.0, np.cumsum(scores)]
    found: list[tuple[int, int, float, float, int]] = []
    for k in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = k, k + 1, sums[k], sums[k + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((start, end, low, high, j))
                break
            start, _, low, _, before = found[j]
            del found[j:]
            j = before
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Scores of the toxic tokens, statistics of chance segments and the document's calibration."""

    hashes: np.ndarray
    odds: np.ndarray
    drift: float
    decay: float
    weights: np.ndarray

    def passages(self, column: pa.Array, hasher: WindowHash) -> Iterator[tuple[np.ndarray, list[tuple[int, int, float]], int]]:
        """For each lower-case text: its words' byte bounds, segments with their evidence, and its word count."""
        hashes, starts, ends, bounds = tokens(column, hasher)
        maybe = np.zeros(1 << 20, bool)
        maybe[self.hashes >> np.uint64(44)] = True
        row, part = np.nonzero(maybe[hashes >> np.uint64(44)])
        wanted = hashes[row, part]
        at = np.minimum(np.searchsorted(self.hashes, wanted), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == wanted if len(self.hashes) else np.zeros(len(wanted), bool)
        scores = np.full(len(hashes), -self.drift)
        np.maximum.at(scores, row[known], self.odds[at[known]] - self.drift)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = scores[first:last]
            if not len(own) or own.max() <= 0:
                yield np.zeros((0, 2), np.int64), [], last - first
                continue
            chance = np.log(len(own))
            found = [(a, b, self.decay * s - chance) for a, b, s in segments(own)]
            yield np.stack([starts[first:last], ends[first:last]], axis=1), found, last - first

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Of each row of ``evidence_of``, how likely the text is toxic."""
        return sigmoid(evidence @ self.weights[:-1] + self.weights[-1])


def evidence_of(found: list[tuple[int, int, float]], n_words: int) -> tuple[float, float, float]:
    """The strongest passage, the sum over the significant ones and the text's length, on a log scale."""
    values = [e for *_, e in found if e > 0]
    return np.log1p(max(values, default=0.0)), np.log1p(sum(values)), np.log1p(n_words)


def decay_of_chance(odds: np.ndarray, rates: np.ndarray, drift: float) -> float:
    """The rate at which high segment scores get rarer in other texts: where the mean of exp(rate * score) is one."""
    low, high = 1e-3, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (rates * np.exp(middle * (odds - drift))).sum() + (1 - rates.sum()) * np.exp(-middle * drift)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of the columns of x, then the constant, by Newton's method."""
    x, weights = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most: int = 20_000, prior: float = 0.01, least_z: float = 4.0, most_terms: int = 20_000
) -> ToxicityModel:
    """Learn from at most ``most`` labelled rows; held-out ones are not read.

    A token counts once per document. ``prior`` is the weight of the pooled
    counts in each class. Tokens whose log-odds lie ``least_z`` standard errors
    above zero have a score, the surest ``most_terms`` of them.
    """
    sample = materialize(training_sample(docs, labels, "toxic", most).select(F.lower("text").alias("text"), "label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHash()
        for batch in slices(batches, "text", 5_000_000):
            hashes, _, _, bounds = tokens(batch.column("text"), hasher)
            once = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            toxic = np.repeat(batch.column("label").to_numpy(), [len(x) for x in once])
            token, place = np.unique(np.concatenate(once), return_inverse=True)
            n_toxic = np.bincount(place, weights=toxic, minlength=len(token)).astype(np.int64)
            n_other = np.bincount(place, weights=1 - toxic, minlength=len(token)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (token.view(np.int64), n_toxic, n_other)], names=["token", "toxic", "other"])

    words = F.size(F.split("text", " "))
    all_toxic, all_other, mean_words = sample.agg(F.sum("label"), F.sum(1 - F.col("label")), F.avg(words)).first()
    if not all_toxic or not all_other:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, np.array([0.0, 0.0, 0.0, 5.0 if all_toxic else -5.0]))
    counts = sample.mapInArrow(count, "token long, toxic long, other long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    pooled = prior * (F.col("toxic") + F.col("other"))
    share = all_toxic / (all_toxic + all_other)
    a, b = F.col("toxic") + pooled * share, F.col("other") + pooled * (1 - share)
    odds = F.log(a / (all_toxic + 1 + pooled - a)) - F.log(b / (all_other + 1 + pooled - b))
    terms = (
        counts.filter("toxic > 1")
        .select("token", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"), (b / all_other / mean_words).alias("rate"))
        .filter(f"z > {least_z} and odds > 1.5").orderBy(F.desc("z"), "token").limit(most_terms).toPandas()
    )
    hashes = terms.token.to_numpy(np.int64).view(np.uint64)
    order, drift = np.argsort(hashes), 1.0
    odds = terms.odds.to_numpy(float)
    decay = decay_of_chance(odds, terms.rate.to_numpy(float), drift)
    model = ToxicityModel(hashes[order], odds[order], drift, decay, np.zeros(4))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHash()
        for batch in slices(batches, "text", 500_000):
            rows = [evidence_of(found, n) for _, found, n in model.passages(batch.column("text"), hasher)]
            columns = [pa.array(c) for c in np.array(rows, float).reshape(-1, 3).T]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("label")], names=["best", "total", "length", "label"])

    seen = sample.mapInArrow(measure, "best double, total double, length double, label int").toPandas().to_numpy(float)
    model.weights = fit_logistic(seen[:, :3], seen[:, 3])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The input rows' doc_id, score (0 to 1) and passages: the significant segments in lower case and their evidence.

    Evidence is the log of how unlikely chance gives such a segment in a clean
    text of that length. Null and empty texts get the score of a text without
    passages. Other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHash()
        for batch in slices(batches, "text", 500_000):
            data = text_bytes(batch.column("text"))[0]
            rows, passages = [], []
            for bounds, found, n in model.passages(batch.column("text"), hasher):
                rows.append(evidence_of(found, n))
                passages.append([{"text": data[bounds[a, 0] : bounds[b - 1, 1]].tobytes(), "evidence": e} for a, b, e in found if e > 0])
            scores = model.probability(np.array(rows, float).reshape(-1, 3))
            kind = pa.list_(pa.struct([("text", pa.binary()), ("evidence", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(passages, kind)], names=["doc_id", "score", "passages"])

    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    found = texts.mapInArrow(score, "doc_id long, score double, passages array<struct<text: binary, evidence: double>>")
    return found.withColumn("passages", F.col("passages").cast("array<struct<text: string, evidence: double>>"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each row of the documents table is toxic, by what the labels table marks."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")

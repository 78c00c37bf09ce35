"""A quality classifier: naive Bayes features in a support vector machine.

A text's features are the byte n-grams it contains, each only once, and whether
it keeps repeating the same word.  Each indicator is scaled by the log ratio of
its frequency in good and in bad documents, so rare but telling n-grams weigh
more than common ones.  A linear model with hinge loss is fitted to the scaled
features by dual coordinate descent.

The model is fitted on a bounded sample of labelled documents.  Scoring reads
every whole text, one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm.common import held_out
from tollcast.sources.tables import read_table

NGRAM_BITS = 18
#: Shares of words equal to the word before them; reaching one is a feature.
REPEAT_SHARES = (0.02, 0.1, 0.3, 0.6)
N_FEATURES = (1 << NGRAM_BITS) + len(REPEAT_SHARES)
#: Most labelled documents used for fitting; further ones are left out by a hash of their id.
SAMPLE_DOCUMENTS = 8_000
SMOOTHING = 1.0
COST = 4.0
EPOCHS = 30
#: One document in this many is held out from fitting.
HELD_OUT_OF = 5
THRESHOLD = 0.3
_BYTES_AT_ONCE = 1 << 22


def features(text: bytes | None, last: np.ndarray) -> np.ndarray:
    """Distinct feature numbers of a text.  ``last`` is scratch space of ``N_FEATURES`` numbers."""
    data = text or b""
    found = []
    for start in range(0, max(len(data) - 2, 0), _BYTES_AT_ONCE):
        codes = np.frombuffer(data[start : start + _BYTES_AT_ONCE + 2], dtype=np.uint8).astype(np.uint32)
        codes = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
        codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - NGRAM_BITS)
        order = np.arange(len(codes), dtype=np.int32)
        last[codes] = order
        found.append(codes[last[codes] == order])
    words = data.split()
    repeated = sum(map(eq, words, islice(words, 1, None))) / max(len(words), 1)
    shares = [(1 << NGRAM_BITS) + i for i, share in enumerate(REPEAT_SHARES) if repeated >= share]
    ngrams = found[0] if len(found) == 1 else np.unique(np.concatenate([*found, np.empty(0, np.uint32)]))
    return np.append(ngrams, np.array(shares, dtype=np.uint32)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` scale the features; ``weights`` and ``bias`` are the linear model on top."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        """0 to 1; higher means good quality is likelier.  0.5 lies on the separating plane."""
        scaled = self.ratios[found]
        length = float(np.sqrt(scaled @ scaled)) or 1.0
        margin = float(scaled @ self.weights[found]) / length + self.bias
        return 1.0 / (1.0 + float(np.exp(-2.0 * margin)))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit to the features of documents and their 0/1 labels.

    With one class only, or no rows, the score is the share of label 1 (no rows: 0.5).
    """
    good = labels == 1
    if good.all() or not good.any():
        share = float(good.mean()) if len(labels) else 0.5
        bias = 0.5 * float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return QualityModel(np.zeros(N_FEATURES, np.float32), np.zeros(N_FEATURES, np.float32), bias)

    def frequency(chosen: np.ndarray) -> np.ndarray:
        present = np.concatenate([rows[i] for i in np.flatnonzero(chosen)])
        counts = np.bincount(present, minlength=N_FEATURES) + SMOOTHING
        return counts / counts.sum()

    ratios = np.log(frequency(good) / frequency(~good)).astype(np.float32)
    scaled = []
    for found in rows:
        values = ratios[found]
        scaled.append(values / (np.sqrt(values @ values) or 1.0))
    sign = np.where(good, 1.0, -1.0)
    cost = COST * len(labels) / (2.0 * np.where(good, good.sum(), (~good).sum()))  # both classes weigh the same
    weights, bias, dual = np.zeros(N_FEATURES, np.float32), 0.0, np.zeros(len(rows))
    norms = np.array([float(x @ x) + 1.0 for x in scaled])
    shuffled = np.random.default_rng(0)
    for _ in range(EPOCHS):
        largest = 0.0
        for i in shuffled.permutation(len(rows)):
            gradient = sign[i] * (float(weights[rows[i]] @ scaled[i]) + bias) - 1.0
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost[i])
            step, dual[i] = (new - dual[i]) * sign[i], new
            if step:
                weights[rows[i]] += np.float32(step) * scaled[i]
                bias += step
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return QualityModel(ratios, weights, bias)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on at most ``sample`` labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); others and null ids
    are ignored, and of a repeated id one label counts.  Only texts and labels
    are inputs.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("quality", F.col("text").cast("binary").alias("features"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(N_FEATURES, dtype=np.int32)
        for batch in batches:
            found = [features(text.as_py(), last).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["quality", "features"])

    sampled = rows.mapInArrow(run, rows.schema).toArrow()
    found = [np.frombuffer(x.as_py(), dtype=np.int32) for x in sampled.column("features")]
    order = sorted(range(len(found)), key=lambda i: found[i].tobytes())  # the same model whatever order rows arrive in
    quality = sampled.column("quality").to_numpy()
    return fit([found[i] for i in order], quality[order] if order else quality)


def score(docs: DataFrame, model: QualityModel, out: str = "score") -> DataFrame:
    """``docs`` with ``out``, the model's score, in place of ``text``.

    Null and empty texts get the score of a text without n-grams.  A column
    already called ``out`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", out)]
    source = docs.select(*(F.col(f"`{c}`") for c in others), F.col("text").cast("binary").alias(out))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(N_FEATURES, dtype=np.int32)
        for batch in batches:
            scores = [shared.value.score(features(text.as_py(), last)) for text in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*others, out])

    return source.mapInArrow(run, source.drop(out).schema.add(out, "double"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, with one document in five held out from fitting."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", HELD_OUT_OF))
    scored = score(docs, train(docs, labels))
    decision = F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)
    return scored.select("doc_id", held_out("doc_id", HELD_OUT_OF).alias("held_out"), "score", decision.alias("predicted"))

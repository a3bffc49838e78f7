"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every token a fixed sparse vector of +1 and -1; a token's
word vector is the sum of the fixed vectors of its neighbours and of itself over
the whole corpus. A document is the mean of its word vectors. A two-layer
network, trained on labelled documents, turns that mean into a score, and a
temperature fitted on labelled documents kept apart makes the score a
probability.

Tokens are numbered by a hash into a fixed number of slots, so the table of word
vectors has the same few megabytes for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.frames import read
from martlet.llm.text_bytes import text_chunks

SLOTS, DIMENSIONS, NONZERO = 8192, 64, 4
#: Labelled documents that the network is trained on at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: Bytes of text that are tokenized at a time.
SPAN = 1 << 18

_rng = np.random.default_rng(5)
_PLACES = _rng.integers(0, DIMENSIONS, (SLOTS, NONZERO))
_SIGNS = _rng.choice([-1.0, 1.0], (SLOTS, NONZERO))
# Bytes of white space are 0, those of words (digits, letters, all of non-ASCII) 1, other marks 2.
_KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _spans(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """``(rows, bounds, bytes, continued)``: the texts in spans of a bounded size; ``bounds`` has a start per row and the end.

    A text over ``SPAN`` bytes is cut at white space; its later spans are ``continued``.
    """
    row = 0
    for bounds, data in text_chunks(texts, SPAN):
        rows = np.arange(row, row := row + len(bounds) - 1)
        if len(data) <= SPAN:
            yield rows, bounds, data, False
            continue
        blanks, at = np.append(np.flatnonzero(_KIND[data] == 0), len(data)), 0
        while at < len(data):
            end = len(data)
            if end - at > SPAN:
                # The last white space within the span, or else the next.
                i = int(np.searchsorted(blanks, at + SPAN, "right"))
                end = int(blanks[i - 1] if i and blanks[i - 1] > at else blanks[i])
            yield rows, np.array([0, end - at]), data[at:end], at > 0
            at = end


def _slots(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every token, and for every row the number of its first token, with the total at the end."""
    kind = _KIND[data]
    new = np.append(True, kind[1:] != kind[:-1])[:len(data)]
    new[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(new & (kind > 0))
    if not len(starts):
        return starts, np.zeros(len(bounds), np.int64)
    place = np.arange(len(data)) - np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    value = np.where(kind > 0, (data.astype(np.uint64) + 1) * _POWERS[place & 63], 0)
    code = np.add.reduceat(value, starts)
    code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (code >> np.uint64(51)).astype(np.int64), np.searchsorted(starts, bounds)


def _pooled(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The mean row of ``table`` over the tokens of each text; zeros for a text without tokens."""
    total, count = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for rows, bounds, data, _ in _spans(texts):
        slots, first = _slots(bounds, data)
        size = np.diff(first)
        has = size > 0
        if has.any():
            total[rows[has]] += np.add.reduceat(table[slots], first[:-1][has], axis=0)
            count[rows] += size
    return total / np.maximum(count, 1)[:, None]


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One unit vector per token slot, from the neighbours of every token of every document."""
    columns = [f"d{i}" for i in range(DIMENSIONS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(SLOTS * DIMENSIONS)
        last = np.zeros(0, np.int64)
        for batch in batches:
            for _, bounds, data, continued in _spans(batch.column(0)):
                own, first = _slots(bounds, data)
                # The word before a cut is a neighbour again.
                slots = np.append(last, own) if continued else own
                follows = np.ones(len(slots), bool)
                follows[first[:-1][first[:-1] < len(slots)]] = False
                right, last = np.flatnonzero(follows), slots[-1:]
                word = np.concatenate([own, slots[right - 1], slots[right]])
                near = np.concatenate([own, slots[right], slots[right - 1]])
                cell = (word[:, None] * DIMENSIONS + _PLACES[near]).ravel()
                sums += np.bincount(cell, _SIGNS[near].ravel(), SLOTS * DIMENSIONS)
        rows = sums.reshape(SLOTS, DIMENSIONS)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, rows[used].T)], ["slot", *columns])

    parts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).mapInArrow(
        gather, ",".join(["slot long", *(f"{c} double" for c in columns)]))
    total = parts.groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    vectors = np.zeros((SLOTS, DIMENSIONS))
    vectors[total["slot"]] = total[columns]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass
class QualityModel:
    """The first layer applied to all word vectors, and the rest of the network."""

    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def score(self, texts: pa.Array) -> np.ndarray:
        hidden = np.maximum(_pooled(texts, self.table) + self.bias, 0)
        return 1 / (1 + np.exp(np.clip(-(hidden @ self.out + self.out_bias) / self.temperature, -500, 500)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, steps: int = 1000,
           rate: float = 3e-3) -> list[np.ndarray]:
    """Weights of a two-layer network by Adam on the logistic loss, after ``epochs`` and at least about ``steps``."""
    rng = np.random.default_rng(1)
    weights = [rng.standard_normal((x.shape[1], hidden)) * np.sqrt(2 / x.shape[1]), np.zeros(hidden),
               rng.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(max(epochs, steps * 256 // len(x))):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            h = np.maximum(x[part] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -50, 50))) - y[part]) / len(part)
            back = np.outer(error, weights[2]) * (h > 0)
            step += 1
            for i, slope in enumerate((x[part].T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error,
                                       np.array([error.sum()]))):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope**2 - square[i])
                weights[i] -= rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Word vectors from all of ``docs``; the network from at most ``max_rows`` rows of ``labels``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); rows with a null in
    either, or without a document, aren't used. A fifth of the rows only sets the
    temperature. If one class is missing, all documents get the share of label 1
    (0.5 without labels).
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id", "_quality").limit(max_rows))
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = _pooled(batch.column(2), vectors)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(list(means))], ["id", "y", "x"])

    rows = (docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"])
            .select(F.col("doc_id").cast("long"), "_quality", F.coalesce(docs["text"], F.lit("")))
            .mapInArrow(pool, "id long, y double, x array<double>").toPandas().sort_values(["id", "y"]))
    y = rows["y"].to_numpy()
    if len(np.unique(y)) < 2:
        share = np.clip((y.sum() + 1e-3) / (len(y) + 2e-3), 1e-6, 1 - 1e-6)
        return QualityModel(np.zeros((SLOTS, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    x = np.stack(rows["x"])
    center, scale = x.mean(0), x.std(0) + 1e-6
    apart = np.arange(len(y)) % 5 == 4
    first, bias, out, out_bias = _train(((x - center) / scale)[~apart], y[~apart])
    first = first / scale[:, None]
    model = QualityModel((vectors @ first).astype(np.float32), bias - center @ first, out, float(out_bias[0]))
    if apart.any():
        logits = np.maximum(x[apart] @ first + model.bias, 0) @ out + model.out_bias
        sign = np.where(y[apart] == 1, -logits, logits)
        choices = np.geomspace(0.25, 8, 60)
        model.temperature = float(choices[np.argmin([np.logaddexp(0, sign / t).mean() for t in choices])])
    return model


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """A document's score (0 to 1, higher is better). It depends on the text alone; a null one scores as if empty."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(F.col(text).cast("string")
                                                                           if isinstance(text, str) else text)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``, in place of a column of that name."""
    return docs.drop("score").withColumn("score", quality_score(model, docs[text]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every row of ``documents``, learned from the labels of four fifths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read(spark, data_dir, "labels").where(~held_out()))
    return docs.select("doc_id", quality_score(model).alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

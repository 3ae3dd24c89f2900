"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, followed
by a linear softmax over the languages. Embeddings and weights are trained
together by stochastic gradient descent. Scores are calibrated with a
temperature on texts kept out of training, on which the score below which a
prediction should be rejected is found as well.

For prediction, embeddings and weights are multiplied out: every n-gram then
adds one number per language, and whole texts cost little more than a lookup.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tasador.llm import text_arrays as ta

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
#: Different training texts per language, chosen by a hash of the text; bounds what reaches the driver.
SAMPLE = 300
DIMENSIONS, EPOCHS, RATE = 16, 12, 20.0
#: A prediction is rejected below the score from which on at least this share is right.
WANTED_PRECISION = 0.99
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    #: One row per bucket, one column per language.
    weights: np.ndarray
    bias: np.ndarray
    rejected_below: float


def _subwords(data: np.ndarray):
    """For each order, the bucket of the n-gram at each byte; letters are folded to lower case, other ASCII to blanks."""
    fold = np.full(256, 32, np.uint32)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    letters = fold[data]
    for n in ORDERS:
        grams = np.full(max(len(letters) - n + 1, 0), n, np.uint32)
        for i in range(n):
            grams = grams * np.uint32(0x01000193) + letters[i : len(letters) - n + 1 + i]
        yield n, (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _features(batches):
    for batch in batches:
        for part in ta.slices(batch, limit=1):
            data, _ = ta.text_bytes(part.column("text"))
            counts = sum(np.bincount(g, minlength=BUCKETS) for _, g in _subwords(data))
            at = np.flatnonzero(counts)
            yield pa.record_batch({"lang": part.column("lang"), "buckets": pa.array([at.astype(np.int32)]),
                                   "shares": pa.array([(counts[at] / max(1, counts.sum())).astype(np.float32)])})


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]]) -> Model:
    """Train on (language, buckets, shares) of each text; a fifth of them serves calibration."""
    languages = sorted({r[0] for r in rows})
    target = np.array([languages.index(r[0]) for r in rows])
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(rows))
    held, learned = order[: len(rows) // 5], order[len(rows) // 5 :]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(learned):
            _, at, share = rows[i]
            hidden = share @ embeddings[at]
            error = _softmax(hidden @ weights + bias)
            error[target[i]] -= 1
            embeddings[at] -= rate * share[:, None] * (weights @ error)
            weights -= 0.01 * rate * np.outer(hidden, error)
            bias -= 0.001 * rate * error
    table = embeddings @ weights
    raw = np.array([rows[i][2] @ table[rows[i][1]] + bias for i in held]).reshape(len(held), len(languages))
    loss = lambda t: -np.log(_softmax(raw * t)[np.arange(len(held)), target[held]] + 1e-12).sum()
    scale = min(np.geomspace(0.05, 20, 60), key=loss)
    scores = _softmax(raw * scale)
    best = np.sort(scores.max(1))[::-1] if len(held) else np.zeros(0)
    right = (scores.argmax(1) == target[held])[np.argsort(-scores.max(1), kind="stable")] if len(held) else np.zeros(0)
    good = np.flatnonzero(np.cumsum(right) >= WANTED_PRECISION * np.arange(1, len(held) + 1))
    return Model(languages, (table * scale).astype(np.float32), bias * scale, float(best[good[-1]]) if len(good) else 1.0)


def train(labelled: DataFrame) -> Model | None:
    """A model from rows of text and lang, or None where no row has both. Uses ``SAMPLE`` different whole texts per language."""
    known = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy("hash"))
    chosen = known.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= SAMPLE).drop("rank")
    sample = known.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).drop("hash")
    rows = sample.mapInArrow(_features, "lang string, buckets array<int>, shares array<float>").toArrow()
    rows = [(a, np.asarray(b.values), np.asarray(c.values)) for a, b, c in zip(rows["lang"].to_pylist(), rows["buckets"], rows["shares"])]
    rows.sort(key=lambda r: (r[0], len(r[1]), r[1].tobytes()))
    return fit(rows) if rows else None


def _predict(model: Model, columns: list[str]):
    def run(batches):
        for batch in batches:
            for part in ta.slices(batch, limit=ta.BLOCK):
                data, offsets = ta.text_bytes(part.column("text"))
                total = np.zeros((part.num_rows, len(model.languages)))
                count = np.zeros(part.num_rows)
                for n, grams in _subwords(data):
                    size = np.maximum(np.diff(offsets) - n + 1, 0)
                    some = np.flatnonzero(size)
                    if len(some):
                        bounds = np.stack([offsets[some], offsets[some] + size[some]], 1).ravel()
                        values = np.concatenate([model.weights[grams], np.zeros((1, len(model.languages)), np.float32)])
                        total[some] += np.add.reduceat(values, bounds, axis=0, dtype=np.float64)[::2]
                    count += size
                scores = _softmax(total / np.maximum(count, 1)[:, None] + model.bias)
                best = scores.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array([model.languages[i] for i in best], pa.string()),
                     pa.array(scores.max(1))], [*columns, "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for each row of ``docs``, from its whole text alone.

    A text that is null or has no letter gets ``und`` and score 0. ``rejected``
    marks predictions whose calibrated score is too low to rely on.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    docs = docs.select("doc_id", "text", letters)
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(_predict(model, ["doc_id", "letters"]), f"doc_id {kind}, letters boolean, lang_pred string, score double")
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        (~F.col("letters") | (F.col("score") < model.rejected_below)).alias("rejected"))

"""A quality classifier: logistic regression on hashed word n-grams.

Features are single words, word pairs, and pairs of word shapes (letter case,
digits and punctuation at a word's edges, and whether it repeats the word
before), hashed to a fixed number of weights; a text is the average of its
features, so its length does not matter. Weights are learnt with
follow-the-regularised-leader updates (FTRL-Proximal), which keep the weights
of uninformative features at exactly zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from corpus_bayes.llm.tables import in_small_batches
from corpus_bayes.llm.words import chunks, mix, word_hashes

BITS = 18
#: Labelled documents that a model is trained on, at most; they are chosen by a
#: hash of doc_id, which does not depend on the order or size of the corpus.
TRAINING_ROWS = 20_000
SHARDS = 4
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.01, 0.02
SCALE = 20.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, three for each, and each text's bounds."""
    words, at = word_hashes(texts)
    shapes = _shapes(texts, len(words))
    before = np.concatenate(([0], words[:-1])).astype(np.uint64)
    shape_before = np.concatenate(([0], shapes[:-1])).astype(np.uint64)
    first = at[:-1][at[:-1] < at[1:]]
    before[first] = shape_before[first] = 0
    pair = mix(before * np.uint64(3) + words)
    shape = mix(shape_before * np.uint64(1 << 33) + shapes * np.uint64(2) + (before == words))
    found = np.stack([words, pair, shape], axis=1) >> np.uint64(64 - BITS)
    return found.reshape(-1).astype(np.int64), at * 3


_KIND = np.arange(256, dtype=np.uint64)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 65, 97, 48, 97


def _shapes(texts: pa.Array, count: int) -> np.ndarray:
    """The kinds of each word's first and last two bytes, as one number."""
    if count == 0:
        return np.empty(0, np.uint64)
    data = "\n".join(texts.fill_null("").to_pylist()).encode()
    kind = _KIND[np.frombuffer(b"\n\n" + data + b"\n", np.uint8)]
    inside = (kind != 32) & ((kind < 9) | (kind > 13))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    return kind[starts] << np.uint64(16) | kind[ends - 1] << np.uint64(8) | kind[ends]


def _logit(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Sparse dot products of each text's average feature with the weights."""
    found, at = _features(texts)
    total = np.concatenate(([0.0], np.cumsum(weights[found])))
    return weights[-1] + SCALE * (total[at[1:]] - total[at[:-1]]) / np.maximum(at[1:] - at[:-1], 1)


def ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights learnt from ``(features, values, label)`` rows in their order;
    the last weight is the intercept. Both labels count the same in total."""
    good = sum(label for _, _, label in rows)
    share = {1: len(rows) / 2 / max(good, 1), 0: len(rows) / 2 / max(len(rows) - good, 1)}
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        zi = z[at]
        return np.where(np.abs(zi) <= L1, 0.0, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(epochs):
        for at, x, label in rows:
            w = weights(at)
            slope = share[label] * (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> np.ndarray:
    """Weights of a model for ``labels (doc_id, <label>)``, 1 being good.

    At most ``TRAINING_ROWS`` labelled documents are used, dealt to ``SHARDS``
    tasks whose weights are averaged. Labels that are NULL, contradict each
    other or have no document are ignored; without any label all weights are
    zero, and every text scores one half."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
    known = known.agg(F.min(label).alias("_label"), F.max(label).alias("_most")).where("_label = _most")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("doc_id", "_label")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARDS)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "text"], key=lambda c: mix(c.to_numpy().astype(np.uint64)) if c.name == "doc_id" else c)
        rows = []
        for text, good in zip(part["text"], part["_label"], strict=True):
            found, _ = _features(pa.array([text], pa.string()))
            at, count = np.unique(found, return_counts=True)
            rows.append((np.append(at, 1 << BITS), np.append(SCALE * count / max(len(found), 1), 1.0), int(good)))
        weights = ftrl(rows)
        at = np.flatnonzero(weights)
        return pd.DataFrame({"at": at, "weight": weights[at]})

    learnt = rows.groupBy("shard").applyInPandas(run, "at long, weight double")
    learnt = learnt.groupBy("at").agg(F.sum("weight").alias("weight")).toPandas()  # at most 2**BITS + 1 rows
    weights = np.zeros((1 << BITS) + 1)
    weights[learnt["at"].to_numpy(int)] = learnt["weight"].to_numpy(float) / SHARDS
    return weights


def score(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """``docs`` with the probability of a good label for each whole text, in
    place of any column of that name.

    NULL and blank texts get the score of the intercept alone."""
    docs = docs.drop(column)
    weights = weights.astype(np.float32)

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for start, end in chunks(texts):
                found = 1 / (1 + np.exp(-np.clip(_logit(weights, texts.slice(start, end - start)), -35, 35)))
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], [*part.schema.names, column])

    return in_small_batches(docs).mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))

"""A quality classifier on learned subword embeddings.

A text is the average of learned vectors of its hashed words, word pairs and
character n-grams, followed by a softmax over two classes. Training is
stochastic gradient descent in numpy on a bounded sample; scoring runs in Spark.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 16
_MIX = np.uint32(2654435761)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _MIX) >> np.uint32(32 - _BITS)


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, word pairs, and character 3- and 4-grams of the whole text."""
    text = text or ""
    words = np.array([xxhash.xxh32_intdigest(w) for w in text.split()], np.uint32)
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    # Pairs hash by difference, so that every immediate repetition is the same feature.
    grams = [words, words[1:] - words[:-1]]
    for n in (3, 4):
        if len(letters) >= n:
            rolled = np.full(len(letters) - n + 1, n, np.uint32)
            for i in range(n):
                rolled = (rolled ^ letters[i : i + len(rolled)]) * np.uint32(16777619)
            grams.append(rolled)
    return _buckets(np.concatenate(grams))


class Model(NamedTuple):
    """Bucket vectors, and weights and biases of the two classes."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability of class 1. A text without features gets the biases' probability."""
        # Averaging and the output layer are linear, so each bucket has one contribution.
        share = (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float64)
        margin = [share[f].mean() if len(f := features(t)) else 0.0 for t in texts]
        return 1 / (1 + np.exp(-(np.array(margin) + self.bias[1] - self.bias[0])))


def train(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], width: int = 8, epochs: int = 8, rate: float = 2.0, seed: int = 5
) -> Model:
    """Fit on ``bags``: distinct buckets of each text and their shares, which add up to 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / width, 1 / width, (1 << _BITS, width)).astype(np.float32)
    weights, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    steps, step = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            buckets, shares = bags[i]
            pace = rate * (1 - step / steps)
            step += 1
            text = shares @ vectors[buckets]
            output = np.exp((z := text @ weights + bias) - z.max())
            error = output / output.sum()
            error[labels[i]] -= 1
            # Each bucket moves by the text's whole gradient: its own share of it would be too small to learn from.
            vectors[buckets] -= pace * np.sqrt(shares)[:, None] * (weights @ error)
            weights -= pace * np.outer(text, error)
            bias -= 0.1 * pace * error
    return Model(vectors, weights, bias)


def held_out() -> Column:
    """Rows that training never sees: crc32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> Model:
    """Train on at most ``rows`` labelled documents that aren't held out, chosen by a hash of their id.

    Null ids and null labels are left out; an id that repeats counts once.
    Without labels every score is one half.
    """
    known = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )

    @F.pandas_udf("buckets binary, shares binary")
    def bag(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(features(t), return_counts=True) for t in texts]
        return pd.DataFrame({
            "buckets": [b.astype(np.uint32).tobytes() for b, _ in found],
            "shares": [(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in found],
        })

    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
    sample = sorted(chosen.select("doc_id", "quality", bag("text").alias("b")).collect())
    bags = [(np.frombuffer(r.b.buckets, np.uint32), np.frombuffer(r.b.shares, np.float32)) for r in sample]
    return train(bags, [int(r.quality) for r in sample])


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for good texts) and predicted, for every document.

    Only the text is scored. Null and empty texts get the score of a text about which
    nothing is known. Repeated rows stay separate.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, rows))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.scores(texts))

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""A text quality classifier on learned vectors of words and character n-grams.

Each word and each of its character n-grams has a hashed vector. A word is the
mean of its own, a document the mean of its words, and a softmax over the
document's vector gives the probability of good quality. Vectors and softmax are trained together by
stochastic gradient descent on a sample of labelled documents of fixed size.

Once trained, a word's share of the score is one number, whatever its document, so
scoring a text is a sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
SIZE = 8
GRAMS = (3, 4)
EPOCHS = 6
RATE = 0.5
#: Labelled documents that training uses at most; more don't make a model of this size better.
SAMPLE = 4000
REMEMBERED = 300_000


def word_buckets(word: bytes) -> list[int]:
    """Buckets of a word and of the character n-grams of the word between < and >; bytes count as characters."""
    framed = b"<" + word + b">"
    return [crc32(framed) % BUCKETS] + [crc32(framed[i:i + n]) % BUCKETS
                                        for n in GRAMS for i in range(len(framed) - n + 1)]


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text as buckets with their weights, which is all that training needs of it."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = (text or "").encode().split()
            own = [word_buckets(w) for w in words]
            buckets = np.array([b for w in own for b in w], np.int64)
            weights = np.array([1 / len(w) / len(own) for w in own for _ in w])
            distinct, at = np.unique(buckets, return_inverse=True)
            rows.append((distinct, np.bincount(at, weights, len(distinct)) if len(distinct) else weights))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["good"], "buckets": [r[0] for r in rows],
                            "weights": [r[1] for r in rows]})


def _train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task trains on the whole sample and returns the finished model as a row."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    sample = pd.concat(parts, ignore_index=True).sort_values("doc_id", kind="stable")
    model = QualityModel.train(list(zip(sample["good"], sample["buckets"], sample["weights"])))
    yield pd.DataFrame({"shares": [model.shares.tobytes()], "constant": [model.constant]})


class QualityModel:
    """Trained vectors, reduced to each bucket's share of the score and a constant."""

    def __init__(self, shares: np.ndarray, constant: float):
        self.shares, self.constant = shares, constant

    @classmethod
    def train(cls, rows: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 1) -> QualityModel:
        """``rows``: label (1 good, 0 bad), buckets and weights of each document. No rows: every score is a half."""
        random = np.random.default_rng(seed)
        vectors = random.normal(0, 0.1, (BUCKETS, SIZE))
        layer, bias = random.normal(0, 0.1, (SIZE, 2)), np.zeros(2)
        steps, step = EPOCHS * len(rows), 0
        for _ in range(EPOCHS):
            for i in random.permutation(len(rows)):
                good, buckets, weights = rows[i]
                rate = RATE * (1 - step / steps)
                mean = weights @ vectors[buckets]
                odds = np.exp((z := mean @ layer + bias) - z.max())
                error = odds / odds.sum()
                error[good] -= 1
                back = layer @ error
                layer -= rate * np.outer(mean, error)
                bias -= rate * error
                # Scaled so that the document's own vector moves by a full step, whatever its length.
                vectors[buckets] -= rate * np.outer(weights / max(weights @ weights, 1e-12), back)
                step += 1
        return cls(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))

    def scorer(self):
        """A function from text to score that remembers the words it has met."""
        shares = self.shares.tolist()

        class Known(dict):
            def __missing__(self, word: bytes) -> float:
                if len(self) >= REMEMBERED:
                    self.clear()
                own = word_buckets(word)
                self[word] = found = sum([shares[b] for b in own]) / len(own)
                return found

        known = Known()

        def score(text: str | None) -> float:
            words = (text or "").encode().split()
            logit = self.constant + (sum(map(known.__getitem__, words)) / len(words) if words else 0.0)
            return 1 / (1 + float(np.exp(-np.clip(logit, -700, 700))))

        return score


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    Uses the ``sample`` labelled documents with the smallest hashed ids. Null labels and ids count as unlabelled;
    of several labels of a document one is used, and of several texts under one id the first in order.
    """
    chosen = (labels.select("doc_id", F.col("quality").alias("good")).where("doc_id is not null and good in (0, 1)")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    bags = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "good").agg(F.min("text").alias("text"))
            .withColumn("doc_id", F.xxhash64("doc_id"))
            .mapInPandas(_bags, "doc_id long, good int, buckets array<int>, weights array<float>"))
    trained = bags.repartition(1).mapInPandas(_train, "shares binary, constant double").first()
    if trained is None:
        return QualityModel.train([])
    return QualityModel(np.frombuffer(bytes(trained["shares"])), trained["constant"])


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` (text, ...) with its score from 0 to 1; a column of that name is replaced.

    Null and empty texts get the score of a text without words. Equal rows score alike.
    """
    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for batch in texts:
            yield pd.Series([score(t) for t in batch], dtype="float64")

    return docs.withColumn("score", scored("text"))

"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import small_batches, text_udf

#: Hashed features, and so the largest number of weights.
BUCKETS = 1 << 20
#: Labelled documents that are learned from, about.
SAMPLE_DOCS = 100_000
#: Labelled documents that one learner reads; more documents get more learners.
LEARNER_DOCS = 10_000
PASSES = 5
#: Bytes of a word's beginnings, and how often one must come up for each of its features.
BEGINNINGS, OFTEN = (4, 6), (1, 2, 4)
_BREAKS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def text_features(text: str | None) -> np.ndarray:
    """Buckets of what the text has, some of them repeated; 0 is kept for the bias.

    These are its words, word pairs, pairs with one word between, and the
    beginnings of words, which catch compounds.  A beginning gives a feature
    more each time it has come up often enough for the next of :data:`OFTEN`.
    """
    words = (text or "").lower().encode("utf-8", "ignore").translate(_BREAKS).split()
    h = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = h[:-1] * np.uint32(0x9E3779B1) ^ h[1:]
    skips = h[:-2] * np.uint32(0x85EBCA77) ^ h[2:] * np.uint32(3)
    found = [h, pairs, skips]
    for size in BEGINNINGS:
        begun, n = np.unique(np.fromiter((crc32(w[:size], size) for w in words), np.uint32, len(words)), return_counts=True)
        found += [begun[n >= often] * np.uint32(0x27D4EB2F) + np.uint32(often) for often in OFTEN]
    return np.concatenate(found) % np.uint32(BUCKETS - 1) + np.uint32(1)


def follow_the_leader(rows: list[np.ndarray], labels: np.ndarray, rate: float = 1.0, beta: float = 1.0,
                      l1: float = 5.0, l2: float = 0.1, passes: int = PASSES) -> np.ndarray:
    """FTRL-proximal logistic regression on sets of active features.

    Each weight has its own learning rate, which falls with its squared
    gradients.  A weight is zero until its gradients outgrow ``l1``.
    """
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        size = np.abs(z[at]) - np.where(at == 0, 0.0, l1)
        return np.where(size > 0, -np.sign(z[at]) * size / ((beta + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(np.arange(BUCKETS))


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each learner's weights.  Rows come sorted by learner; only the features of one learner's texts are held."""
    rows: list[np.ndarray] = []
    labels: list[float] = []
    current = None

    def learned() -> pd.DataFrame:
        w = follow_the_leader(rows, np.array(labels))
        at = np.flatnonzero(w)
        return pd.DataFrame({"bucket": at, "weight": w[at]})

    for batch in batches:
        for learner, part in batch.groupby("learner"):
            if rows and learner != current:
                yield learned()
                rows.clear()
                labels.clear()
            current = learner
            rows += [np.unique(np.append(text_features(t), np.uint32(0))) for t in part["text"]]
            labels += part["label"].astype(float).tolist()
    if rows:
        yield learned()


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                   sample_docs: int = SAMPLE_DOCS, learner_docs: int = LEARNER_DOCS) -> np.ndarray:
    """One weight per bucket, learned from the ``docs`` that have a label (0 or 1) in ``labels``.

    Of more labels than ``sample_docs``, about so many are taken by their key's
    hash; so they can be sent to where the texts are.  The texts are dealt by
    hash to learners of about ``learner_docs`` each, and the learners' weights
    are averaged.  A null text counts as empty; no labels give zero weights.  A
    text with several labels is learned from with each.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key), F.col(label).alias("label"))
    size = known.count()
    if size > sample_docs:
        known = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int((1 << 20) * sample_docs / size))
    rows = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(known), key).select(
        "text", "label", F.xxhash64(key, "text").alias("order"))
    learners = max(1, -(-min(size, sample_docs) // learner_docs))
    small_batches()
    dealt = rows.withColumn("learner", F.pmod("order", F.lit(learners))).repartition("learner").sortWithinPartitions("learner", "order")
    learned = dealt.select("learner", "text", "label").mapInPandas(_learn, "bucket int, weight double")
    mean = learned.groupBy("bucket").agg((F.sum("weight") / learners).alias("weight")).toPandas()
    weights = np.zeros(BUCKETS, np.float32)
    weights[mean["bucket"].to_numpy(int)] = mean["weight"]
    return weights


def toxicity_score(text: str | None, weights: np.ndarray) -> float:
    """The model's probability that the text is toxic; each feature counts once."""
    at = text_features(text)
    active = np.unique(at[weights[at] != 0])
    return float(1 / (1 + np.exp(-np.clip(weights[0] + weights[active].sum(dtype=float), -35, 35))))


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with the column toxicity, from 0 to 1, replacing one of that name.  Null texts score as empty ones."""

    @text_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([toxicity_score(t, weights) for t in texts], dtype=float)

    return docs.withColumn("toxicity", score(F.col(text)))

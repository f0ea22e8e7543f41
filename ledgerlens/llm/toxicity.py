"""Toxicity scores from logistic regression, trained with FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word. Every
coordinate has its own learning rate, and the L1 term leaves most weights at
exactly zero, so the model is a few kilobytes that each scoring task receives.

The learner reads a bounded sample of labelled texts, one after the other, in a
single task. Scoring covers every document and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import words as w

FEATURE_BITS = 18


@dataclass
class Model:
    """Non-zero weights by feature; the last feature is the bias, which every text has."""

    feature: np.ndarray
    weight: np.ndarray


def _features(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed feature of each word, word pair and skipping pair."""
    code, own = words.code, words.text
    mask, all_own, found = np.uint64((1 << FEATURE_BITS) - 1), [own], [code]
    for gap, salt in ((1, 3), (2, 5)):
        left, right = code[:-gap], code[gap:]
        same = own[:-gap] == own[gap:]
        found.append(w.mix(left * np.uint64(salt) + right)[same])
        all_own.append(own[:-gap][same])
    return np.concatenate(all_own), (np.concatenate(found) & mask).astype(np.int64)


def train(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 8_000, passes: int = 3, doc: str = "doc_id",
    text: str = "text", label: str = "toxic", alpha: float = 2.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.1,
) -> Model:
    """Fit on at most `sample_rows` labelled documents, drawn by a hash of their ids.

    Rows without a label, and labels without a document, are ignored. Without any
    row to learn from, the model has no weights and scores every text 0.5.
    """
    session.configure(documents.sparkSession)
    drawn = (
        labels.filter(F.col(label).isNotNull() & F.col(doc).isNotNull())
        .select(F.col(doc).alias("doc"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc"), "doc", "label")
        .limit(sample_rows)
    )
    # The sample has at most sample_rows ids, so it is safe to broadcast.
    rows = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text")).join(F.broadcast(drawn), "doc")

    def fit(batches):
        examples = []
        for batch, texts in w.blocks(batches, "text"):
            own, found = _features(w.cut(texts, w.ALPHANUMERIC, lower=True))
            order = np.argsort(own, kind="stable")
            bounds = np.searchsorted(own[order], np.arange(len(texts) + 1))
            for i, y in enumerate(batch.column("label").to_pylist()):
                mine = np.unique(found[order[bounds[i] : bounds[i + 1]]])
                examples.append((np.append(mine, 1 << FEATURE_BITS).astype(np.int32), y))
        z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

        def weights(zs, ns):
            return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))

        for _ in range(passes):
            for at, y in examples:
                own_n = n[at]
                own_w = weights(z[at], own_n)
                slope = 1 / (1 + np.exp(-np.clip(own_w.sum(), -35, 35))) - y
                rate = (np.sqrt(own_n + slope**2) - np.sqrt(own_n)) / alpha
                z[at] += slope - rate * own_w
                n[at] += slope**2
        final = weights(z, n)
        kept = np.flatnonzero(final)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(final[kept])], ["feature", "weight"])

    one = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc"), "doc", "label")
    found = one.mapInArrow(fit, "feature bigint, weight double").orderBy("feature").collect()
    return Model(np.array([r.feature for r in found], np.int64), np.array([r.weight for r in found]))


def score(documents: DataFrame, model: Model, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, score (0 to 1) and predicted label (1 from 0.5) of every document.

    Only the whole text counts. Null and empty texts get the score of the bias
    alone. Repeated rows are scored alike, and other columns are ignored.
    """
    session.configure(documents.sparkSession)
    kind = documents.schema[doc].dataType.simpleString()

    def rate(batches):
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[model.feature] = model.weight
        for batch, texts in w.blocks(batches, "text"):
            own, found = _features(w.cut(texts, w.ALPHANUMERIC, lower=True))
            heavy = np.flatnonzero(weights[found])
            pairs = np.unique((own[heavy] << FEATURE_BITS) | found[heavy])
            sums = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
            scores = 1 / (1 + np.exp(-np.clip(sums + weights[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc", "score", "predicted"],
            )

    rows = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(rate, f"doc {kind}, score double, predicted int").withColumnRenamed("doc", doc)

"""Remove passages that an earlier document already has, by level-wise doubling.

Words are compared in windows. Windows of half the asked length are looked up
first, and only places where such a window recurs in another document are
extended to twice that length; if none recur, the work ends there.

At the first level a full window is represented by the smallest code among its
half-length windows. Equal windows choose equal representatives wherever they
stand, so no repeat is missed, and about one place in thirteen is shuffled
instead of every one. The number of rows grows with the text, whatever the number
of copies: groups are only reduced to their smallest document id.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import words as w


def _lows(codes: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each `span` neighbouring codes, by doubling."""
    run, width = codes, 1
    while width * 2 <= span:
        run = np.minimum(run[:-width], run[width:])
        width *= 2
    rest = span - width
    return np.minimum(run[: len(run) - rest], run[rest:]) if rest else run


def _windows(words: w.Words, window: int):
    """For each window inside one text: its place, the code of its representative, and its own code."""
    half = window // 2
    if len(words.code) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.flatnonzero(w.whole(words, window))
    return at, _lows(w.grams(words.code, half), window - half + 1)[at], w.grams(words.code, window)[at]


def _emit(owners: pa.Array, own: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([owners.take(pa.array(own)), pa.array(codes.astype(np.int64))], ["doc", "code"])


def _earlier(rows: DataFrame) -> DataFrame:
    """Codes found in two documents or more, with the smallest id that has them."""
    return (
        rows.groupBy("code")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .filter(F.col("first") < F.col("last"))
        .select("code", "first")
    )


def drop_repeated_passages(documents: DataFrame, window: int = 50, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the words of any window that also starts in a document with a smaller id.

    Returns the id, n_words, n_removed, the kept words joined by one space (`kept`)
    and their SHA-256. Words end at white space. All windows are judged on the input.
    Null and empty texts have no words. Rows with a null id neither give nor lose
    words; rows that share an id count as one document. Other columns are ignored.
    """
    session.configure(documents.sparkSession)
    kind = documents.schema[doc].dataType.simpleString()
    docs = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"))

    def halves(batches):
        for batch, texts in w.blocks(batches, "text"):
            words = w.cut(texts, w.SPACED, lower=False)
            at, low, _ = _windows(words, window)
            own = words.text[at]
            new = np.ones(len(at), bool)
            new[1:] = (low[1:] != low[:-1]) | (own[1:] != own[:-1])
            yield _emit(batch.column("doc"), own[new], low[new])

    places = docs.mapInArrow(halves, f"doc {kind}, code bigint").filter("doc IS NOT NULL")
    recurring = places.join(_earlier(places), "code").groupBy("doc").agg(F.collect_set("code").alias("codes"))

    def fulls(batches):
        for batch, texts in w.blocks(batches, "text"):
            known = batch.column("codes")
            some = np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False))
            for i in some.tolist():
                words = w.cut(texts.slice(i, 1), w.SPACED, lower=False)
                at, low, full = _windows(words, window)
                codes = np.unique(full[np.isin(low, known[i].values.to_numpy().astype(np.uint64))])
                yield _emit(batch.column("doc").slice(i, 1), np.zeros(len(codes), np.int64), codes)

    longer = docs.join(recurring, "doc", "left").mapInArrow(fulls, f"doc {kind}, code bigint")
    repeated = (
        longer.join(_earlier(longer), "code")
        .filter(F.col("first") < F.col("doc"))
        .groupBy("doc")
        .agg(F.collect_set("code").alias("codes"))
    )

    def clean(batches):
        for batch, texts in w.blocks(batches, "text"):
            known, rows = batch.column("codes"), []
            for i, raw in enumerate(texts.to_pylist()):
                parts = raw.split()
                n = len(parts)
                if known[i].is_valid:
                    words = w.cut(texts.slice(i, 1), w.SPACED, lower=False)
                    hit = np.flatnonzero(np.isin(w.grams(words.code, window), known[i].values.to_numpy().astype(np.uint64)))
                    edges = np.bincount(hit, minlength=n + 1) - np.bincount(hit + window, minlength=n + 1)
                    gone = np.cumsum(edges)[:n] > 0
                    parts = [x for x, out in zip(parts, gone.tolist()) if not out]
                kept = b" ".join(parts)
                rows.append((n, n - len(parts), kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(x) for x in zip(*rows))],
                ["doc", "n_words", "n_removed", "kept", "kept_sha256"],
            )

    out = docs.join(repeated, "doc", "left").mapInArrow(
        clean, f"doc {kind}, n_words bigint, n_removed bigint, kept string, kept_sha256 string"
    )
    return out.withColumnRenamed("doc", doc)

"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds every shingle of it, so joining on one necessary shingle
finds all candidates. The rarest shingle over all documents is taken, which keeps
the candidates few. Each candidate then has to fit by its place and length, and
its words have to equal the window's.

Only documents' shingles that can be such a prefix leave Python. They pass a bit
table of fixed size; a very large benchmark fills the table, and the join, which
Spark plans by size, then does more of the work. The result is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import words as w

SHINGLE = 3
TABLE_BITS = 20


def _bits(codes: DataFrame, column: str) -> np.ndarray:
    """A table of 2**TABLE_BITS flags, set where a code falls; what is collected is bounded by it."""
    table = np.zeros(1 << TABLE_BITS, bool)
    spots = codes.select(F.shiftrightunsigned(column, 64 - TABLE_BITS).cast("int").alias("spot")).distinct()
    found = np.array([r.spot for r in spots.collect()], np.int64)
    table[found] = True
    return table


def _passes(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return table[(codes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]


def _places(words: w.Words, table: np.ndarray, sizes: list[int]):
    """Places and codes of the shingles of each size that pass the table."""
    for size in sizes:
        codes = w.grams(words.code, size)
        at = np.flatnonzero(_passes(table, codes) & w.whole(words, size))
        yield size, at, codes[at]


def benchmark_windows(benchmark: DataFrame, window: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items: words, length, items that have it, shingles with their places.

    Items shorter than a window, but not empty, are one window. Null texts have none.
    """

    def cut(batches):
        for batch, texts in w.blocks(batches, "text"):
            words = w.cut(texts, w.ALPHANUMERIC, lower=True)
            rows = []
            for i, owner in enumerate(batch.column("item").to_pylist()):
                low, high = int(words.first[i]), int(words.first[i + 1])
                size = min(window, high - low)
                shingles = w.grams(words.code[low:high], min(SHINGLE, size)).astype(np.int64)
                for at in range(high - low - size + 1 if size else 0):
                    inner = shingles[at : at + size - min(SHINGLE, size) + 1].tolist()
                    rows.append((owner, words.joined(low + at, low + at + size), size, inner))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())))],
                    ["item", "words", "size", "shingles"],
                )

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    cuts = rows.mapInArrow(cut, "item string, words string, size int, shingles array<bigint>")
    return cuts.groupBy("words", "size").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.first("shingles").alias("shingles")
    )


def _rarest(windows: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """Each window with its rarest shingle (code, offset), counted over all documents."""
    shingles = windows.select("words", "size", "items", F.posexplode("shingles").alias("offset", "code"))
    table = _bits(shingles, "code")
    sizes = sorted(min(SHINGLE, r.size_) for r in windows.select(F.col("size").alias("size_")).distinct().collect())
    sizes = sorted(set(sizes))

    def count(batches):
        for _, texts in w.blocks(batches, "text"):
            words = w.cut(texts, w.ALPHANUMERIC, lower=True)
            for _, _, codes in _places(words, table, sizes):
                code, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(n)], ["code", "n"])

    counts = (
        documents.select(F.col(text).alias("text"))
        .mapInArrow(count, "code bigint, n bigint")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
    )
    best = F.min_by(F.struct("code", "offset"), F.struct(F.coalesce("n", F.lit(0)), "code", "offset"))
    return (
        shingles.join(counts, "code", "left")
        .groupBy("words", "size", "items")
        .agg(best.alias("best"))
        .select("words", "size", "items", "best.code", "best.offset")
    )


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, doc: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document: its id, n_words, n_hit and the sorted ids (as strings) of the items found.

    Words are lower-cased runs of letters, digits and non-ASCII characters. n_hit
    counts the words inside any occurrence of a window. Null and empty texts have
    no words and no hits. Rows that repeat a document id are judged one by one.
    Further columns of either table are ignored.
    """
    session.checkpoint_dir(session.configure(documents.sparkSession))
    windows = benchmark_windows(benchmark, window, item, item_text).checkpoint()
    prefixes = _rarest(windows, documents, text).checkpoint()
    table = _bits(prefixes, "code")
    sizes = sorted({min(SHINGLE, r[0]) for r in prefixes.select("size").distinct().collect()})
    names = ["doc", "row", "n_words", "code", "at", "before", "around"]

    def candidates(batches):
        row = TaskContext.get().partitionId() << 40
        for batch, texts in w.blocks(batches, "text"):
            words = w.cut(texts, w.ALPHANUMERIC, lower=True)
            owners = words.text
            n = len(texts)
            found = [(np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64), [0] * n, [None] * n)]
            for size, at, codes in _places(words, table, sizes):
                own = owners[at]
                low = np.maximum(words.first[own], at - window)
                high = np.minimum(words.first[own + 1], at + window)
                around = [words.joined(a, b) for a, b in zip(low.tolist(), high.tolist())]
                found.append((own, codes.astype(np.int64), at - words.first[own], (at - low).tolist(), around))
            own = np.concatenate([x[0] for x in found])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(own)),
                    pa.array(own + row),
                    pa.array(np.diff(words.first)[own]),
                    pa.array(np.concatenate([x[1] for x in found])),
                    pa.array(np.concatenate([x[2] for x in found])),
                    pa.array([y for x in found for y in x[3]], pa.int32()),
                    pa.array([y for x in found for y in x[4]], pa.string()),
                ],
                names,
            )
            row += n

    kind = documents.schema[doc].dataType.simpleString()
    rows = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text")).mapInArrow(
        candidates, f"doc {kind}, row bigint, n_words bigint, code bigint, at bigint, before int, around string"
    )
    near = F.split("around", " ")
    start = F.col("before") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.size(near))
    same = F.array_join(F.slice(near, F.greatest(start, F.lit(0)) + 1, F.col("size")), " ") == F.col("words")
    joined = rows.join(prefixes, "code", "left").withColumn(
        "hit", F.when(F.col("around").isNotNull() & fits & same, F.struct((F.col("at") - F.col("offset")).alias("start"), "size"))
    )
    hits = joined.groupBy("doc", "row").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("hit").isNotNull(), F.col("items")))))).alias("items"),
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to")),
        lambda a, h: F.struct(
            (a.n + F.greatest(F.lit(0), h.start + h.size - F.greatest(a.to, h.start))).cast("bigint").alias("n"),
            F.greatest(a.to, h.start + h.size).cast("bigint").alias("to"),
        ),
    ).n
    return hits.select(F.col("doc").alias(doc), "n_words", covered.alias("n_hit"), "items")

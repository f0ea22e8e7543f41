"""Log probability of texts under a word model backed by a subword lattice.

A text is a run of words and one end. A word seen in training has its discounted
frequency. What the discount frees goes to all words, seen or not, in proportion to
their lattice probability: the sum over all segmentations into pieces of an existing
subword vocabulary. The vocabulary's own scores weight the pieces at first, and the
training words, each counted once, then re-estimate them.

Training texts may be of several kinds, such as languages. Each kind then has its own word
frequencies, which fall back on those of all texts. What kind a scored text is stays open:
its probability is the sum over all kinds.

Everything is worked out per distinct word, in tasks that words are dealt to. Words that
are at least one in COMMON of all tokens, so COMMON words at most, are sent to every
task that reads texts; only the rest, about a tenth of the tokens, are joined by a shuffle.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import words as w
from ledgerlens.llm.lattice import Lattice, Pieces, load_pieces
from ledgerlens.llm.stages import stored

COMMON = 1 << 20
#: Bytes of distinct words that go through the lattice together.
LATTICE_BYTES = 1 << 19


def _word_counts(documents: DataFrame, kinds: int) -> DataFrame:
    """Each distinct `word` of all texts, its 64-bit `code`, and how often training texts of each kind have it (`n_0` and on)."""
    columns = [f"n_{k}" for k in range(kinds)]

    def count(batches):
        for batch, texts in w.blocks(batches, "text"):
            words = w.cut(texts, w.SPACED, lower=True)
            code, at, place = np.unique(words.code, return_index=True, return_inverse=True)
            kind = batch.column("kind").to_numpy()[words.text]  # -1 if the text is not learnt from
            n = np.bincount(place[kind >= 0] * kinds + kind[kind >= 0], minlength=len(code) * kinds).reshape(-1, kinds)
            yield pa.RecordBatch.from_arrays(
                [words.strings(at), pa.array(code.view(np.int64)), *(pa.array(n[:, k]) for k in range(kinds))], ["word", "code", *columns]
            )

    parts = documents.select("text", "kind").mapInArrow(count, "word string, code bigint, " + ", ".join(f"{c} bigint" for c in columns))
    counts = parts.groupBy("word", "code").agg(*(F.sum(c).alias(c) for c in columns))
    return stored(counts.withColumn("n", sum(F.col(c) for c in columns)), "likelihood_words")


def _lattices(batches, pieces: Pieces):
    """The lattices of the words of Arrow batches, with the slice of the batch they stand for."""
    for batch in batches:
        raw = batch.column("word").cast(pa.large_string()).cast(pa.large_binary())
        bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
        low = 0
        while low < len(raw):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + LATTICE_BYTES, "right")) - 1)
            high = min(high, len(raw))
            yield Lattice(pieces, data, bounds[low:high], bounds[low + 1 : high + 1]), batch.slice(low, high - low)
            low = high


def _fit(words: DataFrame, pieces: Pieces, rounds: int) -> Pieces:
    """The pieces, weighted by how often the distinct training words are expected to use them."""
    spark = words.sparkSession
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(pieces)

        def use(batches):
            used = np.zeros(len(shared.value.weight))
            for lattice, _ in _lattices(batches, shared.value):
                used += lattice.usage(np.ones(len(lattice.first)))[1]
            held = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(used[held])], ["piece", "used"])

        found = words.filter("n > 0").select("word").mapInArrow(use, "piece bigint, used double").groupBy("piece")
        # One row for each piece of the vocabulary at most.
        sums = found.agg(F.sum("used").alias("used")).toArrow()
        used = np.full(len(pieces.weight), 0.01)
        used[sums["piece"].to_numpy()] += sums["used"].to_numpy()
        pieces = replace(pieces, weight=np.log(used / used.sum()))
        shared.unpersist()
    return pieces


def _totals(counts: DataFrame, column: str) -> list[Column]:
    """How many tokens and distinct words a column counts, and its discount."""
    once, twice = (F.count_if(F.col(column) == i) for i in (1, 2))
    return [F.coalesce(F.sum(column), F.lit(0)), F.count_if(F.col(column) > 0), F.when(once > 0, once / (once + 2 * twice)).otherwise(0.5)]


def _kinds(documents: DataFrame, most: int) -> tuple[Column, np.ndarray]:
    """The number of each row's kind (-1 if it is not learnt from), and how many rows of each are learnt from."""
    found = documents.filter("train").groupBy("kind").count().orderBy(F.desc("count"), "kind")
    named = found.filter("kind IS NOT NULL").limit(most).collect()
    number = F.lit(len(named))
    for i, row in enumerate(named):
        number = F.when(F.col("kind") == row["kind"], i).otherwise(number)
    rest = documents.filter("train").count() - sum(row["count"] for row in named)
    return F.when(F.col("train"), number).otherwise(-1).cast("bigint"), np.array([*(row["count"] for row in named), rest])


def score_texts(
    documents: DataFrame,
    model_file: str,
    train: Column | None = None,
    kind: Column | None = None,
    doc: str = "doc_id",
    text: str = "text",
    rounds: int = 2,
    most_kinds: int = 8,
) -> DataFrame:
    """One row per document: its id and the log10 probability of its text.

    `model_file` is a sentencepiece model, `train` says which rows the model learns from (by
    default all), and `kind` what kind of text those are; it is not read for any other row. The
    `most_kinds` most frequent ones have frequencies of their own; all others, and null, share one.
    Words are lower-cased (A to Z) and end at white space. Columns: `n_tokens` (words and one end),
    `n_known` (tokens seen in training), `train_tokens`, `base_score` (single words with half a
    count added to each) and `score` (this model).

    Null and empty texts are just an end. Rows are scored one by one, so null or repeated ids
    do no harm. If nothing is there to learn from, the vocabulary's own scores decide.
    """
    spark = session.configure(documents.sparkSession)
    id_type = documents.schema[doc].dataType.simpleString()
    learns = F.lit(True) if train is None else F.coalesce(train, F.lit(False))
    named = F.lit(None) if kind is None else kind
    documents = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"), learns.alias("train"), named.cast("string").alias("kind"))
    number, texts_of = _kinds(documents, most_kinds)
    documents = documents.select("doc", "text", number.alias("kind"))
    ends, kinds = int(texts_of.sum()), len(texts_of)
    counts = _word_counts(documents, kinds)
    found = counts.agg(*(c.alias(f"{name}_{i}") for name in ("n", *(f"n_{k}" for k in range(kinds))) for i, c in enumerate(_totals(counts, name)))).first()
    (total, types, discount), *own = (found[i : i + 3] for i in range(0, len(found), 3))
    train_tokens = total + ends
    pieces = spark.sparkContext.broadcast(_fit(counts, load_pieces(model_file), rounds if types else 0))
    # One end and one new word are added to the counts, so neither is impossible.
    left = (discount * types + 1) / (train_tokens + 2)
    base_total = train_tokens + 0.5 * (types + (ends > 0) + 1)
    # One token of each kind, and what its discount frees, is drawn from all texts.
    size = np.array([tokens for tokens, _, _ in own]) + texts_of + 1
    shared = (np.array([freed * words for _, words, freed in own]) + 1) / size
    logs = ["base", *(f"score_{k}" for k in range(kinds))]

    def weigh(batches):
        for lattice, rows in _lattices(batches, pieces.value):
            new = np.log(left) + lattice.forward()[lattice.last]
            n = rows.column("n").to_numpy()
            seen = np.log(np.maximum(n - discount, 1e-300) / (train_tokens + 2))
            general = np.where(n > 0, np.logaddexp(new, seen), new)
            score = []
            for k, (_, _, freed) in enumerate(own):
                here = np.maximum(rows.column(f"n_{k}").to_numpy() - freed, 1e-300) / size[k]
                score.append(np.logaddexp(np.log(here), np.log(shared[k]) + general) / np.log(10))
            columns = [*(rows.column(c) for c in ("word", "code", "n")), pa.array(np.log10((n + 0.5) / base_total)), *map(pa.array, score)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "code", "n", *logs])

    log_types = ", ".join(f"{c} double" for c in logs)
    scored = stored(counts.mapInArrow(weigh, f"word string, code bigint, n bigint, {log_types}"), "likelihood_scores")
    often = scored.filter((F.col("n") > 0) & (F.col("n") * COMMON >= train_tokens))
    # A code that several words share can't stand for one of them.
    clear = scored.join(often.select("code").distinct(), "code").groupBy("code").agg(F.count("*").alias("words"))
    often = often.join(clear.filter("words = 1"), "code").select("code", *logs).toArrow().sort_by("code")
    table = spark.sparkContext.broadcast([often[c].to_numpy() for c in ("code", *logs)])
    end = [np.log10((ends + 0.5) / base_total), *np.log10(texts_of / size + shared * (ends + 1) / (train_tokens + 2))]

    def sums(batches):
        codes, *weights = table.value
        for batch, texts in w.blocks(batches, "text"):
            words = w.cut(texts, w.SPACED, lower=True)
            own, code = words.text, words.code.view(np.int64)
            at = np.searchsorted(codes, code).clip(0, max(len(codes) - 1, 0))
            common = codes[at] == code if len(codes) else np.zeros(len(code), bool)
            of = own[common]
            known = np.bincount(of, minlength=len(texts)) + (ends > 0)
            added = (pa.array(np.bincount(of, weight[at[common]], len(texts)) + e) for weight, e in zip(weights, end))
            rest = np.flatnonzero(~common)
            bounds = np.searchsorted(own[rest], np.arange(len(texts) + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(bounds), words.strings(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc"), pa.array(np.diff(words.first) + 1), pa.array(known), *added, rare],
                ["row", "doc", "n_tokens", "n_known", *logs, "rare"],
            )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc", "text")
    rows = stored(rows.mapInArrow(sums, f"row bigint, doc {id_type}, n_tokens bigint, n_known bigint, {log_types}, rare array<string>"), "likelihood_documents")
    rare = rows.select("row", F.explode("rare").alias("word")).join(scored.select("word", "n", *logs), "word")
    rare = rare.groupBy("row").agg(F.count_if(F.col("n") > 0).alias("rare_n"), *(F.sum(c).alias(f"rare_{c}") for c in logs))

    def both(common: str, rest: str) -> Column:
        return F.col(common) + F.coalesce(F.col(rest), F.lit(0))

    prior = np.log10((texts_of + 1) / (ends + kinds)).tolist()
    by_kind = F.array(*(both(c, f"rare_{c}") + p for c, p in zip(logs[1:], prior)))
    rows = rows.drop("rare").join(rare, "row", "left").withColumn("by_kind", by_kind).withColumn("top", F.array_max("by_kind"))
    likelier = F.aggregate("by_kind", F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - F.col("top")))
    return rows.select(
        F.col("doc").alias(doc),
        "n_tokens",
        both("n_known", "rare_n").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        both("base", "rare_base").alias("base_score"),
        (F.col("top") + F.log10(likelier)).alias("score"),
    )

"""Rule-based quality filter with an n-gram likelihood ratio.

Plain counts reject texts that are too short or repeat themselves. The rest is
judged by how much likelier its n-grams (single words by default) are under a trusted
part of the corpus than under the whole of it. Both are multinomials over all n-grams
that occur, counted over every document, so the model grows with the vocabulary. The mean
log ratio per n-gram does not depend on the length, and a fixed threshold decides.

Frequent n-grams make up most of any text. Their ratios are looked up where the text is, so
only the rare rest is shuffled to its ratios, and no n-gram that fills the corpus is a join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm.expressions import bind, covered, runs, spaced_words
from ledgerlens.llm.stages import stored

#: The most n-grams whose ratios are sent to every executor. They are the most frequent ones, so few texts' words are shuffled.
BROADCAST = 1 << 20
_KEYS = ["_quality_text_1", "_quality_text_2"]
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Signs of noise: markup symbols and doubled exclamation or question marks.
NOISE = "[#*$%&|<>]|!!|\\?\\?"


def plain_prose(text: Column) -> Column:
    """The default trusted part: texts without any sign of noise."""
    return F.coalesce(~text.rlike(NOISE), F.lit(False))


def _ngrams(words: Column, size: int) -> Column:
    """Codes of the runs of `size` words."""
    codes = F.transform(words, lambda x: F.xxhash64(x))
    return codes if size == 1 else runs(codes, size)


def log_ratios(documents: DataFrame, text: str = "text", trusted: Column | None = None, ngram: int = 1) -> DataFrame:
    """Log ratio of trusted to overall frequency, in millionths, for each n-gram `code`, with one added to every count.

    `frequent` marks the most frequent ones, at most BROADCAST.
    """
    trusted = plain_prose(F.col(text)) if trusted is None else trusted
    # The first explode keeps Spark from finding trust anew for each n-gram.
    parts = documents.select(trusted.alias("trusted"), _ngrams(spaced_words(F.col(text)), ngram).alias("codes"))
    parts = parts.select(F.explode(F.array(F.struct("trusted", "codes"))).alias("p")).select("p.trusted", F.explode("p.codes").alias("code"))
    counts = parts.groupBy("code").agg((F.count("*") + 1).alias("n"), (F.count_if("trusted") + 1).alias("t"))
    counts = stored(counts.withColumn("level", F.length(F.bin("n"))), "quality_counts")
    # One row for each binary length of a count.
    levels = counts.groupBy("level").agg(F.count("*").alias("size"), F.sum("n").alias("n"), F.sum("t").alias("t")).collect()
    n, t = sum(x.n for x in levels), sum(x.t for x in levels)
    above = {x.level: sum(y["size"] for y in levels if y.level >= x.level) for x in levels}
    lowest = min((level for level, size in above.items() if size <= BROADCAST), default=64)
    ratio = F.log(F.col("t") / F.col("n") * F.lit((n or 1) / (t or 1)))
    return counts.select("code", F.round(ratio * 1_000_000).cast("bigint").alias("ratio"), (F.col("level") >= lowest).alias("frequent"))


def _keyed(documents: DataFrame, text: str) -> DataFrame:
    """`documents` with a 128-bit key of each text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumns({key: F.xxhash64(F.lit(i), body) for i, key in enumerate(_KEYS)})


def _mean_ratios(documents: DataFrame, text: str, trusted: Column | None, ngram: int) -> DataFrame:
    """The mean log ratio of each text; copies share one, as they do not change the mean."""
    codes = _keyed(documents, text).select(*_KEYS, F.explode(_ngrams(spaced_words(F.col(text)), ngram)).alias("code"))
    ratios = log_ratios(documents, text, trusted, ngram)
    frequent = F.broadcast(ratios.filter("frequent").select("code", "ratio"))
    rare = codes.join(frequent, "code", "left_anti").join(ratios.filter("NOT frequent").select("code", "ratio"), "code")
    # Each part is reduced to one row per text and task before it is shuffled by text.
    total = [F.sum("ratio").alias("total"), F.count("*").alias("n")]
    parts = [x.groupBy(*_KEYS).agg(*total) for x in (codes.join(frequent, "code"), rare)]
    mean = F.sum("total") / F.sum("n") / 1_000_000
    return stored(parts[0].union(parts[1]).groupBy(*_KEYS).agg(mean.alias("_quality_ratio")), "quality_ratios")


def _repeated_words(codes: Column) -> Column:
    """Words inside windows that occur twice or more in the text."""

    def starts(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda c, i: F.struct(c.alias("c"), i.alias("i"))))
        twice = bind(
            placed,
            lambda p: F.filter(
                p, lambda x, k: (x.c == F.get(p, k + 1).c) | F.coalesce(x.c == F.get(p, k - 1).c, F.lit(False))
            ),
        )
        return F.sort_array(F.transform(twice, lambda x: x.i))

    return bind(
        runs(codes, WINDOW),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(starts(w), WINDOW)),
    )


def rate_quality(
    documents: DataFrame, text: str = "text", threshold: float = -0.3, trusted: Column | None = None, ngram: int = 1, min_words: int = 10,
    max_repeated_percent: int = 20,
) -> DataFrame:
    """`documents` with a struct column `quality`: the counts, `base_failed`, `log_ratio` and `kept`.

    Words end at white space. Null and empty texts have no words and fail. Every row
    is judged by itself, so repeated rows get the same verdict. A column that is
    already called `quality` is replaced.
    """
    session.configure(documents.sparkSession)
    means = _mean_ratios(documents, text, trusted, ngram)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^ \t\n\x0b\f\r]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            _repeated_words(F.transform(words, lambda x: F.xxhash64(x))).alias("repeated"),
        )

    n_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))

    def base(c: Column) -> Column:
        return F.struct(
            c.n_words.alias("n_words"),
            c.word_chars.alias("word_chars"),
            F.size(F.regexp_extract_all(body, F.lit(SYMBOLS), F.lit(0))).cast("bigint").alias("n_symbols"),
            n_lines.cast("bigint").alias("n_dup_lines"),
            c.repeated.cast("bigint").alias("n_repeat_words"),
            ((c.n_words < min_words) | (100 * c.repeated > max_repeated_percent * c.n_words)).alias("base_failed"),
        )

    # Counted before the join, so that a reader of the verdicts alone does not shuffle the texts.
    counted = _keyed(documents, text).withColumn("quality", bind(bind(spaced_words(F.col(text)), counts), base))
    quality, ratio = F.col("quality"), F.coalesce(F.col("_quality_ratio"), F.lit(0.0))
    verdict = quality.withField("log_ratio", ratio).withField("kept", ~quality.base_failed & (ratio >= threshold))
    return counted.join(means, _KEYS, "left").withColumn("quality", verdict).drop(*_KEYS, "_quality_ratio")
